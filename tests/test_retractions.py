"""Tests for deletions and opt-outs across interrupted runs, reruns and reloads."""

from pathlib import Path

from cohortlens.jobs.amendments import read_net_changes
from cohortlens.jobs.indicators import (
    BULK_INDICATORS,
    load_patient_indicators,
    read_indicators,
)
from cohortlens.jobs.practice_weeks import PRACTICE_WEEKS, build_practice_weeks
from cohortlens.jobs.retractions import (
    RETRACTION_LOG,
    apply_retractions,
    indicator_retractions,
)
from cohortlens.plans.network import Network
from cohortlens.study import ATTACK, REVIEW
from tests.comparing import assert_same_rows, run_reference_sql
from tests.records import (
    CODES,
    day,
    episode,
    event,
    make_base_network,
    registration,
    write_tables,
)
from tests.stopping import stopped_at


def notice(patient, on, category, deleted_on):
    return (
        "A",
        patient,
        "clinical_events",
        day(on),
        CODES[category],
        None,
        None,
        day(deleted_on),
    )


def asthma_patients(count, last_week):
    patients = range(1, count + 1)
    tables = {
        "registrations": list(map(registration, patients)),
        "episodes": list(map(episode, patients)),
    }
    return make_base_network(last_week=last_week) | tables


def test_deleted_fact_is_excluded_until_reinserted(spark, store, tmp_path):
    def make_attack(patient, extract_date):
        return event(
            patient, "2019-01-15", ATTACK, source="daily", extract=extract_date
        )

    def load_and_get_patient_ids(dir_name):
        indicators_df = load_patient_indicators(
            spark, write_tables(tmp_path / dir_name, tables), store.folder
        )
        return sorted(row.patient_id for row in indicators_df.collect())

    tables = asthma_patients(2, last_week=3)
    tables["clinical_events"] = [
        make_attack(1, "2019-01-20"),
        make_attack(2, "2019-01-20"),
        make_attack(2, "2019-01-21"),
    ]
    tables["fact_deletions"] = [
        notice(patient, "2019-01-15", ATTACK, "2019-01-20") for patient in (1, 1, 2, 9)
    ]
    log_df = indicator_retractions(
        spark, write_tables(tmp_path / "first", tables), store.folder
    )
    assert {
        (row.year_week, row.item): (row.old_value, row.new_value)
        for row in log_df.collect()
    } == {
        (201903, ATTACK): (2, 1),
        (201903, "asthma_attack"): (2, 1),
        (201903, "asthma_attack_female"): (2, 1),
        (201903, "asthma_exacerbations"): (2, 1),
        (201903, "no_exacerbations"): (0, 1),
    }
    assert [
        row.year_week
        for row in spark.read.parquet(store.folders(PRACTICE_WEEKS)[-1]).collect()
    ] == [201903]
    assert load_and_get_patient_ids("same facts") == [2]
    tables["clinical_events"].append(make_attack(1, "2019-02-01"))
    assert load_and_get_patient_ids("entered again") == [1, 2]


def test_opt_out_removes_patient_from_past_and_future_weeks(spark, store, tmp_path):
    tables = asthma_patients(1, last_week=1) | {
        "clinical_events": [event(1, "2019-01-01", REVIEW, source="daily")]
    }
    tables["opt_outs"] = [
        ("A", 1, day("2019-05-01"), opted_out) for opted_out in (False, True)
    ]
    log_df = indicator_retractions(
        spark, write_tables(tmp_path / "first", tables), store.folder
    )
    assert log_df.where("item = 'total_denominator'").first()[-2:] == (1, 0)
    assert store.read(PRACTICE_WEEKS).isEmpty()

    later_tables = asthma_patients(2, last_week=2) | {
        "clinical_events": [event(1, "2019-01-08", ATTACK, source="daily")]
    }
    weeks_df = build_practice_weeks(
        spark, write_tables(tmp_path / "later", later_tables), store.folder
    )
    assert [row.total_denominator for row in weeks_df.collect()] == [1, 1]
    assert read_indicators(store).isEmpty()


def test_opting_back_in_restores_history_except_deleted_facts(spark, store, tmp_path):
    tables = asthma_patients(2, last_week=1) | {
        "opt_outs": [("A", 1, day("2019-05-01"), True)]
    }
    tables["clinical_events"] = [
        event(1, "2019-01-01", category, extract="2019-01-05")
        for category in (ATTACK, REVIEW)
    ]
    indicator_retractions(spark, write_tables(tmp_path / "left", tables), store.folder)
    assert read_indicators(store).isEmpty()

    tables["opt_outs"].append(("A", 1, day("2019-06-01"), False))
    tables["fact_deletions"] = [notice(1, "2019-01-01", REVIEW, "2019-05-15")]
    opted_in_dir = write_tables(tmp_path / "returned", tables)
    with stopped_at(BULK_INDICATORS, finished=True):
        apply_retractions(Network.open(spark, opted_in_dir), store)
    log_df = indicator_retractions(spark, opted_in_dir, store.folder)
    assert read_indicators(store).select(
        "patient_id", "category", "kind"
    ).collect() == [(1, ATTACK, "Bulk")]
    assert store.read(PRACTICE_WEEKS).select(
        "total_denominator", "asthma_attack"
    ).collect() == [(2, 1)]
    assert log_df.where("table_name = 'indicators'").collect() == [
        ("indicators", 201901, "A", REVIEW, 1, 0)
    ]
    assert log_df.where("item IN ('total_denominator', 'asthma_attack')").isEmpty()


def test_rerun_after_failure_between_indicator_writes_produces_same_log(
    spark, store, awkward_dir
):
    with stopped_at(BULK_INDICATORS, write=2, finished=True):
        indicator_retractions(spark, awkward_dir, store.folder)
    indicator_retractions(spark, awkward_dir, store.folder)
    paths_before = sorted(Path(store.folder).rglob("*"))
    apply_retractions(Network.open(spark, awkward_dir), store)
    assert sorted(Path(store.folder).rglob("*")) == paths_before
    assert_same_rows(
        read_net_changes(store, RETRACTION_LOG),
        run_reference_sql("indicator_retractions", awkward_dir),
    )
    remaining_df = spark.createDataFrame(
        run_reference_sql("counts_after_retractions", awkward_dir)
    )
    assert read_indicators(store).count() == sum(
        row.value for row in remaining_df.collect() if row[0] == "indicators"
    )
    attacks_df = remaining_df.where("item = 'asthma_attack'").selectExpr(
        "year_week", "practice_id", "value AS asthma_attack"
    )
    assert_same_rows(store.read(PRACTICE_WEEKS).select(*attacks_df.columns), attacks_df)
