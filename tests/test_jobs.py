"""Tests for failure recovery and idempotency of jobs that write to the store."""

from datetime import date
from pathlib import Path

import pytest

from cohortlens.cli import main
from cohortlens.jobs.indicators import (
    BULK_INDICATORS,
    DIFFERENTIAL_INDICATORS,
    COMPLETED_LOADS,
    load_indicators,
    load_new_deliveries,
    load_patient_indicators,
    read_indicators,
)
from cohortlens.jobs.intake import (
    LANDING_TABLES,
    read_accepted_facts,
    quarantine_facts,
    read_quarantined_facts,
    scan_sources,
)
from cohortlens.jobs.practice_weeks import (
    PRACTICE_WEEKS,
    RESTATEMENTS,
    add_missing_weeks,
    build_practice_weeks,
    restate_recent_weeks,
    read_measures,
)
from cohortlens.jobs.publication import (
    RATES,
    RATIOS,
    add_published_measures,
    merge_measures,
    publish_ratios,
)
from cohortlens.jobs.weekly_refresh import run_weekly_refresh
from cohortlens.operators.constraints import ConstraintError
from cohortlens.plans.network import Network
from cohortlens.sources.inputs import EVENTS, FEEDS, Inputs
from cohortlens.study import ATTACK, ADDITIONAL_MEASURES, INHALERS, REVIEW, Measure
from tests.comparing import assert_same_rows, run_reference_sql
from tests.records import (
    episode,
    event,
    issue,
    make_base_network,
    registration,
    write_tables,
)
from tests.stopping import stopped_at


@pytest.fixture(scope="module")
def network(spark, awkward_dir):
    return Network.open(spark, awkward_dir)


def test_load_recovers_from_repeated_failures(network, store, awkward_dir):
    def run_load():
        load_indicators(
            network.tagged_facts(), network.sources, store, sources_per_step=2
        )

    with stopped_at(BULK_INDICATORS, write=2, finished=False):
        run_load()
    assert store.read(COMPLETED_LOADS).count() == 2
    with stopped_at(BULK_INDICATORS, finished=True):
        run_load()
    run_load()
    bulk_dirs = store.folders(BULK_INDICATORS)
    run_load()
    assert store.folders(BULK_INDICATORS) == bulk_dirs
    loaded_df = read_indicators(store).drop("added_in_run")
    assert_same_rows(
        loaded_df, run_reference_sql("load_patient_indicators", awkward_dir)
    )


def test_third_load_is_noop(spark, network, store, awkward_dir):
    second_load_df = load_new_deliveries(spark, awkward_dir, store.folder)
    load_indicators(network.tagged_facts(), network.sources, store, run=3)
    assert_same_rows(read_indicators(store), second_load_df)


def test_bulk_source_is_reloaded_only_for_new_load_week(spark, store, tmp_path):
    def run_load(dir_name):
        df = load_patient_indicators(
            spark, write_tables(tmp_path / dir_name, tables), store.folder
        )
        return {row.patient_id: row.load_week for row in df.collect()}

    tables = make_base_network() | {"clinical_events": [event(1, "2019-02-01", REVIEW)]}
    assert run_load("first") == {1: 201908}
    tables["clinical_events"].append(event(2, "2019-02-01", REVIEW))
    assert run_load("same week") == {1: 201908}
    tables["data_sources"][0] = ("bulk_a", "Bulk", 201911, None)
    assert run_load("new week") == {1: 201908, 2: 201911}


def test_weeks_are_built_from_refreshed_stored_indicators(spark, store, tmp_path):
    def build_weeks(dir_name, last_week, events):
        tables = make_base_network(last_week=last_week)
        tables |= {
            "registrations": [registration(1)],
            "episodes": [episode(1)],
            "clinical_events": events,
        }
        df = build_practice_weeks(
            spark, write_tables(tmp_path / dir_name, tables), store.folder
        ).orderBy("year_week")
        return [
            (row.asthma_review_in_last_12_months, row.asthma_attack)
            for row in df.collect()
        ]

    # The review exists only in the store; the attack exists only in the next week's input.
    initial_tables = make_base_network(last_week=1) | {
        "clinical_events": [event(1, "2018-06-01", REVIEW)]
    }
    load_patient_indicators(
        spark, write_tables(tmp_path / "loaded", initial_tables), store.folder
    )
    assert build_weeks("same week", 1, []) == [(1, 0)]
    assert build_weeks(
        "next week", 2, [event(1, "2019-01-08", ATTACK, source="daily")]
    ) == [(1, 0), (1, 1)]


def test_load_week_update_does_not_rewrite_indicators(spark, store, tmp_path):
    def run_load(last_week):
        tables = make_base_network(last_week=last_week)
        tables["clinical_events"] = [event(1, "2019-01-01", REVIEW, source="daily")]
        df = load_patient_indicators(
            spark, write_tables(tmp_path / str(last_week), tables), store.folder
        )
        return df.first().load_week, store.folders(DIFFERENTIAL_INDICATORS)

    load_week, indicator_dirs = run_load(1)
    assert (load_week, run_load(2)) == (201901, (201902, indicator_dirs))


def test_ratios_do_not_require_smoking_or_vaccination_tables(spark, store, tmp_path):
    prescriptions = [issue(1, "2019-01-02", category) for category in INHALERS]
    tables = make_base_network(last_week=1)
    tables |= {
        "registrations": [registration(1)],
        "episodes": [episode(1)],
        "prescriptions": prescriptions,
    }
    input_dir = write_tables(tmp_path / "input", tables)
    for name in ("smoking_events", "vaccinations", "concept_terms"):
        Path(input_dir, f"{name}.parquet").unlink()
    assert (
        publish_ratios(spark, input_dir, store.folder)
        .where("scope = 'Practice'")
        .first()
        .ratio
        == 2
    )
    assert not store.holds(PRACTICE_WEEKS)


def test_backfill_resumes_after_failure_and_rerun_is_noop(network, store, awkward_dir):
    tagged_facts = network.tagged_facts()
    assert add_missing_weeks(network, store, tagged_facts, network.weeks[60:61]) == [
        202009
    ]
    with stopped_at(PRACTICE_WEEKS, write=2, finished=False):
        add_missing_weeks(network, store, tagged_facts, weeks_per_step=9)
    assert (
        len(add_missing_weeks(network, store, tagged_facts)) == len(network.weeks) - 10
    )
    paths_before = sorted(Path(store.folder).rglob("*"))
    assert add_missing_weeks(network, store, tagged_facts) == []
    assert sorted(Path(store.folder).rglob("*")) == paths_before
    assert_same_rows(
        read_measures(store), run_reference_sql("build_practice_weeks", awkward_dir)
    )


def test_restatement_recovers_from_failure_and_preserves_earlier_weeks(
    spark, store, awkward_dir
):
    with stopped_at(RESTATEMENTS, finished=True):
        restate_recent_weeks(spark, awkward_dir, store.folder)
    for _ in range(2):
        changes_df = restate_recent_weeks(spark, awkward_dir, store.folder)
        assert_same_rows(
            changes_df, run_reference_sql("restate_recent_weeks", awkward_dir)
        )
    old_df, new_df = (
        spark.createDataFrame(run_reference_sql(name, awkward_dir))
        for name in ("practice_weeks_after_outage", "build_practice_weeks")
    )
    first_restated = sorted(
        run_reference_sql("reporting_weeks", awkward_dir)["year_week"].to_pylist()
    )[-8]
    expected_df = old_df.where(f"year_week < {first_restated}").union(
        new_df.where(f"year_week >= {first_restated}")
    )
    assert_same_rows(read_measures(store), expected_df)


def test_refresh_recovers_from_failure_and_added_measures_preserve_existing_rates(
    spark, store, awkward_dir
):
    with stopped_at(PRACTICE_WEEKS, finished=True):
        run_weekly_refresh(spark, awkward_dir, store.folder)
    assert not store.holds(RATES)
    summary_df = run_weekly_refresh(spark, awkward_dir, store.folder)
    assert_same_rows(summary_df, run_reference_sql("run_weekly_refresh", awkward_dir))
    assert (
        len(store.folders(PRACTICE_WEEKS)) == len(store.folders(BULK_INDICATORS)) == 1
    )
    assert_same_rows(
        store.read(RATIOS), run_reference_sql("publish_ratios", awkward_dir)
    )
    standard_rates_df = store.read(RATES)
    assert_same_rows(standard_rates_df, run_reference_sql("publish_rates", awkward_dir))

    added_rates_df = add_published_measures(spark, awkward_dir, store.folder)
    add_published_measures(spark, awkward_dir, store.folder, ADDITIONAL_MEASURES[:2])
    assert_same_rows(store.read(RATES), standard_rates_df.union(added_rates_df))


def test_merge_measures_rejects_unknown_count_column(network, store):
    with pytest.raises(ValueError, match="no_such_count"):
        merge_measures(
            network, store, [Measure("Typo", "no_such_count", "total_denominator")]
        )


def test_rates_with_duplicate_keys_are_not_written(spark, store, tmp_path):
    tables = make_base_network()
    tables["practice_keys"].append(("A", "a second key"))
    network = Network.open(spark, write_tables(tmp_path, tables))
    with pytest.raises(ConstraintError, match="Repeated or null keys for rates"):
        merge_measures(network, store, ADDITIONAL_MEASURES[:1])
    with pytest.raises(ConstraintError, match="a name of its own"):
        merge_measures(network, store, ADDITIONAL_MEASURES[:1] * 2)
    assert not store.holds(RATES)


def test_incremental_refresh_with_later_study_start_and_late_arriving_fact(
    spark, store, tmp_path
):
    def run_refresh(dir_name, last_week, events, **options):
        tables = make_base_network(last_week=last_week)
        tables["practice_usage"].append(("daily", "A", 2020, 3, False))
        tables |= {
            "registrations": [registration(1)],
            "episodes": [episode(1)],
            "clinical_events": events,
        }
        run_weekly_refresh(
            spark,
            write_tables(tmp_path / dir_name, tables),
            store.folder,
            date(2019, 3, 4),
            **options,
        )

    publish_dir = str(tmp_path / "dashboard")
    run_refresh("this week", 12, [], publish_dir=publish_dir)
    run_refresh(
        "next week",
        13,
        [event(1, "2019-03-12", ATTACK, source="daily")],
        restated_weeks=1,
        publish_dir=publish_dir,
    )
    for table in (RATES, RATIOS):
        assert_same_rows(
            spark.read.parquet(f"{publish_dir}/{table.name}"), store.read(table)
        )
    attacks = {
        row.year_week: row.asthma_attack for row in store.read(PRACTICE_WEEKS).collect()
    }
    assert attacks == {201910: 0, 201911: 0, 201912: 1, 201913: 1}
    # Starting the study in week 10 must not drop the first nine weeks of later years.
    assert {row.year_week for row in store.read(RATES).collect()} == {*attacks, 202003}


def test_accepted_and_quarantined_rows_reconcile_with_input_after_rerun(
    spark, store, awkward_dir
):
    for _ in range(2):
        quarantine_facts(spark, awkward_dir, store.folder)
    for feed in FEEDS:
        combined_df = read_accepted_facts(store, feed).union(
            read_quarantined_facts(store, feed).drop("outcome")
        )
        assert_same_rows(
            combined_df, Inputs.from_folder(spark, awkward_dir)[feed.table]
        )
    assert_same_rows(
        read_accepted_facts(store, EVENTS),
        run_reference_sql("eligible_events", awkward_dir),
    )


def test_landing_table_is_partitioned_by_source(spark, store, tmp_path):
    events = [
        event(1, "2019-02-01", REVIEW, source=source) for source in ("bulk_a", "daily")
    ]
    report_df = scan_sources(
        spark,
        write_tables(tmp_path, make_base_network() | {"clinical_events": events}),
        store.folder,
    )
    assert {row.data_source: row.event_rows for row in report_df.collect()} == {
        "bulk_a": 1,
        "bulk_b": 0,
        "daily": 1,
    }
    partition_dirs = Path(store.folders(LANDING_TABLES[EVENTS])[0]).glob(
        "data_source=*"
    )
    assert sorted(path.name for path in partition_dirs) == [
        "data_source=bulk_a",
        "data_source=daily",
    ]


def test_command_line(spark, awkward_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("cohortlens.cli.build_session", lambda: spark)
    main(
        [
            "audit_sample",
            awkward_dir,
            "--size",
            "1",
            "--output",
            str(tmp_path / "sample"),
        ]
    )
    assert {
        row.draw_number
        for row in spark.read.parquet(str(tmp_path / "sample")).collect()
    } == {1}
    for args in (["--help"], ["publish_rates", "--help"]):
        with pytest.raises(SystemExit):
            main(args)
        assert "Wilson" in capsys.readouterr().out
