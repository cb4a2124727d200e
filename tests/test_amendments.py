"""Test that retractions, code releases and late practices update only the affected data in a populated store."""

from pathlib import Path
from shutil import copytree

import pytest

from cohortlens.functions.dates import week_number_of_iso
from cohortlens.jobs.amendments import PATIENT_TABLES, read_net_changes
from cohortlens.jobs.code_lists import build_code_lists
from cohortlens.jobs.editions import publish_dashboard_editions
from cohortlens.jobs.indicators import BULK_INDICATORS, load_deliveries, read_indicators
from cohortlens.jobs.late_practices import add_practices, backfill_late_practices
from cohortlens.jobs.patient_state import STATE_TABLES
from cohortlens.jobs.practice_weeks import (
    PRACTICE_WEEKS,
    add_missing_weeks,
    build_practice_weeks,
    refresh_missing_weeks,
    restate_recent_weeks,
    read_measures,
)
from cohortlens.jobs.releases import apply_code_release
from cohortlens.jobs.retractions import (
    RESIDUAL_ROW_COUNTS,
    RETRACTION_LOG,
    apply_retractions,
    find_residual_withheld_rows,
)
from cohortlens.plans.network import Network
from cohortlens.plans.reach import with_affected_weeks
from cohortlens.sources.inputs import FEEDS, SCHEMAS, table_path
from cohortlens.sources.store import TableStore
from cohortlens.streaming.feeds import create_backfill_streams
from cohortlens.streaming.loading import run_differential_catch_up
from cohortlens.study import (
    ATTACK,
    CASUALTY,
    CATEGORIES,
    PLAN_DECLINED,
    PREVENTER,
    REVIEW,
    StudyConfig,
)
from tests.comparing import assert_same_rows, run_reference_sql
from tests.reading import add_file, unreadable
from tests.records import (
    CODES,
    with_concept,
    day,
    episode,
    event,
    make_dataframe,
    notice_for,
    make_base_network,
    registration,
    make_three_practice_network,
    write_tables,
)
from tests.stopping import stopped_at


def populate_store(network, store):
    load_deliveries(network, store)
    add_missing_weeks(network, store)


def test_affected_weeks_match_each_category_window(spark):
    indicators_df = make_dataframe(
        spark,
        [(category, day("2019-03-04")) for category in CATEGORIES],
        "category string, indicator_date date",
    )
    week = week_number_of_iso(201910)
    affected_rows = with_affected_weeks(
        indicators_df,
        range(week - 9, week + 100),
        StudyConfig(inhaler_lookback_weeks=2),
    ).collect()
    week_offsets = {
        row.category: (row.first_week - week, row.last_week - week)
        for row in affected_rows
    }
    expected = {
        ATTACK: (0, 4),
        CASUALTY: (-1, 5),
        PREVENTER: (0, 2),
        REVIEW: (0, 51),
        PLAN_DECLINED: (0, 99),
    }
    assert len(week_offsets) == 10 and week_offsets.items() >= expected.items()


def test_opt_out_reads_only_its_practice_and_recomputes_all_deviations(
    spark, store, tmp_path
):
    tables = make_three_practice_network() | {
        "opt_outs": [("A", 1, day("2019-05-01"), True)]
    }
    input_dir = write_tables(tmp_path / "input", tables)
    for name in PATIENT_TABLES:
        df = make_dataframe(spark, tables[name], SCHEMAS[name])
        df.write.mode("overwrite").partitionBy("practice_id").parquet(
            table_path(input_dir, name)
        )
    populate_store(Network.open(spark, input_dir), store)
    other_partitions = Path(input_dir).glob("*/practice_id=[BC]")
    with unreadable(
        *other_partitions, *(table_path(input_dir, feed.table) for feed in FEEDS)
    ):
        apply_retractions(Network.open(spark, input_dir), store)
    remaining_dir = write_tables(
        tmp_path / "remaining", tables | {"registrations": tables["registrations"][1:]}
    )
    assert_same_rows(
        read_measures(store), run_reference_sql("build_practice_weeks", remaining_dir)
    )
    assert [Path(path).name for path in store.superseded(BULK_INDICATORS)] == [
        "month=201801",
        "month=201902",
    ]
    residual_counts = {
        "/".join(Path(row.folder).parts[-2:]): row.withheld_rows
        for row in store.read(RESIDUAL_ROW_COUNTS).collect()
    }
    assert residual_counts == {"batch=1/month=201801": 1, "batch=1/month=201902": 2}

    add_file(input_dir, "practice_usage", [("daily", "A", 2019, 9, False)])
    build_practice_weeks(spark, input_dir, store.folder)
    assert all(
        store.read(table).selectExpr("min(patient_id)").first()[0] == 2
        for table in STATE_TABLES
    )
    assert find_residual_withheld_rows(store).count() == len(residual_counts) + len(
        STATE_TABLES
    )


def test_deletion_rebuilds_only_affected_practice_weeks(spark, store, tmp_path):
    tables = make_three_practice_network()
    attack = event(1, "2019-01-08", ATTACK)
    declined_plan = event(3, "2018-09-01", PLAN_DECLINED, practice="B")
    tables["clinical_events"] += [attack, declined_plan]
    input_dir = write_tables(
        tmp_path / "input", tables | {"fact_deletions": [notice_for(attack)]}
    )
    populate_store(Network.open(spark, input_dir), store)
    # Late-arriving registrations appear only in rebuilt rows, which identifies exactly what was rebuilt.
    add_file(
        input_dir,
        "registrations",
        [registration(9, practice=practice) for practice in "ABC"],
    )
    apply_retractions(Network.open(spark, input_dir), store)
    rebuilt_df = (
        read_measures(store)
        .where("total_denominator = 3")
        .select("practice_id", "iso_week")
    )
    assert sorted(rebuilt_df.collect()) == [("A", week) for week in range(2, 7)]

    add_file(input_dir, "fact_deletions", [notice_for(declined_plan)])
    apply_retractions(Network.open(spark, input_dir), store)
    assert {
        row.practice_id
        for row in read_net_changes(store, RETRACTION_LOG, run=2).collect()
    } == {"B"}
    add_file(input_dir, "practice_usage", [("daily", "A", 2019, 9, False)])
    weeks_df = build_practice_weeks(spark, input_dir, store.folder).where(
        "practice_id = 'B'"
    )
    assert [row.asthma_management_plan_given for row in weeks_df.collect()] == [2] * 9


@pytest.fixture(scope="module")
def retracted_and_streamed(spark, tmp_path_factory):
    """Build a store with no practice weeks, a deleted attack for patient 1 and a stream-only attack for patient 2."""
    root = tmp_path_factory.mktemp("kept")
    deleted_event = event(1, "2019-01-01", ATTACK)
    tables = make_base_network(last_week=2) | {
        "clinical_events": [deleted_event],
        "fact_deletions": [notice_for(deleted_event)],
    }
    tables |= {
        "registrations": [registration(1), registration(2, sex="M")],
        "episodes": [episode(1), episode(2)],
    }
    network = Network.open(spark, write_tables(root / "input", tables))
    store = TableStore(spark, str(root / "store"))
    inbox_dir = write_tables(
        root / "inbox",
        {"clinical_events": [event(2, "2019-01-08", ATTACK, source="daily")]},
    )
    load_deliveries(network, store)
    apply_retractions(network, store)
    run_differential_catch_up(
        network, create_backfill_streams(inbox_dir, store, batches=1), store
    )
    return root


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (refresh_missing_weeks, {"first_run_week": 201901}),
        (restate_recent_weeks, {"recent_weeks": 1, "outage_days": -400}),
        (publish_dashboard_editions, {"first_run_week": 201901}),
    ],
    ids=["refresh", "restate", "editions"],
)
def test_weeks_exclude_deleted_facts_and_include_streamed_facts(
    spark, store, retracted_and_streamed, job, options
):
    copytree(retracted_and_streamed / "store", store.folder)
    job(spark, str(retracted_and_streamed / "input"), store.folder, **options)
    weeks_df = read_measures(store).select(
        "iso_week", "asthma_attack_female", "asthma_attack_male"
    )
    assert sorted(weeks_df.collect()) == [(1, 0, 0), (2, 0, 1)]


def test_release_inserts_and_deletes_without_updating_and_recovers_from_failure(
    spark, store, tmp_path
):
    def make_attack(patient, concept, source="bulk_b", age=40):
        return with_concept(
            event(patient, "2019-01-01", ATTACK, source=source, age=age), concept
        )

    retained_code = CODES[ATTACK]
    removed_code = 71
    added_code = 72
    tables = make_base_network(last_week=1) | {
        "registrations": [registration(1)],
        "episodes": [episode(1)],
    }
    tables["clinical_events"] = [
        *(
            make_attack(1, added_code, "daily"),
            make_attack(2, removed_code),
            make_attack(3, removed_code),
            make_attack(3, added_code, "bulk_a", age=41),
        ),
        *(
            make_attack(4, retained_code),
            make_attack(5, added_code, age=42),
            make_attack(5, added_code, "bulk_a", age=43),
            make_attack(6, added_code),
        ),
    ]
    tables["fact_deletions"] = [notice_for(make_attack(6, added_code))]
    old_release_dir, new_release_dir = (
        write_tables(
            tmp_path / str(code), tables | {"code_rules": [*tables["code_rules"], rule]}
        )
        for code in (removed_code, added_code)
        for rule in [(1, ATTACK, "self", code, None, None)]
    )
    populate_store(Network.open(spark, old_release_dir), store)
    apply_retractions(Network.open(spark, old_release_dir), store)
    with pytest.raises(ValueError, match="old release first"):
        apply_code_release(spark, new_release_dir, store.folder)
    for release_dir in (old_release_dir, new_release_dir):
        build_code_lists(spark, release_dir, store.folder)
    with stopped_at(BULK_INDICATORS, finished=False):
        apply_code_release(spark, new_release_dir, store.folder)
    change_log_df = apply_code_release(spark, new_release_dir, store.folder)
    assert dict(read_indicators(store).select("patient_id", "age").collect()) == {
        1: 40,
        3: 40,
        4: 40,
        5: 43,
    }
    expected_changes = {ATTACK: (3, 4), "no_exacerbations": (1, 0)}
    expected_changes |= dict.fromkeys(
        ["asthma_attack", "asthma_attack_female", "asthma_exacerbations"], (0, 1)
    )
    assert {
        row.item: (row.old_value, row.new_value) for row in change_log_df.collect()
    } == expected_changes
    paths_before_rerun = sorted(Path(store.folder).rglob("*"))
    assert_same_rows(
        apply_code_release(spark, new_release_dir, store.folder), change_log_df
    )
    assert sorted(Path(store.folder).rglob("*")) == paths_before_rerun


def test_incremental_late_practice_backfill_matches_full_build_after_failure(
    spark, store, tmp_path
):
    tables = make_three_practice_network()
    patient_level_tables = (*PATIENT_TABLES, *(feed.table for feed in FEEDS))
    initial_tables = tables | {
        name: [row for row in tables[name] if "A" in row[:2]]
        for name in patient_level_tables
    }
    initial_dir = write_tables(tmp_path / "before", initial_tables)
    input_dir = write_tables(tmp_path / "input", tables)
    populate_store(Network.open(spark, initial_dir), store)
    add_practices(
        Network.open(spark, input_dir),
        store,
        make_dataframe(spark, [("C",), ("C",), ("Z",)], "practice_id string"),
    )
    with stopped_at(PRACTICE_WEEKS, finished=True):
        backfill_late_practices(spark, input_dir, store.folder)
    weeks_df = backfill_late_practices(spark, input_dir, store.folder)
    assert_same_rows(
        read_measures(store), run_reference_sql("build_practice_weeks", input_dir)
    )
    assert_same_rows(
        read_indicators(store).drop("added_in_run"),
        run_reference_sql("load_patient_indicators", input_dir),
    )
    original_values_df = weeks_df.where("iso_week = 6").select(
        "practice_id", "backfilled", "old_sd_including"
    )
    assert sorted(original_values_df.collect()) == [
        ("A", False, 0.70710678),
        ("B", True, None),
        ("C", True, None),
    ]
