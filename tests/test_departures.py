"""Tests for removing and reinstating practices that leave the network."""

from pathlib import Path

import pytest

from cohortlens.functions.dates import week_number_of_iso
from cohortlens.jobs.amendments import PATIENT_TABLES, read_net_changes
from cohortlens.jobs.departures import (
    DEPARTURE_LOG,
    apply_departures,
    remove_departed_practices,
    find_inactive_practices,
)
from cohortlens.jobs.indicators import (
    BULK_INDICATORS,
    load_patient_indicators,
    read_indicators,
)
from cohortlens.jobs.patient_state import STATE_TABLES
from cohortlens.jobs.practice_weeks import (
    PRACTICE_WEEKS,
    build_practice_weeks,
    read_measures,
)
from cohortlens.jobs.publication import RATES, RATIOS
from cohortlens.jobs.retractions import RESIDUAL_ROW_COUNTS, apply_retractions
from cohortlens.jobs.weekly_refresh import run_weekly_refresh
from cohortlens.jobs.withheld import DEPARTED
from cohortlens.plans.network import Network
from cohortlens.sources.inputs import FEEDS, SCHEMAS, table_path
from cohortlens.study import ATTACK
from tests.comparing import assert_same_rows, run_reference_sql
from tests.reading import add_file, unreadable
from tests.records import (
    day,
    event,
    make_dataframe,
    make_three_practice_network,
    write_tables,
)
from tests.stopping import stopped_at


def drop_practice_b(tables, table_names):
    return tables | {
        name: [row for row in tables[name] if "B" not in row[:2]]
        for name in table_names
    }


def assert_store_matches(store, input_dir):
    assert_same_rows(
        read_measures(store), run_reference_sql("build_practice_weeks", input_dir)
    )
    assert_same_rows(
        read_indicators(store).drop("added_in_run"),
        run_reference_sql("load_patient_indicators", input_dir),
    )


def test_partial_and_unreported_weeks_count_as_activity_but_invalid_weeks_do_not(spark):
    coverage = [
        ("gone", 7, False),
        ("gone", 53, False),
        ("edge", 8, False),
        ("part", 9, True),
        ("new", 11, False),
    ]
    usage_df = make_dataframe(
        spark,
        [("daily", name, 2019, *rest) for name, *rest in coverage],
        SCHEMAS["practice_usage"],
    )
    weeks = range(week_number_of_iso(201901), week_number_of_iso(201911))
    assert find_inactive_practices(usage_df, weeks, 3).collect() == [("gone",)]
    assert find_inactive_practices(usage_df, weeks[len(weeks) :], 3).isEmpty()
    with pytest.raises(ValueError, match="at least one week"):
        find_inactive_practices(usage_df, weeks, 0)


def test_inactive_practice_removal_matches_reference_sql_on_sample_data(
    spark, store, data_dir
):
    input_dir = str(data_dir / "sf0.01")
    weeks_df = remove_departed_practices(spark, input_dir, store.folder)
    departed = run_reference_sql("departed_practices", input_dir)
    assert departed.num_rows and not read_net_changes(store, DEPARTURE_LOG).isEmpty()
    assert_same_rows(store.read(DEPARTED), departed)
    assert_same_rows(
        weeks_df, run_reference_sql("remove_departed_practices", input_dir)
    )


def test_departure_prunes_partitions_recovers_from_failures_and_persists_across_runs(
    spark, store, tmp_path
):
    def run_departures():
        network = Network.open(spark, input_dir)
        # The practice is already deleted from registrations, so its weeks can only be found in the store.
        network = network.replacing(
            registrations=network.inputs["registrations"].where("practice_id != 'B'")
        )
        apply_departures(
            network,
            store,
            make_dataframe(
                spark, [("B",), ("B",), (None,), ("Z",)], "practice_id string"
            ),
        )

    tables = make_three_practice_network()
    input_dir = write_tables(tmp_path / "input", tables)
    for name in PATIENT_TABLES:
        df = make_dataframe(spark, tables[name], SCHEMAS[name])
        df.write.mode("overwrite").partitionBy("practice_id").parquet(
            table_path(input_dir, name)
        )
    load_patient_indicators(spark, input_dir, store.folder)
    build_practice_weeks(spark, input_dir, store.folder)
    with unreadable(
        *Path(input_dir).glob("*/practice_id=[AC]"),
        *(table_path(input_dir, feed.table) for feed in FEEDS),
    ):
        for table in (PRACTICE_WEEKS, BULK_INDICATORS):
            with stopped_at(table, finished=True):
                run_departures()
        run_departures()
        paths_before = sorted(Path(store.folder).rglob("*"))
        run_departures()
        assert sorted(Path(store.folder).rglob("*")) == paths_before
    changes = read_net_changes(store, DEPARTURE_LOG).collect()
    assert {(row.practice_id, row.new_value) for row in changes} == {("B", 0)}
    assert (
        sum(row.old_value for row in changes if row.item == "total_denominator")
        == 2 * 8
    )
    removed_count = sum(
        row.old_value for row in changes if row.table_name == "indicators"
    )
    assert (
        removed_count
        == sum(row.withheld_rows for row in store.read(RESIDUAL_ROW_COUNTS).collect())
        == 11
    )

    tables["practice_usage"] += (
        next_week_usage := [("daily", practice, 2019, 9, False) for practice in "ABC"]
    )
    add_file(input_dir, "practice_usage", next_week_usage)
    add_file(
        input_dir,
        "clinical_events",
        [event(3, "2019-02-26", ATTACK, source="daily", practice="B")],
    )
    run_weekly_refresh(spark, input_dir, store.folder)
    reference_dir = write_tables(
        tmp_path / "remaining", drop_practice_b(tables, tables)
    )
    assert_store_matches(store, reference_dir)
    for table in (RATES, RATIOS):
        assert_same_rows(
            store.read(table), run_reference_sql(f"publish_{table.name}", reference_dir)
        )
    assert all(
        store.read(table).where("practice_id = 'B'").isEmpty() for table in STATE_TABLES
    )


def test_reactivated_practice_is_restored_with_history_excluding_opt_outs(
    spark, store, tmp_path
):
    def run_and_get_practice_ids():
        return {
            row.practice_id
            for row in remove_departed_practices(
                spark, input_dir, store.folder, 2
            ).collect()
        }

    tables = make_three_practice_network() | {
        "opt_outs": [("B", 3, day("2019-05-01"), True)]
    }
    tables["practice_usage"] = [
        row for row in tables["practice_usage"] if row[1] != "B" or row[3] <= 6
    ]
    input_dir = write_tables(tmp_path / "input", tables)
    assert run_and_get_practice_ids() == {"A", "C"}
    apply_retractions(Network.open(spark, input_dir), store)
    tables["practice_usage"] += (
        new_usage := [("daily", "B", 2019, week, False) for week in (9, 10)]
    )
    add_file(input_dir, "practice_usage", new_usage[:1])
    with stopped_at(DEPARTED, finished=True):
        run_and_get_practice_ids()
    assert run_and_get_practice_ids() == {"A", "B", "C"}
    add_file(input_dir, "practice_usage", new_usage[1:])
    build_practice_weeks(spark, input_dir, store.folder)
    without_opt_outs = {
        feed.table: [row for row in tables[feed.table] if row[2] != 3] for feed in FEEDS
    }
    without_opt_outs["registrations"] = [
        row for row in tables["registrations"] if row[1] != 3
    ]
    assert_store_matches(
        store, write_tables(tmp_path / "sharing", tables | without_opt_outs)
    )
