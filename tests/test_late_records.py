"""Test that late-arriving and corrected records rebuild only the stored weeks they affect."""

import random
from pathlib import Path

from cohortlens.cli import build_parser
from cohortlens.functions.dates import iso_number, week_number_of_iso
from cohortlens.jobs.amendments import PATIENT_TABLES
from cohortlens.jobs.indicators import load_deliveries
from cohortlens.jobs.late_records import (
    absorb_late_records,
    compute_current_digests,
    find_stale_weeks,
)
from cohortlens.jobs.practice_weeks import (
    PRACTICE_WEEKS,
    add_weeks_as_of,
    read_measures,
)
from cohortlens.jobs.publication import RATIOS
from cohortlens.jobs.weekly_refresh import run_weekly_refresh
from cohortlens.plans.network import Network
from cohortlens.plans.reach import filter_relevant_indicators
from cohortlens.sources.inputs import FEEDS
from cohortlens.study import (
    ATTACK,
    CASUALTY,
    PLAN_GIVEN,
    PREVENTER,
    RELIEVERS,
    StudyConfig,
)
from tests.comparing import assert_same_rows, run_reference_sql
from tests.reading import add_file
from tests.records import (
    generate_edge_case_network,
    day,
    episode,
    event,
    make_dataframe,
    issue,
    registration,
    make_three_practice_network,
    write_tables,
)
from tests.stopping import stopped_at


def test_rebuild_selects_only_indicators_relevant_to_target_practice_weeks(spark):
    first_week = week_number_of_iso(201901)
    target_weeks_df = make_dataframe(
        spark,
        [("A", first_week), ("A", first_week + 9), ("B", first_week + 4)],
        "practice_id string, week int",
    )
    relevant = [
        ("A", "2019-01-06", PREVENTER),
        ("A", "2019-02-04", ATTACK),
        ("A", "2019-03-17", CASUALTY),
    ]
    relevant += [("B", "2018-01-01", PLAN_GIVEN), ("B", "2019-01-28", PREVENTER)]
    irrelevant = [
        ("A", "2019-01-28", PREVENTER),
        ("A", "2019-02-03", ATTACK),
        ("A", "2019-03-18", CASUALTY),
    ]
    irrelevant += [("B", "2019-02-04", PLAN_GIVEN), ("C", "2019-01-06", PREVENTER)]
    rows = [
        (practice, day(date_str), category)
        for practice, date_str, category in relevant + irrelevant
    ]
    indicators_df = make_dataframe(
        spark, rows, "practice_id string, indicator_date date, category string"
    )
    assert (
        sorted(
            filter_relevant_indicators(
                indicators_df,
                target_weeks_df,
                range(first_week, first_week + 10),
                StudyConfig(),
            ).collect()
        )
        == rows[: len(relevant)]
    )


def test_only_weeks_affected_by_inserts_updates_or_deletes_are_stale(
    spark, store, tmp_path
):
    def detect_stale_weeks(dir_name, **overrides):
        network = Network.open(
            spark, write_tables(tmp_path / dir_name, tables | overrides)
        )
        if "clinical_events" in overrides:
            load_deliveries(network, store)
        rows = find_stale_weeks(
            network, store, compute_current_digests(network, store)
        ).collect()
        return " ".join(
            sorted(f"{row.practice_id}{iso_number(row.week) % 100}" for row in rows)
        )

    tables = make_three_practice_network()
    tables["vaccinations"].append(("C", 6, day("2019-02-17")))
    absorb_late_records(spark, write_tables(tmp_path / "input", tables), store.folder)
    assert (
        detect_stale_weeks(
            "reordered", **{name: tables[name][::-1] for name in PATIENT_TABLES}
        )
        == ""
    )
    assert (
        detect_stale_weeks(
            "closed",
            registrations=[
                registration(1, end="2019-02-10"),
                *tables["registrations"][1:],
            ],
        )
        == "A7 A8"
    )
    assert (
        detect_stale_weeks("removed", vaccinations=tables["vaccinations"][:-1])
        == "C7 C8"
    )
    diagnoses = [
        episode(9, "2019-01-13", "2019-01-14", practice="B"),
        episode(1, group="Diabetes"),
    ]
    assert (
        detect_stale_weeks("diagnosed", episodes=tables["episodes"] + diagnoses)
        == "B2 B3"
    )
    ex_smoker_event = ("A", 2, day("2018-11-20"), "Ex-Smoker")
    assert (
        detect_stale_weeks(
            "gave up", smoking_events=[*tables["smoking_events"], ex_smoker_event]
        )
        == "A8"
    )
    late_event = event(3, "2018-12-10", ATTACK, source="daily", practice="B")
    assert (
        detect_stale_weeks(
            "late", clinical_events=[*tables["clinical_events"], late_event]
        )
        == "B1 B2"
    )


def test_late_prescription_is_applied_after_failure_and_rerun_is_noop(
    spark, store, tmp_path
):
    input_dir = write_tables(tmp_path / "input", make_three_practice_network())
    assert absorb_late_records(spark, input_dir, store.folder).isEmpty()
    add_file(
        input_dir,
        "prescriptions",
        [issue(1, "2019-02-09", RELIEVERS[0], source="daily")],
    )
    add_file(input_dir, "practice_usage", [("daily", "A", 2019, 30, False)])
    with stopped_at(PRACTICE_WEEKS, finished=True):
        absorb_late_records(spark, input_dir, store.folder)
    changes_df = absorb_late_records(spark, input_dir, store.folder)
    assert changes_df.collect() == [
        ("practice_weeks", 201906, "A", "inhaled_relievers", 3, 4)
    ]
    assert_same_rows(
        read_measures(store), run_reference_sql("build_practice_weeks", input_dir)
    )
    paths_before = sorted(Path(store.folder).rglob("*"))
    assert_same_rows(absorb_late_records(spark, input_dir, store.folder), changes_df)
    assert sorted(Path(store.folder).rglob("*")) == paths_before


def test_weeks_match_full_rebuild_after_late_and_corrected_records(
    spark, store, tmp_path
):
    rng = random.Random(5)
    tables = generate_edge_case_network(seed=2)
    other_tables = generate_edge_case_network(seed=3)
    initial_tables = {
        name: [row for row in tables[name] if rng.random() < 0.98]
        + other_tables[name][:2]
        for name in PATIENT_TABLES
    }
    for feed in FEEDS:
        initial_tables[feed.table] = [
            row
            for row in tables[feed.table]
            if row[0] != "daily" or rng.random() < 0.97
        ]
    absorb_late_records(
        spark, write_tables(tmp_path / "earlier", tables | initial_tables), store.folder
    )
    input_dir = write_tables(tmp_path / "input", tables)
    assert not absorb_late_records(spark, input_dir, store.folder).isEmpty()
    assert_same_rows(
        read_measures(store), run_reference_sql("build_practice_weeks", input_dir)
    )


def test_weekly_refresh_updates_weeks_written_by_another_job(spark, store, tmp_path):
    tables = make_three_practice_network()
    add_weeks_as_of(
        Network.open(spark, write_tables(tmp_path / "earlier", tables)), store, 201907
    )
    without_practice_c = {
        name: [row for row in tables[name] if row[0] != "C"] for name in PATIENT_TABLES
    }
    input_dir = write_tables(tmp_path / "input", tables | without_practice_c)
    args = build_parser().parse_args(["run_weekly_refresh", input_dir, "--absorb-late"])
    run_weekly_refresh(spark, input_dir, store.folder, absorb_late=args.absorb_late)
    assert_same_rows(
        read_measures(store), run_reference_sql("build_practice_weeks", input_dir)
    )
    assert_same_rows(store.read(RATIOS), run_reference_sql("publish_ratios", input_dir))
