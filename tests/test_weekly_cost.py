"""Tests that weekly runs and lookups read only new or requested data instead of scanning the full history."""

import random
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pytest

from cohortlens.functions.dates import week_start_date, iso_number, week_number
from cohortlens.jobs.amendments import PATIENT_TABLES
from cohortlens.jobs.code_lists import CODE_LISTS, refresh_code_lists
from cohortlens.jobs.indicators import (
    BULK_INDICATORS,
    append_indicators,
    load_deliveries,
    load_patient_indicators,
    exclude_existing_indicators,
    read_indicators,
)
from cohortlens.jobs.lookups import REQUEST_SCHEMA, lookup_indicators
from cohortlens.jobs.patient_state import (
    CARE_STATE,
    EPISODE_STATE,
    REGISTRATION_STATE,
    SMOKING_STATE,
)
from cohortlens.jobs.practice_weeks import (
    add_missing_weeks,
    build_practice_weeks,
    read_measures,
)
from cohortlens.jobs.retractions import apply_retractions
from cohortlens.jobs.withheld import read_deletion_notices_since
from cohortlens.plans.indicators import INDICATOR_KEY
from cohortlens.plans.network import Network
from cohortlens.plans.reach import smoking_state
from cohortlens.sources.inputs import SCHEMAS, Inputs, table_path
from cohortlens.sources.ledger import ProcessedFileTracker
from cohortlens.sources.store import TableStore
from cohortlens.study import ATTACK, CARE, PLAN_GIVEN, REVIEW, SMOKING_STATUSES
from tests.comparing import assert_same_rows, run_reference_sql
from tests.reading import add_file, scanned, unreadable
from tests.records import (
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

PATIENT_COUNT = 100_000


@pytest.fixture(scope="module")
def two_years(spark):
    """Return a store with reviews of patients 0-99 on the 15th of each month of 2019-2020, and many more in June 2020."""
    monthly_df = spark.range(2400).selectExpr(
        "id % 100 AS patient_id", "add_months('2019-01-15', int(id div 100)) AS day"
    )
    large_month_df = spark.range(100, PATIENT_COUNT).selectExpr(
        "2 * id", "DATE '2020-06-15'"
    )
    indicators_df = monthly_df.union(large_month_df).selectExpr(
        "'A' AS practice_id",
        "patient_id",
        "day AS indicator_date",
        f"'{REVIEW}' AS category",
        "40 AS age",
        "'C' AS category_type",
        "'Bulk' AS kind",
        "202101 AS load_week",
    )
    store = TableStore(spark)
    append_indicators(store, indicators_df)
    return store


def test_deduplication_scans_only_month_partitions_in_batch(spark, two_years):
    keys = [
        ("A", 1, day(date_str), REVIEW)
        for date_str in ("2020-12-15", "2020-12-16", "2019-02-15", "2019-02-14")
    ]
    batch_df = make_dataframe(
        spark,
        keys,
        "practice_id string, patient_id bigint, indicator_date date, category string",
    )
    new_keys_df = exclude_existing_indicators(batch_df, two_years).select(
        *INDICATOR_KEY
    )
    assert sorted(new_keys_df.collect()) == [keys[3], keys[1]]
    assert {Path(file).parent.name for file in new_keys_df.inputFiles()} == {
        "month=201902",
        "month=202012",
    }
    assert scanned(new_keys_df, "numOutputRows") == 200


def test_lookup_scans_only_requested_month_partitions(spark, two_years):
    requests = [
        ("day", "A", 1, day(date_str))
        for date_str in ("2019-03-15", "2019-03-15", "2020-11-14")
    ]
    requests += [
        ("history", "A", 2, day("2019-02-15")),
        ("history", "B", 2, day("2019-02-15")),
    ]
    result_df = lookup_indicators(
        two_years, make_dataframe(spark, requests, REQUEST_SCHEMA)
    )
    review_fields = (REVIEW, 40, "C", "Bulk", 202101)
    no_match_fields = (0, *[None] * 6)
    assert sorted(result_df.collect()) == [
        (*requests[0], 1, day("2019-03-15"), *review_fields),
        (*requests[2], *no_match_fields),
        (*requests[3], 1, day("2019-01-15"), *review_fields),
        (*requests[3], 2, day("2019-02-15"), *review_fields),
        (*requests[4], *no_match_fields),
    ]
    assert {Path(file).parent.name[-6:] for file in result_df.inputFiles()} == {
        "201901",
        "201902",
        "201903",
        "202011",
    }
    with pytest.raises(ValueError, match="must be 'day' or 'history'"):
        lookup_indicators(
            two_years,
            make_dataframe(spark, [("week", *requests[0][1:])], REQUEST_SCHEMA),
        )


def test_single_patient_lookup_avoids_full_partition_scan(spark, two_years):
    def count_scanned_rows(patient_id):
        request_df = make_dataframe(
            spark, [("day", "A", patient_id, day("2020-06-15"))], REQUEST_SCHEMA
        )
        return scanned(lookup_indicators(two_years, request_df), "numOutputRows")

    file_glob = (
        f"{two_years.folders(BULK_INDICATORS)[0]}/month=202006/*.parquet".removeprefix(
            "file:"
        )
    )
    bloom_filter_metadata = duckdb.sql(
        f"FROM parquet_metadata('{file_glob}') WHERE bloom_filter_offset > 0"
    )
    assert bloom_filter_metadata.select("path_in_schema").distinct().fetchall() == [
        ("patient_id",)
    ]
    assert 0 < count_scanned_rows(5000) <= PATIENT_COUNT / 4
    assert count_scanned_rows(5001) == 0


def test_load_reads_only_new_files_until_lookups_change(spark, store, tmp_path):
    def load_patient_ids():
        return sorted(
            row.patient_id
            for row in load_patient_indicators(spark, folder, store.folder).collect()
        )

    def make_attack_event(patient_id, **overrides):
        return event(
            patient_id, "2019-01-15", ATTACK, **{"source": "daily", **overrides}
        )

    unmapped_event = (*make_attack_event(3)[:5], 77, day("2019-12-31"))
    folder = write_tables(tmp_path / "input", make_base_network())
    processed_file = add_file(
        folder,
        "clinical_events",
        [make_attack_event(1), make_attack_event(2, practice="B"), unmapped_event],
    )
    assert load_patient_ids() == [1]
    with unreadable(processed_file, table_path(folder, "prescriptions")):
        paths_before = sorted(Path(store.folder).rglob("*"))
        assert (
            load_patient_ids() == [1]
            and sorted(Path(store.folder).rglob("*")) == paths_before
        )
        add_file(
            folder, "clinical_events", [make_attack_event(4, extract="2019-01-16")]
        )
        assert load_patient_ids() == [1, 4]
    add_file(folder, "practice_usage", [("daily", "B", 2019, 1, False)])
    assert load_patient_ids() == [1, 2, 4]
    add_file(folder, "code_rules", [(1, ATTACK, "self", 77, None, None)])
    assert load_patient_ids() == [1, 2, 3, 4]


def test_new_practice_backfill_reads_only_its_own_partition(spark, store, tmp_path):
    def load_practice_ids():
        load_deliveries(Network.open(spark, folder), store)
        return sorted(row.practice_id for row in read_indicators(store).collect())

    folder = write_tables(tmp_path / "input", make_base_network())
    attacks = [
        event(1, "2019-01-15", ATTACK, source="daily", practice=practice_id)
        for practice_id in "ABC"
    ]
    events_path = table_path(folder, "clinical_events")
    make_dataframe(spark, attacks, SCHEMAS["clinical_events"]).write.mode(
        "overwrite"
    ).partitionBy("practice_id").parquet(events_path)
    assert load_practice_ids() == ["A"]
    add_file(folder, "practice_usage", [("daily", "B", 2019, 1, False)])
    with unreadable(*Path(events_path).glob("practice_id=[AC]")):
        assert load_practice_ids() == ["A", "B"]


def test_load_applies_only_deletion_notices_on_or_after_extract_date(
    spark, store, tmp_path
):
    def make_attack_event(patient_id, extract_date):
        return event(
            patient_id, "2019-01-15", ATTACK, source="daily", extract=extract_date
        )

    notices = [
        notice_for(make_attack_event(1, "2019-02-28")),
        notice_for(make_attack_event(2, "2019-03-01")),
    ]
    folder = write_tables(
        tmp_path / "input", make_base_network() | {"fact_deletions": notices}
    )
    apply_retractions(Network.open(spark, folder), store)
    add_file(
        folder,
        "clinical_events",
        [
            make_attack_event(1, "2019-03-01"),
            make_attack_event(2, "2019-03-01"),
            make_attack_event(3, "2019-03-08"),
        ],
    )
    assert sorted(
        row.patient_id
        for row in load_patient_indicators(spark, folder, store.folder).collect()
    ) == [1, 3]
    assert [
        row.patient_id
        for row in read_deletion_notices_since(store, day("2019-03-01")).collect()
    ] == [2]
    assert (
        scanned(read_deletion_notices_since(store, day("2019-03-02")), "numOutputRows")
        == 0
    )


@pytest.mark.parametrize("most_named", [1000, 0], ids=["few files", "many files"])
def test_file_tracker_distinguishes_new_files_from_rewrites_and_reads_views_in_full(
    spark, store, tmp_path, monkeypatch, most_named
):
    def make_tracker(inputs=None):
        return ProcessedFileTracker(
            store,
            "job",
            inputs or Inputs.from_folder(spark, folder),
            ["vaccinations"],
            lambda: "basis",
        )

    monkeypatch.setattr("cohortlens.sources.ledger.MAX_PUSHED_KEYS", most_named)
    folder = write_tables(tmp_path / "input", {})
    first_file = add_file(folder, "vaccinations", [("A", 1, None)])
    make_tracker().record()
    add_file(folder, "vaccinations", [("A", 2, None)])
    assert make_tracker().is_intact("vaccinations") and make_tracker().new_rows(
        "vaccinations"
    ).collect() == [("A", 2, None)]
    inputs = Inputs.from_folder(spark, folder)
    assert (
        make_tracker(inputs.replacing(vaccinations=inputs["vaccinations"]))
        .new_rows("vaccinations")
        .count()
        == 2
    )
    first_file.unlink()
    assert not make_tracker().is_intact("vaccinations")


def test_code_list_refresh_is_skipped_when_rules_are_unchanged(spark, store, tmp_path):
    for name in ("this week", "next week"):
        refresh_code_lists(
            Inputs.from_folder(
                spark, write_tables(tmp_path / name, make_base_network())
            ),
            store,
        )
    assert store.version(CODE_LISTS) == 1


def test_smoking_state_compacts_smoker_history_to_two_days_and_marks_other_history_dormant(
    spark,
):
    histories = {1: "NAXAN", 2: "NXXNN", 3: "NNNNN"}
    status_by_code = dict(zip("ANX", SMOKING_STATUSES))
    rows = [
        ("A", patient_id, date(2010 + year_offset, 1, 1), status_by_code[code])
        for patient_id, codes in histories.items()
        for year_offset, code in enumerate(f"{codes}N")
    ]
    state_rows = smoking_state(
        make_dataframe(spark, rows, SCHEMAS["smoking_events"]), date(2014, 1, 1)
    ).collect()
    markers = {
        (row.patient_id, row.status_date.year - 2010): "z" if row.dormant else "!"
        for row in state_rows
    }
    timelines = {
        patient_id: "".join(
            markers.get((patient_id, year_offset), " ") for year_offset in range(6)
        )
        for patient_id in histories
    }
    assert timelines == {1: " !  !!", 2: "z!zz!!", 3: "zzzz!!"}


def test_incremental_build_from_state_and_new_rows_matches_full_build(
    spark, store, tmp_path
):
    rng = random.Random(3)
    patient_ids = range(150)
    start_week = week_number(date(2019, 1, 1))

    def write_delivery(num_weeks):
        """Extend usage to `num_weeks` weeks and add records, most of them months or years late."""
        dates = [
            week_start_date(start_week + num_weeks - weeks_back) + timedelta(day_offset)
            for weeks_back in (0, 1, 13, 14, 26)
            for day_offset in (0, 1)
        ]
        dates += [date(2018, 2, 1), date(2018, 10, 9), date(2018, 10, 15)] * 6
        usage_rows = [
            ("daily", "A", *divmod(iso_number(start_week + num_weeks - 1), 100), False)
        ]
        smoking_events = [
            ("A", rng.choice(patient_ids), rng.choice(dates), rng.choice(statuses))
            for _ in range(300)
        ]
        care_events = [
            event(
                rng.choice(patient_ids),
                str(rng.choice(dates)),
                rng.choice(CARE),
                source="daily",
            )
            for _ in range(99)
        ]
        intervals = [
            (rng.randrange(100, 200), *map(str, sorted(rng.sample(dates, 2))))
            for _ in range(120)
        ]
        add_file(folder, "practice_usage", usage_rows)
        return [
            add_file(
                folder,
                "registrations",
                [
                    registration(patient_id, start=start, end=end)
                    for patient_id, start, end in intervals[::2]
                ],
            ),
            add_file(
                folder, "episodes", [episode(*interval) for interval in intervals[1::2]]
            ),
            add_file(folder, "smoking_events", smoking_events),
            add_file(
                folder,
                "vaccinations",
                [("A", rng.choice(patient_ids), rng.choice(dates)) for _ in range(30)],
            ),
            add_file(folder, "clinical_events", care_events),
        ]

    def build_and_verify(*unreadable_paths):
        network = Network.open(spark, folder)
        load_deliveries(network, store)
        with unreadable(*unreadable_paths):
            added_weeks = add_missing_weeks(network, store)
        expected_df = spark.createDataFrame(
            run_reference_sql("build_practice_weeks", folder)
        )
        assert_same_rows(
            *(
                df.where(f"year_week >= {added_weeks[0]}")
                for df in (read_measures(store), expected_df)
            )
        )

    statuses = [*SMOKING_STATUSES, *SMOKING_STATUSES[1:] * 4]
    tables = make_base_network(last_week=1) | {
        "episodes": list(map(episode, patient_ids))
    }
    tables["registrations"] = [
        registration(patient_id, born="1940-01-01") for patient_id in patient_ids
    ]
    folder = write_tables(tmp_path / "input", tables)
    delivered_files = write_delivery(27)
    build_and_verify(table_path(folder, "opt_outs"))
    for num_weeks in (28, 41, 42):
        history_paths = [
            *delivered_files,
            *Path(store.folder).glob("indicators/*/batch=*/month=2018*"),
        ]
        delivered_files += write_delivery(num_weeks)
        build_and_verify(*history_paths)
    assert len(store.folders(SMOKING_STATE)) == len(store.folders(CARE_STATE)) == 2


def test_weekly_run_skips_old_files_after_backfill_into_persistent_store(
    spark, store, tmp_path
):
    tables = make_three_practice_network()
    tables["registrations"].append(registration(7, end="2015-01-01"))
    tables["episodes"] += [episode(7, end="2015-01-01"), episode(7, group="Diabetes")]
    incremental_tables = (*PATIENT_TABLES, "clinical_events", "prescriptions")
    folder = write_tables(
        tmp_path / "input", tables | dict.fromkeys(incremental_tables, [])
    )
    history_paths = [
        add_file(folder, name, tables[name]) for name in incremental_tables
    ]
    build_practice_weeks(spark, folder, store.folder)
    assert [
        store.read(table).count() for table in (REGISTRATION_STATE, EPISODE_STATE)
    ] == [6, 6]
    add_file(folder, "practice_usage", [("daily", "A", 2019, 9, False)])
    add_file(folder, "registrations", [registration(8, start="2018-12-03")])
    add_file(
        folder, "clinical_events", [event(1, "2019-02-25", ATTACK, source="daily")]
    )
    with unreadable(*history_paths):
        weeks_df = build_practice_weeks(spark, folder, store.folder)
    assert_same_rows(weeks_df, run_reference_sql("build_practice_weeks", folder))


def test_patient_who_opts_back_in_before_registration_retains_history(
    spark, store, tmp_path
):
    def build_week(iso_week):
        add_file(folder, "practice_usage", [("daily", "A", 2019, iso_week, False)])
        apply_retractions(Network.open(spark, folder), store)
        return (
            build_practice_weeks(spark, folder, store.folder)
            .where(f"iso_week = {iso_week}")
            .first()
        )

    tables = make_base_network(last_week=1) | {
        "registrations": [registration(1)],
        "episodes": [episode(2)],
    }
    folder = write_tables(
        tmp_path / "input", tables | {"opt_outs": [("A", 2, day("2018-01-01"), True)]}
    )
    assert build_week(1).asthma_prevalence == 0
    add_file(folder, "opt_outs", [("A", 2, day("2019-01-01"), False)])
    apply_retractions(Network.open(spark, folder), store)
    add_file(folder, "registrations", [registration(2)])
    assert build_week(2).asthma_prevalence == 1


def test_history_is_rescanned_after_failure_or_rewrite_or_for_earlier_week(
    spark, store, tmp_path
):
    def build_week(iso_week):
        network = Network.open(spark, folder)
        add_missing_weeks(network, store, weeks=network.weeks[iso_week - 1 : iso_week])
        row = read_measures(store).where(f"iso_week = {iso_week}").first()
        return (
            row.asthma_active_smoker,
            row.asthma_ex_smoker,
            row.asthma_management_plan_given,
        )

    tables = make_base_network(last_week=50) | {
        "registrations": [registration(1)],
        "episodes": [episode(1)],
    }
    tables["clinical_events"] = [
        event(1, date_str, PLAN_GIVEN) for date_str in ("2018-06-01", "2019-03-01")
    ]
    tables["smoking_events"] = [
        ("A", 1, day(date_str), "Non-smoker")
        for date_str in ("2019-01-01", "2019-02-01")
    ]
    folder = write_tables(tmp_path / "input", tables)
    active_smoker_file = add_file(
        folder, "smoking_events", [("A", 1, day("2018-01-01"), "ActiveSmoker")]
    )
    load_deliveries(Network.open(spark, folder), store)
    with stopped_at(SMOKING_STATE, finished=True):
        build_week(47)
    assert build_week(48) == (0, 1, 1)
    assert build_week(1) == (1, 0, 1)
    active_smoker_file.unlink()
    assert build_week(49) == (0, 0, 1)
