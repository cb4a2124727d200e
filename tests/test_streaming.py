"""Streams that are stopped mid-batch, and records that arrive late."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortlens.jobs.indicators import (
    DIFFERENTIAL_INDICATORS,
    load_indicators,
    read_indicators,
)
from cohortlens.jobs.practice_weeks import PRACTICE_WEEKS, read_measures
from cohortlens.jobs.publication import publish_rates
from cohortlens.jobs.retractions import apply_retractions, find_residual_withheld_rows
from cohortlens.plans.indicators import INDICATOR_KEY
from cohortlens.plans.network import Network
from cohortlens.sources.inputs import SCHEMAS, Inputs, table_path
from cohortlens.sources.store import Table
from cohortlens.streaming import loading, quality, smoking, surveillance
from cohortlens.streaming.feeds import read_input_streams
from cohortlens.streaming.running import await_queries
from cohortlens.study import ADMISSION, ATTACK, CASUALTY, PREDNISOLONE, REVIEW
from tests.comparing import assert_same_rows, run_reference_sql
from tests.reading import add_file
from tests.records import (
    make_arrow_table,
    generate_edge_case_network,
    day,
    episode,
    event,
    issue,
    make_base_network,
    registration,
    write_tables,
)
from tests.stopping import stopped_at


@pytest.fixture
def inbox(tmp_path):
    for name in SCHEMAS:
        (tmp_path / "inbox" / name).mkdir(parents=True)
    return tmp_path / "inbox"


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory):
    return Network.open(
        spark, write_tables(tmp_path_factory.mktemp("plain"), make_base_network())
    )


def add_stream_files(spark, inbox, **tables):
    """Add one file per table and return the streams."""
    for name, rows in tables.items():
        folder = inbox / name
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )
    return read_input_streams(spark, str(inbox))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (surveillance.stream_weekly_counts, surveillance.WEEKLY_COUNTS),
        (surveillance.stream_trigger_windows, surveillance.TRIGGER_WINDOWS),
        (surveillance.stream_hospital_links, surveillance.HOSPITAL_ALERTS),
        (smoking.stream_smoking_status, smoking.SMOKING_STATUS),
        (quality.stream_feed_quality, quality.FEED_QUALITY),
    ],
    ids=lambda value: getattr(value, "name", None),
)
def test_restarts_lose_and_repeat_nothing(spark, store, awkward_dir, job, table):
    with stopped_at(table, write=2, finished=False):
        job(spark, awkward_dir, store.folder)
    with stopped_at(table, finished=True):
        job(spark, awkward_dir, store.folder)
    result = job(spark, awkward_dir, store.folder)
    assert_same_rows(result, run_reference_sql(job.__name__, awkward_dir))
    if table is quality.FEED_QUALITY:
        assert quality.read_quarantined_events(store).count() == sum(
            row.rejected for row in result.collect()
        )


def test_the_differential_stream_adds_each_key_once_across_a_restart(
    spark, store, awkward_dir
):
    with stopped_at(DIFFERENTIAL_INDICATORS, write=2, finished=True):
        loading.stream_differential_indicators(spark, awkward_dir, store.folder)
    streamed = loading.stream_differential_indicators(spark, awkward_dir, store.folder)
    loaded = spark.createDataFrame(
        run_reference_sql("load_patient_indicators", awkward_dir)
    )
    facts = spark.createDataFrame(run_reference_sql("tagged_facts", awkward_dir))
    assert_same_rows(streamed.drop("age"), loaded.drop("age"))
    assert_same_rows(
        *(rows.where("kind != 'Differential'") for rows in (streamed, loaded))
    )
    delivered = facts.where("data_source IN ('daily', 'Daily 2')")
    assert (
        streamed.where("kind = 'Differential'")
        .join(delivered, [*INDICATOR_KEY, "age"], "left_anti")
        .isEmpty()
    )


def test_a_running_stream_renews_its_lookups_and_loads_parked_facts_once_they_are_listed(
    spark, store, inbox, tmp_path
):
    def attack(patient, practice, source="daily"):
        return event(patient, "2019-01-08", ATTACK, source=source, practice=practice)

    def stored():
        return sorted(
            read_indicators(store).select("patient_id", "load_week").collect()
        )

    def arrive(name, rows):
        pq.write_table(make_arrow_table(rows, SCHEMAS[name]), tmp_path / "arriving")
        (tmp_path / "arriving").rename(inbox / name / "later.parquet")
        query.processAllAvailable()

    folder = write_tables(tmp_path / "input", make_base_network(last_week=1))
    facts = [
        attack(1, "A"),
        attack(2, "B"),
        attack(3, "C"),
        attack(4, "D", "hourly"),
        attack(9, "B", "bulk_a"),
    ]
    network = Network.open(spark, folder)
    feeds = add_stream_files(spark, inbox, clinical_events=facts)
    query = loading.start_differential_load(
        network, feeds, store, "100 milliseconds", usage=feeds["practice_usage"]
    )
    try:
        query.processAllAvailable()
        assert (
            stored() == [(1, 201901)]
            and store.read(loading.DEFERRED_FACTS).count() == 3
        )
        arrive("practice_usage", [("daily", "B", 2019, 2, False)])
        assert stored() == [(1, 201902), (2, 201902)]
        add_file(folder, "practice_usage", [("daily", "C", 2019, 3, False)])
        add_file(folder, "code_rules", [(1, ATTACK, "self", 77, None, None)])
        arrive("clinical_events", [(*attack(5, "A")[:5], 77, day("2019-12-31"))])
        assert stored() == [(patient, 201903) for patient in (1, 2, 3, 5)]
    finally:
        query.stop()
    add_file(folder, "data_sources", [("hourly", "Differential", None, None)])
    add_file(folder, "practice_usage", [("hourly", "D", 2019, 1, False)])
    await_queries(
        loading.start_differential_load(
            network, feeds, store, usage=feeds["practice_usage"]
        )
    )
    assert len(stored()) == 5 and store.read(loading.DEFERRED_FACTS).isEmpty()


def test_the_parked_facts_of_a_patient_who_opts_out_go_and_their_old_folder_is_reported(
    spark, store, inbox, tmp_path
):
    tables = make_base_network(last_week=1) | {
        "opt_outs": [("B", 1, day("2019-02-01"), True)]
    }
    network = Network.open(spark, write_tables(tmp_path / "input", tables))
    facts = [
        event(patient, "2019-01-08", ATTACK, source="daily", practice="B")
        for patient in (1, 2)
    ]
    feeds = add_stream_files(spark, inbox, clinical_events=facts)
    await_queries(loading.start_differential_load(network, feeds, store))
    apply_retractions(network, store)
    await_queries(loading.start_differential_load(network, feeds, store))
    assert [row.patient_id for row in store.read(loading.DEFERRED_FACTS).collect()] == [
        2
    ]
    remnants = [
        (Path(row.folder).parent.name, row.withheld_rows)
        for row in find_residual_withheld_rows(store).collect()
    ]
    assert remnants == [(loading.DEFERRED_FACTS.name, 1)]


def test_weeks_are_built_as_their_usage_arrives(spark, store, awkward_dir, inbox):
    network = Network.open(spark, awkward_dir)
    load_indicators(network.tagged_facts(), network.sources, store)
    usage = generate_edge_case_network(seed=1)["practice_usage"]

    def refresh(rows):
        await_queries(
            loading.start_week_refresh(
                network, add_stream_files(spark, inbox, practice_usage=rows), store
            )
        )

    refresh([row for row in usage if row[2] == 2019])
    assert max(row.year_week for row in store.read(PRACTICE_WEEKS).collect()) == 201952
    with stopped_at(PRACTICE_WEEKS, finished=True):
        refresh([row for row in usage if row[2] != 2019])
    refresh(usage[:50])
    assert len(store.folders(PRACTICE_WEEKS)) == 2
    assert_same_rows(
        read_measures(store), run_reference_sql("build_practice_weeks", awkward_dir)
    )


def test_a_table_partitioned_by_source_is_replayed_with_that_column(
    spark, store, awkward_dir, tmp_path
):
    folder = write_tables(tmp_path, generate_edge_case_network(seed=1))
    events = Inputs.from_folder(spark, awkward_dir)["clinical_events"].where(
        "data_source != ''"
    )
    events.write.mode("overwrite").partitionBy("data_source").parquet(
        table_path(folder, "clinical_events")
    )
    expected = spark.createDataFrame(
        run_reference_sql("stream_feed_quality", awkward_dir)
    ).where("data_source != ''")
    assert_same_rows(quality.stream_feed_quality(spark, folder, store.folder), expected)


def test_every_stream_follows_an_input_that_grows_from_one_file_to_four(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_network(seed=1)
    streamed = {
        surveillance.stream_weekly_counts: ["clinical_events"],
        surveillance.stream_trigger_windows: ["clinical_events", "prescriptions"],
        surveillance.stream_hospital_links: ["clinical_events", "prescriptions"],
        smoking.stream_smoking_status: ["smoking_events"],
        quality.stream_feed_quality: ["clinical_events"],
        loading.stream_differential_indicators: ["clinical_events", "prescriptions"],
        loading.stream_week_refresh: ["practice_usage"],
    }

    def part_of(name, number, row):
        """Bulk sources and the practice lists are whole from the start, as a load expects."""
        grows = (
            row[2] > 2019
            if name == "practice_usage"
            else name == "smoking_events" or row[0] == "daily"
        )
        return number % 4 if grows else 0

    def grow(job):
        session = spark.newSession()
        folder = write_tables(tmp_path / job.__name__, tables)
        for name in streamed[job]:
            Path(table_path(folder, name)).unlink()
            Path(table_path(folder, name)).mkdir()
        for parts in ([0], [1], [2, 3]):
            for name, part in product(streamed[job], parts):
                rows = [
                    row
                    for number, row in enumerate(tables[name])
                    if part_of(name, number, row) == part
                ]
                pq.write_table(
                    make_arrow_table(rows, SCHEMAS[name]),
                    f"{table_path(folder, name)}/{part}.parquet",
                )
            result = job(session, folder, f"{folder}/store")
        if job is loading.stream_differential_indicators:
            assert_same_rows(
                result.drop("age"),
                run_reference_sql("load_patient_indicators", awkward_dir).drop(["age"]),
            )
        else:
            assert_same_rows(result, run_reference_sql(job.__name__, awkward_dir))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(grow, streamed))


def test_a_rewritten_file_adds_only_its_further_rows_also_after_a_stop(
    spark, store, tmp_path
):
    def row_count(copies):
        folder = write_tables(
            tmp_path / "input",
            make_base_network() | {"clinical_events": [review] * copies},
        )
        return (
            quality.stream_feed_quality(spark, folder, store.folder).first().row_count
        )

    review = event(1, "2019-02-01", REVIEW)
    assert row_count(2) == 2
    with stopped_at(Table("landed_files/clinical_events", ""), finished=False):
        row_count(5)
    assert row_count(5) == 5


def test_a_fact_that_came_only_through_the_stream_is_counted_in_the_next_week(
    spark, store, inbox, tmp_path
):
    def inputs(last_week):
        tables = make_base_network(last_week=last_week) | {
            "registrations": [registration(1)],
            "episodes": [episode(1)],
        }
        return write_tables(tmp_path / f"week {last_week}", tables)

    feeds = add_stream_files(
        spark, inbox, clinical_events=[event(1, "2019-01-08", ATTACK, source="daily")]
    )
    await_queries(
        loading.start_differential_load(Network.open(spark, inputs(1)), feeds, store)
    )
    rates = publish_rates(spark, inputs(2), store.folder).where(
        "scope = 'Practice' AND measure = 'AsthmaAttack'"
    )
    assert {row.year_week: row.rate for row in rates.collect()} == {
        201901: 0,
        201902: 1,
    }


def test_usage_that_arrives_before_its_run_is_logged_is_not_forgotten(
    spark, store, inbox, tmp_path
):
    def weeks_after(logged_on, *usage_weeks):
        runs = [
            {
                "script": "PracticeUsage",
                "end_time": datetime(2019, 1, logged_on, tzinfo=UTC),
            }
        ]
        tables = {
            "data_sources": [("daily", "Differential", None, runs)],
            "registrations": [registration(1)],
        }
        network = Network.open(spark, write_tables(tmp_path / str(logged_on), tables))
        feeds = add_stream_files(
            spark,
            inbox,
            practice_usage=[("daily", "A", 2019, week, False) for week in usage_weeks],
        )
        await_queries(loading.start_week_refresh(network, feeds, store))
        return sorted(row.year_week for row in store.read(PRACTICE_WEEKS).collect())

    assert weeks_after(1, 1, 2) == []
    assert weeks_after(20, 1) == [201901, 201902]


def test_repeats_in_later_batches_count_once(spark, network, store, inbox):
    def counts(*events):
        await_queries(
            surveillance.start_weekly_counts(
                network, add_stream_files(spark, inbox, clinical_events=events), store
            )
        )
        rows = store.read(surveillance.WEEKLY_COUNTS).collect()
        return {row.year_week: (row.indicators, row.patients) for row in rows}

    settings_before = spark.conf.getAll
    monday = event(1, "2019-03-04", REVIEW)
    tuesday = event(1, "2019-03-05", REVIEW)
    assert counts(monday, monday) == {201910: (1, 1)}
    assert counts(monday, tuesday, event(2, "2018-01-01", REVIEW)) == {
        201801: (1, 1),
        201910: (2, 1),
    }
    assert spark.conf.getAll == settings_before


def test_an_alert_is_raised_whichever_side_arrives_last(spark, network, store, inbox):
    def alerts(**tables):
        await_queries(
            surveillance.start_hospital_alerts(
                network, add_stream_files(spark, inbox, **tables), store
            )
        )
        return sorted(
            (row.patient_id, row.days_apart)
            for row in store.read(surveillance.HOSPITAL_ALERTS).collect()
        )

    issues = [issue(patient, "2019-03-10", PREDNISOLONE) for patient in (1, 2)]
    contacts = [
        event(2, "2019-03-03", CASUALTY),
        event(1, "2019-03-17", ADMISSION),
        event(1, "2019-03-18", ADMISSION),
    ]
    assert alerts(prescriptions=issues[:1], clinical_events=contacts[:1]) == []
    assert alerts(prescriptions=issues[1:], clinical_events=contacts[1:]) == [
        (1, 7),
        (2, -7),
    ]
    assert alerts(prescriptions=issues, clinical_events=contacts) == [(1, 7), (2, -7)]


def test_a_late_record_overturns_an_old_smoking_day(spark, store, inbox):
    def status(*records):
        rows = [("A", 1, day(on), recorded) for on, recorded in records]
        await_queries(
            smoking.start_smoking_status(
                add_stream_files(spark, inbox, smoking_events=rows), store
            )
        )
        return [
            (row.smoking_status, row.recorded_days)
            for row in store.read(smoking.SMOKING_STATUS).collect()
        ]

    assert status(("2001-01-01", "Ex-Smoker"), ("2015-01-01", "Non-smoker")) == [
        ("Ex-Smoker", 2)
    ]
    assert status(("2001-01-01", "Non-smoker")) == [("Non-smoker", 2)]
    assert status(("2001-01-01", "ActiveSmoker")) == [("Ex-Smoker", 2)]
