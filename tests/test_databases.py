"""Test publishing and reading tables and views in the Spark session catalog."""

import os
from itertools import count
from unittest.mock import patch

import pytest

from cohortlens.jobs.databases import refresh_database
from cohortlens.jobs.indicators import load_deliveries, read_indicators
from cohortlens.jobs.practice_weeks import add_reported_weeks, read_measures
from cohortlens.jobs.retractions import apply_retractions
from cohortlens.jobs.weekly_refresh import run_weekly_refresh
from cohortlens.operators.constraints import ConstraintError
from cohortlens.plans.network import Network
from cohortlens.session import unique_name
from cohortlens.sources import files
from cohortlens.sources.catalog import Database
from cohortlens.sources.inputs import SCHEMAS, Inputs, table_path
from cohortlens.sources.ledger import ProcessedFileTracker
from cohortlens.sources.store import TableStore, Table
from cohortlens.study import ATTACK, INHALERS, REVIEW
from tests.comparing import assert_same_rows, run_reference_sql
from tests.reading import add_file, unreadable
from tests.records import (
    day,
    episode,
    event,
    make_dataframe,
    issue,
    make_base_network,
    registration,
    write_tables,
)

NUMBERS_TABLE = Table("numbers", "id bigint", key=("id",))


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with a relative path, which the catalog would resolve against its own directories."""
    return TableStore(spark, os.path.relpath(tmp_path / "the store"))


@pytest.fixture
def database(store):
    return Database(store, unique_name("test").replace("-", "_"))


def test_publish_is_atomic_when_any_step_fails(spark, database):
    def read_ids(name):
        return sorted(
            row.id
            for row in spark.newSession().table(f"{database.name}.{name}").collect()
        )

    def inject_failure(func):
        def wrapper(*args):
            if next(step_counter) == failing_step:
                raise RuntimeError("stopped by the test")
            return func(*args)

        return wrapper

    database.publish(NUMBERS_TABLE, spark.range(3))
    database.define_view("shown", f"SELECT * FROM {database.name}.numbers")
    assert spark.table(f"{database.name}.shown").count() == 3
    with pytest.raises(Exception, match="lost"):
        database.publish(
            NUMBERS_TABLE,
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"),
        )
    with pytest.raises(ConstraintError):
        database.publish(NUMBERS_TABLE, spark.range(9).selectExpr("id % 2 AS id"))
    for failing_step in count():
        assert read_ids("numbers") == read_ids("shown") == [0, 1, 2]
        step_counter = count()
        with patch.object(files, "touch", inject_failure(files.touch)), patch.object(
            spark, "sql", inject_failure(spark.sql)
        ):
            try:
                database.publish(NUMBERS_TABLE, spark.range(7, 9))
                break
            except RuntimeError:
                continue
    assert failing_step == 2 and read_ids("numbers") == read_ids("shown") == [7, 8]
    assert spark.table(f"{database.name}.shown").count() == 2


def test_publish_rejects_existing_managed_table(spark, database):
    spark.range(1).write.saveAsTable(f"{database.name}.numbers")
    with pytest.raises(ValueError, match="not an external table"):
        database.publish(NUMBERS_TABLE, spark.range(3))


def test_refresh_populates_target_database_and_updates_dashboard_view(
    spark, store, database, tmp_path
):
    def read_dashboard():
        df = spark.table(f"{study_db}.dashboard").where(
            "practice_id = 'A' AND measure = 'AsthmaPrevalence'"
        )
        return sorted(df.select("year_week", "rate", "network_rate").collect())

    tables = make_base_network("AB", last_week=2) | {"episodes": [episode(1)]}
    tables["registrations"] = [
        registration(1),
        registration(2),
        registration(3, practice="B"),
    ]
    tables["prescriptions"] = [
        issue(1, "2019-01-02", category, source="daily") for category in INHALERS
    ]
    reviews = [(1, 3), (2, 3), (1, 4)]
    tables["clinical_events"] = [
        event(patient, f"2018-0{month}-01", REVIEW) for patient, month in reviews
    ]
    tables["opt_outs"] = [("A", 2, day("2019-05-01"), True)]
    input_dir = write_tables(tmp_path / "input", tables)
    study_db = f"{database.name}_study"
    for name in SCHEMAS:
        spark.catalog.createTable(
            f"{database.name}.{name}", table_path(input_dir, name)
        )

    refresh_database(database.name, study_db, store, last_week=201901)
    assert read_dashboard() == [(201901, 0.5, 0)]
    code_lists_df = spark.sql(
        " UNION ALL ".join(
            f"TABLE {study_db}.{name}_list" for name in ("concept", "vendor", "product")
        )
    )
    assert_same_rows(code_lists_df, run_reference_sql("build_code_lists", input_dir))
    for name, reference_query in (
        ("indicators", "load_patient_indicators"),
        ("practice_weeks", "build_practice_weeks"),
    ):
        assert_same_rows(
            spark.table(f"{study_db}.{name}"),
            run_reference_sql(reference_query, input_dir),
        )

    run_weekly_refresh(spark, input_dir, store.folder, publish_database=study_db)
    assert read_dashboard() == [(201901, 0.5, 0), (201902, 0.5, 0)]
    apply_retractions(Network.open(spark, input_dir), store)
    refresh_database(database.name, study_db, store)
    assert read_dashboard() == [(201901, 1, 0), (201902, 1, 0)]
    assert_same_rows(
        spark.table(f"{study_db}.indicators"),
        read_indicators(store).drop("added_in_run"),
    )


def test_incremental_week_reads_only_new_files_of_catalog_tables(
    spark, store, database, tmp_path
):
    def add_delivery(patient):
        add_file(input_dir, "practice_usage", [("daily", "A", 2019, patient, False)])
        return [
            add_file(
                input_dir,
                "clinical_events",
                [event(patient, "2019-01-01", ATTACK, source="daily")],
            ),
            add_file(
                input_dir,
                "smoking_events",
                [("A", patient, day("2010-01-01"), "ActiveSmoker")],
            ),
        ]

    tables = make_base_network(last_week=1) | {"episodes": [episode(1), episode(2)]}
    input_dir = write_tables(
        tmp_path / "the input",
        tables | {"registrations": [registration(1), registration(2)]},
    )
    processed_files = add_delivery(1)
    for name in SCHEMAS:
        spark.catalog.createTable(
            f"{database.name}.{name}", table_path(input_dir, name)
        )
    for step in (load_deliveries, add_reported_weeks):
        step(Network(Inputs.from_catalog(spark, database.name)), store)
    add_delivery(2)
    with unreadable(
        *processed_files,
        table_path(input_dir, "prescriptions"),
        table_path(input_dir, "vaccinations"),
    ):
        add_reported_weeks(Network(Inputs.from_catalog(spark, database.name)), store)
    weeks_df = read_measures(store).select(
        "iso_week", "asthma_attack", "asthma_active_smoker"
    )
    assert sorted(weeks_df.collect()) == [(1, 1, 1), (2, 2, 2)]


def test_detects_newly_registered_partitions_regardless_of_location_or_file_age(
    spark, database, tmp_path
):
    def consume_new_patients():
        tracker = ProcessedFileTracker(
            database.store,
            "job",
            Inputs.from_catalog(spark, database.name),
            ["vaccinations"],
            str,
        )
        new_df = tracker.new_rows("vaccinations")
        patient_ids = (
            None
            if new_df is None
            else sorted(row.patient_id for row in new_df.collect())
        )
        tracker.record()
        return patient_ids

    table = f"{database.name}.vaccinations"
    table_dir = tmp_path / "home"
    external_dir = tmp_path / "100% else+where"
    for patient, partition_dir in enumerate(
        [table_dir / "practice_id=A", table_dir / "practice_id=B", external_dir]
    ):
        make_dataframe(
            spark, [(patient, None)], "patient_id bigint, vaccination_date date"
        ).write.parquet(str(partition_dir))
    storage_clause = (
        f"USING parquet PARTITIONED BY (practice_id) LOCATION '{table_dir}'"
    )
    spark.sql(f"CREATE TABLE {table} ({SCHEMAS['vaccinations']}) {storage_clause}")
    assert consume_new_patients() == []
    for patient, partition in enumerate(
        ["= 'A')", "= 'B')", f"= 'C') LOCATION '{external_dir}'"]
    ):
        spark.sql(f"ALTER TABLE {table} ADD PARTITION (practice_id {partition}")
        assert consume_new_patients() == [patient]
    assert consume_new_patients() is None
    database.define_view("smoking_events", f"SELECT * FROM {table}")
    assert Inputs.from_catalog(spark, database.name).paths("smoking_events") is None
