"""Tests for query plan properties that determine scalability on a large cluster."""

import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.types import StructType

from cohortlens.jobs.practice_weeks import replay_weekly_runs
from cohortlens.jobs.publication import RATES
from cohortlens.operators.keys import filter_new_rows
from cohortlens.operators.placement import BROADCAST_SETTING, as_lookup
from cohortlens.plans.network import MEASURED_TOPICS, Network, Topic
from cohortlens.reports.comparison import measure_counts, practice_outlier_runs
from cohortlens.reports.feeds import event_candidates
from cohortlens.reports.patient_weeks import patient_week_features
from cohortlens.session import temporary_settings
from cohortlens.sources.inputs import SCHEMAS, table_path
from cohortlens.streaming.feeds import create_backfill_streams
from cohortlens.streaming.running import await_queries, start_foreach_batch
from cohortlens.study import ATTACK, CATEGORIES
from tests.comparing import assert_same_rows, run_reference_sql
from tests.records import (
    episode,
    event,
    make_dataframe,
    make_base_network,
    registration,
    write_tables,
)

NO_AUTO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@pytest.fixture
def plan_of(spark, capsys):
    def run_and_explain(df):
        df.collect()
        capsys.readouterr()
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return run_and_explain


@pytest.fixture(scope="module")
def network(spark, awkward_dir):
    return Network.open(spark, awkward_dir)


def test_patient_spans_scan_each_table_once_without_python_udfs(network, plan_of):
    final_plan = plan_of(network.patient_spans(*MEASURED_TOPICS)).split(
        "== Initial Plan =="
    )[0]
    assert len(set(re.findall(r"Scan parquet +\((\d+)\)", final_plan))) == 6
    assert not re.search(
        "Cartesian|NestedLoop|SortMergeJoin|Python|Pandas|Arrow", final_plan
    )


@pytest.mark.parametrize(
    "query", [replay_weekly_runs, measure_counts, practice_outlier_runs]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, awkward_dir, capsys, query):
    df = query(spark, awkward_dir)
    df.collect()
    df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_single_week_run_pushes_down_date_predicates(network, plan_of):
    plan = plan_of(
        network.patient_spans(Topic.EXACERBATIONS, weeks=network.weeks[9:10])
    )
    for column in ("event_date", "issue_date"):
        assert (
            f"GreaterThanOrEqual({column},2019-01-28)" in plan
            and f"LessThanOrEqual({column},2019-03-17)" in plan
        )


def test_only_required_tables_are_opened(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        make_base_network()
        | {"registrations": [registration(1)], "episodes": [episode(1)]},
    )
    for name in (
        "clinical_events",
        "concept_terms",
        "smoking_events",
        "vaccinations",
        "practice_keys",
    ):
        (tmp_path / f"{name}.parquet").unlink()
    assert Network.open(spark, input_dir).patient_spans(Topic.INHALERS).count() == 1


def test_lookup_is_broadcast_only_within_size_threshold(spark, plan_of):
    def get_join_plan(text):
        return plan_of(
            spark.range(9).join(
                as_lookup(make_dataframe(spark, [(1, text)], "id bigint, text string")),
                "id",
            )
        )

    with temporary_settings(
        spark, {**NO_AUTO_BROADCAST_SETTINGS, BROADCAST_SETTING: "1000"}
    ):
        assert "BroadcastHashJoin" in get_join_plan("short")
        assert "BroadcastHashJoin" not in get_join_plan("long" * 300)


def test_results_match_reference_when_broadcast_is_disabled(spark, awkward_dir):
    with temporary_settings(
        spark, {**NO_AUTO_BROADCAST_SETTINGS, BROADCAST_SETTING: "-1"}
    ):
        assert_same_rows(
            patient_week_features(spark, awkward_dir),
            run_reference_sql("patient_week_features", awkward_dir),
        )


def test_aqe_splits_skewed_practice_and_code_partitions_when_broadcast_is_disabled(
    spark, tmp_path, plan_of
):
    input_dir = write_tables(tmp_path, make_base_network())
    events = [event(patient, "2019-02-01", ATTACK) for patient in range(20_000)]
    repartitioned_df = make_dataframe(
        spark, events, SCHEMAS["clinical_events"]
    ).repartition(8)
    repartitioned_df.write.mode("overwrite").parquet(
        table_path(input_dir, "clinical_events")
    )
    small_scale_settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.files.minPartitionNum": "8",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with temporary_settings(
        spark,
        {**NO_AUTO_BROADCAST_SETTINGS, BROADCAST_SETTING: "-1", **small_scale_settings},
    ):
        assert (
            plan_of(event_candidates(spark, input_dir))
            .split("== Initial Plan ==")[0]
            .count("skew=true")
            == 2
        )


def test_high_volume_patient_is_aggregated_to_days_and_weeks(spark, tmp_path):
    days = [(date(2019, 1, 1) + timedelta(i % 70)).isoformat() for i in range(50_000)]
    tables = make_base_network() | {
        "clinical_events": [
            event(1, day, ATTACK, age=i % 100) for i, day in enumerate(days)
        ],
        "registrations": [registration(1, end=day) for day in days],
        "episodes": [episode(1, day) for day in days],
    }
    network = Network.open(spark, write_tables(tmp_path, tables))
    assert network.patient_days(*CATEGORIES).count() == 70
    assert network.patient_spans(*MEASURED_TOPICS).count() == 10


@pytest.mark.parametrize(
    ("allowance", "most_shuffled"), [(10**6, 0), (1000, 200), (-1, 10_000)]
)
def test_filter_new_rows_shuffles_stored_rows_only_for_high_volume_days(
    spark, allowance, most_shuffled
):
    def make_keys(df, day_expr):
        return df.selectExpr("id", f"date_from_unix_date(int({day_expr})) AS day")

    stored_df = make_keys(spark.range(10_000), "id % 100")
    batch_df = make_keys(spark.range(200), "99").union(make_keys(spark.range(10), "id"))
    with temporary_settings(
        spark,
        {
            **NO_AUTO_BROADCAST_SETTINGS,
            BROADCAST_SETTING: str(allowance),
            AQE_ENABLED_KEY: "false",
        },
    ):
        new_df = filter_new_rows(batch_df, stored_df, ["id", "day"], "day")
        assert sorted(row.id for row in new_df.collect()) == sorted(
            set(range(200)) - {99, 199}
        )
    assert (
        count_shuffled_rows(new_df._jdf.queryExecution().executedPlan())
        <= 210 + 12 + most_shuffled
    )


def count_shuffled_rows(node):
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_rates_with_merged_measure_are_read_without_shuffle(spark, store, plan_of):
    def make_rates(*measures):
        columns = StructType.fromDDL(RATES.schema).names
        rows = [
            [measure if column == "measure" else None for column in columns]
            for measure in measures
        ]
        return make_dataframe(spark, rows, RATES.schema)

    store.replace(RATES, make_rates("kept", "renewed", "renewed"))
    store.merge(RATES, make_rates("renewed"))
    with temporary_settings(spark, NO_AUTO_BROADCAST_SETTINGS):
        assert store.read(RATES).count() == 2
        assert "hashpartitioning" not in plan_of(store.read(RATES))


def test_skewed_practice_in_stream_is_salted_when_broadcast_is_disabled(
    spark, store, tmp_path
):
    events = [event(patient, "2019-02-01", ATTACK) for patient in range(2000)]
    input_dir = write_tables(
        tmp_path / "input", make_base_network() | {"clinical_events": events}
    )
    rows_per_partition = Counter()
    settings = {
        BROADCAST_SETTING: "-1",
        AQE_ENABLED_KEY: "false",
        "spark.sql.shuffle.partitions": "8",
    }
    with temporary_settings(spark, {**NO_AUTO_BROADCAST_SETTINGS, **settings}):
        tagged_df = Network.open(spark, input_dir).tagged_facts(
            [ATTACK], create_backfill_streams(input_dir, store, batches=1)
        )
        partition_ids_df = tagged_df.selectExpr("spark_partition_id()")
        await_queries(
            start_foreach_batch(
                partition_ids_df,
                lambda df: rows_per_partition.update(df.collect()),
                store,
                "placed",
                None,
            )
        )
    assert rows_per_partition.total() == 2000 and max(rows_per_partition.values()) < 700
