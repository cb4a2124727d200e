from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from cohortlens.operators.constraints import ConstraintError
from cohortlens.session import SHARED_FOLDER_SETTING, get_shared_folder
from cohortlens.sources.inputs import Inputs
from cohortlens.sources.outlet import publish
from cohortlens.sources.store import MAX_BATCHES, TableStore, Table
from tests.comparing import assert_same_rows
from tests.records import make_dataframe

SCHEMA = "week int, name string, n bigint"
COUNTS_TABLE = Table("counts", SCHEMA, key=("week", "name"))


def read_sorted_rows(store, table=COUNTS_TABLE):
    return sorted(map(tuple, store.read(table).collect()))


def test_unwritten_table_is_empty(store):
    assert not store.holds(COUNTS_TABLE)
    assert store.read(COUNTS_TABLE).dtypes == [
        ("week", "int"),
        ("name", "string"),
        ("n", "bigint"),
    ]
    assert read_sorted_rows(store) == []


@pytest.mark.parametrize("partition_by", [(), ("week",)])
def test_replace_append_and_merge(spark, store, partition_by):
    table = Table("counts", SCHEMA, COUNTS_TABLE.key, partition_by=partition_by)
    store.append(table, make_dataframe(spark, [(0, "gone", 0)], SCHEMA))
    store.replace(table, make_dataframe(spark, [(1, "a", 1), (1, "b", 2)], SCHEMA))
    store.append(
        table,
        make_dataframe(
            spark, [(3, "a", 2, "extra")], "n int, name string, week int, other string"
        ),
    )
    store.merge(table, make_dataframe(spark, [(1, "b", 20), (3, "a", 4)], SCHEMA))
    store.merge(table, make_dataframe(spark, [(3, "a", 40)], SCHEMA))
    store.merge(table, make_dataframe(spark, [], SCHEMA))
    assert read_sorted_rows(store, table) == [
        (1, "a", 1),
        (1, "b", 20),
        (2, "a", 3),
        (3, "a", 40),
    ]


def test_merge_replaces_all_rows_matching_merge_key(spark, store):
    table = Table("weeks", SCHEMA, COUNTS_TABLE.key, merge_on=("week",))
    store.append(
        table, make_dataframe(spark, [(1, "a", 1), (2, "a", 2), (2, "b", 3)], SCHEMA)
    )
    store.merge(table, make_dataframe(spark, [(2, "c", 4)], SCHEMA))
    assert read_sorted_rows(store, table) == [(1, "a", 1), (2, "c", 4)]


@pytest.mark.parametrize(
    "rows", [[(1, "a", 1), (1, "a", 2)], [(1, None, 1)]], ids=["repeated", "null"]
)
def test_key_violation_leaves_table_unchanged(spark, store, rows):
    store.replace(COUNTS_TABLE, make_dataframe(spark, [(9, "z", 9)], SCHEMA))
    with pytest.raises(ConstraintError, match="counts"):
        store.replace(COUNTS_TABLE, make_dataframe(spark, rows, SCHEMA))
    assert read_sorted_rows(store) == [(9, "z", 9)]


def test_append_raises_on_missing_column(spark, store):
    with pytest.raises(AnalysisException, match="`n`"):
        store.append(
            COUNTS_TABLE, make_dataframe(spark, [(1, "a")], "week int, name string")
        )


def test_failed_write_is_not_visible_and_old_batches_are_retained(spark, store):
    store.replace(COUNTS_TABLE, make_dataframe(spark, [(1, "a", 1)], SCHEMA))
    snapshot_df = store.read(COUNTS_TABLE)
    failing_df = spark.range(100).selectExpr(
        "int(id) AS week", "'a' AS name", "if(id < 99, id, raise_error('lost')) AS n"
    )
    with pytest.raises(Exception, match="lost"):
        store.replace(COUNTS_TABLE, failing_df)
    store.replace(
        COUNTS_TABLE, store.read(COUNTS_TABLE).selectExpr("week", "name", "n + 1 AS n")
    )
    assert read_sorted_rows(store) == [(1, "a", 2)]
    assert snapshot_df.first().n == 1
    assert [Path(folder).name for folder in store.superseded(COUNTS_TABLE)] == [
        "batch=1",
        "batch=2",
    ]


def test_repeated_merges_are_compacted_into_one_batch(spark, store):
    table = Table("live", SCHEMA, merge_on=("week",))
    for i in range(MAX_BATCHES):
        store.merge(table, make_dataframe(spark, [(i % 2, "a", i)], SCHEMA))
    assert len(store.folders(table)) == 1
    assert {row[2] for row in read_sorted_rows(store, table)} == {
        MAX_BATCHES - 2,
        MAX_BATCHES - 1,
    }


def test_small_appends_are_compacted_without_rewriting_large_batch(
    spark, store, monkeypatch
):
    monkeypatch.setattr("cohortlens.sources.store.MAX_BATCHES", 4)
    table = Table("history", "n bigint")
    store.append(table, spark.range(100, 100_000).toDF("n"))
    history_folder = store.folders(table)[0]
    for i in range(12):
        store.append(table, make_dataframe(spark, [(i,)], table.schema))
        assert (
            len(store.folders(table)) < 4 and store.folders(table)[0] == history_folder
        )
    assert read_sorted_rows(store, table) == [
        (i,) for i in (*range(12), *range(100, 100_000))
    ]


def test_batch_count_stays_bounded_across_many_appends(spark, store):
    table = Table("history", "n bigint")
    for i in range(100):
        store.append(table, spark.sql(f"SELECT {i}L AS n"))
        assert len(store.folders(table)) < MAX_BATCHES
    assert read_sorted_rows(store, table) == [(i,) for i in range(100)]


def test_partition_overwrites_are_preserved_after_compaction(spark, store, monkeypatch):
    monkeypatch.setattr("cohortlens.sources.store.MAX_BATCHES", 4)
    table = Table("history", SCHEMA, COUNTS_TABLE.key, period="week", sort_by=("name",))
    store.append(
        table,
        spark.range(9000).selectExpr(
            "int(id % 9) AS week", "string(id) AS name", "id AS n"
        ),
    )
    history_folder = store.folders(table)[0]
    version = store.version(table)
    store.rewrite(
        table,
        make_dataframe(spark, [(1, "new", 0), (3, "more", 0)], SCHEMA),
        periods=[1, 2],
    )
    assert store.superseded(table) == [
        f"{history_folder}/week=1",
        f"{history_folder}/week=2",
    ]
    for name in "abc":
        store.append(table, make_dataframe(spark, [(2, name, 0)], SCHEMA))
    assert store.folders(table)[0] == history_folder and len(store.folders(table)) < 4
    assert sorted(row.name for row in store.read_periods(table, {1, 2}).collect()) == [
        "a",
        "b",
        "c",
        "new",
    ]
    assert (
        store.read_periods(table, after=version).count(),
        store.read(table).count(),
    ) == (5, 7005)


def test_table_metadata_updates_only_on_commit_and_persists_across_writes(spark, store):
    store.replace(COUNTS_TABLE, make_dataframe(spark, [], SCHEMA), first=1, second="é")
    with pytest.raises(ConstraintError):
        store.append(
            COUNTS_TABLE, make_dataframe(spark, [(1, None, 1)], SCHEMA), first=2
        )
    store.replace(COUNTS_TABLE, make_dataframe(spark, [], SCHEMA), second=[3])
    assert store.notes(COUNTS_TABLE) == {"first": 1, "second": [3]}


def test_publish_exposes_only_complete_versions_and_archives_previous_ones(
    spark, tmp_path
):
    output_path = str(tmp_path / "rates")
    publish(spark.range(3), output_path)
    with pytest.raises(Exception, match="lost"):
        publish(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) AS id"),
            output_path,
        )
    assert spark.read.parquet(output_path).count() == 3
    publish(spark.range(7, 9), output_path)
    assert sorted(spark.read.parquet(output_path).collect()) == [(7,), (8,)]
    assert (
        spark.read.parquet(
            *map(str, tmp_path.glob("rates.editions/archived-*"))
        ).count()
        == 3
    )


def test_new_stores_get_unique_paths_under_shared_folder(spark):
    first_store = TableStore(spark)
    second_store = TableStore(spark)
    assert first_store.folder != second_store.folder
    assert first_store.folder.startswith(f"{get_shared_folder(spark)}/")


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_reads_non_parquet_inputs(spark, awkward_dir, tmp_path, file_format):
    original_df = Inputs.from_folder(spark, awkward_dir)["prescriptions"]
    original_df.write.format(file_format).save(
        str(tmp_path / f"prescriptions.{file_format}")
    )
    assert_same_rows(
        Inputs.from_folder(spark, str(tmp_path), file_format)["prescriptions"],
        original_df,
    )


def test_catalog_inputs_resolve_columns_by_name(spark, awkward_dir):
    original_df = Inputs.from_folder(spark, awkward_dir)["vaccinations"]
    original_df.selectExpr(
        "1 AS other", *reversed(original_df.columns)
    ).createOrReplaceGlobalTempView("vaccinations")
    assert_same_rows(
        Inputs.from_catalog(spark, "global_temp")["vaccinations"], original_df
    )
