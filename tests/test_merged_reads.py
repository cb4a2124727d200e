"""Tests for read parallelism when a small batch is merged into a much larger table."""

from cohortlens.session import temporary_settings
from cohortlens.sources.store import Table

FIGURES_TABLE = Table("figures", "measure string, value bigint", merge_on=("measure",))
FOUR_PARTITION_SETTINGS = {
    "spark.sql.files.minPartitionNum": "4",
    "spark.sql.files.openCostInBytes": "1",
}


def test_latest_merge_is_read_across_multiple_partitions(spark, store):
    def make_measure_df(measure, num_rows):
        return spark.range(num_rows, numPartitions=8).selectExpr(
            f"'{measure}' AS measure", "xxhash64(id) AS value"
        )

    store.replace(
        FIGURES_TABLE,
        make_measure_df("earlier", 200_000).union(make_measure_df("added", 5)),
    )
    store.merge(FIGURES_TABLE, make_measure_df("added", 80))
    with temporary_settings(spark, FOUR_PARTITION_SETTINGS):
        partition_ids = (
            store.read(FIGURES_TABLE)
            .where("measure = 'added'")
            .selectExpr("spark_partition_id() AS task")
            .collect()
        )
    assert len(partition_ids) == 80 and len(set(partition_ids)) >= 4
    assert store.read(FIGURES_TABLE).count() == 200_080
