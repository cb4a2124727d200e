"""Publish tables to fixed paths for consumers that read Parquet directly rather than through the store."""

from pyspark.sql import DataFrame

from cohortlens.session import unique_name
from cohortlens.sources import files


def publish(rows: DataFrame, location: str) -> None:
    """Replace the Parquet dataset at `location` with `rows`.

    The data is staged under `<location>.editions` and renamed into place, and the previous snapshot is archived there.
    With atomic renames, as on HDFS, readers never see a partial snapshot, but the path is briefly missing. If the job
    fails in that window, publish again to recover. Consumers that cannot tolerate the gap should use `catalog.Database`.
    """
    spark = rows.sparkSession
    snapshots_path = f"{location}.editions"
    staging_path = f"{snapshots_path}/{unique_name('staged')}"
    rows.write.parquet(staging_path)
    if files.exists(spark, location):
        files.rename(spark, location, f"{snapshots_path}/{unique_name('archived')}")
    files.rename(spark, staging_path, location)
