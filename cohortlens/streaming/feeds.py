"""Read input tables as Parquet file streams."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.placement import materialise
from cohortlens.sources.inputs import SCHEMAS, Inputs, table_path
from cohortlens.sources.ledger import FILE_VERSION_SCHEMA, listing, filter_by_files
from cohortlens.sources.store import TableStore, Table

MAX_FILES_PER_BATCH = 10_000
_ROWS_PER_FILE = 1_000_000


def read_input_streams(
    spark: SparkSession, input_dir: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> Inputs:
    """Return a file stream for each input table, reading from `<input_dir>/<table>`."""
    source_paths = {name: [f"{input_dir}/{name}"] for name in SCHEMAS}
    return Inputs(
        spark,
        lambda name: _read_file_stream(
            spark, name, *source_paths[name], files_per_batch
        ),
        source_paths.get,
    )


def create_backfill_streams(
    input_dir: str, store: TableStore, batches: int = 3
) -> Inputs:
    """Stream the full input tables in at least `batches` micro-batches to backfill a streaming job.

    A file stream never rereads or splits a file, but an input table may be a single file that gets overwritten.
    Each stream therefore reads a landing folder in the store, and every call appends the input rows missing from it.
    Deletes in the input are not propagated. To stream directly from the source files, use `read_input_streams`.
    """
    landing_paths = {name: [store.path(f"landing/{name}")] for name in SCHEMAS}

    def create_stream(name: str) -> DataFrame:
        [landing_dir] = landing_paths[name]
        file_count = _sync_landing_folder(store, name, input_dir, landing_dir, batches)
        return _read_file_stream(
            store.spark,
            name,
            landing_dir,
            min(max(file_count // batches, 1), MAX_FILES_PER_BATCH),
        )

    return Inputs(store.spark, create_stream, landing_paths.get)


def _sync_landing_folder(
    store: TableStore, table_name: str, input_dir: str, landing_dir: str, batches: int
) -> int:
    """Append missing input rows to a table's landing folder and return its file count.

    A manifest records the input and landing files as of the last completed sync. If the only change is new input
    files, only those are read. After an overwrite or an interrupted sync, the two are compared row by row instead.
    """
    spark = store.spark
    manifest = Table(f"landed_files/{table_name}", FILE_VERSION_SCHEMA)
    manifest_files = store.read(manifest)
    landing_files = listing(spark, landing_dir)
    input_files = materialise(listing(spark, table_path(input_dir, table_name)))
    input_df = Inputs.from_folder(spark, input_dir)[table_name]
    new_files = materialise(input_files.subtract(manifest_files))
    if (
        not manifest_files.subtract(input_files.union(landing_files))
        .union(landing_files.subtract(manifest_files))
        .isEmpty()
    ):
        missing_df = filter_by_files(input_df, input_files).exceptAll(
            spark.read.schema(input_df.schema).parquet(landing_dir)
        )
    elif new_files.isEmpty() and store.holds(manifest):
        return landing_files.count()
    else:
        missing_df = filter_by_files(input_df, new_files)
    rows_per_file = min(max(ceil(missing_df.count() / batches), 1), _ROWS_PER_FILE)
    missing_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        landing_dir, mode="append"
    )
    landing_files = listing(spark, landing_dir)
    store.replace(manifest, input_files.union(landing_files))
    return landing_files.count()


def _read_file_stream(
    spark: SparkSession, table_name: str, path: str, files_per_batch: int
) -> DataFrame:
    # Raise maxFileAge to read files of any age; by default Spark skips those a week older than the newest.
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(path)
