"""Input table schemas and readers."""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.frames import conform_to_schema

# Patient IDs are only unique within a practice.
PATIENT_KEY = ("practice_id", "patient_id")

SCHEMAS = {
    "clinical_events": """
        data_source string, practice_id string, patient_id bigint, event_date date, age int,
        concept_id bigint, extract_date date""",
    "prescriptions": """
        data_source string, practice_id string, patient_id bigint, issue_date date, age int, issue_type string,
        vendor_code string, product_code string, clinical_system string, extract_date date""",
    "registrations": "practice_id string, patient_id bigint, birthday date, sex string, start_date date, end_date date",
    "episodes": "practice_id string, patient_id bigint, risk_group string, start_date date, end_date date",
    "smoking_events": "practice_id string, patient_id bigint, status_date date, status string",
    "vaccinations": "practice_id string, patient_id bigint, vaccination_date date",
    "practice_usage": "data_source string, practice_id string, iso_year int, iso_week int, is_part_week boolean",
    "practice_keys": "practice_id string, practice_key string",
    "data_sources": """
        data_source string, kind string, load_week int,
        process_runs array<struct<script: string, end_time: timestamp>>""",
    "code_rules": """
        condition_id bigint, condition_name string, element string, concept_id bigint, vendor_code string,
        description string""",
    "concept_links": "child_id bigint, parent_id bigint, link_type string",
    "concept_terms": "concept_id bigint, term_type string, term string",
    "fact_deletions": """
        practice_id string, patient_id bigint, fact_table string, fact_date date, concept_id bigint,
        vendor_code string, product_code string, deleted_date date""",
    "opt_outs": "practice_id string, patient_id bigint, choice_date date, opted_out boolean",
}


@dataclass(frozen=True)
class FactTable:
    """A source fact table with its date and code columns."""

    table: str
    date_column: str
    code_columns: tuple[str, ...]


EVENTS = FactTable("clinical_events", "event_date", ("concept_id",))
FACT_TABLES = FactTable("prescriptions", "issue_date", ("vendor_code", "product_code"))
FEEDS = (EVENTS, FACT_TABLES)

_FILE_FORMATS = ("parquet", "orc", "json", "csv")


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    """Return a table's path within an input directory. The path may be a single file or a directory of files."""
    return f"{folder}/{name}.{file_format}"


def get_catalog_paths(spark: SparkSession, table: str) -> list[str] | None:
    """Return a catalog table's data locations, or None for a view or a format that cannot be read as plain files.

    For a partitioned table, returns only the directories of registered partitions, even those outside the table root.
    """
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }
    if (
        metadata.get("Provider", "").lower() not in _FILE_FORMATS
        or "Location" not in metadata
    ):
        return None
    if "# Partition Information" not in metadata:
        return [metadata["Location"]]
    return sorted(
        {
            unquote(file.rpartition("/")[0])
            for file in _read_refreshed_table(spark, table).inputFiles()
        }
    )


def _read_refreshed_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table after refreshing the session's cached file listing."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


class Inputs:
    """Input tables keyed by name. Tables are loaded lazily, so only those that a job reads need to exist."""

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        get_paths: Callable[[str], list[str] | None] = lambda name: None,
    ):
        self.spark = spark
        self._read = read_table
        self._locate = get_paths
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> "Inputs":
        """Create inputs from tables stored at `<folder>/<table>.<file_format>`."""
        paths = {name: [table_path(folder, name, file_format)] for name in SCHEMAS}
        return cls(
            spark,
            lambda name: spark.read.load(paths[name], file_format, SCHEMAS[name]),
            paths.get,
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Inputs":
        """Create inputs from the tables or views of a database in any catalog available to the session."""
        return cls(
            spark,
            lambda name: conform_to_schema(
                _read_refreshed_table(spark, f"{database}.{name}"), SCHEMAS[name]
            ),
            lambda name: get_catalog_paths(spark, f"{database}.{name}"),
        )

    def reopened(self) -> "Inputs":
        """Return a copy that reloads each table, since a loaded table keeps its original file listing."""
        return Inputs(self.spark, self._read, self._locate)

    def replacing(self, **tables: DataFrame) -> "Inputs":
        """Return a copy with the named tables overridden by the given DataFrames."""
        inputs = Inputs(
            self.spark,
            lambda name: tables[name] if name in tables else self._read(name),
            lambda name: None if name in tables else self._locate(name),
        )
        inputs._opened = self._opened | tables
        return inputs

    def paths(self, name: str) -> list[str] | None:
        """Return the table's current data locations, or None if it is not backed by plain files."""
        return self._locate(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]
