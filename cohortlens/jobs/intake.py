"""Ingest deliveries before a load: land them by source, validate them and quarantine invalid rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.expressions import array_literal, literal
from cohortlens.operators.constraints import CHECKS, Constraints, find_violations
from cohortlens.operators.frames import extend, summarise, union
from cohortlens.plans.facts import ACCEPTED, source_practices, with_outcome
from cohortlens.plans.indicators import load_order
from cohortlens.plans.network import Network
from cohortlens.session import run_concurrently
from cohortlens.sources.inputs import (
    EVENTS,
    FEEDS,
    PATIENT_KEY,
    FACT_TABLES,
    SCHEMAS,
    FactTable,
    Inputs,
)
from cohortlens.sources.store import TableStore, Table

LANDING_TABLES = {
    feed: Table(
        f"landed/{feed.table}", SCHEMAS[feed.table], partition_by=("data_source",)
    )
    for feed in FEEDS
}
VALIDATED_TABLES = {
    feed: Table(
        f"screened/{feed.table}",
        f"{SCHEMAS[feed.table]}, outcome string",
        partition_by=("outcome",),
    )
    for feed in FEEDS
}
VIOLATIONS = Table(
    "input_violations",
    "table_name string, check_name string, record string, violations bigint",
)

INPUT_CONSTRAINTS = {
    "clinical_events": Constraints(
        key=["data_source", *PATIENT_KEY, "event_date", "concept_id"],
        required=["event_date", "age", "concept_id"],
        widths={"practice_id": 6},
    ),
    "prescriptions": Constraints(
        key=["data_source", *PATIENT_KEY, "issue_date", "vendor_code", "product_code"],
        required=["issue_date", "age"],
        widths={"practice_id": 6, "vendor_code": 20},
    ),
    "registrations": Constraints(
        key=[*PATIENT_KEY, "start_date"],
        required=["birthday"],
        widths={"practice_id": 6, "sex": 1},
    ),
    "episodes": Constraints(
        key=[*PATIENT_KEY, "risk_group", "start_date"],
        required=["start_date"],
        widths={"practice_id": 6},
    ),
    "practice_usage": Constraints(
        key=["practice_id", "iso_year", "iso_week"],
        key_scope="NOT is_part_week",
        required=["iso_year", "iso_week"],
        widths={"practice_id": 6, "data_source": 100},
    ),
}


def read_landed_facts(
    store: TableStore, feed: FactTable, data_sources: DataFrame
) -> DataFrame:
    """Read the landed rows of the catalogued sources. A source without a partition contributes no rows."""
    # An empty string partition value is read back as null.
    landed_df = extend(
        store.read(LANDING_TABLES[feed]), data_source="coalesce(data_source, '')"
    )
    return landed_df.join(data_sources, "data_source", "left_semi")


def read_accepted_facts(store: TableStore, feed: FactTable) -> DataFrame:
    """Read the rows accepted by `quarantine_facts`, in their original form."""
    return (
        store.read(VALIDATED_TABLES[feed])
        .where(f"outcome = {literal(ACCEPTED)}")
        .drop("outcome")
    )


def read_quarantined_facts(store: TableStore, feed: FactTable) -> DataFrame:
    """Read the rows rejected by `quarantine_facts`, with the rejection reason in `outcome`."""
    return store.read(VALIDATED_TABLES[feed]).where(f"outcome != {literal(ACCEPTED)}")


def scan_sources(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Land the fact tables partitioned by source, and return practice and row counts for each catalogued source.

    The result includes each source's load rank. Rows are only counted if their practice is listed for the source.
    """
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    inputs = network.inputs
    landing_writes = [
        partial(store.replace, LANDING_TABLES[feed], inputs[feed.table])
        for feed in FEEDS
    ]
    weeks, *_ = run_concurrently(spark, lambda: network.weeks, *landing_writes)

    join_keys = ["data_source", "practice_id"]
    practice_counts = source_practices(inputs["practice_usage"], inputs["data_sources"])
    for feed, count_col in ((EVENTS, "event_rows"), (FACT_TABLES, "prescription_rows")):
        counts = summarise(
            read_landed_facts(store, feed, inputs["data_sources"]),
            join_keys,
            **{count_col: "count(*)"},
        )
        practice_counts = practice_counts.join(counts, join_keys, "left")
    aggs = {
        "practices": "count(*)",
        "event_rows": "sum(event_rows)",
        "prescription_rows": "sum(prescription_rows)",
    }
    return (
        load_order(inputs["data_sources"], weeks)
        .join(
            summarise(practice_counts, ["data_source"], **aggs), "data_source", "left"
        )
        .fillna(0, list(aggs))
    )


def quarantine_facts(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Split events and prescriptions into accepted and quarantined rows, and return row counts by outcome.

    Each table is written once, partitioned by outcome, so a rerun overwrites accepted and quarantined rows together.
    """
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    network.prepare("sources", "coverage")

    def validate_feed(feed: FactTable) -> DataFrame:
        facts = network.inputs[feed.table]
        store.replace(
            VALIDATED_TABLES[feed],
            with_outcome(facts, feed, network.sources, network.coverage, network.study),
        )
        return extend(
            store.read(VALIDATED_TABLES[feed]), table_name=literal(feed.table)
        )

    validated_df = union(
        run_concurrently(spark, *(partial(validate_feed, feed) for feed in FEEDS))
    )
    return summarise(
        validated_df,
        ["table_name", "data_source", "practice_id", "outcome"],
        row_count="count(*)",
    )


def check_input_constraints(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    constraints: Mapping[str, Constraints] = INPUT_CONSTRAINTS,
) -> DataFrame:
    """Check each input's declared key, required columns and string lengths, and count the violations.

    The offending keys and rows are written to the store's violations table.
    """
    inputs = Inputs.from_folder(spark, input_dir)
    store = TableStore(spark, store_dir)
    violations = {
        name: find_violations(inputs[name], rules)
        for name, rules in constraints.items()
    }
    store.replace(
        VIOLATIONS,
        union(extend(df, table_name=literal(name)) for name, df in violations.items()),
    )

    row_counts = union(
        summarise(inputs[name], [], table_name=literal(name), row_count="count(*)")
        for name in constraints
    )
    join_keys = ["table_name", "check_name"]
    return (
        row_counts.selectExpr("*", f"explode({array_literal(CHECKS)}) AS check_name")
        .join(
            summarise(store.read(VIOLATIONS), join_keys, violations="sum(violations)"),
            join_keys,
            "left",
        )
        .fillna(0, ["violations"])
    )
