"""Track the origins of facts loaded from outside the network's two fact tables.

Indicators carry no lineage to their source facts, so correction jobs must reread the facts. Facts ingested from a
stream or a source-specific location are not in any input table, so those loads record their input paths for correction
jobs to read. Only the paths are stored, which avoids keeping a second copy of any patient's records.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortlens.functions.expressions import literal, stack
from cohortlens.operators.frames import extend, empty_dataframe, union
from cohortlens.plans.indicators import DIFFERENTIAL
from cohortlens.plans.network import Network
from cohortlens.sources import files
from cohortlens.sources.inputs import FEEDS, SCHEMAS
from cohortlens.sources.store import TableStore, Table

ORIGINS = Table("origins", "table_name string, path string, data_source string")
STREAMED_USAGE = Table("streamed_usage", SCHEMAS["practice_usage"])
# Streamed rows of both fact tables whose practice or source is not listed yet.
DEFERRED_FACTS = Table(
    "parked_facts",
    f"table_name string, event_date date, concept_id bigint, {SCHEMAS['prescriptions']}",
)

# Paths inside the store are saved relative to its root, so that the store can be moved.
_STORE_RELATIVE_PREFIX = "./"


class Origin(NamedTuple):
    """A fact table's Parquet location for one source, or for the differential stream if `data_source` is None."""

    table_name: str
    path: str
    data_source: str | None = None


def read_origins(store: TableStore) -> list[Origin]:
    """Return every origin the store was loaded from. There are at most two per location or stream."""
    stored_origins = (
        [Origin(*row) for row in store.read(ORIGINS).collect()]
        if store.holds(ORIGINS)
        else []
    )
    return [
        origin._replace(path=_resolve_stored_path(store, origin.path))
        for origin in stored_origins
    ]


def record_origins(store: TableStore, origins: Iterable[Origin]) -> None:
    """Register origins before loading from them. Nothing is written if all are already registered."""
    new_origins = {_to_stored_origin(store, origin) for origin in origins} - {
        _to_stored_origin(store, origin) for origin in read_origins(store)
    }
    if new_origins:
        rows = [
            [f"string({literal(value)})" for value in origin] for origin in new_origins
        ]
        store.append(ORIGINS, store.spark.sql(f"SELECT {stack(rows, *Origin._fields)}"))


def forget_origin(store: TableStore, path: str) -> None:
    """Unregister a missing origin so corrections can run. Its indicators remain; only opt-outs still apply to them."""
    store.replace(
        ORIGINS,
        store.read(ORIGINS).where(f"path != {literal(_to_stored_path(store, path))}"),
    )


def with_all_origins(network: Network, store: TableStore) -> Network:
    """Return the network extended with the facts from all registered origins and any streamed usage rows.

    If origins are registered, the network's own fact files are optional. A missing origin raises an error, because a
    deletion could otherwise appear to succeed without being applied.
    """
    origins, spark = read_origins(store), store.spark
    if missing_paths := [
        origin.path for origin in origins if not files.exists(spark, origin.path)
    ]:
        raise FileNotFoundError(
            f"The store was loaded from {', '.join(missing_paths)}. Restore that, or call forget_origin."
        )
    if not origins:
        return network

    def read_origin_facts(origin: Origin) -> DataFrame:
        df = spark.read.schema(SCHEMAS[origin.table_name]).parquet(origin.path)
        if origin.data_source is not None:
            return extend(df, data_source=literal(origin.data_source))
        return df.join(
            network.sources.where(f"kind = {literal(DIFFERENTIAL)}"),
            "data_source",
            "left_semi",
        )

    def read_all_facts(name: str) -> DataFrame:
        input_missing = (paths := network.inputs.paths(name)) and not any(
            files.exists(spark, path) for path in paths
        )
        input_df = (
            empty_dataframe(spark, SCHEMAS[name])
            if input_missing
            else network.inputs[name]
        )
        return union(
            [
                input_df,
                *(
                    read_origin_facts(origin)
                    for origin in origins
                    if origin.table_name == name
                ),
            ]
        )

    tables = {feed.table: read_all_facts(feed.table) for feed in FEEDS}
    if store.holds(STREAMED_USAGE):
        tables["practice_usage"] = union(
            [network.inputs["practice_usage"], store.read(STREAMED_USAGE)]
        )
    return network.replacing(**tables)


def _to_stored_origin(store: TableStore, origin: Origin) -> Origin:
    return origin._replace(path=_to_stored_path(store, origin.path))


def _to_stored_path(store: TableStore, path: str) -> str:
    path = files.qualify_path(store.spark, path)
    store_root = f"{files.qualify_path(store.spark, store.folder)}/"
    return (
        _STORE_RELATIVE_PREFIX + path.removeprefix(store_root)
        if path.startswith(store_root)
        else path
    )


def _resolve_stored_path(store: TableStore, stored_path: str) -> str:
    return (
        store.path(stored_path.removeprefix(_STORE_RELATIVE_PREFIX))
        if stored_path.startswith(_STORE_RELATIVE_PREFIX)
        else stored_path
    )
