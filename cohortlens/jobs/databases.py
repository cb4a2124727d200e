"""Run the weekly refresh from an input database to an output database, and define the dashboard view."""

from dataclasses import replace
from functools import partial

from pyspark.sql.types import StructType

from cohortlens.functions.expressions import literal, is_in
from cohortlens.jobs.code_lists import CODE_LISTS, LIST_NAMES
from cohortlens.jobs.editions import RATIO_MEASURE, publish_figures
from cohortlens.jobs.indicators import (
    DIFFERENTIAL_INDICATORS,
    INDICATOR_TABLE_FILTERS,
    INDICATOR_SCHEMA,
    differential_week_expr,
)
from cohortlens.jobs.practice_weeks import PRACTICE_WEEKS, read_measures
from cohortlens.jobs.weekly_refresh import refresh_store
from cohortlens.session import run_concurrently
from cohortlens.sources import files
from cohortlens.sources.catalog import Database
from cohortlens.sources.inputs import Inputs
from cohortlens.sources.store import TableStore
from cohortlens.study import StudyConfig

DASHBOARD_VIEW = "dashboard"

_METRIC_COLUMNS = ("numerator", "denominator", "rate", "lci", "uci")


def refresh_database(
    input_database: str,
    output_database: str,
    store: TableStore,
    study: StudyConfig | None = None,
    last_week: int | None = None,
) -> Database:
    """Refresh the store from `input_database` and publish it to `output_database`.

    Publishes `concept_list`, `vendor_list`, `product_list`, `indicators`, `practice_weeks`, `rates`, `ratios` and
    the `dashboard` view. Each is updated atomically. If `last_week` is set, later rates and ratios are not published.
    """
    refresh_store(
        Inputs.from_catalog(store.spark, input_database), store, study or StudyConfig()
    )
    database = Database(store, output_database)
    code_lists = store.read(CODE_LISTS)
    measures = read_measures(store)
    outputs = {
        replace(CODE_LISTS, name=f"{name}_list"): code_lists.where(
            f"code_list = '{name}'"
        )
        for name in LIST_NAMES
    }
    outputs[
        replace(PRACTICE_WEEKS, schema=", ".join(map(" ".join, measures.dtypes)))
    ] = measures
    run_concurrently(
        store.spark,
        *(partial(database.publish, *output) for output in outputs.items()),
        partial(database.define_view, "indicators", _build_indicators_query(store)),
        partial(publish_figures, database, last_week),
    )
    database.define_view(
        DASHBOARD_VIEW, _build_dashboard_query(output_database), keep=True
    )
    return database


def _build_indicators_query(store: TableStore) -> str:
    """Build the SQL for a view that reads the stored indicators in place, as they are too large to copy every week."""
    fields = [
        field
        for field in StructType.fromDDL(INDICATOR_SCHEMA)
        if field.name != "added_in_run"
    ]
    typed_nulls = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    )
    selects = [f"SELECT {typed_nulls} WHERE false"]
    for table in INDICATOR_TABLE_FILTERS:
        overrides = (
            {"load_week": differential_week_expr(store)}
            if table is DIFFERENTIAL_INDICATORS
            else {}
        )
        columns = ", ".join(overrides.get(field.name, field.name) for field in fields)
        for path, months in store.periods(table).items():
            escaped_path = files.qualify_path(store.spark, path).replace("`", "``")
            selects.append(
                f"SELECT {columns} FROM parquet.`{escaped_path}` WHERE {is_in('month', months)}"
            )
    return " UNION ALL ".join(selects)


def _build_dashboard_query(database: str) -> str:
    """Build the SQL that pivots practice and network metrics into one row per week, practice and measure.

    Filters on week, practice or measure are pushed down to the scans. Each group has only two rows, so the data is
    repartitioned by practice first. Partial aggregation would not reduce the shuffle size, and each task would have to
    buffer or spill its entire input.
    """
    metrics_sql = ", ".join(
        f"max({name}) FILTER (WHERE scope = '{scope}') AS {prefix}{name}"
        for scope, prefix in (("Practice", ""), ("Network", "network_"))
        for name in _METRIC_COLUMNS
    )
    return f"""
        SELECT year_week, practice_id, measure, practice_key, {metrics_sql}
        FROM (
            SELECT /*+ REPARTITION(practice_id) */ * FROM (
                SELECT year_week, practice_id, practice_key, scope, measure, {", ".join(_METRIC_COLUMNS)}
                FROM {database}.rates
                UNION ALL
                SELECT year_week, practice_id, practice_key, scope, {literal(RATIO_MEASURE)}, relievers, preventers,
                    ratio, lci, uci
                FROM {database}.ratios
            )
        )
        GROUP BY year_week, practice_id, measure, practice_key"""
