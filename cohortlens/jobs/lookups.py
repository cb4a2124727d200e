"""Look up stored indicators for individual patients."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortlens.functions.dates import year_month_expr
from cohortlens.functions.expressions import literal, is_in
from cohortlens.jobs.indicators import read_indicators
from cohortlens.operators.frames import conform_to_schema, over, summarise, union
from cohortlens.operators.keys import only
from cohortlens.operators.placement import materialise
from cohortlens.sources.inputs import PATIENT_KEY
from cohortlens.sources.store import TableStore

DAY, HISTORY = "day", "history"
REQUEST_SCHEMA = (
    "request_type string, practice_id string, patient_id bigint, request_date date"
)

_RESULT_COLUMNS = (
    "indicator_date",
    "category",
    "age",
    "category_type",
    "kind",
    "load_week",
)


def lookup_indicators(store: TableStore, requests: DataFrame) -> DataFrame:
    """Return one row per distinct request and matching indicator, numbered by date and category.

    A `request_type` of 'day' matches a patient's indicators on `request_date`, and 'history' matches those on or before
    that date. An unmatched request returns a single row with `match_number` 0.

    Only the requested month partitions are scanned. For a small number of patients, data skipping further limits the
    read to the parts of each file that may contain them. The store is not modified.
    """
    requests = materialise(conform_to_schema(requests, REQUEST_SCHEMA).distinct())
    is_day, is_history = (
        f"request_type = {literal(request_type)}" for request_type in (DAY, HISTORY)
    )
    months, last_month, all_types_valid = summarise(
        requests,
        [],
        months=f"collect_set({year_month_expr('request_date')}) FILTER (WHERE {is_day})",
        last_month=f"coalesce(max({year_month_expr('request_date')}) FILTER (WHERE {is_history}), -1)",
        all_known=f"count_if({is_in('request_type', (DAY, HISTORY))}) = count(*)",
    ).first()
    if not all_types_valid:
        raise ValueError(f"A request's type must be {DAY!r} or {HISTORY!r}.")

    def join_indicators(
        requests_df: DataFrame, indicators: DataFrame, date_op: str, *extra_keys: str
    ) -> DataFrame:
        candidates = only(requests_df.selectExpr(*PATIENT_KEY, *extra_keys))(
            indicators
        ).alias("found")
        conditions = [
            *(f"asked.{name} = found.{name}" for name in PATIENT_KEY),
            f"indicator_date {date_op} request_date",
        ]
        return (
            requests_df.alias("asked")
            .join(candidates, expr(" AND ".join(conditions)), "left")
            .select("asked.*", *_RESULT_COLUMNS)
        )

    results = [
        join_indicators(
            requests.where(is_day),
            read_indicators(store, set(months)),
            "=",
            "request_date AS indicator_date",
        ),
        join_indicators(
            requests.where(is_history),
            read_indicators(store, range(last_month + 1)),
            "<=",
        ),
    ]
    # A patient has at most one indicator per day and category, which bounds the size of each window partition.
    match_number_expr = f"if(category IS NULL, 0, row_number() {over(requests.columns, 'indicator_date, category')})"
    return union(results).selectExpr(
        *requests.columns, f"{match_number_expr} AS match_number", *_RESULT_COLUMNS
    )
