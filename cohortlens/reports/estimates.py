"""Fast approximate statistics over the full dataset, using bounded-size sketches and aggregates."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.dates import week_number_expr, year_week
from cohortlens.functions.expressions import array_literal, literal
from cohortlens.operators.frames import extend, summarise, union
from cohortlens.operators.placement import materialise
from cohortlens.operators.spans import clip, explode_weeks
from cohortlens.plans.indicators import INDICATOR_KEY
from cohortlens.plans.network import Network
from cohortlens.session import temporary_settings
from cohortlens.sources.inputs import FEEDS, Inputs
from cohortlens.sources.store import TableStore, Table

WEEKLY_SUMMARIES = Table(
    "weekly_patient_sketches",
    "week int, category string, indicators bigint, patients binary",
)

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
_PATIENT_SKETCH = f"hll_sketch_agg(xxhash64(practice_id, patient_id), {_REGISTER_BITS})"
# By default a task falls back to sort-based aggregation at 128 codes. Sketches of rare codes are tiny, so allow more.
_SKETCH_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384"
}
_QUARTER_WEEKS = 13
_DELAY_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def approx_patient_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the exact record count and approximate distinct patient and practice counts per clinical code.

    These are feasibility counts for planning a study, over all delivered events. Estimates are usually within
    2%.
    """
    counts = summarise(
        Inputs.from_folder(spark, input_dir)["clinical_events"].where(
            "concept_id != 0"
        ),
        ["concept_id"],
        records="count(*)",
        approx_patients=f"hll_sketch_estimate({_PATIENT_SKETCH})",
        approx_practices=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(practice_id), {_REGISTER_BITS}))",
    )
    with temporary_settings(spark, _SKETCH_AGG_SETTINGS):
        return materialise(counts)


def weekly_summaries(indicators: DataFrame) -> DataFrame:
    """Compute the distinct indicator count and a HyperLogLog sketch of patients per `week` and category."""
    deduplicated = extend(
        indicators.selectExpr(*INDICATOR_KEY).distinct(),
        week=week_number_expr("indicator_date"),
    )
    return summarise(
        deduplicated,
        ["week", "category"],
        indicators="count(*)",
        patients=_PATIENT_SKETCH,
    )


def rolling_patients(summaries: DataFrame, weeks: range) -> DataFrame:
    """Estimate distinct patients per category over the trailing quarter and year, using only `weekly_summaries`.

    Weekly sketches are merged into trailing quarters, and four quarters into a year: 17 merges per week instead of 65.
    """
    group_keys = ["week", "category"]
    extended_weeks = range(weeks.start - 3 * _QUARTER_WEEKS, weeks.stop)
    sketches = summaries.withColumnRenamed("week", "own_week")
    quarters = summarise(
        explode_weeks(
            clip(
                sketches, "own_week", f"own_week + {_QUARTER_WEEKS - 1}", extended_weeks
            )
        ),
        group_keys,
        indicators="sum(if(week = own_week, indicators, 0))",
        patients="hll_union_agg(patients)",
    )
    shifted = extend(
        quarters.selectExpr("*", "explode(sequence(0, 3)) AS quarters_ago"),
        week=f"week + quarters_ago * {_QUARTER_WEEKS}",
    )
    aggregations = {
        "indicators": "sum(if(quarters_ago = 0, indicators, 0))",
        "approx_patients_13_weeks": "sum(if(quarters_ago = 0, hll_sketch_estimate(patients), 0))",
        "approx_patients_52_weeks": "hll_sketch_estimate(hll_union_agg(patients))",
    }
    week_spine = explode_weeks(
        clip(summaries.selectExpr("category").distinct(), "NULL", "NULL", weeks)
    )
    return (
        week_spine.join(
            summarise(shifted, group_keys, **aggregations), group_keys, "left"
        )
        .fillna(0, list(aggregations))
        .selectExpr(f"{year_week('week')} AS year_week", "category", *aggregations)
    )


def approx_rolling_patients(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store a patient sketch per week and category, then estimate distinct patients over trailing quarters and years."""
    network = Network.open(spark, input_dir)
    store = TableStore(spark, store_dir)
    store.replace(WEEKLY_SUMMARIES, weekly_summaries(network.tagged_facts()))
    return rolling_patients(store.read(WEEKLY_SUMMARIES), network.weeks)


def approx_delay_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of extraction delay in days, per feed, source and month.

    Each quantile is an observed delay within 0.1% of the target rank.
    """
    inputs = Inputs.from_folder(spark, input_dir)
    delays = union(
        inputs[feed.table].selectExpr(
            f"{literal(feed.table)} AS table_name",
            "data_source",
            "trunc(extract_date, 'month') AS extract_month",
            f"datediff(extract_date, {feed.date_column}) AS delay",
        )
        for feed in FEEDS
    )
    monthly_stats = summarise(
        delays.where("delay >= 0"),
        ["table_name", "data_source", "extract_month"],
        row_count="count(*)",
        max_days="max(delay)",
        quantiles=f"percentile_approx(delay, {array_literal(_DELAY_QUANTILES.values())}, 1000)",
    )
    quantile_columns = {
        name: f"quantiles[{index}]" for index, name in enumerate(_DELAY_QUANTILES)
    }
    return extend(monthly_stats, **quantile_columns).drop("quantiles")


def frequent_concepts(
    spark: SparkSession, input_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Return the codes that account for at least `min_share` of a source's events.

    The number of counters per source is bounded by the terminology, and counts are partially aggregated before
    the shuffle. A sketch would save nothing, so `approx_records` is in fact exact.
    """
    events = Inputs.from_folder(spark, input_dir)["clinical_events"].where(
        "concept_id IS NOT NULL"
    )
    counts = summarise(events, ["data_source", "concept_id"], approx_records="count(*)")
    return (
        counts.join(
            summarise(counts, ["data_source"], source_rows="sum(approx_records)"),
            "data_source",
        )
        .where(f"approx_records >= {literal(min_share)} * source_rows")
        .selectExpr("data_source", "concept_id", "source_rows", "approx_records")
    )
