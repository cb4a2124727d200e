"""Compare each practice's rates with those of the rest of the network.

Data stays in wide format, with one row per practice-week, through every join and shuffle. It is unpivoted
by measure and scope only in the last stage.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortlens.functions.dates import date_range, week_columns
from cohortlens.functions.expressions import array_literal, literal
from cohortlens.functions.statistics import safe_divide, rounded_quotient, wilson_bounds
from cohortlens.functions.text import is_blank
from cohortlens.operators.frames import extend
from cohortlens.operators.peers import leave_one_out_total, with_week_totals
from cohortlens.operators.placement import materialise, repartition_for_fanout
from cohortlens.plans.reporting import full_practice_weeks
from cohortlens.study import (
    AGE_BAND_MEASURES,
    STANDARDISED_MEASURE,
    Measure,
    StudyConfig,
)

# In rows that hold both scopes, network columns have this prefix and practice columns are unprefixed.
NETWORK = "network_"
BOTH_SCOPES = ("", NETWORK)


def count_columns(measures: Sequence[Measure]) -> list[str]:
    """Return the distinct numerator and denominator columns used by the given measures."""
    return list(
        dict.fromkeys(
            name
            for measure in measures
            for name in (measure.numerator, measure.denominator)
        )
    )


def expected_counts(
    weekly_counts: DataFrame,
    practice_usage: DataFrame,
    measures: Sequence[Measure],
    study: StudyConfig,
) -> DataFrame:
    """Return the measures' counts for every practice-week fully covered by a source since the study start.

    Counts are null rather than zero if the practice has no counts that week or has a blank ID.
    """
    expected_weeks = full_practice_weeks(practice_usage).where(
        f"week >= {study.first_week}"
    )
    valid_counts = weekly_counts.where(f"NOT {is_blank('practice_id')}").selectExpr(
        "week", "practice_id", *count_columns(measures)
    )
    joined = expected_weeks.join(valid_counts, ["week", "practice_id"], "left")
    return materialise(
        repartition_for_fanout(joined, "practice_id").sortWithinPartitions(
            "practice_id", "week"
        )
    )


def with_network(counts: DataFrame) -> DataFrame:
    """Add `network_<count>` columns to `expected_counts`, summing each count over the other practices that week."""
    count_names = [
        name for name in counts.columns if name not in ("week", "practice_id")
    ]
    network_exprs = [
        f"{leave_one_out_total(name)} AS {NETWORK}{name}" for name in count_names
    ]
    return with_week_totals(counts, count_names).selectExpr(
        *counts.columns, *network_exprs
    )


def unpivot_scopes(counts: DataFrame) -> DataFrame:
    """Unpivot `with_network` output into one row per `scope`, with that scope's counts in the unprefixed columns."""
    count_names = [
        name.removeprefix(NETWORK)
        for name in counts.columns
        if name.startswith(NETWORK)
    ]
    exploded = counts.selectExpr(
        "*", "posexplode(array('Practice', 'Network')) AS (side, scope)"
    )
    return extend(
        exploded,
        **{name: f"if(side = 0, {name}, {NETWORK}{name})" for name in count_names},
    )


def unpivot_measures(
    counts: DataFrame,
    measures: Sequence[Measure],
    standard_population: Mapping[str, float] | None = None,
    prefixes: Sequence[str] = ("",),
) -> DataFrame:
    """Unpivot wide counts into one row per `measure`, with its `numerator` and `denominator`.

    If a standard population is given, age-standardised prevalence is added as the only measure with a
    `standardised` rate. Pass `BOTH_SCOPES` as `prefixes` to get both practice and network columns.
    """
    band_weights = {
        AGE_BAND_MEASURES[band]: weight
        for band, weight in (standard_population or {}).items()
    }
    measure_names = [measure.name for measure in measures] + (
        [STANDARDISED_MEASURE] if band_weights else []
    )
    # Array indexing keeps Spark's generated code small enough for the JVM to compile; `stack` does not.
    wide_exprs, long_exprs = {}, {}
    for prefix in prefixes:
        for field in ("numerator", "denominator"):
            columns = [prefix + getattr(measure, field) for measure in measures]
            band_total = (
                " + ".join(prefix + getattr(band, field) for band in band_weights)
                or "NULL"
            )
            wide_exprs[f"{prefix}{field}s"] = (
                f"array({', '.join([*columns, band_total])})"
            )
            long_exprs[prefix + field] = f"{prefix}{field}s[slot]"
        wide_exprs[f"{prefix}standardised"] = (
            _standardised_rate_expr(band_weights, prefix)
            if band_weights
            else "double(NULL)"
        )
        long_exprs[f"{prefix}standardised"] = (
            f"if(slot = {len(measures)}, {prefix}standardised, NULL)"
        )
    exploded = extend(counts, **wide_exprs).selectExpr(
        "*", f"posexplode({array_literal(measure_names)}) AS (slot, measure)"
    )
    return extend(exploded, **long_exprs)


def with_rate(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add the published `rate` and its Wilson confidence bounds `lci` and `uci`. All are null without a denominator."""
    numerator, denominator, standardised = (
        prefix + name for name in ("numerator", "denominator", "standardised")
    )
    df = extend(
        df,
        proportion=f"coalesce({standardised}, {safe_divide(numerator, denominator)})",
    )
    lower, upper = wilson_bounds("proportion", denominator)
    rate = f"coalesce({standardised}, {rounded_quotient(numerator, denominator)})"
    return extend(
        df, **{f"{prefix}rate": rate, f"{prefix}lci": lower, f"{prefix}uci": upper}
    ).drop("proportion")


def prepare_for_publication(df: DataFrame, practice_keys: DataFrame) -> DataFrame:
    """Add week dates and `practice_key`. Practices without a key are dropped but still count towards network totals."""
    return df.join(practice_keys, "practice_id").selectExpr(
        "*", *week_columns(), f"{date_range()} AS date_range"
    )


def _standardised_rate_expr(weights: Mapping[Measure, float], prefix: str) -> str:
    """Build the directly standardised rate. Empty age bands are skipped without rescaling the other weights."""
    band_rates = [
        safe_divide(prefix + band.numerator, prefix + band.denominator)
        for band in weights
    ]
    weighted_sum = " + ".join(
        f"coalesce({literal(float(weight))} * {rate}, 0)"
        for rate, weight in zip(band_rates, weights.values())
    )
    has_population = " OR ".join(f"{prefix}{band.denominator} > 0" for band in weights)
    # Round to ten decimal places first to remove floating-point error, so that exact ties round up.
    return f"if({has_population}, round(round({weighted_sum}, 10), 4), NULL)"
