"""Funnel plots with additive over-dispersion, after Spiegelhalter, Statistics in Medicine 24 (2005)."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.dates import year_week
from cohortlens.functions.expressions import case_when
from cohortlens.operators.frames import extend, summarise
from cohortlens.operators.placement import as_lookup
from cohortlens.operators.ranking import number_rows, quantile
from cohortlens.plans.network import Network
from cohortlens.plans.rates import unpivot_measures

# Critical z-value for each pair of control limits, keyed by column suffix.
_LIMITS = {"95": 1.96, "998": 3.09}


def funnel_plot_limits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute 95% and 99.8% control limits for weekly practice rates. `signal` flags rates outside the 99.8% limits.

    Practice rates are over-dispersed, so plain binomial limits would flag most large practices. The limits are widened
    by `between_variance`, which is estimated from z-scores winsorised at the 10th and 90th percentiles so that
    outliers are not masked by their own effect on the variance.
    """
    network = Network.open(spark, input_dir)
    measures = network.study.measures
    group_cols = ["week", "measure"]
    measure_counts = unpivot_measures(
        network.expected_counts(measures), measures
    ).where("denominator > 0")
    pooled_rates = as_lookup(
        summarise(
            measure_counts, group_cols, network_rate="sum(numerator) / sum(denominator)"
        )
    )
    bernoulli_variance = "(network_rate * (1 - network_rate))"
    z_scores = measure_counts.join(pooled_rates, group_cols).selectExpr(
        *group_cols,
        "practice_id",
        "denominator",
        "numerator / denominator AS rate",
        "network_rate",
        f"coalesce((rate - network_rate) * sqrt(try_divide(denominator, {bernoulli_variance})), 0) AS z",
    )
    ranked = number_rows(z_scores, group_cols, ["z", "practice_id"])
    winsor_bounds = as_lookup(
        summarise(
            ranked, group_cols, lowest=quantile("z", 0.1), highest=quantile("z", 0.9)
        )
    )
    dispersion_stats = summarise(
        extend(
            ranked.join(winsor_bounds, group_cols),
            weight=f"try_divide(denominator, {bernoulli_variance})",
        ),
        group_cols,
        practices="count(*)",
        dispersion="avg(pow(least(greatest(z, lowest), highest), 2))",
        information="sum(weight) - sum(weight * weight) / sum(weight)",
    )
    tau_sq = "if(practices > 1, greatest(0, (practices * dispersion - (practices - 1)) / information), 0)"
    dispersion_stats = as_lookup(
        dispersion_stats.selectExpr(
            *group_cols, "dispersion", f"{tau_sq} AS between_variance"
        )
    )
    standard_error = f"sqrt({bernoulli_variance} / denominator + between_variance)"
    limit_exprs = [
        f"least(greatest(network_rate {sign} {z_value}D * {standard_error}, 0), 1) AS {side}_{level}"
        for level, z_value in _LIMITS.items()
        for side, sign in (("lower", "-"), ("upper", "+"))
    ]
    return ranked.join(dispersion_stats, group_cols).selectExpr(
        f"{year_week('week')} AS year_week",
        "measure",
        "practice_id",
        "denominator",
        "rate",
        "network_rate",
        "dispersion",
        "between_variance",
        *limit_exprs,
        f"{case_when({'high': 'rate > upper_998', 'low': 'rate < lower_998'}, 'within')} AS signal",
    )
