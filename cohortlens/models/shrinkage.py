"""Empirical Bayes estimates of practices' rates."""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.dates import year_week
from cohortlens.operators.frames import summarise
from cohortlens.operators.placement import as_lookup
from cohortlens.plans.network import Network
from cohortlens.plans.rates import unpivot_measures


def shrunken_practice_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Shrink each practice's weekly rates toward the network rate, with stronger shrinkage for smaller practices.

    The between-practice variance is estimated per week and measure as the observed variance of the rates
    in excess of the sampling variance.
    """
    network = Network.open(spark, input_dir)
    measures = network.study.measures
    group_cols = ["year_week", "measure"]
    counts = network.expected_counts(measures).selectExpr(
        "*", f"{year_week('week')} AS year_week"
    )
    measure_counts = unpivot_measures(counts, measures).where("denominator > 0")
    group_stats = summarise(
        measure_counts,
        group_cols,
        practices="count(*)",
        patients="sum(denominator)",
        network_rate="sum(numerator) / sum(denominator)",
        squares="sum(numerator / denominator * numerator)",
    )
    prior = group_stats.selectExpr(
        *group_cols,
        "network_rate",
        "network_rate * (1 - network_rate) AS chance",
        "greatest(0, (squares - practices * chance) / patients - network_rate * network_rate) AS true_variance",
    )
    reliability = (
        "coalesce(try_divide(true_variance, true_variance + chance / denominator), 0)"
    )
    shrunken_rate = f"network_rate + (raw_rate - network_rate) * {reliability}"
    return measure_counts.join(as_lookup(prior), group_cols).selectExpr(
        *group_cols,
        "practice_id",
        "denominator",
        "numerator / denominator AS raw_rate",
        "network_rate",
        f"{shrunken_rate} AS shrunken_rate",
    )
