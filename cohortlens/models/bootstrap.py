"""Bootstrap confidence intervals for the reliever-to-preventer ratio."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, udf

from cohortlens.functions.dates import iso_year
from cohortlens.operators.frames import extend, summarise
from cohortlens.operators.placement import materialise, repartition_for_fanout
from cohortlens.operators.spans import explode_weeks
from cohortlens.plans.network import Network, Topic

MIN_PATIENTS = 10
_REPLICATES_PER_BATCH = 100


def bootstrap_ratios(
    histogram: DataFrame, group_cols: Sequence[str], seed: int, replicates: int
) -> DataFrame:
    """Return one `ratio` per group and replicate, resampling patients with replacement at the original group size.

    `histogram` counts each group's `patients` by `relievers` and `preventers`, so the calendar bounds its cell count.
    Each replicate is one multinomial draw over the cells, so its cost does not grow with the number of patients.
    Batches of replicates are distributed across tasks and seeded individually, which makes task retries deterministic.
    """

    @udf("array<double>", useArrow=True)
    def sample_ratios(
        cells: list[list[int]], batch_seed: int, count: int
    ) -> list[float]:
        relievers, preventers, patients = np.array(list(cells)).T
        draws = np.random.default_rng(batch_seed % 2**64).multinomial(
            patients.sum(), patients / patients.sum(), count
        )
        return (draws @ relievers / (draws @ preventers)).tolist()

    grouped = summarise(
        histogram,
        group_cols,
        cells="sort_array(collect_list(array(relievers, preventers, patients)))",
    )
    batches = extend(
        grouped, done=f"explode(sequence(0, {replicates - 1}, {_REPLICATES_PER_BATCH}))"
    )
    batches = extend(
        repartition_for_fanout(batches, *group_cols, "done"),
        batch_seed=f"xxhash64({seed}L, {', '.join(group_cols)}, done)",
        due=f"least({_REPLICATES_PER_BATCH}, {replicates} - done)",
    )
    return batches.select(
        *group_cols, explode(sample_ratios("cells", "batch_seed", "due")).alias("ratio")
    )


def bootstrap_ratio_bounds(
    patients: DataFrame,
    group_cols: Sequence[str],
    seed: int = 0,
    replicates: int = 1000,
) -> DataFrame:
    """Compute each group's `patients` count, `ratio` of total relievers to preventers, and 95% percentile interval.

    The input must have one row per group and patient.
    """
    histogram = materialise(
        summarise(
            patients, [*group_cols, "relievers", "preventers"], patients="count(*)"
        )
    )
    ratio = "sum(relievers * patients) / sum(preventers * patients)"
    totals = summarise(histogram, group_cols, patients="sum(patients)", ratio=ratio)
    eligible = histogram.join(
        totals.where(f"patients >= {MIN_PATIENTS}"), list(group_cols), "left_semi"
    )
    bounds = summarise(
        bootstrap_ratios(eligible, group_cols, seed, replicates),
        group_cols,
        lci="percentile_disc(0.025) WITHIN GROUP (ORDER BY ratio)",
        uci="percentile_disc(0.975) WITHIN GROUP (ORDER BY ratio)",
    )
    return totals.join(bounds, list(group_cols), "left")


def bootstrap_ratio_interval(
    spark: SparkSession, input_dir: str, seed: int = 0
) -> DataFrame:
    """Compute each practice's yearly reliever-to-preventer ratio with a patient-level bootstrap interval.

    Unlike the published interval, this does not assume a normal distribution. The bounds are null for groups with
    fewer than ten patients.
    """
    spans = (
        Network.open(spark, input_dir)
        .patient_spans(Topic.INHALERS)
        .where("relievers IS NOT NULL")
    )
    group_cols = ["practice_id", "iso_year"]
    patients = summarise(
        extend(explode_weeks(spans), iso_year=iso_year("week")),
        [*group_cols, "patient_id"],
        relievers="sum(relievers)",
        preventers="sum(preventers)",
    )
    return bootstrap_ratio_bounds(patients, group_cols, seed)
