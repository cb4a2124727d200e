"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import DataFrame

from cohortlens.functions.expressions import recode
from cohortlens.operators.frames import extend, so_far, summarise

# Each tier (a log-scale histogram bin of row hashes) holds about 1% more rows than the previous one.
_TIERS_PER_DOUBLING = 64


def bounded_sample(
    df: DataFrame,
    max_rows: int,
    *,
    size: str = "0",
    max_size: int = 1,
    stratum: str = "0",
) -> DataFrame:
    """Sample at most `max_rows` distinct rows per `stratum`, stopping once their total `size` reaches `max_size`.

    Rows are selected by content hash, so the sample is independent of row order and partitioning, and duplicates do
    not make a row more likely to be selected. The cutoff comes from a histogram of the hashes, which avoids sorting
    the rows. Strata are a model's classes, so few are expected. Rows with a null stratum are excluded.
    """
    hashed_df = extend(
        df,
        stratum=stratum,
        draw=f"shiftrightunsigned(xxhash64({', '.join(df.columns)}), 1)",
    )
    histogram_df = summarise(
        extend(
            hashed_df.selectExpr(
                "stratum", "draw", f"bigint({size}) AS size"
            ).distinct(),
            tier=f"floor(log2(draw + 1D) * {_TIERS_PER_DOUBLING})",
        ),
        ["stratum", "tier"],
        members="count(*)",
        size="sum(size)",
        last_draw="max(draw)",
    )
    window = so_far(["stratum"], "tier")
    histogram_df = extend(
        histogram_df,
        fits=f"sum(members) {window} <= {max_rows} AND sum(size) {window} - size < {max_size}",
    )
    cutoffs = dict(
        summarise(
            histogram_df.where("fits"), ["stratum"], last_draw="max(last_draw)"
        ).collect()
    )
    within_cutoff = f"draw <= {recode('stratum', cutoffs)}" if cutoffs else "false"
    return hashed_df.where(within_cutoff).select(*df.columns).distinct()
