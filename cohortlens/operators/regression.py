"""Grouped least-squares regression for many short series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlens.operators.frames import extend, over


def with_residuals(
    df: DataFrame,
    series_cols: Sequence[str],
    target: str,
    regressors: Sequence[str],
    training: str,
) -> DataFrame:
    """Add `residual`, the target minus its least-squares prediction, fitted per series on rows matching `training`.

    Each regressor in turn is projected out of the later ones and the target (modified Gram-Schmidt).
    All steps are window sums over one partitioning, so keep series short, such as one row per week.
    """
    terms = [f"term_{i}" for i in range(len(regressors))]
    initial_exprs = {
        name: f"double({expr})"
        for name, expr in zip([*terms, "residual"], [*regressors, target])
    }
    df = extend(df, **initial_exprs)

    def dot_product(left: str, right: str) -> str:
        return f"sum(if({training}, {left} * {right}, 0)) {over(series_cols)}"

    for next_index, term in enumerate(terms, start=1):
        orthogonalised_exprs = {
            name: f"{name} - {term} * coalesce(try_divide({dot_product(term, name)}, {dot_product(term, term)}), 0)"
            for name in [*terms[next_index:], "residual"]
        }
        df = extend(df, **orthogonalised_exprs)
    return df.drop(*terms)
