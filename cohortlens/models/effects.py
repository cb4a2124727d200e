"""A Poisson model with one factor per practice and one per week, estimated by iterative proportional fitting.

Given the week factors, each practice's factor can be computed from its own row, so an iteration needs no join. Only
the week factors, whose number is bounded by the calendar, move between the driver and executors.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.dates import year_week
from cohortlens.functions.expressions import array_literal
from cohortlens.operators.frames import extend, summarise
from cohortlens.operators.placement import materialise
from cohortlens.plans.network import Network
from cohortlens.study import EXACERBATION_RATE

_TOLERANCE = 1e-8
_MAX_PASSES = 2000
_MAX_LOG_JUMP = 5.0
_WORD_BITS = 63


def fit_expected(cells: DataFrame, weeks: range) -> DataFrame:
    """Fit the model and add `expected` to rows of (`practice_id`, `week`, `exposure`, `observed`).

    `expected` is exposure times both factors. Its totals match the observed totals for every practice and every week.
    """
    words = range(len(weeks) // _WORD_BITS + 1)
    bitmaps = (
        f"bit_or(if(slot div {_WORD_BITS} = {word}, shiftleft(1L, slot % {_WORD_BITS}), 0))"
        for word in words
    )
    practices = materialise(
        summarise(
            extend(cells, slot=f"week - {weeks.start}"),
            ["practice_id"],
            cells="collect_list(struct(slot, exposure, observed))",
            total="sum(observed)",
            anchor="min(if(observed > 0, slot, NULL))",
            present=f"array({', '.join(bitmaps)})",
        )
    )
    active_weeks = summarise(
        practices.selectExpr("present", "inline(cells)").where("observed > 0"),
        ["slot"],
        observed="sum(observed)",
        linked=f"array({', '.join(f'bit_or(present[{word}])' for word in words)})",
    ).collect()
    slots = [week.slot for week in active_weeks]
    log_totals = np.log([week.observed for week in active_weeks])
    graph = {
        week.slot: sum(bits << (i * _WORD_BITS) for i, bits in enumerate(week.linked))
        for week in active_weeks
    }
    components = _label_week_components(graph, max(len(weeks), 1))

    def with_expected(log_factors: np.ndarray) -> DataFrame:
        factors = np.zeros(len(components))
        factors[slots] = np.exp(log_factors)
        return _scale_to_practice_totals(practices, components, factors.tolist())

    def evaluate(log_factors: np.ndarray) -> tuple[np.ndarray, float]:
        scaled = with_expected(log_factors)
        week_totals = summarise(
            scaled, ["slot"], fitted="sum(expected)", fit="sum(observed * ln(expected))"
        )
        by_slot = {week.slot: week for week in week_totals.collect()}
        return log_totals - np.log([by_slot[slot].fitted for slot in slots]), sum(
            by_slot[slot].fit for slot in slots
        )

    solution = _solve_fixed_point(evaluate, len(slots)) if slots else np.zeros(0)
    return extend(with_expected(solution), week=f"slot + {weeks.start}").drop("slot")


def practice_week_effects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the observed and expected exacerbation counts for each practice-week.

    The model adjusts for persistent practice effects and network-wide week effects, so residuals show local variation.
    """
    network = Network.open(spark, input_dir)
    cells = network.expected_counts([EXACERBATION_RATE]).selectExpr(
        "week",
        "practice_id",
        f"{EXACERBATION_RATE.denominator} AS exposure",
        f"{EXACERBATION_RATE.numerator} AS observed",
    )
    return fit_expected(cells.where("exposure > 0"), network.weeks).selectExpr(
        f"{year_week('week')} AS year_week",
        "practice_id",
        "exposure AS asthma_patients",
        "observed",
        "expected",
    )


def _label_week_components(graph: dict[int, int], n_weeks: int) -> list[int]:
    """Label weeks by strongly connected component: two share a label if counts can shift both ways between them.

    `graph` maps each week with a nonzero count to a bitmap of all weeks covered by the practices that contribute to
    that count. A practice's expected values must be exactly 0 outside the component that contains its counts. Scaling
    would converge to that limit very slowly, so those cells are excluded up front.
    """
    reachable = dict(graph)
    for via in reachable:
        for week, bits in reachable.items():
            if bits >> via & 1:
                reachable[week] = bits | reachable[via]
    labels = {bits: week for week, bits in reachable.items()}
    return [
        labels[reachable[week]] if week in reachable else -1 for week in range(n_weeks)
    ]


def _scale_to_practice_totals(
    practices: DataFrame, components: list[int], factors: list[float]
) -> DataFrame:
    """Allocate each practice's total to its cells as `expected`, in proportion to exposure times week factor."""
    component_array = array_literal(components)
    factor_array = array_literal(factors)
    weight = f"if({component_array}[cell.slot] = {component_array}[anchor], cell.exposure * {factor_array}[cell.slot], 0D)"
    weighted = extend(practices, weights=f"transform(cells, cell -> {weight})")
    scaled = extend(
        weighted,
        scale="coalesce(try_divide(total, aggregate(weights, 0D, (sum, one) -> sum + one)), 0)",
    )
    return scaled.selectExpr(
        "practice_id", "weights", "scale", "posexplode(cells) AS (position, cell)"
    ).selectExpr("practice_id", "cell.*", "weights[position] * scale AS expected")


def _solve_fixed_point(
    evaluate: Callable[[np.ndarray], tuple[np.ndarray, float]], n_params: int
) -> np.ndarray:
    """Iterate the scaling step to convergence, using Anderson acceleration (Anderson, JACM 12, 1965).

    `evaluate` returns the step and the log-likelihood at a point. If an extrapolation lowers the likelihood, the
    solver falls back to the unaccelerated step, which never does.
    """
    point = np.zeros(n_params)
    step, log_likelihood = evaluate(point)
    iterates, steps = [], []
    for _ in range(_MAX_PASSES):
        if np.abs(step).max() < _TOLERANCE:
            return point
        iterates = [*iterates[-n_params:], point + step]
        steps = [*steps[-n_params:], step]
        coefficients = np.linalg.lstsq(np.diff(steps, axis=0).T, step, rcond=1e-10)[0]
        correction = -np.diff(iterates, axis=0).T @ coefficients
        point = iterates[-1] + correction / max(
            1.0, np.abs(correction).max() / _MAX_LOG_JUMP
        )
        step, new_log_likelihood = evaluate(point)
        if new_log_likelihood < log_likelihood - 1e-12 * abs(log_likelihood):
            point = iterates[-1]
            step, new_log_likelihood = evaluate(point)
            iterates, steps = iterates[-1:], steps[-1:]
        log_likelihood = new_log_likelihood
    raise ArithmeticError(
        f"The week factors did not settle within {_MAX_PASSES} passes"
    )
