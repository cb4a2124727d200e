"""Balanced sampling within one task. See Deville and Tillé, "Efficient balanced sampling: the cube method" (2004).

`probs` holds the inclusion probability of each unit. `balancing_vars` has one row per unit and one column per
balancing variable, whose total the sample must reproduce.
"""

from itertools import product

import numpy as np

_TOLERANCE = 1e-9


def find_undecided_units(probs: np.ndarray) -> np.ndarray:
    """Return the indices of units whose inclusion probability is strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray,
    balancing_vars: np.ndarray,
    rng: np.random.Generator,
    max_undecided: int = 0,
) -> np.ndarray:
    """Move probabilities to 0 or 1 until at most max(number of balancing variables, `max_undecided`) are undecided.

    Each step moves forwards or backwards in the null space of the balancing constraints until a unit is decided. The
    direction is drawn so that each unit's expected inclusion probability is preserved. Earlier units are decided first
    where possible, so put the largest units first.
    """
    probs = probs.astype(np.float64)
    while len(undecided := find_undecided_units(probs)) > max(
        balancing_vars.shape[1], max_undecided
    ):
        current = probs[undecided]
        direction = _null_space_direction(balancing_vars[undecided], current)
        forward_step = (
            1 / np.maximum(direction / (1 - current), -direction / current).max()
        )
        backward_step = (
            1 / np.maximum(-direction / (1 - current), direction / current).max()
        )
        current += direction * (
            forward_step
            if rng.random() * (forward_step + backward_step) < backward_step
            else -backward_step
        )
        current[current < _TOLERANCE] = 0
        current[current > 1 - _TOLERANCE] = 1
        probs[undecided] = current
    return probs


def run_landing_phase(probs: np.ndarray, balancing_vars: np.ndarray) -> np.ndarray:
    """Round the few probabilities left undecided by the flight phase, minimising the error in the first total.

    Only roundings whose sample size is less than two units from the expected size are considered. Ties are broken by
    the errors in the remaining totals, then in favour of the rounding that excludes the first unit where they differ.
    """
    undecided = find_undecided_units(probs)

    def compute_cost(rounding: tuple[float, ...]) -> tuple[float, ...]:
        deviation = rounding - probs[undecided]
        return abs(deviation.sum()) >= 2, *np.abs(
            deviation @ balancing_vars[undecided]
        ).round(6)

    rounded = probs.copy()
    rounded[undecided] = min(
        product((0.0, 1.0), repeat=len(undecided)), key=compute_cost
    )
    return rounded


def _null_space_direction(balancing_vars: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Return a direction preserving all totals: the first free unit moves and the rest offset it, variance-weighted."""
    std_dev = np.sqrt(probs * (1 - probs))
    basis = np.linalg.qr(balancing_vars * std_dev[:, None]).Q
    pivot = np.argmax(
        np.square(basis[: balancing_vars.shape[1] + 1]).sum(axis=1) < 1 - 1e-6
    )
    direction = -(basis @ basis[pivot])
    direction[pivot] += 1
    return direction * std_dev
