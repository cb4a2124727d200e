"""SQL expressions for rates, confidence intervals and standard deviations."""

Z_95 = "1.96D"

# Published metrics have eight decimal places, so one fixed-point unit is 1e-8.
_FIXED_POINT_SCALE = "1e8"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is zero or null."""
    return f"try_divide(double({numerator}), {denominator})"


def scaled_quotient(numerator: str, denominator: str) -> str:
    """Return the quotient of two counts in whole units of 1e-8. Scaling before dividing keeps rounding ties exact."""
    return f"floor({safe_divide(f'{numerator} * {_FIXED_POINT_SCALE}', denominator)} + 0.5D)"


def rounded_quotient(numerator: str, denominator: str) -> str:
    """Return the quotient of two counts, rounded half up to eight decimal places."""
    return f"({scaled_quotient(numerator, denominator)} / {_FIXED_POINT_SCALE})"


def wilson_bounds(proportion: str, sample_size: str) -> tuple[str, str]:
    """Return the 95% score interval of a proportion (Wilson, JASA 22, 1927), rounded to eight decimal places.

    Both bounds are null if the sample is empty or the proportion is outside [0, 1].
    """
    p, n = f"({proportion})", f"double({sample_size})"
    z_squared = f"({Z_95} * {Z_95})"
    centre = f"{p} + {z_squared} / (2 * {n})"
    margin = f"{Z_95} * sqrt({p} * (1 - {p}) / {n} + {z_squared} / (4 * {n} * {n}))"
    lower, upper = (
        f"if({n} > 0 AND {p} >= 0 AND {p} <= 1, "
        f"floor(({centre} {sign} {margin}) / (1 + {z_squared} / {n}) * {_FIXED_POINT_SCALE} + 0.5D) / {_FIXED_POINT_SCALE}, NULL)"
        for sign in "-+"
    )
    return lower, upper


def normal_bounds(estimate: str, stddev: str, sample_size: str) -> tuple[str, str]:
    """Return the unclipped 95% normal confidence interval of a mean, rounded half up to eight decimal places.

    A bound can be an exact decimal tie, so it is first rounded to 14 places to remove floating-point error.
    """
    margin = safe_divide(f"{Z_95} * {stddev}", f"sqrt({sample_size})")
    lower, upper = (f"round(round({estimate} {sign} {margin}, 14), 8)" for sign in "-+")
    return lower, upper


def stddev_from_moments(count: str, total: str, sum_squares: str) -> str:
    """Return the sample standard deviation, to eight decimal places, of values stored in units of 1e-8.

    `total` and `sum_squares` are exact decimal sums. The sum of squares is centred on the integer part of the mean
    before any cast to double, so identical values give exactly 0. Fewer than two values give null.
    """
    n = f"if({count} > 1, {count}, NULL)"
    remainder = f"(({total}) % {n})"
    centred_sum_squares = (
        f"({sum_squares}) - (({total}) div {n}) * (({total}) + {remainder})"
    )
    variance = (
        f"(double({centred_sum_squares}) - pow({remainder}, 2) / {n}) / ({n} - 1)"
    )
    return f"(floor(sqrt({variance}) + 0.5D) / {_FIXED_POINT_SCALE})"
