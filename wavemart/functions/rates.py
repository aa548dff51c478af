"""SQL expressions for percentages, means and changes with exact rounding.

Floating-point error can round ties the wrong way: 23 of 160 is exactly 14.375%, but
``23 / 160 * 100`` evaluates to slightly less. These expressions round using integer arithmetic
and convert to double as the last step.
"""

from wavemart.functions.sql import literal


def _rounded_quotient(dividend: str, divisor: str, factor: int, digits: int) -> str:
    """Compute ``factor * dividend / divisor`` for non-negative integers, rounded half up."""
    scale = 10**digits
    return (
        f"CASE WHEN {divisor} > 0 THEN "
        f"(({2 * factor * scale}L * {dividend} + {divisor}) DIV (2L * {divisor})) / {scale}D END"
    )


def percentage(
    numerator: str,
    denominator: str,
    digits: int | None = 2,
    on_zero: float | None = None,
) -> str:
    """Compute ``100 * numerator / denominator`` for counts, or ``on_zero`` for a zero denominator.

    With ``digits=None`` the result is not rounded and the arguments may be fractional.
    """
    if digits is None:
        pct_expr = f"CASE WHEN ({denominator}) > 0 THEN 100D * ({numerator}) / ({denominator}) END"
    else:
        pct_expr = _rounded_quotient(f"({numerator})", f"({denominator})", 100, digits)
    return (
        pct_expr
        if on_zero is None
        else f"coalesce({pct_expr}, {literal(float(on_zero))})"
    )


def rounded_mean(total: str, count: str, digits: int = 1) -> str:
    """Divide an integer total by a count, rounding half away from zero."""
    abs_total = f"abs(CAST({total} AS DECIMAL(20, 0)))"
    return _apply_sign(
        _rounded_quotient(abs_total, f"({count})", 1, digits), f"({total})"
    )


def delta_pp(current: str, previous: str, digits: int = 2) -> str:
    """Compute the percentage-point difference between two already rounded percentages."""
    return f"({_to_scaled_integer(current, digits)} - {_to_scaled_integer(previous, digits)}) / {10**digits}D"


def relative_change(current: str, previous: str, digits: int = 2) -> str:
    """Compute the percent change between two rounded percentages, or null if ``previous`` is 0."""
    baseline = _to_scaled_integer(previous, digits)
    delta = f"({_to_scaled_integer(current, digits)} - {baseline})"
    return _apply_sign(_rounded_quotient(f"abs({delta})", baseline, 100, digits), delta)


def _to_scaled_integer(rounded_value: str, digits: int) -> str:
    return f"CAST(rint(({rounded_value}) * {10**digits}) AS BIGINT)"


def _apply_sign(magnitude: str, signed_value: str) -> str:
    # Adding zero normalises -0.0 to 0.0.
    return f"(signum({signed_value}) * {magnitude} + 0D)"
