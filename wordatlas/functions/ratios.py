"""Exact comparisons of count ratios, avoiding floating-point error in thresholds and rankings."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, struct

_COUNT_TYPE = "decimal(19,0)"
_RADIX = 2**62


def smoothed_lift(
    n: Column, total: Column, baseline_n: Column, baseline_total: Column
) -> Column:
    """Return the observed share over the baseline share, add-one smoothed for unseen words."""
    return (n / total) / ((baseline_n + 1) / (baseline_total + 1))


def lift_meets_threshold(
    threshold: int, n: Column, total: Column, baseline_n: Column, baseline_total: Column
) -> Column:
    """Check whether :func:`smoothed_lift` is at least ``threshold``, using integer arithmetic."""
    return _decimal_product(n, baseline_total + 1) >= _decimal_product(
        total * threshold, baseline_n + 1
    )


def share_sort_key(n: Column, total: Column) -> Column:
    """Return ``n / total`` to 124 binary places, enough to distinguish any two unequal ratios."""
    scaled = _decimal_product(n, lit(_RADIX))
    divisor = total.cast(_COUNT_TYPE)
    remainder = _decimal_product(scaled % divisor, lit(_RADIX))
    return struct(
        call_function("div", scaled, divisor), call_function("div", remainder, divisor)
    )


def _decimal_product(a: Column, b: Column) -> Column:
    return a.cast(_COUNT_TYPE) * b.cast(_COUNT_TYPE)
