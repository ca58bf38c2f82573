"""Price change metrics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, signum, try_divide, when

# A price counts as a drop when it is at most this fraction of the baseline price.
DROP_RATIO = 0.8


def has_dropped(price: Column, baseline: Column, ratio: float = DROP_RATIO) -> Column:
    """Return whether the price is at most `ratio` times the baseline."""
    return price <= baseline * ratio


def percent_of(part: Column, base: Column) -> Column:
    """Return `part` as an unrounded percentage of `base`, or null if `base` is 0."""
    return try_divide(part, base) * 100


def change_rate(price: Column, previous: Column) -> Column:
    """Return `(price - previous) / previous`. The result is infinite for a change from 0, and null if both are 0."""
    return when(previous != 0, (price - previous) / previous).when(
        (previous == 0) & (price != 0), signum(price) * math.inf
    )


def price_change(
    first_price: Column, last_price: Column, digits: int | None = None
) -> dict[str, Column]:
    """Return the `price_diff` and `price_diff_pct` columns for the change from the first price to the last.

    If `digits` is set, the percentage is prepared for reporting: rounded half to even, and 0 instead of
    null when the first price is 0.
    """
    percent = percent_of(last_price - first_price, first_price)
    if digits is not None:
        percent = coalesce(rint(percent * 10**digits) / 10**digits, lit(0.0))
    return {"price_diff": last_price - first_price, "price_diff_pct": percent}


def drop_metrics(
    name: str, baseline: Column, last_price: Column, fall_is_negative: bool = False
) -> dict[str, Column]:
    """Return the `<name>` and `<name>_pct` columns for the drop from `baseline` to the last price."""
    amount = last_price - baseline if fall_is_negative else baseline - last_price
    return {name: amount, f"{name}_pct": percent_of(amount, baseline)}


def relative_price_change(price: Column, previous: Column) -> Column:
    """Return the absolute change as a fraction of `previous`: 0 if `previous` is null, and null if it is 0."""
    return when(previous.isNull(), 0.0).otherwise(
        try_divide(F.abs(price - previous), previous)
    )
