"""Shared model utilities: the holdout split and order-independent sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Products whose ID is divisible by this are held out of training for model evaluation.
HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether the row's product is in the holdout set."""
    return col("product_id") % HOLDOUT_MODULUS == 0


def deterministic_sum(value: Column) -> Column:
    """Sum a column in fixed point so that, unlike a sum of doubles, the result is independent of row order."""
    return F.sum(value.cast("decimal(28,9)")).cast("double")
