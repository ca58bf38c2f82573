"""Row filters shared by most analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Sort order of a product's price series. The id breaks ties between equal timestamps.
SERIES_ORDER = ("dt", "id")


def filter_not_null(df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a null in any required column. Unlike `dropna`, this allows predicate pushdown."""
    for name in required_cols:
        df = df.where(col(name).isNotNull())
    return df


def filter_valid_prices(df: DataFrame, *required_cols: str) -> DataFrame:
    """Apply `filter_not_null` and require a positive price, as the search service reports missing prices as 0."""
    return filter_not_null(df, *required_cols).where(col("lprice") > 0)
