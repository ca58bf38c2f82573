"""Time-of-day analysis of when prices are lowest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    hour,
    rank,
    shiftright,
    size,
    sort_array,
)

from pricetide.functions.times import MARKET_ZONE, to_local_time
from pricetide.operators.filters import SERIES_ORDER, filter_valid_prices
from pricetide.scaling.picks import last_per_key

# Minimum number of hours with a price for a product's day to be included.
MIN_HOURS = 12


def cheapest_hours(
    observations: DataFrame, zone: str = MARKET_ZONE, min_hours: int = MIN_HOURS
) -> DataFrame:
    """Count hourly closing prices below and above the product's daily median, per keyword and local `hour_of_day`.

    Each product is compared with its own median, so expensive products carry no extra weight. `net_cheaper` is the
    fraction below minus the fraction above, and `hour_rank` is 1 for the keyword's cheapest hours.
    """
    local_time = to_local_time(col("dt"), zone)
    prices = filter_valid_prices(observations, "product_id", "keyword").select(
        "product_id", "keyword", "lprice", *SERIES_ORDER
    )
    prices = prices.withColumns(
        {"day": local_time.cast("date"), "hour_of_day": hour(local_time)}
    )
    # Deduplicating by hour leaves at most 24 rows per product and day, however often it was observed.
    hourly_closes = last_per_key(
        prices, ["product_id", "day", "hour_of_day"], SERIES_ORDER
    )
    daily_prices = sort_array(
        collect_list("lprice").over(Window.partitionBy("product_id", "day"))
    )
    eligible_closes = hourly_closes.withColumn("of_day", daily_prices).where(
        size("of_day") >= min_hours
    )
    # No price lies between the day's two middle values, so the median needs no interpolation.
    median_low, median_high = (
        get("of_day", shiftright(size("of_day") - offset, 1)) for offset in (1, 0)
    )
    hourly_stats = eligible_closes.groupBy("keyword", "hour_of_day").agg(
        count("*").alias("n_rows"),
        count_distinct("product_id").alias("n_products"),
        count_if(col("lprice") < median_high).alias("n_cheaper"),
        count_if(col("lprice") > median_low).alias("n_dearer"),
    )
    hourly_stats = hourly_stats.withColumn(
        "net_cheaper", (col("n_cheaper") - col("n_dearer")) / col("n_rows")
    )
    return hourly_stats.withColumn(
        "hour_rank",
        rank().over(Window.partitionBy("keyword").orderBy(desc("net_cheaper"))),
    )
