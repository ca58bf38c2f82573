"""Time series transformations and summaries of each product's price history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    regr_slope,
    sequence,
    struct,
    try_divide,
    when,
)

from pricetide.functions.prices import percent_of
from pricetide.functions.times import (
    DAY,
    HOUR,
    MARKET_ZONE,
    local_date,
    periods_between,
    truncate_time,
    time_literal,
)
from pricetide.operators.filters import (
    SERIES_ORDER,
    filter_not_null,
    filter_valid_prices,
)
from pricetide.operators.signals import DESCRIPTION_COLUMNS
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.joins import prepare_lookup, matching
from pricetide.scaling.medians import grouped_median
from pricetide.scaling.picks import collect_scalar
from pricetide.scaling.series import Series, WindowAggregate
from pricetide.scaling.variants import get_latest_variants

MIN_HISTORY = 12
OUTLIER_FACTOR = 3

# A slope smaller than this, in won per day, is rounding noise.
_FLAT_SLOPE_TOLERANCE = 1e-6


def first_price() -> Column:
    """Return an aggregate expression for the group's earliest price."""
    return min_by("lprice", struct(*SERIES_ORDER))


def last_price() -> Column:
    """Return an aggregate expression for the group's latest price."""
    return max_by("lprice", struct(*SERIES_ORDER))


def hourly_prices(df: DataFrame, *keys: str) -> DataFrame:
    """Return `(keys, hour_start, lprice)` with each key's latest price in every hour that has data."""
    return df.groupBy(*keys, truncate_time(col("dt"), HOUR).alias("hour_start")).agg(
        last_price().alias("lprice")
    )


def product_descriptions(observations: DataFrame) -> DataFrame:
    """Return each product's distinct descriptions with first and last seen times, flagging the current one."""
    valid_rows = filter_not_null(observations, "product_id")
    key_cols = ["product_id", *DESCRIPTION_COLUMNS]
    agg_exprs = (
        count("*").alias("n_rows"),
        F.min("dt").alias("first_seen"),
        F.max("dt").alias("dt"),
    )
    descriptions = pin(valid_rows.groupBy(*key_cols).agg(*agg_exprs))
    current = get_latest_variants(
        descriptions.select(*key_cols, "dt"), valid_rows, "product_id", SERIES_ORDER
    )
    # The join key includes the full description, so a product with many descriptions does not cause skew.
    current = current.select(struct(*key_cols).alias("current")).hint("merge")
    return descriptions.join(
        current, struct(*key_cols) == col("current"), "left"
    ).select(
        *key_cols,
        "n_rows",
        "first_seen",
        col("dt").alias("last_seen"),
        col("current").isNotNull().alias("is_current"),
    )


def price_spells(warehouse: DataFrame) -> DataFrame:
    """Collapse a product's consecutive rows at the same price into one interval, valid until the next one starts."""
    is_run_end = ~col("lprice").eqNullSafe(col("next.lprice"))
    series = warehouse_series(filter_not_null(warehouse, "productid", "lprice"))
    return group_into_runs(series, is_run_end, "spell_no").agg(
        F.min("lprice").alias("lprice"),
        count("*").alias("n_rows"),
        F.min("dt").alias("valid_from"),
        F.max("dt").alias("last_seen"),
        F.max(when(is_run_end, col("next.dt"))).alias("valid_to"),
    )


def time_weighted_prices(
    warehouse: DataFrame, max_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Compute each product's time-weighted and row-weighted mean prices, and its share of time at the peak price.

    The row-weighted mean is biased toward hours in which a product was listed under many keywords or loaded
    twice. The time-weighted mean weights each observation by the time until the next, capped at `max_gap`; any
    excess counts as `hours_unseen` and has no price. Products observed at only one timestamp are omitted.
    """
    tick = timedelta.resolution
    ticks_to_next = coalesce(periods_between(col("dt"), col("next.dt"), tick), lit(0))
    capped_ticks = least(ticks_to_next, lit(max_gap // tick))
    price_levels = warehouse_series(
        filter_valid_prices(warehouse, "productid")
    ).rows.groupBy("productid", "lprice")
    price_levels = price_levels.agg(
        F.sum(capped_ticks).alias("held"),
        F.sum(ticks_to_next - capped_ticks).alias("away"),
        count("*").alias("n_rows"),
    )
    price = col("lprice").cast("double")
    total_ticks = F.sum("held")
    products = price_levels.groupBy("productid").agg(
        (total_ticks / (HOUR / tick)).alias("hours_observed"),
        (F.sum("away") / (HOUR / tick)).alias("hours_unseen"),
        try_divide(F.sum(price * col("held")), total_ticks).alias("mean_by_time"),
        (F.sum(price * col("n_rows")) / F.sum("n_rows")).alias("mean_by_rows"),
        F.max("lprice").alias("max_price"),
        try_divide(max_by("held", "lprice"), total_ticks).alias("share_at_peak"),
    )
    return products.where(col("hours_observed") > 0)


def warehouse_series(warehouse: DataFrame) -> Series:
    """Build an ordered price series per warehouse product, with the following row's time and price as `next`."""
    series = Series.of(
        warehouse.select("productid", *SERIES_ORDER, "lprice"),
        ["productid"],
        SERIES_ORDER,
    )
    return series.neighbours(after=1, next=lead(struct("dt", "lprice")).over)


def group_into_runs(
    series: Series, is_run_end: Column, run_number_col: str
) -> GroupedData:
    """Group a series into consecutive runs, numbered from 1, each ending at a row where `is_run_end` is true."""
    end_flag = is_run_end.cast("bigint")
    running_counts = series.totals(n_ended=WindowAggregate(F.sum, end_flag)).rows
    return running_counts.groupBy(
        *series.keys, (col("n_ended") - end_flag + 1).alias(run_number_col)
    )


def daily_price_bars(warehouse: DataFrame, time_zone: str = MARKET_ZONE) -> DataFrame:
    """Compute open, high, low and close (OHLC) prices per product and local day, with the previous day's close."""
    bars = (
        filter_valid_prices(warehouse, "productid")
        .groupBy("productid", local_date(col("dt"), time_zone).alias("day"))
        .agg(
            first_price().alias("open_price"),
            F.max("lprice").alias("high_price"),
            F.min("lprice").alias("low_price"),
            last_price().alias("close_price"),
            avg("lprice").alias("mean_price"),
            count("*").alias("n_rows"),
        )
    )
    return bars.withColumn("prev_close", previous_day_value("close_price", "productid"))


def previous_day_value(column: str, *keys: str) -> Column:
    """Return the column's value on the previous calendar day, or null if missing. Expects one row per key and `day`."""
    window = Window.partitionBy(*keys).orderBy("day")
    return when(datediff("day", lag("day").over(window)) == 1, lag(column).over(window))


def hourly_price_grid(observations: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Resample prices hourly between each product's first and last observation, forward-filling up to `max_age_hours`."""
    observed = hourly_prices(
        filter_valid_prices(observations, "product_id"), "product_id"
    )
    hour = col("hour_start")
    next_hour = lead(hour).over(Window.partitionBy("product_id").orderBy(hour))
    gap_hours = coalesce(periods_between(hour, next_hour, HOUR) - 1, lit(0))
    with_fill_limit = observed.withColumn(
        "reach", least(gap_hours, lit(max_age_hours)).cast("int")
    )
    grid = with_fill_limit.withColumn("age_hours", explode(sequence(lit(0), "reach")))
    grid_hour = hour + lit(HOUR) * col("age_hours")
    return grid.select(
        "product_id", grid_hour.alias("hour_start"), "lprice", "age_hours"
    )


def staged_price_moves(staged: DataFrame, warehouse: DataFrame) -> DataFrame:
    """As-of join each staged offer to the latest warehouse price strictly before it.

    Probe rows and prices are sorted into one series per product, which avoids joining each offer to a full history.
    """
    probes = filter_not_null(staged, "productid").select("productid", "dt").distinct()
    history = matching(
        filter_not_null(warehouse, "lprice"),
        prepare_lookup(probes.select("productid").distinct()),
        "productid",
    )
    # Probe rows have a null id, so they sort before prices with the same timestamp.
    timeline = history.select("productid", *SERIES_ORDER, "lprice").unionByName(
        probes, allowMissingColumns=True
    )
    is_probe = col("id").isNull()
    as_of_prices = (
        Series.pinned(timeline, ["productid"], SERIES_ORDER)
        .totals(
            known=WindowAggregate(
                F.max, when(~is_probe, struct(*SERIES_ORDER, "lprice"))
            )
        )
        .rows.where(is_probe)
        .select(
            "productid",
            "dt",
            col("known.dt").alias("known_dt"),
            col("known.lprice").alias("known_price"),
        )
    )
    offers = staged.select("productid", "dt", "keyword", "lprice").join(
        prepare_lookup(as_of_prices), ["productid", "dt"], "left"
    )
    return offers.withColumn("price_diff", col("lprice") - col("known_price"))


def price_trends(observations: DataFrame, min_rows: int = MIN_HISTORY) -> DataFrame:
    """Compute the least-squares slope of each product's price, per day and as a percentage of its mean."""
    valid_prices = filter_valid_prices(observations, "product_id")
    # Measure days from the table's earliest timestamp to preserve floating-point precision.
    origin = time_literal(collect_scalar(valid_prices, F.min("dt")))
    elapsed_days = periods_between(origin, col("dt"), timedelta.resolution) / (
        DAY / timedelta.resolution
    )
    fitted = valid_prices.groupBy("product_id").agg(
        count("*").alias("n_rows"),
        avg("lprice").alias("mean_price"),
        regr_slope("lprice", elapsed_days).alias("slope"),
        (F.min("dt") < F.max("dt")).alias("spans_time"),
    )
    slope = when(F.abs("slope") >= _FLAT_SLOPE_TOLERANCE, col("slope")).otherwise(0.0)
    trends = fitted.where(col("spans_time") & (col("n_rows") >= min_rows))
    rates = {
        "slope_per_day": slope,
        "pct_per_day": percent_of(slope, col("mean_price")),
    }
    return trends.withColumns(rates).drop("slope", "spans_time")


def price_outliers(
    warehouse: DataFrame, factor: float = OUTLIER_FACTOR, min_rows: int = MIN_HISTORY
) -> DataFrame:
    """Return rows whose price is above or below their product's median by a factor of at least `factor`."""
    valid_prices = filter_valid_prices(warehouse, "productid").select(
        "id", "productid", "dt", "lprice"
    )
    medians = grouped_median(
        valid_prices,
        ["productid"],
        "lprice",
        "median_price",
        low=F.min("lprice"),
        high=F.max("lprice"),
    )
    median = col("median_price")

    def classify_outlier(price: Column) -> Column:
        return when(price >= median * factor, "high").when(
            price * float(factor) <= median, "low"
        )

    # Few products have any outliers, so filtering to those keeps the lookup side of the join small.
    has_outlier = (
        classify_outlier(col("low")).isNotNull()
        | classify_outlier(col("high")).isNotNull()
    )
    outlier_products = medians.where((col("n_rows") >= min_rows) & has_outlier)
    classified = valid_prices.join(
        prepare_lookup(outlier_products.select("productid", median)), "productid"
    ).select(
        *valid_prices.columns,
        median,
        (col("lprice") / median).alias("ratio"),
        classify_outlier(col("lprice")).alias("side"),
    )
    return filter_not_null(classified, "side")
