"""Build the product mart: a lifetime price summary of every warehouse product whose price has changed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from pricetide import schemas
from pricetide.functions.numbers import exact_sum, truncated_mean
from pricetide.functions.prices import DROP_RATIO, has_dropped, price_change
from pricetide.functions.text import strip_tags
from pricetide.functions.times import MARKET_ZONE, to_local_time
from pricetide.operators.filters import SERIES_ORDER, filter_not_null
from pricetide.operators.normalize import union_batches
from pricetide.scaling.joins import prepare_lookup


def find_changed_products(warehouse: DataFrame) -> DataFrame:
    """Return the ids of products with at least two distinct prices."""
    change_flags = (
        filter_not_null(warehouse, "productid")
        .groupBy("productid")
        .agg((F.min("lprice") < F.max("lprice")).alias("moved"))
    )
    return change_flags.where("moved").select("productid")


def get_changed_price_history(warehouse: DataFrame) -> DataFrame:
    """Return all warehouse rows for products whose price has changed."""
    return warehouse.join(
        prepare_lookup(find_changed_products(warehouse)), "productid", "left_semi"
    ).select(*warehouse.columns)


def first_last_price_aggs() -> list[Column]:
    """Return aggregates for the `first` and `last` price with timestamps. `last` also includes product attributes."""
    return [
        F.min(struct(*SERIES_ORDER, "lprice")).alias("first"),
        F.max(
            struct(*SERIES_ORDER, "lprice", "title", "link", "keyword", "keyword_type")
        ).alias("last"),
    ]


def min_max_price_aggs() -> list[Column]:
    """Return aggregates for the `lowest` and `highest` price, each with the time it was last observed."""
    return [
        F.max(struct((-col("lprice")).alias("cheapness"), "dt", "lprice")).alias(
            "lowest"
        ),
        F.max(struct("lprice", "dt")).alias("highest"),
    ]


def aggregate_lifetime_prices(warehouse: DataFrame) -> DataFrame:
    """Compute the aggregates the mart needs for every product, whether or not its price changed.

    This is a single aggregation that does not depend on row order, so it also runs on a stream.
    """
    return summarize_prices(filter_not_null(warehouse, "productid"))


def summarize_prices(warehouse: DataFrame) -> DataFrame:
    """Aggregate like `aggregate_lifetime_prices`, with an extra row for offers with a null product id."""
    totals = [exact_sum(col("lprice")).alias("price_sum"), count("*").alias("n_rows")]
    by_product = filter_not_null(warehouse, "lprice").groupBy("productid")
    return by_product.agg(*first_last_price_aggs(), *min_max_price_aggs(), *totals)


def merge_lifetime_prices(*partial_aggs: DataFrame) -> DataFrame:
    """Merge partial results of `aggregate_lifetime_prices`. Extra columns are treated as counts and summed."""
    combined = union_batches(*partial_aggs)
    merge_funcs = {
        "first": F.min,
        "last": F.max,
        "lowest": F.max,
        "highest": F.max,
        "price_sum": exact_sum,
    }
    agg_exprs = (
        merge_funcs.get(name, F.sum)(col(name)).alias(name)
        for name in combined.drop("productid").columns
    )
    return combined.groupBy("productid").agg(*agg_exprs)


def build_mart_rows(lifetime_prices: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Build mart rows from `aggregate_lifetime_prices`, converting times to `zone` and stripping tags from titles."""
    first, last, lowest, highest = (
        col(name) for name in ("first", "last", "lowest", "highest")
    )
    mart_columns = {
        "title": strip_tags(last.title),
        "dt": to_local_time(last.dt, zone),
        "link": last.link,
        "keyword": last.keyword,
        "keyword_type": last.keyword_type,
        "first_price": first.lprice,
        "first_price_dt": to_local_time(first.dt, zone),
        "last_price": last.lprice,
        "min_price": lowest.lprice,
        "min_price_dt": to_local_time(lowest.dt, zone),
        "max_price": highest.lprice,
        "max_price_dt": to_local_time(highest.dt, zone),
        "avg_price": truncated_mean(col("price_sum"), col("n_rows")),
        **price_change(first.lprice, last.lprice, digits=2),
    }
    return (
        lifetime_prices.where(lowest.lprice < highest.lprice)
        .withColumns(mart_columns)
        .select(*schemas.MART.names)
    )


def price_mart(warehouse: DataFrame, zone: str = MARKET_ZONE) -> DataFrame:
    """Build the mart from warehouse history in one scan and one pre-aggregated shuffle. Zero prices are included."""
    return build_mart_rows(aggregate_lifetime_prices(warehouse), zone)


def filter_price_drops(mart: DataFrame, ratio: float = DROP_RATIO) -> DataFrame:
    """Return mart rows whose last price is at most `ratio` times their maximum or average price."""
    last_price = col("last_price")
    return mart.where(
        has_dropped(last_price, col("max_price"), ratio)
        | has_dropped(last_price, col("avg_price"), ratio)
    )


def label_upsert_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add an `action` column (inserted, updated or kept) to `after` by comparing it with the mart `before` the upsert."""
    old_rows = before.select("productid", struct(*after.columns).alias("old"))
    action = when(col("old").isNull(), "inserted").when(
        col("old") == struct(*after.columns), "kept"
    )
    return (
        after.join(old_rows, "productid", "left")
        .withColumn("action", action.otherwise("updated"))
        .drop("old")
    )


def compute_daily_price_states(
    new_rows: DataFrame, previous_states: DataFrame
) -> DataFrame:
    """Compute each product's cumulative price aggregates for each of its load days in `new_rows`.

    `previous_states` holds the latest prior result per product, which summarizes all its earlier rows.
    `changed_on` is the load day on which the product first had two distinct prices.
    """
    row_states = filter_not_null(new_rows, "productid", "lprice").select(
        "productid",
        col("inserted_at").cast("date").alias("load_day"),
        lit(1).alias("n_rows"),
        *(
            col("lprice").alias(name)
            for name in ("price_sum", "min_price", "max_price")
        ),
        *(struct(*SERIES_ORDER, "lprice").alias(name) for name in ("first", "last")),
    )
    daily = row_states.groupBy("productid", "load_day").agg(
        *_merge_aggs(), lit(True).alias("is_new")
    )
    # The aggregation leaves at most one row per product and day, so hot keys cannot skew this window.
    running_window = Window.partitionBy("productid").orderBy("is_new", "load_day")
    cumulative = daily.unionByName(
        previous_states.withColumn("is_new", lit(False)), allowMissingColumns=True
    ).select(
        "productid",
        "load_day",
        "is_new",
        "changed_on",
        *_merge_aggs(lambda agg: agg.over(running_window)),
    )
    changed_on = coalesce(
        "changed_on", when(col("min_price") < col("max_price"), col("load_day"))
    )
    return (
        cumulative.withColumn(
            "changed_on", F.first(changed_on, True).over(running_window)
        )
        .where("is_new")
        .drop("is_new")
    )


def build_change_feed(daily_states: DataFrame) -> DataFrame:
    """Convert the output of `compute_daily_price_states` into mart inserts and updates."""
    return filter_not_null(daily_states, "changed_on").select(
        "productid",
        "load_day",
        when(col("changed_on") == col("load_day"), "insert")
        .otherwise("update")
        .alias("action"),
        "n_rows",
        col("first.lprice").alias("first_price"),
        col("last.lprice").alias("last_price"),
        "min_price",
        "max_price",
        truncated_mean(col("price_sum"), col("n_rows")).alias("avg_price"),
    )


def _merge_aggs(wrap_agg: Callable[[Column], Column] = lambda agg: agg) -> list[Column]:
    merge_funcs = {
        "n_rows": F.sum,
        "price_sum": exact_sum,
        "min_price": F.min,
        "max_price": F.max,
        "first": F.min,
        "last": F.max,
    }
    return [
        wrap_agg(merge_func(col(name))).alias(name)
        for name, merge_func in merge_funcs.items()
    ]
