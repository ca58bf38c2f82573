"""Compute buy signals from each product's recent prices."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import and_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from pricetide import schemas
from pricetide.functions.prices import change_rate, price_change
from pricetide.functions.times import DAY, HOUR, time_literal
from pricetide.operators.filters import SERIES_ORDER, filter_not_null
from pricetide.scaling.checkpoints import checkpoint_with_metrics
from pricetide.scaling.joins import (
    estimate_byte_size,
    prepare_semi_join_keys,
    prepare_lookup,
    matching,
)
from pricetide.scaling.picks import last_per_key, collect_scalar
from pricetide.scaling.series import Series

DESCRIPTION_COLUMNS = schemas.DESCRIPTION.fieldNames()

# A signal is a deep discount when its percentage price change is at or below this threshold.
DEEP_DISCOUNT_PCT = -10

# Maximum expected lag between the latest valid price change and the latest row with a price.
_ANCHOR_MARGIN = 3 * HOUR


@dataclass(frozen=True)
class BuyRule:
    """Buy signal thresholds, evaluated over the trailing `period`.

    A product needs at least `n_points` prices in the window. Its last price must be below the `n_points`
    moving average and at most `near_min` times the minimum. The percentage change from the first price
    to the last must be at or below `max_change_pct`.
    """

    period: timedelta = DAY
    n_points: int = 12
    near_min: float = 1.05
    max_change_pct: float = -5

    def conditions(self) -> dict[str, Column]:
        """Return named predicates on `n_points`, `last_price`, `moving_average`, `min_price` and `price_diff_pct`."""
        return {
            "has_history": col("n_points") >= self.n_points,
            "below_average": col("last_price") < col("moving_average"),
            "near_lowest": col("last_price") <= col("min_price") * self.near_min,
            "has_fallen": coalesce(
                col("price_diff_pct") <= self.max_change_pct, lit(False)
            ),
        }

    def holds(self) -> Column:
        """Return a predicate that is true when all `conditions` are met."""
        return reduce(and_, self.conditions().values())


DEFAULT_RULE = BuyRule()


def select_price_points(observations: DataFrame) -> DataFrame:
    """Select the price series columns, dropping rows with a null product id."""
    return filter_not_null(observations, "product_id").select(
        "id", "product_id", "dt", "lprice"
    )


def build_price_series(observations: DataFrame) -> Series:
    """Build a time-ordered price series for each product."""
    return Series.of(select_price_points(observations), ["product_id"], SERIES_ORDER)


def add_previous_price(series: Series) -> Series:
    """Add `prev_lprice`, the previous row's price, regardless of the time gap."""
    return series.neighbours(before=1, prev_lprice=lag("lprice").over)


def filter_valid_changes(series: Series) -> Series:
    """Drop rows with an undefined change rate: a product's first row, a null current or previous price, or 0 after 0."""
    return add_previous_price(series).where(
        change_rate(col("lprice"), col("prev_lprice")).isNotNull()
    )


def rolling_mean_price(n: int, window: WindowSpec) -> Column:
    """Return the mean price of the last `n` rows, or null if the frame has fewer than `n` non-null prices."""
    frame = window.rowsBetween(1 - n, 0)
    return when(count("lprice").over(frame) == n, avg("lprice").over(frame))


def compute_price_change_rates(observations: DataFrame) -> DataFrame:
    """Compute the change rate from each product's previous observation, dropping rows where it is undefined."""
    rate = change_rate(col("lprice"), col("prev_lprice"))
    return filter_valid_changes(build_price_series(observations)).rows.withColumns(
        {"change_rate": rate, "change_pct": rate * 100}
    )


def moving_average(
    observations: DataFrame, n: int = DEFAULT_RULE.n_points
) -> DataFrame:
    """Return each price with the product's `n`-row moving average, in a column such as `ma12`."""
    ma_column = f"ma{n}"
    with_average = build_price_series(observations).neighbours(
        before=n - 1, **{ma_column: lambda window: rolling_mean_price(n, window)}
    )
    return with_average.rows.withColumn("below_average", col("lprice") < col(ma_column))


class RecentPricePoints(NamedTuple):
    """All price points after the `horizon` cutoff, plus at least the latest earlier point for each of those products."""

    points: DataFrame
    most_points: int
    horizon: datetime

    @classmethod
    def of(cls, points: DataFrame, period: timedelta) -> RecentPricePoints:
        """Extract recent points from a history. Older points of inactive products are dropped before the shuffle."""
        horizon = cls.horizon_for(
            collect_scalar(filter_not_null(points, "lprice"), F.max("dt")), period
        )
        is_recent = col("dt") > time_literal(horizon)
        key_bytes = estimate_byte_size(points.select("product_id"))
        recent, n_recent, n_bytes = checkpoint_with_metrics(
            points.where(is_recent), count("*"), key_bytes
        )
        older = matching(
            points.where(~is_recent),
            prepare_semi_join_keys(recent.select("product_id"), n_bytes),
            "product_id",
        )
        last_before_horizon = last_per_key(older, ["product_id"], SERIES_ORDER)
        return cls(recent.unionByName(last_before_horizon), 2 * n_recent, horizon)

    def window(
        self, period: timedelta, load_history: Callable[[], DataFrame]
    ) -> DataFrame:
        """Compute `get_trailing_changes`. The full history is loaded only if the latest hours have no valid change."""

        def checkpoint_changes(series: Series) -> tuple[DataFrame, datetime | None]:
            return checkpoint_with_metrics(
                filter_valid_changes(series).rows.drop("prev_lprice"), F.max("dt")
            )

        changes, window_end = checkpoint_changes(
            Series.pinned(self.points, ["product_id"], SERIES_ORDER, self.most_points)
        )
        if window_end is None or window_end - self.horizon < period:
            changes, window_end = checkpoint_changes(build_price_series(load_history()))
        return changes.where(col("dt") > time_literal(window_end) - period)

    @staticmethod
    def horizon_for(latest_dt: datetime | None, period: timedelta) -> datetime:
        """Return a cutoff time that precedes the window, unless the latest hours have no valid change."""
        return latest_dt - period - _ANCHOR_MARGIN if latest_dt else datetime.min

    @staticmethod
    def n_days(period: timedelta) -> int:
        """Return the maximum number of calendar days that points from the horizon onward can span."""
        return (period + _ANCHOR_MARGIN) // DAY + 2


def get_trailing_changes(observations: DataFrame, period: timedelta = DAY) -> DataFrame:
    """Return the `filter_valid_changes` rows that are less than `period` older than the latest one in the table."""
    return RecentPricePoints.of(select_price_points(observations), period).window(
        period, lambda: observations
    )


def recent_price_stats(
    recent: DataFrame, n_points: int = DEFAULT_RULE.n_points
) -> DataFrame:
    """Compute price statistics and the price change for each product with at least `n_points` rows in the window."""
    stats = recent.groupBy("product_id").agg(
        count("*").alias("n_points"),
        F.max("dt").alias("dt"),
        min_by("lprice", struct(*SERIES_ORDER)).alias("first_price"),
        max_by("lprice", struct(*SERIES_ORDER)).alias("last_price"),
        F.min("lprice").alias("min_price"),
        F.max("lprice").alias("max_price"),
        avg("lprice").alias("avg_price"),
    )
    # Spark also applies the row number limit before the shuffle, so each task emits at most `n_points` rows per product.
    recency_rank = row_number().over(
        Window.partitionBy("product_id").orderBy(*map(desc, SERIES_ORDER))
    )
    latest = recent.withColumn("age", recency_rank).where(col("age") <= n_points)
    averages = latest.groupBy("product_id").agg(avg("lprice").alias("moving_average"))
    return (
        stats.where(col("n_points") >= n_points)
        .join(averages, "product_id")
        .withColumns(price_change(col("first_price"), col("last_price")))
    )


def get_distinct_product_info(
    observations: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each product's distinct descriptions, with `extra_columns` that depend only on the product."""
    return (
        filter_not_null(observations, "product_id")
        .select("product_id", *DESCRIPTION_COLUMNS, *extra_columns)
        .distinct()
    )


def attach_product_info(
    signals: DataFrame, observations: DataFrame, mode: Literal["all", "latest"] = "all"
) -> DataFrame:
    """Join each signal to all of its product's distinct descriptions or only the latest, depending on `mode`."""
    if mode not in ("all", "latest"):
        raise ValueError(f"mode must be 'all' or 'latest', not {mode!r}")
    signal_columns = [
        name for name in schemas.SIGNAL.names if name not in DESCRIPTION_COLUMNS
    ]
    # Wrap the join key in a struct, as in `matching`, so that a hot key's rows are joined and reduced across many tasks.
    signals = prepare_lookup(
        signals.select(
            struct("product_id").alias("_key"), struct(*signal_columns).alias("signal")
        )
    )
    enriched = observations.join(signals, struct("product_id") == col("_key"))
    if mode == "latest":
        enriched = last_per_key(
            enriched.select("signal", *SERIES_ORDER, *DESCRIPTION_COLUMNS),
            ["signal"],
            SERIES_ORDER,
        )
    else:
        enriched = get_distinct_product_info(enriched, "signal")
    return enriched.select("signal.*", *DESCRIPTION_COLUMNS).select(
        *schemas.SIGNAL.names
    )


def buy_signals(
    observations: DataFrame,
    rule: BuyRule = DEFAULT_RULE,
    mode: Literal["all", "latest"] = "all",
) -> DataFrame:
    """Return products that currently satisfy the rule. Apply `filter_valid_prices` first to exclude zero prices."""
    stats = recent_price_stats(
        get_trailing_changes(observations, rule.period), rule.n_points
    )
    return attach_product_info(stats.where(rule.holds()), observations, mode)


def evaluate_buy_rule(
    observations: DataFrame, rule: BuyRule = DEFAULT_RULE
) -> DataFrame:
    """Return recent price statistics and the result of each rule condition for every product with enough prices."""
    stats = recent_price_stats(
        get_trailing_changes(observations, rule.period), rule.n_points
    )
    return stats.withColumns({**rule.conditions(), "signals": rule.holds()}).drop(
        "has_history"
    )


def filter_deep_discounts(
    signals: DataFrame, max_change_pct: float = DEEP_DISCOUNT_PCT
) -> DataFrame:
    """Return signals whose percentage price change is at or below `max_change_pct`."""
    return signals.where(col("price_diff_pct") <= max_change_pct)


def diff_signals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two signal tables, labeling each product as began, stayed or ended, with its old and new prices."""

    def select_prefixed_metrics(signals: DataFrame, prefix: str) -> DataFrame:
        metrics = (
            col(metric).alias(f"{prefix}_{metric}")
            for metric in ("last_price", "price_diff_pct")
        )
        return signals.select("product_id", *metrics).distinct()

    change = (
        when(col("old_last_price").isNull(), "began")
        .when(col("new_last_price").isNull(), "ended")
        .otherwise("stayed")
    )
    metric_columns = [
        "old_last_price",
        "new_last_price",
        "old_price_diff_pct",
        "new_price_diff_pct",
    ]
    joined = select_prefixed_metrics(old, "old").join(
        select_prefixed_metrics(new, "new"), "product_id", "full"
    )
    return joined.select("product_id", change.alias("change"), *metric_columns)
