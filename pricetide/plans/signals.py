"""Publish buy signals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    nullifzero,
    sort_array,
    struct,
)

from pricetide.functions.times import DAY
from pricetide.operators.filters import SERIES_ORDER, filter_not_null
from pricetide.operators.signals import (
    DEFAULT_RULE,
    DESCRIPTION_COLUMNS,
    BuyRule,
    RecentPricePoints,
    attach_product_info,
    buy_signals,
    select_price_points,
    recent_price_stats,
    diff_signals,
)
from pricetide.plans import layouts
from pricetide.scaling.picks import collect_scalar
from pricetide.sources.tables import ChangeSet, Store, Table
from pricetide.sources.writes import KeyedBatch, full_refresh

# Number of most recent daily closing prices retained per product. Enough for rule periods of up to 3 days.
CLOSING_DAYS = 6


def publish_signals(
    store: Store, observations: DataFrame, rule: BuyRule = DEFAULT_RULE
) -> DataFrame:
    """Overwrite and return the signals table. An empty result clears the table, so no stale signals remain."""
    return full_refresh(
        store.ensure_table(layouts.SIGNALS), buy_signals(observations, rule)
    )


def refresh_signals(
    store: Store, observations: DataFrame, rule: BuyRule = DEFAULT_RULE
) -> DataFrame:
    """Overwrite the signals table and return which products' signals started, continued or ended."""
    previous_signals = store.ensure_table(layouts.SIGNALS).read()
    return diff_signals(previous_signals, publish_signals(store, observations, rule))


def update_signals(
    store: Store,
    source: Table,
    rule: BuyRule = DEFAULT_RULE,
    load_id: str | None = None,
) -> DataFrame:
    """Publish signals incrementally, reading only the latest day partitions and those written since the last update.

    From older rows, the rule needs only each product's descriptions and its last price before the window.
    Both are maintained in state tables, which also reflect late-arriving and corrected rows.
    """
    target = store.ensure_table(layouts.SIGNALS)
    if RecentPricePoints.n_days(rule.period) >= CLOSING_DAYS:
        return full_refresh(target, buy_signals(source.read(), rule), load_id)
    closing_prices, descriptions = map(
        store.ensure_table, (layouts.CLOSING_PRICES, layouts.DESCRIPTIONS)
    )
    for state, update_state in (
        (closing_prices, _update_closing_prices),
        (descriptions, _update_descriptions),
    ):
        if not state.holds(source.version):
            update_state(state, source)
    recent = _load_recent_price_points(source, closing_prices, rule.period).window(
        rule.period, source.read
    )
    signals = recent_price_stats(recent, rule.n_points).where(rule.holds())
    signal_batch = KeyedBatch.of(descriptions, signals, ["product_id"])
    product_info = signal_batch.stored_matches().select("product_id", "description.*")
    return full_refresh(
        target, attach_product_info(signal_batch.rows, product_info), load_id
    )


def _load_recent_price_points(
    source: Table, closing_prices: Table, period: timedelta
) -> RecentPricePoints:
    max_dt = collect_scalar(closing_prices.read(), F.max(col("points")[0]["dt"]))
    horizon = RecentPricePoints.horizon_for(max_dt, period)
    first_day = horizon.date()
    days = (
        [first_day + n * DAY for n in range((max_dt.date() - first_day).days + 1)]
        if max_dt
        else []
    )
    recent = KeyedBatch.of(closing_prices, select_price_points(source.read(days)))
    prior_closes = _explode_closing_prices(recent.stored_matches()).where(
        source.day < lit(first_day.isoformat()).cast("date")
    )
    return RecentPricePoints(
        recent.rows.unionByName(prior_closes),
        (1 + CLOSING_DAYS) * recent.n_rows,
        horizon,
    )


def _update_closing_prices(state: Table, source: Table) -> None:
    changes = source.changes_for(state)
    if not changes or _removes_product_day(source, changes):
        state.replace(
            _compute_closing_prices(select_price_points(source.read())), source.version
        )
        return
    updates = KeyedBatch.of(
        state, _compute_closing_prices(select_price_points(changes.added))
    )
    existing = updates.stored_matches()
    valid_closes = _explode_closing_prices(existing)
    if changes.removed is not None:
        valid_closes = valid_closes.where(
            ~source.day.isin(list(source.days_of(changes.removed)))
        )
    state.append(
        _compute_closing_prices(
            _explode_closing_prices(updates.rows).union(valid_closes)
        ).subtract(existing),
        source.version,
    )


def _removes_product_day(source: Table, changes: ChangeSet) -> bool:
    """Check whether a correction deleted all of a product's rows for a day, so an older closing price is needed."""
    if changes.removed is None:
        return False
    added, removed = (
        select_price_points(df).select("product_id", source.day).distinct()
        for df in changes
    )
    return not removed.subtract(added).isEmpty()


def _compute_closing_prices(points: DataFrame) -> DataFrame:
    by_product_day = points.groupBy("product_id", col("dt").cast("date"))
    closes = by_product_day.agg(F.max(struct(*SERIES_ORDER, "lprice")).alias("point"))
    latest_first = sort_array(collect_list("point"), asc=False)
    return closes.groupBy("product_id").agg(
        F.slice(latest_first, 1, CLOSING_DAYS).alias("points")
    )


def _explode_closing_prices(closing_prices: DataFrame) -> DataFrame:
    return closing_prices.select("product_id", inline("points"))


def _update_descriptions(state: Table, source: Table) -> None:
    """Maintain a reference count per description, so it is deleted when a correction replaces its last row."""

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        description = struct(*DESCRIPTION_COLUMNS).alias("description")
        return filter_not_null(df, "product_id").select(
            "product_id", description, lit(sign).alias("n_rows")
        )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*state.layout.key).agg(
            nullifzero(F.sum("n_rows")).alias("n_rows")
        )

    changes = source.changes_for(state)
    if not changes:
        state.replace(sum_counts(to_deltas(source.read(), 1)), source.version)
        return
    deltas = to_deltas(changes.added, 1)
    if changes.removed is not None:
        deltas = deltas.union(to_deltas(changes.removed, -1))
    net_deltas = KeyedBatch.of(state, filter_not_null(sum_counts(deltas), "n_rows"))
    state.append(
        sum_counts(net_deltas.rows.unionByName(net_deltas.stored_matches())),
        source.version,
    )
