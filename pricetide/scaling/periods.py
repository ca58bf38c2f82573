"""Sliding time window aggregates, with cost linear in the number of rows.

A range frame or a range join costs O(rows * rows per window), which is quadratic for a hot key.
Instead, time is split into blocks of the window length. Any window is then a suffix of one block plus
a prefix of the next, so two running aggregates answer every query (van Herk, "A fast algorithm for local
minimum and maximum filters", 1992).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from pricetide.functions.numbers import integer_divide
from pricetide.functions.times import period_number
from pricetide.scaling.series import Series, WindowFrame, WindowAggregate

# Sort order for equal timestamps: events exactly one period old come first, which excludes them; then new events.
_EXPIRING, _ARRIVING, _AFTER_ALL = 0, 1, 2


def add_window_totals(
    events_df: DataFrame,
    probes_df: DataFrame,
    key: str,
    period: timedelta,
    ahead: bool = False,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add to each probe row the aggregates of its key's events within `period`. Both inputs need `dt` and a unique `id`.

    By default, the window covers events less than `period` older than the probe that do not sort after it
    by `dt` and `id`. With `ahead`, it covers events later than the probe by at most `period`.
    Both inputs are read several times, so checkpoint them if they are expensive to compute.
    """

    def to_timeline(
        df: DataFrame, offset_micros: int, tie_breaker: int, *extra_cols: Column | str
    ) -> DataFrame:
        time_micros = period_number(col("dt"), timedelta.resolution) + offset_micros
        return df.select(
            key,
            "id",
            time_micros.alias("_at"),
            lit(tie_breaker).alias("_turn"),
            *extra_cols,
        )

    period_micros = period // timedelta.resolution
    value_cols = [name for name in events_df.columns if name not in (key, "id")]
    probe_struct = struct(*probes_df.columns).alias("_probe")
    probe_timeline_df = (
        to_timeline(probes_df, period_micros, _AFTER_ALL, probe_struct)
        if ahead
        else to_timeline(probes_df, 0, _ARRIVING, probe_struct)
    )
    timeline_df = (
        to_timeline(events_df, 0, _ARRIVING, *value_cols)
        .union(to_timeline(events_df, period_micros, _EXPIRING, *value_cols))
        .unionByName(probe_timeline_df, allowMissingColumns=True)
        .withColumns(
            {
                "_block": integer_divide(col("_at"), lit(period_micros)),
                "_is_probe": col("_probe").isNotNull(),
            }
        )
    )

    partial_aggs = {}
    for name, agg in aggregates.items():
        for side, tie_breaker, frame in (
            ("new", _ARRIVING, WindowFrame.UP_TO_HERE),
            ("old", _EXPIRING, WindowFrame.FROM_HERE),
        ):
            value = when((col("_turn") == tie_breaker) & ~col("_is_probe"), agg.value)
            partial_aggs[f"_{side}_{name}"] = WindowAggregate(
                agg.aggregate, value, frame
            )
    series = Series.of(
        timeline_df,
        [key, "_block"],
        ["_at", "_turn", "id", "_is_probe"],
        n_rows=2 * events_df.count(),
    )
    return (
        series.totals(**partial_aggs)
        .rows.where("_is_probe")
        .select(
            "_probe.*",
            *(
                agg.combine(col(f"_old_{name}"), col(f"_new_{name}")).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )
