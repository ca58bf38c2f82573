"""Analysis of how price cuts propagate between malls that sell the same item.

A cut's *rivals* are the offers in its cluster with both a different product and a different mall. Popular items have
many cuts and many offers, so the two are never joined pairwise. Malls are counted with running totals over the times
they enter and exit a sliding window, and the nearest rival cuts are found in a small representative candidate set.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from pricetide.functions.numbers import exact_sum
from pricetide.functions.times import DAY, period_number
from pricetide.operators.filters import (
    SERIES_ORDER,
    filter_not_null,
    filter_valid_prices,
)
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.joins import prepare_lookup
from pricetide.scaling.series import Series, WindowAggregate
from pricetide.schemas import WIDE_DECIMAL
from pricetide.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A price counts as a cut if it is at most this percentage of the product's previous price.
CUT_PERCENT = 95

_SELLER_KEYS = ["cluster_id", "mall_name", "product_id"]
_COUNT_COLUMNS = ("n_rivals", "n_followers")
# Of two products cut in one mall, at least one differs from any given product; likewise for one product in two malls.
# So two candidates per mall and per product suffice. At most four of those can be non-rivals, so five in total are enough.
_PER_NAME, _STAND_INS = 2, 5


def find_price_cuts(observations: DataFrame, percent: int = CUT_PERCENT) -> DataFrame:
    """Return observations with a valid price of at most `percent`% of `prev_price`, the product's previous valid price."""
    prices = filter_valid_prices(observations, "product_id").select(
        "id", "product_id", "mall_name", "dt", "lprice"
    )
    series = Series.of(prices, ["product_id"], SERIES_ORDER).neighbours(
        before=1, prev_price=lag("lprice").over
    )
    return series.rows.where(
        100 * col("lprice").cast(WIDE_DECIMAL)
        <= percent * col("prev_price").cast(WIDE_DECIMAL)
    )


def count_price_cut_followers(
    observations: DataFrame,
    clusters: DataFrame,
    period: timedelta = DAY,
    percent: int = CUT_PERCENT,
) -> DataFrame:
    """Summarize how rivals responded to each cut from `find_price_cuts` that has a non-null mall.

    `clusters` is the output of `cluster_titles`. `n_rivals` counts the malls with a rival offer within `period` after
    the cut, `n_followers` counts those with a rival cut, and `first_follow_dt` is the time of the first such cut.
    `led` is true unless a rival cut its price at the same time or within `period` before.
    """
    members = prepare_lookup(
        clusters.select(
            col("listing").alias("product_id"), "cluster_id", "cluster_size"
        )
    )
    cuts = pin(
        filter_not_null(find_price_cuts(observations, percent), "mall_name").join(
            members, "product_id"
        )
    )
    offers = filter_valid_prices(observations, "product_id", "mall_name").join(
        members, "product_id"
    )
    multi_listing_cuts = cuts.where(col("cluster_size") > 1)
    offers = offers.join(
        prepare_lookup(multi_listing_cuts.select("cluster_id").distinct()),
        "cluster_id",
        "left_semi",
    )

    def is_rival(other: Column) -> Column:
        in_window = other.dt.between(col("dt") - period, col("dt") + period)
        return (
            in_window
            & (other.mall_name != col("mall_name"))
            & (other.product_id != col("product_id"))
        )

    rival_times = F.filter("nearby", is_rival).dt
    with_candidates = cuts.join(
        prepare_lookup(_find_nearby_cuts(multi_listing_cuts, period)),
        ["cluster_id", "dt"],
        "left",
    )
    return with_candidates.join(
        _count_rival_malls(offers, multi_listing_cuts, period), "id", "left"
    ).select(
        "id",
        "product_id",
        "cluster_id",
        "mall_name",
        "dt",
        "lprice",
        "prev_price",
        *(coalesce(name, lit(0)).alias(name) for name in _COUNT_COLUMNS),
        array_min(F.filter(rival_times, lambda time: time > col("dt"))).alias(
            "first_follow_dt"
        ),
        coalesce(array_min(rival_times) > col("dt"), lit(True)).alias("led"),
    )


def _count_rival_malls(
    offers: DataFrame, cuts: DataFrame, period: timedelta
) -> DataFrame:
    """For each cut `id`, count the malls with a rival offer and those with a rival cut in the following `period`.

    Uses inclusion-exclusion: all malls in the window, minus the cut's own mall, minus malls that list only the cut's
    product, plus its own mall if that was subtracted twice. Each of the four terms is a running total with its own key.
    """
    tagged = [
        df.select(lit(name).alias("count"), *_SELLER_KEYS, "dt")
        for name, df in zip(_COUNT_COLUMNS, (offers, cuts))
    ]
    mall_counts = _count_products_in_window(tagged[0].union(tagged[1]), period)

    def build_terms(n_products: Column, id_sum: Column, sign: int) -> Iterator[Column]:
        only_product = when(n_products == 1, id_sum).cast("long")
        for by_mall, by_product, key_cols in _keys(only_product):
            applies = n_products == 1 if by_product else n_products > 0
            yield struct(
                *key_cols,
                when(applies, sign * (-1) ** (by_mall + by_product)).alias("change"),
            )

    n_products = col("n_products")
    id_sum = col("id_sum")
    changes = *build_terms(n_products, id_sum, 1), *build_terms(
        n_products - col("n_step"), id_sum - col("id_step"), -1
    )
    deltas = filter_not_null(
        mall_counts.select("count", "cluster_id", "dt", inline(array(*changes))),
        "change",
    )
    deltas = deltas.groupBy(*_SELLER_KEYS, "dt").agg(
        *(
            F.sum(when(col("count") == name, col("change"))).alias(name)
            for name in _COUNT_COLUMNS
        )
    )
    deltas = deltas.where((col("n_rivals") != 0) | (col("n_followers") != 0))
    probe_keys = array(
        *(struct(*key_cols) for *_, key_cols in _keys(col("product_id")))
    )
    probes = cuts.select("id", "cluster_id", "dt", inline(probe_keys))
    # Delta rows have a null id, so they sort before cuts with the same timestamp.
    timeline = Series.pinned(
        deltas.unionByName(probes, allowMissingColumns=True), _SELLER_KEYS, SERIES_ORDER
    )
    totals = timeline.totals(
        **{
            f"{name}_so_far": WindowAggregate(F.sum, col(name))
            for name in _COUNT_COLUMNS
        }
    ).rows
    return (
        filter_not_null(totals, "id")
        .groupBy("id")
        .agg(*(F.sum(f"{name}_so_far").alias(name) for name in _COUNT_COLUMNS))
    )


def _keys(product: Column) -> Iterator[tuple[bool, bool, list[Column]]]:
    """Yield the grouping keys of the four inclusion-exclusion terms: with or without mall, with or without product."""
    for by_mall in (False, True):
        for by_product in (False, True):
            mall = when(lit(by_mall), col("mall_name")).alias("mall_name")
            yield by_mall, by_product, [
                mall,
                when(lit(by_product), product).alias("product_id"),
            ]


def _count_products_in_window(observations: DataFrame, period: timedelta) -> DataFrame:
    """Return one row per mall and timestamp at which its set of products within the next `period` changes.

    `n_products` is the product count, and `id_sum` is the sum of their ids, which identifies the product when there
    is only one. `n_step` and `id_step` are the deltas at that timestamp.
    """
    seller_keys = ["count", *_SELLER_KEYS]
    mall_keys = ["count", "cluster_id", "mall_name"]
    # Observations within one period keep a product in the window continuously, so merge them into one interval
    # per period (a day by default).
    intervals = observations.groupBy(
        *seller_keys, period_number(col("dt"), period)
    ).agg((F.min("dt") - period).alias("begins"), F.max("dt").alias("ends"))
    clipped_start = greatest(
        "begins", lag("ends").over(Window.partitionBy(*seller_keys).orderBy("ends"))
    )
    signs = {"begins": 1, "ends": -1}
    boundaries = (
        struct(col(time_col).alias("dt"), lit(sign).alias("sign"))
        for time_col, sign in signs.items()
    )
    events = intervals.withColumn("begins", clipped_start).select(
        *seller_keys, inline(array(*boundaries))
    )
    deltas = events.groupBy(*mall_keys, "dt").agg(
        F.sum("sign").alias("n_step"),
        exact_sum(col("sign") * col("product_id").cast(WIDE_DECIMAL)).alias("id_step"),
    )
    deltas = Series.pinned(
        deltas.where((col("n_step") != 0) | (col("id_step") != 0)), mall_keys, ["dt"]
    )
    return deltas.totals(
        n_products=WindowAggregate(F.sum, col("n_step")),
        id_sum=WindowAggregate(F.sum, col("id_step")),
    ).rows


def _find_nearby_cuts(cuts: DataFrame, period: timedelta) -> DataFrame:
    """Collect a small array of candidate cuts, `nearby`, per cluster and cut timestamp.

    For any cut at that timestamp, it includes the nearest earlier, simultaneous and later rival cuts within `period`.
    """
    group_keys = ["cluster_id", "dt"]
    candidates = cuts.select(*_SELLER_KEYS, "dt").distinct()
    for extra_keys, limit in (
        (["mall_name"], _PER_NAME),
        (["product_id"], _PER_NAME),
        ([], _STAND_INS),
    ):
        row_num = row_number().over(
            Window.partitionBy(*group_keys, *extra_keys).orderBy(
                "mall_name", "product_id"
            )
        )
        candidates = candidates.withColumn("turn", row_num).where(col("turn") <= limit)
    candidate_lists = candidates.groupBy(*group_keys).agg(
        collect_list(struct("dt", "mall_name", "product_id")).alias("nearby")
    )

    # Scan forward and backward in time in blocks of one period. Each scan first reads the preceding block as warm-up.
    direction = col("direction")
    lead_in = col("lead_in")
    scans = candidate_lists.withColumn("direction", explode(lit([1, -1]))).withColumn(
        "lead_in", explode(lit([0, 1]))
    )
    block = (direction * period_number(col("dt"), period) + lead_in).alias("block")
    scans = scans.withColumn(
        "walk", struct("cluster_id", "direction", block)
    ).repartition("walk")
    scans = scans.sortWithinPartitions(
        "walk", direction * period_number(col("dt"), timedelta.resolution)
    )
    propagated = scans.mapInArrow(
        _carry_forward_cuts, candidate_lists.schema.toNullable()
    )
    return propagated.groupBy(*group_keys).agg(
        flatten(collect_list("nearby")).alias("nearby")
    )


def _carry_forward_cuts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scan_key, carried_cuts = None, []
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            scan_key, nearby = row["walk"], row["nearby"] + (
                carried_cuts if row["walk"] == scan_key else []
            )
            carried_cuts = _select_rival_candidates(nearby)
            if not row["lead_in"]:
                rows.append(row | {"nearby": nearby})
        yield pa.RecordBatch.from_pylist(
            rows, batch.select(["cluster_id", "dt", "nearby"]).schema
        )


def _select_rival_candidates(cuts_by_proximity: list[dict]) -> list[dict]:
    candidates = []
    for cut in cuts_by_proximity:
        mall_matches, product_matches = (
            [other[name] == cut[name] for other in candidates]
            for name in ("mall_name", "product_id")
        )
        if max(sum(mall_matches), sum(product_matches)) < _PER_NAME and not any(
            map(min, mall_matches, product_matches)
        ):
            candidates.append(cut)
    return candidates[:_STAND_INS]
