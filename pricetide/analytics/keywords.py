"""Search result analytics: rank changes, churn and keyword overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    posexplode,
    when,
    xxhash64,
)

from pricetide.analytics.series import previous_day_value
from pricetide.operators.filters import filter_not_null
from pricetide.operators.responses import OK_STATUS, parse_responses
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.components import label_components
from pricetide.scaling.joins import prepare_stored_lookup, prepare_lookup, tiled_join
from pricetide.scaling.series import Series


def search_rank_moves(responses: DataFrame) -> DataFrame:
    """Return products that entered, left or changed rank in a keyword's results since the list's previous usable poll."""
    poll_cols = ["response_id", "list_id", "keyword", "fetched_at"]
    ok_responses = filter_not_null(responses, "keyword").where(
        col("status") == OK_STATUS
    )
    page = coalesce("items.productId", array()).alias("page")
    pages = pin(parse_responses(ok_responses).select(*poll_cols, "usable", page)).where(
        "usable"
    )
    series = Series.of(pages, ["list_id", "keyword"], ["fetched_at", "response_id"])
    page_pairs = filter_not_null(
        series.neighbours(before=1, old_page=lag("page").over).rows, "old_page"
    )

    positions = (
        page_pairs.select(
            *poll_cols, posexplode(array("old_page", "page")).alias("is_new", "page")
        )
        .select(*poll_cols, "is_new", posexplode("page").alias("index", "product_id"))
        .where(col("product_id") != "")
        .groupBy("response_id", "product_id", "list_id", "keyword", "fetched_at")
        .agg(
            F.min(when(col("is_new") == 0, col("index") + 1)).alias("old_pos"),
            F.min(when(col("is_new") == 1, col("index") + 1)).alias("new_pos"),
        )
    )
    old_pos = col("old_pos")
    new_pos = col("new_pos")
    change = (
        when(old_pos.isNull(), "entered")
        .when(new_pos.isNull(), "left")
        .when(new_pos < old_pos, "up")
        .otherwise("down")
    )
    return positions.where(~old_pos.eqNullSafe(new_pos)).withColumn("change", change)


def keyword_result_churn(observations: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned products per keyword and UTC day, relative to the previous day."""
    day = col("dt").cast("date").alias("day")
    product_days = filter_not_null(observations, "keyword", "product_id").select(
        "keyword", "product_id", day
    )
    days_since_seen = datediff(
        "day",
        lag("day").over(Window.partitionBy("keyword", "product_id").orderBy("day")),
    )
    daily_counts = (
        product_days.distinct()
        .withColumn("away", days_since_seen)
        .groupBy("keyword", "day")
        .agg(
            count("*").alias("n_products"),
            count_if(col("away").isNull()).alias("n_new"),
            count_if(col("away") == 1).alias("n_stayed"),
            count_if(col("away") > 1).alias("n_returned"),
        )
    )
    return daily_counts.withColumn(
        "n_gone",
        coalesce(previous_day_value("n_products", "keyword"), lit(0)) - col("n_stayed"),
    )


def keyword_overlap(observations: DataFrame) -> DataFrame:
    """Return every pair of keywords that share a product, with their product counts and Jaccard index.

    The self-join is on product, so it never generates pairs without overlap. Products with the same keyword set,
    identified by a 128-bit digest, are collapsed to one weighted representative before the join.
    """
    keyword_products = _distinct_keyword_products(observations)
    digest_cols = [
        bit_xor(xxhash64(lit(seed), "keyword")).alias(f"digest{seed}")
        for seed in (0, 1)
    ]
    products = (
        keyword_products.groupBy("product_id")
        .agg(count("*").alias("n_keywords"), *digest_cols)
        .where(col("n_keywords") > 1)
    )
    representatives = products.groupBy("n_keywords", "digest0", "digest1").agg(
        F.min("product_id").alias("product_id"), count("*").alias("n_alike")
    )
    left = keyword_products.join(
        prepare_lookup(representatives.select("product_id", "n_alike")), "product_id"
    )
    right = left.select("product_id", col("keyword").alias("keyword_b"))
    pairs = (
        tiled_join(left.withColumnRenamed("keyword", "keyword_a"), right, "product_id")
        .where(col("keyword_a") < col("keyword_b"))
        .groupBy("keyword_a", "keyword_b")
        .agg(F.sum("n_alike").alias("n_shared"))
    )
    sizes = prepare_lookup(keyword_products.groupBy("keyword").count())
    with_sizes = pairs.join(sizes.toDF("keyword_a", "n_a"), "keyword_a").join(
        sizes.toDF("keyword_b", "n_b"), "keyword_b"
    )
    jaccard = col("n_shared") / (col("n_a") + col("n_b") - col("n_shared"))
    return with_sizes.select(
        "keyword_a", "keyword_b", "n_a", "n_b", "n_shared", jaccard.alias("jaccard")
    )


def keyword_families(observations: DataFrame) -> DataFrame:
    """Group keywords into connected components linked by shared products. `family_id` is the smallest keyword."""
    keyword_products = _distinct_keyword_products(observations)
    # Linking a product's keywords to its smallest keyword gives the same components as linking every pair.
    product_hubs = pin(
        keyword_products.groupBy("product_id").agg(
            F.min("keyword").alias("home"), count("*").alias("n_keywords")
        )
    )
    edges = keyword_products.join(
        prepare_stored_lookup(product_hubs.where(col("n_keywords") > 1)), "product_id"
    ).select("keyword", "home")
    weights = product_hubs.select(
        col("home").alias("keyword"), lit(1).alias("n")
    ).union(keyword_products.select("keyword", lit(0)))
    keywords = pin(
        label_components(
            weights.groupBy("keyword").agg(F.sum("n").alias("n")),
            "keyword",
            edges.distinct(),
        )
    )
    families = keywords.groupBy("component").agg(
        F.min("keyword").alias("family_id"),
        count("*").alias("n_keywords"),
        F.sum("n").alias("n_products"),
    )
    return keywords.join(prepare_lookup(families), "component").select(
        "keyword", "family_id", "n_keywords", "n_products"
    )


def _distinct_keyword_products(observations: DataFrame) -> DataFrame:
    valid_rows = filter_not_null(observations, "product_id").where(col("keyword") != "")
    return pin(valid_rows.select("keyword", "product_id").distinct())
