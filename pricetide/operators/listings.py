"""Match listings of the same item by detecting near-duplicate titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sha2,
    unhex,
)

from pricetide.functions.prices import percent_of
from pricetide.functions.text import strip_tags, tokens
from pricetide.functions.times import DAY, time_literal
from pricetide.operators import similarity
from pricetide.operators.filters import (
    SERIES_ORDER,
    filter_not_null,
    filter_valid_prices,
)
from pricetide.operators.similarity import MIN_COSINE
from pricetide.operators.titles import TitleIndex, get_current_titles
from pricetide.scaling.checkpoints import pin
from pricetide.scaling.components import label_components
from pricetide.scaling.joins import prepare_stored_lookup, prepare_lookup, tiled_join
from pricetide.scaling.picks import first_per_key, last_per_key, collect_scalar


def find_similar_titles(titles: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Return all pairs `product_a < product_b` of `(listing, text)` rows with cosine similarity >= `min_cosine`."""
    index = TitleIndex.of(titles)
    prefix_index = pin(similarity.build_prefix_index(index.vectors, min_cosine))
    return _find_similar_listing_pairs(
        index, similarity.find_candidates_within(prefix_index, min_cosine), min_cosine
    )


def find_similar_titles_approx(
    titles: DataFrame,
    min_cosine: float = MIN_COSINE,
    n_blocks: int = 20,
    tokens_per_block: int = 4,
) -> DataFrame:
    """Approximate `find_similar_titles` using a fixed number of blocks per title, with no false positives.

    With the defaults, about 5% of pairs are missed at a cosine similarity of 0.8, fewer above that, and none at 1.
    """
    index = TitleIndex.of(titles)
    candidates = similarity.sample_candidate_pairs(
        index.vectors, min_cosine, n_blocks, tokens_per_block
    )
    return _find_similar_listing_pairs(index, candidates, min_cosine)


def cluster_titles(titles: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Cluster listings into the connected components of the title similarity graph.

    Returns `(listing, cluster_id, cluster_size)`, where `cluster_id` is the smallest listing id in the cluster.
    """
    index = TitleIndex.of(titles)
    edges = similarity.find_spanning_edges(index.vectors, min_cosine)
    labelled = label_components(index.members, "bag", edges)
    clusters = labelled.groupBy("component").agg(
        F.min("listing").alias("least"), count("*").alias("size")
    )
    return labelled.join(
        prepare_lookup(clusters.where(col("size") > 1)), "component", "left"
    ).select(
        "listing",
        coalesce("least", "listing").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def get_cheapest_per_cluster(
    clustered: DataFrame, price_col: str, product_col: str
) -> DataFrame:
    """Return the lowest-priced row in each cluster, breaking ties by the smallest product id."""
    return first_per_key(clustered, ["cluster_id"], [price_col, product_col])


def dedupe_listings(mart: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Keep the cheapest mart row in each title cluster, adding `cluster_id` and `cluster_size`."""
    clusters = cluster_titles(
        mart.select("productid", "title").toDF("listing", "text"), min_cosine
    )
    clustered = mart.join(
        clusters.withColumnRenamed("listing", "productid"), "productid"
    )
    return get_cheapest_per_cluster(clustered, "last_price", "productid")


def find_cheaper_duplicate_listings(
    observations: DataFrame, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return offers from the last day of data that have a cheaper listing in their cluster, with the saving."""
    clusters = cluster_titles(get_current_titles(observations), min_cosine).where(
        col("cluster_size") > 1
    )
    max_dt = time_literal(collect_scalar(observations, F.max("dt")))
    recent = filter_valid_prices(observations, "product_id").where(
        col("dt") > max_dt - DAY
    )
    recent = recent.select("product_id", *SERIES_ORDER, "lprice", "mall_name")
    offers = last_per_key(recent, ["product_id"], SERIES_ORDER).join(
        clusters, col("product_id") == col("listing")
    )
    duplicates = pin(offers.select("product_id", "cluster_id", "lprice", "mall_name"))
    cheapest = get_cheapest_per_cluster(
        duplicates, "lprice", "product_id"
    ).withColumnsRenamed(
        {
            "product_id": "best_product_id",
            "lprice": "best_price",
            "mall_name": "best_mall",
        }
    )
    saving = col("lprice") - col("best_price")
    higher_priced = duplicates.join(prepare_lookup(cheapest), "cluster_id").where(
        saving > 0
    )
    return higher_priced.select(
        *duplicates.columns,
        "best_product_id",
        "best_price",
        "best_mall",
        saving.alias("saving"),
        percent_of(saving, col("lprice")).alias("saving_pct"),
    )


def match_new_listings(
    staged: DataFrame, warehouse: DataFrame, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Match each staged `(productid, title)` whose id is not in the warehouse to the most similar existing listing.

    Token weights come only from existing listings, so a match does not depend on the other staged rows.
    """
    warehouse_index = TitleIndex.of(get_current_titles(warehouse, "productid"))
    incoming = (
        filter_not_null(staged, "productid").select("productid", "title").distinct()
    )
    unseen = incoming.join(
        prepare_stored_lookup(warehouse_index.listings.toDF("productid")),
        "productid",
        "left_anti",
    )
    new_listings = pin(unseen.withColumn("tokens", tokens(strip_tags(col("title")))))
    new_listings = new_listings.withColumn(
        "bag", unhex(sha2(array_join("tokens", " "), 256))
    )
    new_vectors = warehouse_index.vocabulary.vectors(
        new_listings.select("bag", "tokens").distinct()
    )

    prefix_indexes = (
        similarity.build_prefix_index(vectors, min_cosine)
        for vectors in (new_vectors, warehouse_index.vectors)
    )
    candidates = similarity.find_candidates_between(*prefix_indexes, min_cosine)
    matches = similarity.verified(
        candidates, new_vectors, warehouse_index.vectors, min_cosine
    )
    best_matches = first_per_key(matches, ["a"], [-col("cosine"), "b"]).toDF(
        "bag", "match_id", "cosine"
    )
    return new_listings.join(prepare_lookup(best_matches), "bag", "left").select(
        "productid", "title", "match_id", "cosine"
    )


def _find_similar_listing_pairs(
    index: TitleIndex, candidates: DataFrame, min_cosine: float
) -> DataFrame:
    """Find similar pairs of token bags, then expand each into its listing pairs."""
    bag_pairs = similarity.verified(
        candidates, index.vectors, index.vectors, min_cosine
    )
    self_pairs = index.shared_bags.select("bag", "bag", lit(1.0))
    members = pin(index.members.select("bag", "listing"))
    left_expanded = pin(
        tiled_join(members.toDF("a", "one"), pin(bag_pairs.union(self_pairs)), "a")
    )
    pairs = tiled_join(left_expanded, members.toDF("b", "other"), "b")
    return pairs.where((col("a") != col("b")) | (col("one") < col("other"))).select(
        least("one", "other").alias("product_a"),
        greatest("one", "other").alias("product_b"),
        "cosine",
    )
