"""Build TF-IDF vectors from listing titles.

Listings whose titles have the same tokens share one *bag* of words, identified by their minimum listing id.
Vectors are built and compared per bag, so duplicate titles are processed only once.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    log,
    map_from_arrays,
    max_by,
    size,
    sort_array,
    sqrt,
    struct,
)

from pricetide.functions.text import strip_tags, token_counts, tokens
from pricetide.operators.filters import SERIES_ORDER, filter_not_null
from pricetide.scaling.background import alongside
from pricetide.scaling.checkpoints import checkpoint_with_metrics
from pricetide.scaling.joins import (
    estimate_byte_size,
    apply_join_hint,
    prepare_lookup,
    checkpoint_with_size,
)


def get_current_titles(history: DataFrame, id_column: str = "product_id") -> DataFrame:
    """Return `(listing, text)` rows with each product's latest title, stripped of tags."""
    latest_title = max_by("title", struct(*SERIES_ORDER))
    return (
        filter_not_null(history, id_column)
        .groupBy(col(id_column).alias("listing"))
        .agg(strip_tags(latest_title).alias("text"))
    )


class TitleVectors(NamedTuple):
    """Checkpointed `(bag, terms)` rows holding each bag's weighted tokens, rarest first.

    A term's `rest` is its suffix norm: the L2 norm of the vector from that term onward.
    """

    rows: DataFrame
    n_bytes: int

    def weights(self, bag_column: str, weights_column: str) -> DataFrame:
        """Return each bag's token-to-weight map under the given column names, with a join hint applied."""
        weight_map = map_from_arrays("terms.token", "terms.weight")
        return apply_join_hint(
            self.rows.select("bag", weight_map).toDF(bag_column, weights_column),
            self.n_bytes,
        )


@dataclass(frozen=True)
class Vocabulary:
    """The total listing count and each token's document frequency."""

    n_listings: int
    frequencies: DataFrame

    @classmethod
    def of(cls, tokenized: DataFrame, n_listings: int) -> Vocabulary:
        """Compute document frequencies from the output of `tokenize_titles`."""
        listing_tokens = tokenized.select(
            explode(array_distinct("tokens")).alias("token")
        )
        return cls(
            n_listings,
            prepare_lookup(listing_tokens.groupBy("token").agg(count("*").alias("df"))),
        )

    def weigh(self, tokenized: DataFrame, id_column: str) -> DataFrame:
        """Return `(id_column, token, n_times, df, weight)` rows with TF-IDF weights, L2-normalized per id.

        A token's raw weight is its count times `ln((1 + N) / (1 + df)) + 1`; `df` is 0 for an unseen token.
        """
        terms = tokenized.select(id_column, inline(token_counts(col("tokens"))))
        term_stats = terms.join(self.frequencies, "token", "left").fillna(0, ["df"])
        tfidf = col("n_times") * (log((1 + self.n_listings) / (1 + col("df"))) + 1)
        # Each window partition holds only one title's tokens. Summing in a fixed order keeps the
        # weights bit-for-bit reproducible across runs.
        title_window = Window.partitionBy(id_column).orderBy(desc("df"), desc("token"))
        norm = sqrt(
            F.sum(tfidf * tfidf).over(
                title_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
        )
        return term_stats.select(
            id_column, "token", "n_times", "df", (tfidf / norm).alias("weight")
        )

    def vectors(self, bags: DataFrame) -> TitleVectors:
        """Build TF-IDF vectors from `(bag, tokens)` rows."""
        suffix_window = Window.partitionBy("bag").orderBy(desc("df"), desc("token"))
        weighted = self.weigh(bags, "bag").withColumn(
            "rest", sqrt(F.sum(F.pow("weight", 2)).over(suffix_window))
        )
        terms = sort_array(collect_list(struct("df", "token", "weight", "rest")))
        return TitleVectors(
            *checkpoint_with_size(weighted.groupBy("bag").agg(terms.alias("terms")))
        )


@dataclass(frozen=True)
class TitleIndex:
    """An index of titles for similarity search.

    `members` maps each listing to its bag; a listing without tokens gets its own bag. `shared_bags`
    holds the bags with more than one listing.
    """

    listings: DataFrame
    members: DataFrame
    shared_bags: DataFrame
    vocabulary: Vocabulary
    vectors: TitleVectors

    @classmethod
    def of(cls, titles: DataFrame) -> TitleIndex:
        """Index `(listing, text)` rows. A listing without tokens is included in the count but has no vector."""
        tokenized, n_listings = tokenize_titles(titles)
        with alongside(
            titles.sparkSession, lambda: Vocabulary.of(tokenized, n_listings)
        ) as vocabulary_future:
            grouped = tokenized.where(size("tokens") > 0).groupBy("tokens")
            bags = grouped.agg(
                F.min("listing").alias("bag"), (count("*") > 1).alias("is_shared")
            )
            bags, n_bytes = checkpoint_with_metrics(
                bags, estimate_byte_size(bags, where=col("is_shared"))
            )
        vocabulary = vocabulary_future.result()
        shared_bags = bags.where("is_shared")
        with_bag = tokenized.join(
            apply_join_hint(shared_bags, n_bytes), "tokens", "left"
        )
        members = with_bag.select("listing", coalesce("bag", "listing").alias("bag"))
        return cls(
            tokenized.select("listing"),
            members,
            shared_bags.select("bag"),
            vocabulary,
            vocabulary.vectors(bags),
        )


def tokenize_titles(titles: DataFrame) -> tuple[DataFrame, int]:
    """Tokenize `(listing, text)` rows and return checkpointed `(listing, tokens)` rows with the listing count."""
    return checkpoint_with_metrics(
        titles.select("listing", tokens(col("text")).alias("tokens")), count("*")
    )


def compute_title_tfidf(titles: DataFrame) -> DataFrame:
    """Return one row per listing and distinct title token, with the token's TF-IDF weight."""
    tokenized, n_listings = tokenize_titles(titles)
    return Vocabulary.of(tokenized, n_listings).weigh(tokenized, "listing")
