from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from pricetide.llm import queries
from pricetide.llm.corpus import read_table
from pricetide.llm.mixing import (
    MixConfig,
    compute_document_sizes,
    mix_documents,
    plan_mix,
    compute_copy_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_ids_df,
    generate_text,
)
from tests.support import collect_sorted, df_from_tuples

SIZE = "doc_id long, source string, size long"
WEIGHT = "source string, weight double"


def expected_targets(sizes: dict, weights: dict, share=1, max_epochs=3) -> dict:
    """Compute reference targets with exact fractions, capping one source at a time at ``max_epochs``."""
    targets, remaining = dict.fromkeys(sizes, 0), Fraction(share) * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        allocations = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            over_cap := [
                source
                for source in uncapped
                if allocations[source] > max_epochs * sizes[source]
            ]
        ):
            return targets | allocations
        targets[over_cap[0]] = Fraction(max_epochs) * sizes[over_cap[0]]
        remaining -= targets[over_cap[0]]
        uncapped.remove(over_cap[0])
    return targets


@pytest.mark.parametrize(
    "share, max_epochs", [(1, 3), (0.25, 3), (2.4, 2.5), (9, 1), (0, 3)]
)
def test_targets_match_iterative_capping_reference(spark, share, max_epochs):
    sizes = {
        None: 7,
        "": 0,
        "unlisted": 50,
        "tied": 7,
        **{f"s{n}": 3**n for n in range(12)},
    }
    weights = {
        source: n % 4 + 1 for n, source in enumerate(sizes) if source != "unlisted"
    }
    weight_rows = [(source, weight / 2) for source, weight in weights.items()] * 2 + [
        ("absent", 9.0),
        ("s1", None),
    ]
    sizes_df = df_from_tuples(
        spark, SIZE, [(n, *pair) for n, pair in enumerate(sizes.items())]
    )
    plan = plan_mix(
        sizes_df,
        df_from_tuples(spark, WEIGHT, weight_rows),
        MixConfig(share, max_epochs),
    )
    expected = {
        source: float(target)
        for source, target in expected_targets(
            sizes, weights, share, max_epochs
        ).items()
    }
    assert dict(collect_sorted(plan, "source", "target")) == pytest.approx(expected)


def test_partial_epoch_uses_seeded_first_fit_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(1)
    rows = [
        (
            n,
            rng.choice(["hot"] * 30 + ["a", "b", None]),
            rng.choice([0, 7, 30, 30, 900]),
        )
        for n in range(9000)
    ]
    sizes_df = df_from_tuples(spark, SIZE, rows)
    weights_df = df_from_tuples(
        spark, WEIGHT, [("hot", 20), ("a", 1), ("b", 9), (None, 0.5)]
    )
    copies_df = compute_copy_counts(
        sizes_df, plan_mix(sizes_df, weights_df, MixConfig(seed=4, tolerance=0))
    )
    rows_by_source = defaultdict(list)
    for row in copies_df.orderBy(
        shiftrightunsigned(xxhash64(lit(4).cast("long"), "doc_id"), 1)
    ).collect():
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        epochs, remaining = divmod(source_rows[0].target, source_rows[0].source_size)
        sampled_ids = set()
        for row in source_rows:
            if row.size <= remaining:
                remaining -= row.size
                sampled_ids.add(row.doc_id)
        smallest = min(
            (row for row in source_rows if row.doc_id not in sampled_ids),
            key=lambda row: row.size,
        )
        sampled_ids |= {smallest.doc_id} if smallest.size < 2 * remaining else set()
        assert all(
            row.copies == epochs + (row.doc_id in sampled_ids)
            for row in source_rows
            if row.size
        )
    assert {row.copies for row in rows_by_source["b"]} == {3}
    same_seed_plan, other_seed_plan = (
        plan_mix(sizes_df.repartition(5), weights_df, MixConfig(seed=seed, tolerance=0))
        for seed in (4, 5)
    )
    assert (
        collect_sorted(compute_copy_counts(sizes_df, same_seed_plan))
        == collect_sorted(copies_df)
        != collect_sorted(compute_copy_counts(sizes_df, other_seed_plan))
    )


def test_sizes_and_mixes_edge_case_texts_preserving_columns(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 20_000)]
    docs = documents(spark, texts).withColumns(
        dict.fromkeys(["epoch", "size", "copies", "seed"], lit("extra"))
    )
    sizes_df = compute_document_sizes(docs)
    assert collect_sorted(sizes_df, "doc_id", "size") == [
        (n, len((text or "").encode().split())) for n, text in enumerate(texts)
    ]
    plan = plan_mix(
        sizes_df,
        df_from_tuples(spark, WEIGHT, [("web", 1), (None, 1)]),
        MixConfig(share=1.5),
    )
    mixed_df = mix_documents(docs, plan)
    assert (
        mixed_df.columns == [*docs.columns, "turn"]
        and mixed_df.select("turn").distinct().count() == mixed_df.count()
    )
    copy_counts = collect_sorted(
        compute_copy_counts(sizes_df, plan), "doc_id", "copies"
    )
    assert collect_sorted(mixed_df, "doc_id", "epoch", "text") == [
        (n, epoch, texts[n]) for n, n_copies in copy_counts for epoch in range(n_copies)
    ]


def test_handles_edge_case_ids_blank_texts_and_empty_input(spark):
    weights_df = df_from_tuples(spark, WEIGHT, [("web", 1)])
    for docs, expected in (
        (make_edge_case_ids_df(spark), [(1, 2, 4.0, 1), (2, 2, 4.0, 1)]),
        (documents(spark, [None, " "]), [(0, 0, 0.0, 0), (1, 0, 0.0, 0)]),
        (documents(spark, []), []),
    ):
        sizes_df = compute_document_sizes(docs)
        assert (
            collect_sorted(
                compute_copy_counts(sizes_df, plan_mix(sizes_df, weights_df)),
                "doc_id",
                "size",
                "target",
                "copies",
            )
            == expected
        )


def test_rejects_invalid_config_and_negative_weights(spark):
    with pytest.raises(ValueError, match="max_epochs"):
        MixConfig(max_epochs=0)
    with pytest.raises(ValueError, match="negative"):
        plan_mix(
            df_from_tuples(spark, SIZE, [(1, "web", 5)]),
            df_from_tuples(spark, WEIGHT, [("web", -1)]),
        )


def test_sample_mix_is_within_tolerance_of_targets(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    docs = collect_sorted(
        read_table(spark, sample_dir, "documents"), "doc_id", "source", "text"
    )
    mixed_rows = queries.source_mix(spark, sample_dir).collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    assert sorted(row[:2] for row in mixed_rows) == [
        (doc_id, len(text.encode().split())) for doc_id, _, text in docs
    ]
    for row in mixed_rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = expected_targets(
        source_sizes,
        {source: n % 3 + 1 for n, source in enumerate(sorted(source_sizes))},
    )
    for row in mixed_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert (
            row.taken <= 3 * row.size
            and abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2
        )
