"""Filter out short and repetitive documents with quality rules based on a word-level suffix array.

Suffixes with a common prefix are adjacent in the suffix array. An interval with a longest common prefix (LCP)
of `n` words corresponds to an `n`-word substring that occurs once per suffix and cannot be extended to the
right. The deepest LCP interval containing a suffix therefore gives the longest repeat starting there, which is
maximal unless the repeat starting one word earlier extends equally far. The rules limit the fraction of the text
covered by these repeats and the length of the longest one. The job is a single scan with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, struct
from pyspark.sql.types import LongType, StructField, StructType

from pricetide.llm.arrays import to_byte_buffer, list_maxima, parent_indices
from pricetide.llm.corpus import sanitize_text
from pricetide.llm.suffixes import build_lcp_array, build_suffix_array
from pricetide.llm.tasks import apply_text_udf
from pricetide.llm.words import EncodedTexts

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3

_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "covered_chars",
    "n_maximal_repeats",
    "longest_repeat",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 50
    # Maximum percentage of words covered by trigrams that occur more than once.
    max_repeat_word_pct: int = 50
    # Shorter repeats are treated as ordinary phrases and do not count toward coverage.
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.4
    # Measured in words.
    max_longest_repeat: int = 500
    max_symbols_per_word: float = 0.1


def evaluate_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the `doc_id`, quality metrics and pass/fail flags for each row of `docs`.

    * `n_words` and `word_chars`: the number of words and of code points in those words.
    * `n_symbols`: the number of characters that are in `SYMBOLS`.
    * `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    * `n_repeat_words`: the number of words covered by repeated trigrams, including first occurrences.
    * `n_maximal_repeats`: the occurrences of repeats of at least `min_repeat_words` not contained in a longer repeat.
      `covered_chars` and `covered_fraction` measure how much of `word_chars` they cover. Repeats may overlap.
    * `longest_repeat`: the length in words of the longest repeated substring.
    * `base_failed`: the text has too few words, or too many in repeated trigrams. `kept`: it passes every rule.

    Null or empty text has no words and fails. Texts are not truncated, and memory use is proportional to text length.
    Rows are evaluated independently, so null and duplicate ids pass through. Other columns are ignored, and empty
    input produces an empty result.
    """
    with_metrics = docs.select("doc_id", _metrics_column(rules).alias("measures"))
    return with_metrics.select(
        "doc_id",
        "measures.*",
        _covered_fraction().alias("covered_fraction"),
        _fails_base_rules(rules).alias("base_failed"),
        _passes_rules(rules).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality_rules`, with all columns unchanged."""
    with_metrics = docs.select(
        struct("*").alias("row"), _metrics_column(rules).alias("measures")
    )
    return with_metrics.where(_passes_rules(rules)).select("row.*")


def _metrics_column(rules: QualityRules) -> Column:
    schema = StructType([StructField(name, LongType()) for name in _COUNT_FIELDS])
    return apply_text_udf(
        partial(_compute_metrics, min_repeat_words=rules.min_repeat_words),
        schema,
        sanitize_text(),
    )


def _covered_fraction() -> Column:
    return col("measures.covered_chars") / greatest("measures.word_chars", lit(1))


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = col("measures.n_words")
    n_repeat_words = col("measures.n_repeat_words")
    return (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_word_pct * n_words
    )


def _passes_rules(rules: QualityRules) -> Column:
    return (
        ~_fails_base_rules(rules)
        & (_covered_fraction() <= rules.max_covered_fraction)
        & (col("measures.longest_repeat") <= rules.max_longest_repeat)
        & (
            col("measures.n_symbols")
            <= rules.max_symbols_per_word * col("measures.n_words")
        )
    )


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> pa.StructArray:
    words = EncodedTexts.of(texts)
    data, offsets = to_byte_buffer(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    word_lengths = words.lengths()
    repeat_lengths = _longest_repeats(words)
    is_covered, is_maximal_start = _flag_repeat_coverage(
        repeat_lengths, min_repeat_words
    )
    counts = [
        words.counts,
        words.total(word_lengths),
        np.diff(np.searchsorted(np.flatnonzero(is_symbol.take(data)), offsets)),
        EncodedTexts.lines_of(texts).n_repeats(),
        words.total(_flag_repeat_coverage(repeat_lengths, WINDOW_WORDS)[0]),
        words.total(word_lengths * is_covered),
        words.total(is_maximal_start),
        list_maxima(repeat_lengths, words.bounds),
    ]
    return pa.StructArray.from_arrays(counts, _COUNT_FIELDS)


def _longest_repeats(words: EncodedTexts) -> np.ndarray:
    """For each word, return the length of the longest substring starting there that is repeated in the same text."""
    # Give each text a disjoint alphabet and its own sentinel, so that one suffix array covers the whole batch.
    terminated_codes = np.insert(words.codes + 1, words.bounds[1:], 0)
    symbols = (
        parent_indices(words.counts + 1) * (len(words.vocabulary) + 1)
        + terminated_codes
    )
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    repeat_lengths = np.empty(len(suffix_array), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    return repeat_lengths[terminated_codes > 0]


def _flag_repeat_coverage(
    repeat_lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the words covered by a repeat of at least `min_length` words and for maximal repeat starts."""
    positions = np.arange(len(repeat_lengths))
    max_end = np.maximum.accumulate(
        np.where(repeat_lengths >= min_length, positions + repeat_lengths, 0)
    )
    return max_end > positions, np.diff(max_end, prepend=0) > 0
