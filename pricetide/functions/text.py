"""Cleaning and tokenising listing titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

# Patterns for an HTML tag and a token (two or more Unicode letters, numbers or underscores).
_HTML_TAG_PATTERN = r"<[^>]+>"
_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def strip_tags(title: Column) -> Column:
    """Remove HTML tags from the title. Entities such as `&amp;` are left unchanged."""
    return regexp_replace(title, _HTML_TAG_PATTERN, "")


def tokens(text: Column) -> Column:
    """Split plain text into sorted lowercase tokens, keeping duplicates. Null text yields an empty array."""
    return sort_array(
        regexp_extract_all(lower(coalesce(text, lit(""))), lit(_TOKEN_PATTERN), 0)
    )


def token_counts(sorted_tokens: Column) -> Column:
    """Run-length encode a sorted array into one `(token, n_times)` struct per distinct token, in linear time."""
    run_end_or_null = transform(
        sorted_tokens,
        lambda token, index: when(
            ~token.eqNullSafe(get(sorted_tokens, index + 1)), index
        ),
    )
    run_ends = array_compact(run_end_or_null)
    prev_run_ends = F.slice(array_prepend(run_ends, -1), 1, size(run_ends))
    return zip_with(
        run_ends,
        prev_run_ends,
        lambda end, prev_end: struct(
            get(sorted_tokens, end).alias("token"), (end - prev_end).alias("n_times")
        ),
    )
