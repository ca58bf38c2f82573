"""Encode conversations as token ids with a loss mask aligned by character offsets.

Each conversation is rendered in full and encoded once, so its ids match what the model would see at inference.
Rendering gives the character spans to train on, and encoding gives the token spans. Both are sorted, so two
binary searches per turn find the tokens included in the loss.

Template markers are special tokens, so no token can cross a message boundary. Escaping prevents message text
from being interpreted as a marker.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from pricetide.functions.numbers import integer_divide
from pricetide.llm.arrays import split_into_blocks
from pricetide.llm.corpus import sanitize_text
from pricetide.llm.tasks import CHUNK_BYTES, Chunks, Columns, map_partitions
from pricetide.llm.workers import cache_per_worker
from pricetide.scaling.joins import apply_join_hint, checkpoint_with_size
from pricetide.scaling.numbering import add_running_total
from pricetide.session import get_parallelism

# Unit of conversation size: each turn counts as its byte length divided by this value, rounded up.
TURN_BYTES = 1024

_MAX_IDS_PER_BLOCK = 1 << 18
_MAX_TURN_INDEX = 2**63 - 1
_ENCODED_SCHEMA = "conv_id long, part long, formatted string, ids array<int>, loss_mask array<boolean>"
_DECODED_SCHEMA = "conv_id long, part long, n_turns long, transcript string, learned string, formatted_chars long"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as `turn_start`, role, `text_start`, text, `turn_end`."""

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    # Markers used by other common templates and tokenizers. These are also escaped.
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    learned_roles: tuple[str, ...] = ("assistant",)
    # Whether the loss mask also covers `turn_end`, which teaches the model to stop.
    learn_turn_end: bool = False

    def __post_init__(self):
        suffixes = [
            control[start:]
            for control in self.controls
            for start in range(1, len(control))
        ]
        has_overlap = any(
            suffix.startswith(other) or other.startswith(suffix)
            for suffix in suffixes
            for other in self.controls
        )
        if has_overlap or any(
            len(control) < 2 or "\\" in control for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and must not overlap"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The delimiters that structure a conversation."""
        return self.turn_start, self.text_start, self.turn_end

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings. These never occur in escaped text."""
        return self.markers + self.reserved

    def escape(self, text: str) -> str:
        r"""Insert a backslash after the first character of each control string: `</s>` becomes `<\/s>`.

        Already escaped sequences get an extra backslash, so escaping is reversible. Other backslashes are unchanged.
        """
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Undo `escape`."""
        return self._to_unescape.sub(lambda match: match[0][0], text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns, returning the formatted text and its loss spans as code point offsets."""
        rendered, loss_spans, length = [], [], 0
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.text_start
            body = self.escape(text)
            start = length + len(header)
            end = length + len(header) + len(body)
            length = end + len(self.turn_end)
            rendered += header, body, self.turn_end
            if role in self.learned_roles:
                loss_spans.append((start, length if self.learn_turn_end else end))
        return "".join(rendered), loss_spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse text produced by `render` back into (role, text) turns."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in formatted.split(self.turn_end)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.text_start))) for turn in turns
        ]

    @cached_property
    def _to_escape(self) -> re.Pattern:
        return self._gaps("")

    @cached_property
    def _to_unescape(self) -> re.Pattern:
        return self._gaps(r"\\")

    def _gaps(self, escape_pattern: str) -> re.Pattern:
        patterns = (
            rf"{re.escape(control[0])}{escape_pattern}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )
        return re.compile("|".join(patterns))


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1024,
) -> DataFrame:
    """Return one row per conversation: `conv_id`, `part`, the `formatted` text, its token `ids` and `loss_mask`.

    `turns` must have `conv_id`, `turn`, `role` and `text`. Markers missing from the vocabulary get the next free ids.

    `part` is null unless a conversation exceeds `max_turns` turns. It is then split into parts of about that size,
    which are encoded in parallel. A long turn counts as several (see `TURN_BYTES`). Splits are positional, so they
    also divide duplicate rows and rows with the same turn number. Concatenating the parts in `part` order gives
    exactly the encoding of the full conversation.

    A null role or text is treated as empty, and text is never truncated. Rows are ordered by `turn` (nulls last),
    then role and text; duplicates are kept. Rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input gives an empty result.
    """
    spark = turns.sparkSession
    encode_partition = partial(
        _encode,
        tokenizer=_load_tokenizer_with_markers(spark, tokenizer_path, template),
        template=template,
    )

    def encode_parts(df: DataFrame) -> DataFrame:
        sorted_turns = sort_array(
            collect_list(struct("turn", "role", "text", "copies"))
        ).alias("turns")
        grouped = df.repartition(get_parallelism(spark), "conv_id", "part").groupBy(
            "conv_id", "part"
        )
        return map_partitions(
            grouped.agg(
                sorted_turns, F.sum(_turn_size() * col("copies")).alias("size")
            ),
            encode_partition,
            _ENCODED_SCHEMA,
        )

    def encode_unsplit(df: DataFrame) -> DataFrame:
        null_part = lit(None).cast("long")
        return encode_parts(
            df.withColumns({"part": lit(0), "copies": lit(1)})
        ).withColumn("part", null_part)

    normalized = turns.select(
        col("conv_id").cast("long"),
        coalesce(col("turn").cast("long"), lit(_MAX_TURN_INDEX)).alias("turn"),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    sizes = normalized.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum(_turn_size()).alias("size")
    )
    oversized_ids, n_bytes = checkpoint_with_size(
        sizes.where(col("size") > max_turns).select("long_id")
    )
    if not n_bytes:
        return encode_unsplit(normalized)
    oversized_ids = apply_join_hint(oversized_ids, n_bytes)
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    encoded_parts = encode_parts(
        _split_into_parts(
            normalized.join(oversized_ids, join_condition, "left_semi"), max_turns
        )
    )
    # Spark can infer that `part` is null in only one branch of the union, so a null filter prunes the other branch.
    return encode_unsplit(
        normalized.join(oversized_ids, join_condition, "left_anti")
    ).union(encoded_parts.fillna(0, "part"))


def loss_mask(
    token_spans: Sequence[tuple[int, int]], loss_spans: Sequence[tuple[int, int]]
) -> np.ndarray:
    """Return a mask of the tokens that overlap any of the sorted, disjoint `loss_spans`."""
    mask = np.zeros(len(token_spans), bool)
    token_end = 0
    for start, end in loss_spans:
        token_start = bisect_right(token_spans, start, token_end, key=itemgetter(1))
        token_end = bisect_left(token_spans, end, token_start, key=itemgetter(0))
        mask[token_start:token_end] = True
    return mask


def audit_formatted_conversations(
    formatted: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Audit `format_conversations` output using only its token ids and loss masks. Returns one row per `conv_id`.

    `n_turns` and `turns_sha256` cover the decoded turns, each as role, newline, text, newline. `loss_chars` and
    `loss_sha256` cover the unescaped text selected by the loss mask. `formatted_chars` is the decoded text length.
    Rows are decoded without a shuffle. Only the text of split conversations is shuffled, so that their parts can
    be hashed incrementally in order.
    """
    tokenizer = _load_tokenizer_with_markers(
        formatted.sparkSession, tokenizer_path, template
    )
    decode_partition = partial(_decode, tokenizer=tokenizer, template=template)
    encoded = formatted.select("conv_id", "part", "ids", "loss_mask")
    is_unsplit = col("part").isNull()
    unsplit_digests = map_partitions(
        encoded.where(is_unsplit), decode_partition, _DECODED_SCHEMA
    ).select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    decoded_parts = map_partitions(
        encoded.where(~is_unsplit), decode_partition, _DECODED_SCHEMA
    ).repartition("conv_id")
    return unsplit_digests.union(
        map_partitions(
            decoded_parts.sortWithinPartitions("conv_id", "part"),
            _digest,
            _DIGEST_SCHEMA,
        )
    )


def _turn_size() -> Column:
    return greatest(
        ceil((octet_length("role") + octet_length("text")) / TURN_BYTES), lit(1)
    )


def _split_into_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Return one row per distinct turn and `part`, with `copies` counting the occurrences that start in that part."""
    size = _turn_size()
    copies = col("copies")
    part = col("part")
    distinct_turns = turns.groupBy(*turns.columns).agg(count("*").alias("copies"))
    with_offsets = add_running_total(
        distinct_turns, "end", size * copies, turns.columns
    )
    first_start = col("end") - size * copies
    last_start = col("end") - size

    def count_copies_before(offset: Column) -> Column:
        return least(
            integer_divide(greatest(offset - first_start, lit(0)) + size - 1, size),
            copies,
        )

    exploded = with_offsets.withColumn(
        "part",
        explode(
            sequence(
                *(
                    integer_divide(start, lit(max_turns))
                    for start in (first_start, last_start)
                )
            )
        ),
    )
    copies_in_part = count_copies_before((part + 1) * max_turns) - count_copies_before(
        part * max_turns
    )
    return exploded.withColumn("copies", copies_in_part).where(copies > 0)


def _encode(
    chunks: Chunks, tokenizer: Callable[[], Tokenizer], template: ChatTemplate
) -> Iterator[Columns]:
    def encode_row(turns: list[dict]) -> tuple[str, np.ndarray, np.ndarray]:
        messages = (
            (turn["role"], turn["text"])
            for turn in turns
            for _ in range(turn["copies"])
        )
        formatted, loss_spans = template.render(messages)
        encoding = tokenizer().encode(formatted, add_special_tokens=False)
        return (
            formatted,
            np.array(encoding.ids, np.int32),
            loss_mask(encoding.offsets, loss_spans),
        )

    for chunk in chunks:
        for batch in (
            chunk[block]
            for block in split_into_blocks(
                chunk["size"].to_numpy(), CHUNK_BYTES // TURN_BYTES
            )
        ):
            yield batch["conv_id"], batch["part"], *zip(
                *map(encode_row, batch["turns"].to_pylist())
            )


def _decode(
    chunks: Chunks, tokenizer: Callable[[], Tokenizer], template: ChatTemplate
) -> Iterator[Columns]:
    def decode_row(
        ids: pa.ListScalar, mask: pa.ListScalar
    ) -> tuple[int, str, str, int]:
        decode_ids = partial(tokenizer().decode, skip_special_tokens=False)
        ids, mask = ids.values.to_numpy().tolist(), mask.values.to_numpy(
            zero_copy_only=False
        )
        turns = template.parse(formatted := decode_ids(ids))
        loss_spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        loss_text = "".join(
            template.unescape(decode_ids(ids[start:end])) for start, end in loss_spans
        )
        return (
            len(turns),
            "".join(f"{role}\n{text}\n" for role, text in turns),
            loss_text,
            len(formatted),
        )

    for chunk in chunks:
        for batch in (
            chunk[block]
            for block in split_into_blocks(
                chunk["ids"].value_lengths().to_numpy(), _MAX_IDS_PER_BLOCK
            )
        ):
            yield batch["conv_id"], batch["part"], *zip(
                *map(decode_row, batch["ids"], batch["loss_mask"])
            )


def _digest(chunks: Chunks) -> Iterator[Columns]:
    """Hash each conversation incrementally, one decoded part at a time. Input must be sorted by `conv_id` and `part`."""
    rows = (row.as_py() for chunk in chunks for row in chunk.to_struct_array())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns_hash.update(part["transcript"].encode())
            loss_hash.update(part["learned"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["learned"])
            formatted_chars += part["formatted_chars"]
        yield [conv_id], [n_turns], [turns_hash.hexdigest()], [loss_chars], [
            loss_hash.hexdigest()
        ], [formatted_chars]


def _load_tokenizer_with_markers(
    spark: SparkSession, tokenizer_path: str, template: ChatTemplate
) -> Callable[[], Tokenizer]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens(list(template.markers))
    special_tokens = {
        token.content
        for token in tokenizer.get_added_tokens_decoder().values()
        if token.special
    }
    if unescaped_tokens := special_tokens - set(template.controls):
        raise ValueError(
            f"add the tokenizer's special tokens {sorted(unescaped_tokens)} to the template's `reserved`"
        )
    return cache_per_worker(
        spark, lambda definition: Tokenizer.from_str(definition), tokenizer.to_str()
    )
