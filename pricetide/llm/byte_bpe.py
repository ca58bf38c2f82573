"""Byte-level BPE tokenization in two stages: pre-tokenization, then BPE merges within each pre-token.

The merge stage is the expensive one and depends only on the pre-token, so operators run it once per distinct
pre-token. Both stages exactly match the output of the `tokenizers` library on the full text.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pricetide.llm.arrays import to_code_points, run_start_mask
from pricetide.llm.memo import BatchMemoCache
from pricetide.llm.words import EncodedTexts

BYTE_BPE_FILE = "byte_bpe_50k.json"
ID_BYTES = 4

# English contraction suffixes, each of which forms a pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _LETTER, _DIGIT, _OTHER, _BLANK = range(5)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def read_byte_bpe(path: str, special_tokens: bool = True) -> str:
    """Read and validate a `tokenizers` JSON definition for `ByteBpe`. Executors do not need access to the file.

    If `special_tokens` is false, special token strings in the input are treated as plain text.
    """
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or config["model"].get("dropout")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    if special_tokens:
        return definition
    return json.dumps(
        config
        | {
            "added_tokens": [
                token for token in config["added_tokens"] if not token["special"]
            ]
        }
    )


class ByteBpe:
    """Per-task byte-level BPE tokenizer. Special token strings in the input are encoded as special tokens."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self._splitter = tokenizer.pre_tokenizer
        self._model = tokenizer.model
        self._n_ids = tokenizer.get_vocab_size()
        self._special = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        # The vocabulary maps the space and non-printable Latin-1 bytes to code points starting at 256.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        self._alphabet = [
            256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte
            for byte in range(256)
        ]

    def pre_tokens(self, texts: pa.Array) -> EncodedTexts:
        """Split non-null texts into runs of letters, digits, whitespace or other characters."""
        code_points, byte_offsets, text_offsets = to_code_points(texts)
        special_spans = self._special_spans(texts, text_offsets)
        is_start = self._starts(
            np.pad(code_points, (0, 3)), edges=np.append(text_offsets, special_spans)
        )
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return EncodedTexts.cut_at(
            texts, byte_offsets[np.flatnonzero(is_start[: len(byte_offsets)])]
        )

    def ids(self, pre_token: str) -> list[int]:
        """Return the token ids of a pre-token."""
        if pre_token in self._special:
            return [self._special[pre_token]]
        return [token.id for token in self._pieces(pre_token)]

    def n_pieces(self, pre_token: str) -> int:
        """Return the number of tokens in a pre-token."""
        return 1 if pre_token in self._special else len(self._pieces(pre_token))

    def spellings(self) -> list[bytes]:
        """Return the decoded bytes of each token, indexed by token id."""
        byte_decoder = {
            code_point: byte for byte, code_point in enumerate(self._alphabet)
        }
        added_tokens = {
            token_id: content.encode() for content, token_id in self._special.items()
        }
        return [
            added_tokens.get(token_id)
            or self._model.id_to_token(token_id)
            .translate(byte_decoder)
            .encode("latin-1")
            for token_id in range(self._n_ids)
        ]

    def _pieces(self, pre_token: str) -> list:
        return self._model.tokenize(
            pre_token.encode().decode("latin-1").translate(self._alphabet)
        )

    def _starts(self, code_points: np.ndarray, edges: np.ndarray) -> np.ndarray:
        char_classes = self._kinds_of(code_points)
        is_interior = np.ones(len(code_points), bool)
        is_interior[edges] = False
        is_start = run_start_mask(char_classes) | ~is_interior
        # Split off the last whitespace character before a non-whitespace run. An ASCII space is attached to that run.
        last_whitespace = np.flatnonzero(
            (char_classes[:-1] == _BLANK)
            & (char_classes[1:] != _BLANK)
            & is_interior[1:]
        )
        is_start[last_whitespace] = True
        is_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start)
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & is_interior[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing `tokenizers` on a cache miss so the result matches its Unicode version."""
        char_classes = self._kinds.take(code_points)
        if char_classes.all():
            return char_classes
        for code_point in np.unique(code_points[char_classes == _UNSEEN]):
            probes = zip((_LETTER, _DIGIT, _OTHER), "a1!")
            matches = (
                char_class
                for char_class, probe in probes
                if len(self._splitter.pre_tokenize_str(probe + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _BLANK)
        return self._kinds.take(code_points)

    def _special_spans(self, texts: pa.Array, text_offsets: np.ndarray) -> np.ndarray:
        pattern = re.compile(
            "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
            or "(?!)"
        )
        matches = (
            (offset, match)
            for offset, text in zip(text_offsets, texts.to_pylist())
            for match in pattern.finditer(text)
        )
        return np.array(
            [offset + match.span() for offset, match in matches], np.int64
        ).reshape(-1, 2)


class Encoder:
    """Encode texts as token ids, caching the ids of recently seen pre-tokens."""

    def __init__(self, definition: str):
        self.tokenizer = ByteBpe(definition)
        self._ids = BatchMemoCache(partial(_packed_ids, self.tokenizer))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset."""
        pre_tokens = self.tokenizer.pre_tokens(texts)
        id_bytes, byte_offsets = pre_tokens.replaced_by(
            self._ids(pre_tokens.vocabulary)
        )
        return id_bytes.view(np.uint32), byte_offsets // ID_BYTES


def _packed_ids(tokenizer: ByteBpe, pre_tokens: pa.Array) -> pa.Array:
    id_lists = map(tokenizer.ids, pre_tokens.to_numpy(zero_copy_only=False))
    return pa.array([array("I", ids).tobytes() for ids in id_lists], pa.large_binary())
