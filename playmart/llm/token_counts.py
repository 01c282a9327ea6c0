"""Exact token counting for a byte-level BPE vocabulary, skipping merges where possible.

A pre-token that is in the vocabulary does not always encode to a single token, because the merge
rules may never produce it. Each vocabulary entry is therefore encoded once at load time. Pre-tokens
known to encode to a single token are counted with a set lookup, and only the rest go through BPE.
"""

from __future__ import annotations

import json
import re
from codecs import charmap_decode
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model

from playmart.llm.batches import distinct_chunks, lengths_to_offsets, slice_text_batches
from playmart.llm.corpus import doc_id, text_or_empty

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_MAX_CACHE_BYTES = 8 * 2**20
# All letters, digits and whitespace are in the first four Unicode planes.
_PROBED_CODE_POINTS = (range(0x20), range(0x21, 0xD800), range(0xE000, 0x40000))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer and the strings, in its byte ``alphabet``, verified to encode to one token."""

    model: Model
    alphabet: str
    pre_token: re.Pattern
    whole_tokens: frozenset[str]
    special_strings: tuple[str, ...]

    def count(self, chunk: str) -> int:
        """Count the tokens in a chunk of text that contains no special tokens."""
        total = 0
        for pre_token in self.pre_token.findall(chunk):
            mapped, _ = charmap_decode(pre_token.encode(), "strict", self.alphabet)
            total += (
                1 if mapped in self.whole_tokens else len(self.model.tokenize(mapped))
            )
        return total


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` file and precompute the entries that encode to a single token.

    Raises ``ValueError`` if the tokenizer is not plain byte-level BPE.
    """
    tokenizer = Tokenizer.from_file(path)
    _require_plain_byte_level(json.loads(tokenizer.to_str()))
    model = tokenizer.model
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return Vocabulary(
        model,
        _byte_alphabet(tokenizer),
        _pre_token_pattern(tokenizer),
        frozenset(token for token in vocab if len(model.tokenize(token)) == 1),
        tuple(sorted(special_tokens, key=len, reverse=True)),
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, without a shuffle.

    No tokens are added, and there is no truncation or padding. A special token in the text counts
    as one token. Null or empty text has zero bytes and tokens. Every row is counted regardless of
    its id.
    """

    def count_batches(batches):
        count_cache = _TokenCountCache(vocabulary)
        for batch in slice_text_batches(batches):
            counts = _count_tokens_per_text(
                batch["text"], vocabulary.special_strings, count_cache
            )
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    n_bytes = F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    texts = docs.select(doc_id(), n_bytes, text_or_empty())
    return texts.mapInArrow(
        count_batches, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


class _TokenCountCache(dict):
    """A per-task cache of token counts by chunk, cleared when it exceeds its size limit."""

    def __init__(self, vocabulary: Vocabulary):
        self._count, self._bytes = vocabulary.count, 0

    def __missing__(self, chunk: bytes) -> int:
        self._bytes += len(chunk)
        if self._bytes > _MAX_CACHE_BYTES:
            self.clear()
            self._bytes = len(chunk)
        self[chunk] = count = self._count(chunk.decode(errors="replace"))
        return count


def _count_tokens_per_text(
    texts: pa.Array, special_tokens: tuple[str, ...], count_cache: _TokenCountCache
) -> np.ndarray:
    n_parts = np.ones(len(texts), np.int64)
    if special_tokens:
        parts = pc.split_pattern_regex(texts, "|".join(map(re.escape, special_tokens)))
        texts = parts.flatten()
        n_parts = parts.value_lengths().to_numpy()
    chunks, chunk_indices, part_offsets = distinct_chunks(texts, _begins_pre_token)
    counts = np.fromiter(
        map(count_cache.__getitem__, chunks.to_numpy(zero_copy_only=False)), np.int64
    )
    return (
        np.diff(
            lengths_to_offsets(counts[chunk_indices])[
                part_offsets[lengths_to_offsets(n_parts)]
            ]
        )
        + n_parts
        - 1
    )


def _begins_pre_token(data: np.ndarray) -> np.ndarray:
    """Flag spaces before a visible character, which start a pre-token regardless of context."""
    is_start = data == ord(" ")
    is_start[:-1] &= ~_MAY_BEGIN_SPACE[data[1:]]
    return is_start


def _byte_alphabet(tokenizer: Tokenizer) -> str:
    """Map each byte to a character: itself if printable, else the next code point above 255."""
    characters = set(tokenizer.pre_tokenizer.alphabet())
    replacements = iter(
        sorted(character for character in characters if ord(character) > 255)
    )
    return "".join(
        chr(n) if chr(n) in characters else next(replacements) for n in range(256)
    )


def _pre_token_pattern(tokenizer: Tokenizer) -> re.Pattern:
    """Build the byte-level pre-tokenization regex by probing the tokenizer's character classes.

    Character classes from a Python package would follow a different Unicode version.
    """
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    classes = {"a": "", "1": "", "\n": " "}
    for code_points in _PROBED_CODE_POINTS:
        for _, (start, end) in pre_tokenize("".join(map(chr, code_points))):
            for probe in classes:
                if len(pre_tokenize(probe + chr(code_points[start]))) == 1:
                    classes[
                        probe
                    ] += f"\\U{code_points[start]:08x}-\\U{code_points[end - 1]:08x}"
    letter, digit, space = classes.values()
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _require_plain_byte_level(spec: dict) -> None:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    is_supported = (
        spec["normalizer"] is None
        and (model["type"], model.get("dropout")) == ("BPE", None)
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "the shortcut is exact only for byte-level BPE without normalization"
        )
