"""SentencePiece encoding by Viterbi search over piece scores (Kudo, 2018), and decoding.

The ``sentencepiece`` package is used only on the driver, to read the model file.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from playmart.llm.batches import (
    to_byte_strings,
    distinct_chunks,
    gather_ragged,
    lengths_to_offsets,
    slice_batch,
    text_bytes,
    slice_text_batches,
)
from playmart.llm.corpus import doc_id, text_or_empty
from playmart.llm.double_array import SEPARATOR, DoubleArray

_MARKER = "▁"
_SPACE = ord(" ")
# SentencePiece's decoded text for the unknown piece, and its penalty relative to the lowest score.
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramModel:
    """Pieces and their log scores. The trie stores the whitespace marker as a plain space."""

    trie: DoubleArray
    scores: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    surfaces: pa.Array

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the highest-scoring piece ids per text, segmenting each distinct word once."""
        data, offsets = text_bytes(texts)
        has_text = np.diff(offsets) > 0
        prefixed = np.insert(data, offsets[:-1][has_text], _SPACE)
        texts = to_byte_strings(prefixed, offsets + lengths_to_offsets(has_text))
        words, word_indices, text_offsets = distinct_chunks(texts, _begins_word)
        ids, word_offsets = gather_ragged(*self._segment(words), word_indices)
        return pa.ListArray.from_arrays(
            word_offsets[text_offsets].astype(np.int32), ids
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode ids to text with markers as spaces, removing the space that encoding prepends."""
        ids = token_ids.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.scores)), ids, self.unknown_id)
        data, piece_offsets = gather_ragged(*text_bytes(self.surfaces), ids)
        lengths = token_ids.value_lengths().fill_null(0).to_numpy()
        texts = to_byte_strings(
            data, piece_offsets[lengths_to_offsets(lengths)]
        ).to_pylist()
        return pa.array(
            [t.removeprefix(b" ").decode(errors="replace") for t in texts], pa.string()
        )

    def _segment(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece ids of all words and each word's offset into them.

        Lattice nodes are byte positions. The Viterbi search is vectorized across all words.
        """
        data, offsets = text_bytes(words)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        depths = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        starts, ends, ids, scores = self._lattice(data)

        best_scores = np.where(depths == 0, 0.0, -np.inf)
        edge_depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))[starts]
        edges_by_depth = np.argsort(edge_depths, kind="stable")
        for low, high in pairwise(
            np.unique(lengths_to_offsets(np.bincount(edge_depths))).tolist()
        ):
            edges = edges_by_depth[low:high]
            np.maximum.at(
                best_scores, ends[edges], best_scores[starts[edges]] + scores[edges]
            )

        # Break ties at a node by taking the last incoming edge, which is the longest piece.
        best_edges = np.flatnonzero(best_scores[starts] + scores == best_scores[ends])
        backpointers = np.zeros(len(data), np.int64)
        np.maximum.at(backpointers, ends[best_edges], best_edges)
        path_ids = np.full(len(data), -1, np.int32)
        nodes = offsets[1:] - 1
        while len(nodes):
            edges = backpointers[nodes]
            nodes = starts[edges]
            path_ids[nodes] = ids[edges]
            nodes = nodes[depths[nodes] > 0]
        return path_ids[path_ids >= 0], lengths_to_offsets(path_ids >= 0)[offsets]

    def _lattice(self, data: np.ndarray) -> list[np.ndarray]:
        """Return each edge's start, end, id and score, with byte-fallback edges before pieces."""
        starts, ends, ids = self.trie.matches(data)
        is_char_start = data & 0xC0 != 0x80
        char_index = np.cumsum(is_char_start, dtype=np.int32)
        has_piece = np.zeros(len(data) + 1, bool)
        has_piece[char_index[starts[char_index[starts] == char_index[ends - 1]]]] = True
        unmatched = np.flatnonzero(~has_piece[char_index] & (data != SEPARATOR)).astype(
            np.int32
        )
        penalties = is_char_start[unmatched] * (self.scores.min() - _UNKNOWN_PENALTY)
        fallback = unmatched, unmatched + 1, self.byte_ids[data[unmatched]], penalties
        return list(
            map(np.concatenate, zip(fallback, (starts, ends, ids, self.scores[ids])))
        )


@cache
def load_model(path: str) -> UnigramModel:
    """Load a SentencePiece model, which must have byte fallback and no text normalization.

    A Unigram model provides log probabilities directly. A BPE model stores only merge ranks, which
    are converted to log probabilities using Zipf's law. The resulting ids decode to the same text,
    but can differ from those that BPE merging would produce.
    """
    sp = SentencePieceProcessor(model_file=path)
    ids = range(sp.get_piece_size())
    byte_ids = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    surfaces = {n: b"" for n in ids if sp.is_control(n) or sp.is_unused(n)}
    surfaces |= {n: bytes([byte]) for byte, n in enumerate(byte_ids)}
    surfaces[sp.unk_id()] = _UNKNOWN_TEXT.encode()
    normal_ids = (n for n in ids if n not in surfaces)
    pieces = {sp.id_to_piece(n).replace(_MARKER, " ").encode(): n for n in normal_ids}
    surfaces |= {n: piece for piece, n in pieces.items()}

    probe = " Ａ  b\t"
    preserves_text = sp.normalize(probe) == f" {probe}".replace(" ", _MARKER)
    if (
        not preserves_text
        or sp.unk_id() in byte_ids
        or any(b" " in p.lstrip(b" ") for p in pieces)
    ):
        raise ValueError(
            f"{path} normalizes text, lacks byte fallback or has pieces across words"
        )
    scores = np.array([sp.get_score(n) for n in ids])
    if np.array_equal(scores, scores.round()):
        ranks = np.arange(1, len(pieces) + 1)
        scores[list(pieces.values())] = -np.log(ranks * np.sum(1 / ranks))
    return UnigramModel(
        DoubleArray.build(pieces),
        # Sums of a few float32 values are exact in float64, so equal-scoring paths tie exactly.
        scores.astype(np.float32).astype(np.float64),
        np.array(byte_ids, np.int32),
        sp.unk_id(),
        pa.array([surfaces[n] for n in ids], pa.large_binary()),
    )


def encode(docs: DataFrame, model: UnigramModel, verify: bool = False) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids`` and ``n_tokens``, without a shuffle.

    Null or empty text has no tokens. Out-of-vocabulary characters and literal whitespace markers
    fall back to their UTF-8 bytes, so encoding is lossless. ``verify`` adds a ``round_trip`` column
    showing whether the ids decode to the original text. Every row is encoded regardless of its id.
    """

    def encode_batches(batches):
        for batch in slice_text_batches(batches):
            ids = model.encode(batch["text"])
            columns = {
                "token_ids": ids,
                "n_tokens": ids.value_lengths().cast(pa.int64()),
            }
            if verify:
                columns["round_trip"] = pc.equal(model.decode(ids), batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = "doc_id bigint, token_ids array<int>, n_tokens bigint"
    if verify:
        schema += ", round_trip boolean"
    return docs.select(doc_id(), text_or_empty()).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from its ``token_ids``.

    A null list decodes to empty text, and control ids are skipped. Null and out-of-range ids decode
    to U+2047, and invalid UTF-8 bytes to U+FFFD.
    """

    def decode_batches(batches):
        for batch in batches:
            lengths = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            for batch_slice in slice_batch(batch, 4 * lengths_to_offsets(lengths)):
                texts = model.decode(batch_slice["token_ids"])
                yield pa.record_batch({"doc_id": batch_slice["doc_id"], "text": texts})

    ids = F.col("token_ids").cast("array<int>").alias("token_ids")
    return encoded.select(doc_id(), ids).mapInArrow(
        decode_batches, "doc_id bigint, text string"
    )


def _begins_word(data: np.ndarray) -> np.ndarray:
    """Flag the first space of each run. Pieces have only leading spaces, so splitting is safe."""
    is_space = data == _SPACE
    return is_space & np.diff(is_space, prepend=False)
