"""Helpers for the Arrow batches that tasks work on."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SLICE_BYTES = 2 * 2**20


def slice_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows and a few megabytes, given the byte offsets of the rows."""
    firsts = np.flatnonzero(np.diff(offsets[:-1] // _SLICE_BYTES, prepend=-1))
    return map(batch.slice, firsts, np.diff(firsts, append=len(batch)))


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices whose ``text`` can be worked on in little memory."""
    for batch in filter(len, batches):
        yield from slice_batch(batch, text_bytes(batch["text"])[1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offsets of their starts and of the last end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``text_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def encoded_texts(batch: pa.RecordBatch) -> list[bytes]:
    """The texts as ``bytes``, whose ``lower``, ``strip`` and ``split`` know only ASCII."""
    return batch["text"].cast(pa.large_binary()).to_pylist()


def distinct_chunks(
    texts: pa.Array, begins_chunk: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut texts before the bytes that ``begins_chunk`` marks.

    Returns the distinct chunks, the sequence of all chunks as indices into those, and the offsets
    of the texts in that sequence.
    """
    data, offsets = text_bytes(texts)
    is_cut = np.append(begins_chunk(data), True)
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    chunks = to_byte_strings(data, cuts).dictionary_encode()
    return chunks.dictionary, chunks.indices.to_numpy(), np.searchsorted(cuts, offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def gather_ragged(
    values: np.ndarray, offsets: np.ndarray, picks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The picked lists of a ragged array, as another one."""
    lengths = np.diff(offsets)[picks]
    starts = lengths_to_offsets(lengths)
    return (
        values[
            np.repeat(offsets[picks] - starts[:-1], lengths) + np.arange(starts[-1])
        ],
        starts,
    )


def sum_over_batches(
    rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], shape
) -> np.ndarray:
    """The sum, over all batches of the rows, of an array of fixed shape."""

    def task_sums(batches):
        total = sum(map(measure, filter(len, batches)), np.zeros(shape)).ravel()
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total[cells]})

    result = np.zeros(shape)
    sums = (
        rows.mapInArrow(task_sums, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    for cell, value in sums.collect():
        result.flat[cell] = value
    return result
