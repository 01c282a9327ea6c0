"""Language-independent, document-level features for text classification."""

from __future__ import annotations

import operator
import string
from collections import Counter
from itertools import pairwise

import numpy as np

# Byte classes whose frequencies are used as features. All other bytes fall into one final class.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    b".,;:'\"()-",
    b"!?",
]
_BYTE_TO_CLASS = np.array(
    [
        [*(byte in byte_class for byte_class in _BYTE_CLASSES), True].index(True)
        for byte in range(256)
    ]
)
# Smoothing terms added to the denominators so that very short texts cannot have extreme ratios.
_PADDING_WORDS = 2
_PADDING_BYTES = 12

N_FEATURES = len(_BYTE_CLASSES) + 7


def text_features(text: bytes) -> np.ndarray:
    """Return byte-class, unfinished-line and repetition ratios in [0, 1]; all 0 for empty text."""
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    word_counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    repetition_counts = [
        len(words) - len(word_counts),
        max(len(words) - 1, 0) - len(set(pairwise(words))),
        max(word_counts.values(), default=1) - 1,
        sum(map(operator.eq, words, words[1:])),
    ]
    line_bytes = [
        sum(map(len, lines)) - sum(map(len, set(lines))),
        sum(
            len(line)
            for line in lines
            if not line.rstrip().endswith((b".", b"!", b"?", b'"'))
        ),
    ]
    return np.concatenate(
        [
            np.append(np.bincount(_BYTE_TO_CLASS, byte_counts), line_bytes)
            / (len(text) + _PADDING_BYTES),
            np.array(repetition_counts) / (len(words) + _PADDING_WORDS),
        ]
    )
