"""Fingerprints of documents as sums of paragraph vectors.

Each paragraph hashes to a wide vector, and a document's fingerprint is their sum, lane by lane, modulo
powers of two. Sums do not depend on order and can be undone: adding or deleting paragraphs updates a
fingerprint without the rest of the text (``merged``, ``removed``), and documents with the same paragraphs
in any order have the same fingerprint.

A vector has two parts. Eight lanes modulo 2^64 come from the paragraph's BLAKE2 digest and decide
equality. In 128 lanes modulo 2^32 each word, with the word before it, adds or subtracts one; their
inner product estimates how many word pairs two documents share.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

DIGEST_LANES, WORD_LANES = 8, 128
#: Texts hashed together, in bytes; a longer text is hashed alone.
GROUP_BYTES = 1 << 20

IS_WHITE = np.zeros(256, bool)
IS_WHITE[[9, 10, 11, 12, 13, 32]] = True
STEP, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
BYTE_VALUES = (np.arange(1, 257, dtype=np.uint64) * SPREAD) ^ (np.arange(1, 257, dtype=np.uint64) * STEP >> np.uint64(7))


def _word_lanes(texts: list[bytes]) -> np.ndarray:
    """Signed counts of word pairs per text, shape (texts, WORD_LANES)."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    ends = np.cumsum([len(text) + 1 for text in texts])
    edge = np.diff(np.concatenate([[True], IS_WHITE[data]]).astype(np.int8))
    starts, stops = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(starts):
        return np.zeros((len(texts), WORD_LANES), np.int32)
    sizes = stops - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), STEP, np.uint64), dtype=np.uint64)
    words = np.add.reduceat(BYTE_VALUES[data[np.repeat(starts, sizes) + place]] * powers[place], first)
    lines = np.searchsorted(np.flatnonzero(data == 10), starts)
    before = np.concatenate([[STEP], words[:-1]])
    before[np.concatenate([[True], lines[1:] != lines[:-1]])] = STEP
    pairs = ((before ^ (before >> np.uint64(29))) * STEP + words) * SPREAD
    pairs = (pairs ^ (pairs >> np.uint64(32))) * STEP
    lane = (pairs >> np.uint64(57)).astype(np.int64) + WORD_LANES * np.searchsorted(ends, starts, side="right")
    sign = ((pairs >> np.uint64(56)) & np.uint64(1)).astype(np.float64) * 2 - 1
    sums = np.bincount(lane, sign, WORD_LANES * len(texts)).astype(np.int64)
    return sums.astype(np.int32).reshape(-1, WORD_LANES)


def fingerprint_texts(texts: list[bytes]) -> list[bytes]:
    """Fingerprints of whole UTF-8 texts."""
    out: list[bytes] = []
    start = held = 0
    for k in range(len(texts) + 1):
        if k == len(texts) or k > start and held + len(texts[k]) > GROUP_BYTES:
            if group := texts[start:k]:
                paragraphs = [text.split(b"\n") for text in group]
                digests = b"".join([blake2b(p).digest() for text in paragraphs for p in text])
                sizes = np.array([len(text) for text in paragraphs])
                lanes = np.add.reduceat(np.frombuffer(digests, np.uint64).reshape(-1, DIGEST_LANES),
                                        np.cumsum(sizes) - sizes, axis=0)
                out += [a.tobytes() + b.tobytes() for a, b in zip(lanes, _word_lanes(group))]
            start, held = k, 0
        held += len(texts[k]) if k < len(texts) else 0
    return out


def _parts(prints: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b"".join(prints), np.uint8).reshape(len(prints), -1)
    cut = 8 * DIGEST_LANES
    return (np.ascontiguousarray(raw[:, :cut]).view(np.uint64), np.ascontiguousarray(raw[:, cut:]).view(np.int32))


@F.pandas_udf(BinaryType())
def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Fingerprint of a text column; a null text counts as empty."""
    for texts in batches:
        yield pd.Series(fingerprint_texts([(text or "").encode() for text in texts]), dtype=object)


@F.pandas_udf(BinaryType())
def merged(one: pd.Series, other: pd.Series) -> pd.Series:
    """Fingerprint of all paragraphs of both."""
    return pd.Series([a.tobytes() + b.tobytes() for a, b in zip(*(x + y for x, y in zip(_parts(one), _parts(other))))],
                     dtype=object)


@F.pandas_udf(BinaryType())
def removed(whole: pd.Series, part: pd.Series) -> pd.Series:
    """Fingerprint of ``whole`` without the paragraphs of ``part``."""
    return pd.Series([a.tobytes() + b.tobytes() for a, b in zip(*(x - y for x, y in zip(_parts(whole), _parts(part))))],
                     dtype=object)


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """Estimated share of word pairs that two fingerprints have in common, from 0 to 1; 1 if equal."""
    if not len(one):
        return pd.Series([], dtype=float)
    (a, x), (b, y) = _parts(one), _parts(other)
    x, y = x.astype(float), y.astype(float)
    both = (x * x).sum(1) + (y * y).sum(1)
    near = np.clip(2 * (x * y).sum(1) / np.maximum(both, 1), 0, 1)
    return pd.Series(np.where((a == b).all(1), 1.0, np.minimum(near, 1 - 1e-9)))
