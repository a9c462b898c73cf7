"""Words and word shingles of whole batches of texts, as 64-bit hashes.

A batch is one Arrow string column. Its UTF-8 bytes are looked at as a single
numpy array, so the cost per word does not depend on how texts are split over
rows. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_rng = np.random.default_rng(20240229)
BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
WORD_STEP = np.uint64(0xD1342543DE82EF95)

FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32  # A-Z to a-z


def byte_class(chars: bytes) -> np.ndarray:
    """A table that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


#: Everything but space and the ASCII control characters tab to carriage return.
NOT_BLANK = ~byte_class(b" \t\n\v\f\r")
#: Digits, lower-case letters and every byte of a non-ASCII character.
ALPHANUMERIC = byte_class(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each text starts; one more start ends the last."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``most`` bytes of text, which bounds the
    memory of work on their bytes. A longer text is a slice of its own."""
    sizes = batch.column("text").cast(pa.large_string()).fill_null("")
    ends = np.cumsum(np.diff(text_bytes(sizes)[1]))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(at, to - at)
        at = to


def powers(n: int, step: np.uint64 = STEP) -> np.ndarray:
    out = np.full(max(n, 1), step, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def run_hashes(data: np.ndarray, begins: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """A hash of each run of bytes. Runs follow each other from ``begins[0]``
    to the end of ``data``; bytes where ``counts`` is false are left out."""
    if not len(begins):
        return np.zeros(0, np.uint64)
    place = np.arange(begins[0], len(data)) - np.repeat(begins, np.diff(np.append(begins, len(data))))
    data = data[begins[0]:]
    if counts is not None:
        place[~counts[begins[0]:]] = 0
    codes = BYTE_CODE[data] * powers(int(place.max()) + 1)[place]
    if counts is not None:
        codes[~counts[begins[0]:]] = 0
    return mix(np.add.reduceat(codes, begins - begins[0]))


def word_begins(folded: np.ndarray, starts: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, and which bytes are in words; no word spans two texts."""
    word = in_word[folded]
    first = word.copy()
    first[1:] &= ~word[:-1]
    heads = starts[:-1][starts[:-1] < len(folded)]
    first[heads] = word[heads]
    return np.flatnonzero(first), word


def word_hashes(data: np.ndarray, starts: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word after lower-casing A-Z, and for each text the
    number of its first word (one more number ends the last text)."""
    folded = FOLD[data]
    begins, word = word_begins(folded, starts, in_word)
    return run_hashes(folded, begins, word), np.searchsorted(begins, starts)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` white-space separated words,
    ascending. A text of fewer words is one shingle, an empty one has none."""
    words, first = word_hashes(*text_bytes(column), NOT_BLANK)
    factors = powers(size, WORD_STEP)
    n = len(words) - size + 1
    runs = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        runs += words[k:k + n] * factors[k]
    runs = mix(runs)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            whole = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([whole], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
