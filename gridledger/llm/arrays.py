"""Numpy views of Arrow text columns, for the operations that run numpy inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handed to numpy in pieces of about this many bytes (one text at least).
PIECE_BYTES = 1 << 20
#: Words are hashed this many bytes at a time, so a long text takes little more room than a short one.
STEP_BYTES = 1 << 18
#: Base of the polynomial that makes a word's hash.
BASE = 0x9E3779B97F4A7C15

_powers = np.full(STEP_BYTES, BASE, np.uint64)
_powers[0] = 1
_powers = np.multiply.accumulate(_powers)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the offsets of each; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0]:ends[-1]], ends - ends[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about PIECE_BYTES of text."""
    for batch in batches:
        if batch.num_rows:
            _, ends = text_buffer(batch.column(text))
            start = 0
            while start < batch.num_rows:
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + PIECE_BYTES, "right")) - 1)
                yield batch.slice(start, stop - start)
                start = stop


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts, end to end."""

    hashes: np.ndarray
    #: First byte and number of bytes of each word.
    starts: np.ndarray
    lengths: np.ndarray
    #: ``first[i]`` to ``first[i + 1]`` are the words of text ``i``.
    first: np.ndarray


def find_words(data: np.ndarray, ends: np.ndarray, values: np.ndarray) -> Words:
    """Cut texts into words and hash them.

    ``values`` has one 64-bit value for each byte: 0 for bytes between words, a
    random number for the others.  Bytes with the same value count as equal.
    """
    cuts = ends[:-1][np.diff(ends) > 0]
    hashes, starts, lengths = [], [], []
    open_length = 0  # of the word that runs into the next step
    for low in range(0, len(data), STEP_BYTES):
        part = values[data[low:low + STEP_BYTES]]
        inside = part != 0
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        here = cuts[np.searchsorted(cuts, low):np.searchsorted(cuts, low + len(part))] - low
        opens[here] = inside[here]
        goes_on = bool(open_length and inside[0] and not (len(here) and here[0] == 0))
        opens[0] = inside[0]
        begins = np.flatnonzero(opens)
        if len(begins):
            place = np.arange(len(part)) - begins[np.maximum(np.cumsum(opens) - 1, 0)]
            place[~inside] = 0
            sums = np.add.reduceat(part * _powers[place], begins)
            sizes = np.add.reduceat(inside, begins, dtype=np.int64)
            if goes_on:
                hashes[-1][-1:] += sums[:1] * np.uint64(pow(BASE, open_length, 1 << 64))
                lengths[-1][-1] += sizes[0]
            if len(begins) > goes_on:
                hashes.append(sums[int(goes_on):])
                lengths.append(sizes[int(goes_on):])
                starts.append(begins[int(goes_on):] + low)
        open_length = int(lengths[-1][-1]) if lengths and inside[-1] else 0
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(none.view(np.uint64), none, none, np.zeros(len(ends), np.int64))
    begins = np.concatenate(starts)
    return Words(scrambled(np.concatenate(hashes)), begins, np.concatenate(lengths), np.searchsorted(begins, ends))


def keep_words(data: np.ndarray, ends: np.ndarray, words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's words that are marked in ``keep``, joined by single spaces."""
    kept = np.flatnonzero(keep)
    owner = np.searchsorted(words.first, kept, "right") - 1
    edges = np.zeros(len(data) + 1, np.int8)
    edges[words.starts[kept]] += 1
    edges[words.starts[kept] + words.lengths[kept]] -= 1
    chosen = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    # A word that another one of its text follows takes the byte after it along, as a space.
    gaps = (words.starts[kept] + words.lengths[kept])[:-1][owner[:-1] == owner[1:]]
    chosen[gaps] = True
    data = data.copy()
    data[gaps] = 32
    offsets = np.concatenate([[0], np.cumsum(chosen, dtype=np.int64)])[ends]
    return pa.Array.from_buffers(pa.large_string(), len(ends) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data[chosen])]).cast(pa.string())
