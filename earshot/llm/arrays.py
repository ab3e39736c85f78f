"""NumPy and Arrow helpers for working on a whole batch of texts at once inside a task."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


class WordSpans(NamedTuple):
    """Texts laid end to end in ``data``, with the byte range of every word.

    Text ``t`` starts at byte ``text_starts[t]`` and has the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_words(texts: pa.Array) -> WordSpans:
    """Find the runs of ASCII letters, digits and non-ASCII characters. A null text has none."""
    encoded = pc.fill_null(texts, "").cast(pa.large_binary()).to_pylist()
    data = b"\n".join([b"", *encoded, b""])
    text_starts = (
        lengths_to_offsets(np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1)
        + 1
    )
    inside = np.frombuffer(data.translate(_IS_WORD_BYTE), bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return WordSpans(
        data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, read eight bytes at a time."""
    eight_at = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = _mix_bits(eight_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long = np.flatnonzero(lengths > 8)
    pieces = (lengths[long] - 1) // 8
    skipped = 8 * concat_ranges(np.ones_like(pieces), pieces)
    owner = np.repeat(long, pieces)
    later = (
        eight_at[starts[owner] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[owner] - skipped, 8)]
    )
    np.add.at(hashes, owner, _mix_bits(_mix_bits(later) + skipped.astype(np.uint64)))
    return _mix_bits(hashes)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each ``hashes[start:start + length]`` that has the full length."""
    runs = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for place in range(length):
        runs *= _HASH_MULTIPLIER
        runs += hashes[place : place + len(runs)]
    return runs


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Hashes cut down to indices into a table of ``2 ** bits`` entries."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into runs whose sizes add up to at most ``budget``; a larger item is a run by itself."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, budget: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``budget`` bytes, which is what bounds the working memory of a task."""
    return slice_by_size(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy() + 1, budget
    )


def map_chunks(
    function: Callable[[pa.Array], pa.Array], texts: pa.Array, budget: int = CHUNK_BYTES
) -> pa.Array:
    """Apply a function that gives one value per text, chunk by chunk."""
    return pa.concat_arrays(
        [function(texts[part]) for part in chunk_texts(texts, budget)]
        or [function(texts)]
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed
