"""BIO (begin, inside, outside) token tagging for secret detection."""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa

from earshot.llm.arrays import WordSpans, find_words, hash_spans, top_bits
from earshot.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF, fit_crf
from earshot.llm.secret_examples import TaggedText

FEATURE_BITS = 16

_CHAR_CLASSES = (
    "abcdef",
    string.ascii_lowercase[6:],
    string.ascii_uppercase,
    string.digits,
)
_NON_ASCII = 1 << len(_CHAR_CLASSES)
_BYTE_TO_CLASS = bytes(
    (
        _NON_ASCII
        if byte > 127
        else sum(
            1 << bit for bit, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars
        )
    )
    for byte in range(256)
)
_BYTE_TO_CASE = bytes(
    (chr(byte) in string.ascii_uppercase) + 2 * (chr(byte) in string.digits)
    for byte in range(256)
)
_LENGTH_BUCKETS = np.searchsorted(
    [1, 2, 3, 4, 5, 7, 9, 12, 15, 19, 23, 31, 47], np.arange(49)
)
_CODE_PUNCTUATION = b"=:;{}"


@dataclass(frozen=True)
class SecretTagger:
    """A linear-chain CRF over alphanumeric tokens. Punctuation between tokens provides context features."""

    model: LinearChainCRF

    @classmethod
    def fit(cls, examples: Sequence[TaggedText]) -> Self:
        """Train on texts with labelled secret spans."""
        words = find_words(
            pa.array([example.text for example in examples], pa.string())
        )
        tags = np.full(len(words.starts), OUTSIDE)
        for (text, spans), text_start in zip(examples, words.text_starts):
            for span in spans:
                start, end = (
                    text_start + len(text[:char_offset].encode())
                    for char_offset in span
                )
                first = np.searchsorted(words.ends, start, "right")
                stop = np.searchsorted(words.starts, end)
                tags[first:stop] = INSIDE
                tags[first : min(first + 1, stop)] = BEGIN
        features = list(_feature_indices(words))
        return cls(
            fit_crf(features, tags, words.offsets, len(features) << FEATURE_BITS)
        )

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield the text index and the start and end code point offsets of each secret, including ``=`` padding."""
        words = find_words(texts)
        if not len(words.starts):
            return
        tags = self.model.decode(
            self.model.scores(_feature_indices(words)), words.offsets
        )
        first_tokens = np.flatnonzero(tags == BEGIN)
        last_tokens = np.flatnonzero(
            (tags != OUTSIDE) & (np.append(tags[1:], OUTSIDE) != INSIDE)
        )
        text_indices = np.searchsorted(words.offsets, first_tokens, "right") - 1
        matches = zip(
            text_indices.tolist(), words.starts[first_tokens], words.ends[last_tokens]
        )
        for text_index, byte_spans in groupby(matches, itemgetter(0)):
            byte_offset = words.text_starts[text_index]
            char_offset = 0
            for _, start, end in byte_spans:
                end += re.match(b"=*", words.data[end : end + 2]).end()
                char_start = char_offset + len(words.data[byte_offset:start].decode())
                byte_offset = end
                char_offset = char_start + len(words.data[start:end].decode())
                yield text_index, char_start, char_offset


def _feature_indices(words: WordSpans) -> Iterator[np.ndarray]:
    """Yield per-token weight indices for each feature template. Templates use disjoint index ranges."""
    return (
        values + (index << FEATURE_BITS)
        for index, values in enumerate(_feature_templates(words))
    )


def _feature_templates(words: WordSpans) -> Iterator[np.ndarray]:
    data = words.data
    starts = words.starts
    ends = words.ends
    token_counts = np.diff(words.offsets)
    first_tokens = words.offsets[:-1][token_counts > 0]
    last_tokens = words.offsets[1:][token_counts > 0] - 1

    def lag(values: np.ndarray, fill_value: np.ndarray | int = 0) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_tokens] = fill_value
        return shifted

    def lead(values: np.ndarray, fill_value: np.ndarray | int = 0) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[last_tokens] = fill_value
        return shifted

    # Token shape: character classes, length, and the number of transitions between lowercase, uppercase and digits.
    classes = np.bitwise_or.reduceat(
        np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8), starts
    ).astype(np.int64)
    shape = classes << 4 | _LENGTH_BUCKETS.take(ends - starts, mode="clip")
    case = np.frombuffer(data.translate(_BYTE_TO_CASE), np.uint8)
    transitions = np.cumsum(case[1:] != case[:-1], dtype=np.int32)
    transition_buckets = _LENGTH_BUCKETS.take(
        transitions[ends - 2] - transitions[starts - 1], mode="clip"
    )
    yield from (classes, shape, transition_buckets, lag(shape), lead(shape))

    word_hashes = top_bits(hash_spans(data.lower(), starts, ends), FEATURE_BITS)
    prev_word_hashes = lag(word_hashes)
    yield from (word_hashes, prev_word_hashes, lag(prev_word_hashes), lead(word_hashes))
    yield top_bits(hash_spans(data, starts, np.minimum(starts + 3, ends)), FEATURE_BITS)

    # Separator features: text boundaries are treated as a space.
    seps = top_bits(hash_spans(data, np.append(starts[0], ends[:-1]), starts), 11)
    space_hash = top_bits(hash_spans(b" ", np.array([0]), np.array([1])), 11)
    seps[first_tokens] = space_hash
    next_seps = lead(seps, space_hash)
    yield from (
        seps,
        next_seps,
        seps << 5 | classes,
        seps << 5 | lag(classes),
        next_seps << 5 | lead(classes),
    )

    # Document-level feature: density of punctuation typical of code and config files.
    bounds = words.text_starts.tolist()
    n_punct = [
        hi - lo - len(data[lo:hi].translate(None, _CODE_PUNCTUATION))
        for lo, hi in zip(bounds, bounds[1:])
    ]
    density_buckets = np.searchsorted(
        [0.25, 0.6], np.array(n_punct) / np.maximum(token_counts, 1)
    )
    yield np.repeat(density_buckets, token_counts) << 5 | classes
