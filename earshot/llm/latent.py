"""A latent semantic space for short passages: hashed TF-IDF, reduced by a distributed randomised SVD.

Fitting scans the full corpus twice, once for document frequencies and once for a sketch of the
passage matrix (Halko, Martinsson and Tropp, 2011; in the single-pass form of Tropp et al., 2017). Each task
returns fixed-size arrays that are summed slice by slice, so the data collected to the driver or sent to
the executors does not grow with the corpus.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import (
    chunk_texts,
    find_words,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    top_bits,
)

TERM_BITS = 18
NUM_FEATURES = 1_024
RANK = 256
OVERSAMPLING = 8
STRIDE = 16
CHUNK_BYTES = 2 << 20
ROW_BATCH_SIZE = 32
VALUES_PER_SLICE = 8_192
MERGE_FAN_IN = 256

# Non-ASCII punctuation and whitespace, which separate words just as their ASCII counterparts do.
_UNICODE_PUNCTUATION = r"[\xa0\xa1\xab\xbb\xbf\x{2000}-\x{206f}\x{3000}-\x{3003}]"


class Terms(NamedTuple):
    """Hashes of the lowercased words in a batch of texts; text ``t`` spans ``hashes[offsets[t]:offsets[t + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


class Segments(NamedTuple):
    """Sparse TF-IDF rows of ``STRIDE`` consecutive words each. ``first_word`` indexes ``Terms.hashes``.

    Term frequency is binary within a segment, so a repeated word cannot dominate the other terms.
    """

    features: np.ndarray
    weights: np.ndarray
    text: np.ndarray
    first_word: np.ndarray


class Passages(NamedTuple):
    """Unit-length passage embeddings and their norms before normalisation.

    A passage is two adjacent segments, or one if the text has only one. Any ``STRIDE`` consecutive words
    fall within a single passage.
    """

    vectors: np.ndarray
    norms: np.ndarray
    text: np.ndarray
    first_word: np.ndarray


@dataclass(frozen=True)
class LatentSpace:
    """Each hashed term's signed IDF ``weights``, and the leading right singular vectors as ``basis`` columns."""

    weights: np.ndarray
    basis: np.ndarray
    singular_values: np.ndarray

    def embed(self, terms: Terms) -> Passages:
        """Embed each text's overlapping passages. Projection is linear, so each segment is projected only once."""
        segments = _build_segments(terms, self.weights)
        segment_vectors = _project(segments, self.basis)
        has_next = np.diff(segments.text, append=-1) == 0
        starts = np.flatnonzero(has_next | (np.diff(segments.text, prepend=-1) != 0))
        vectors = segment_vectors[starts]
        is_paired = has_next[starts]
        np.add(
            vectors,
            segment_vectors[starts + is_paired],
            out=vectors,
            where=is_paired[:, None],
        )
        norms = np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)
        vectors /= norms[:, None]
        return Passages(
            vectors, norms, segments.text[starts], segments.first_word[starts]
        )


def extract_terms(texts: pa.Array) -> Terms:
    """Tokenize texts and hash each word, ignoring case and punctuation."""
    words = find_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " ")
    )
    return Terms(hash_spans(words.data, words.starts, words.ends), words.offsets)


def fit_latent_space(
    docs: DataFrame, rank: int = RANK, seed: int = 42, text_column: str = "text"
) -> LatentSpace:
    """Fit the latent space on the full corpus. Null texts count as empty; an empty corpus yields a random basis."""
    if not 1 <= rank <= NUM_FEATURES - OVERSAMPLING:
        raise ValueError(f"rank must be from 1 to {NUM_FEATURES - OVERSAMPLING}")
    texts = docs.select(F.col(text_column).alias("text"))
    rng = np.random.default_rng(seed)
    counts = _tree_sum(texts, _document_frequencies, ((1 << TERM_BITS) + 1,))
    signs = rng.choice([-1, 1], 1 << TERM_BITS)
    weights = (
        signs * np.log1p(max(counts[-1], 1) / np.maximum(counts[:-1], 1))
    ).astype(np.float32)

    probe = np.linalg.qr(rng.standard_normal((NUM_FEATURES, rank + OVERSAMPLING)))[0]
    sketch = _tree_sum(
        texts,
        partial(_gram_product, weights=weights, probe=probe.astype(np.float32)),
        probe.shape,
    )
    # A small shift keeps the core matrix invertible when the corpus has lower rank than the probe matrix.
    shift = 1e-5 * max(np.linalg.norm(sketch), 1)
    sketch += shift * probe
    core = np.linalg.cholesky((probe.T @ sketch + sketch.T @ probe) / 2)
    basis, spectrum, _ = np.linalg.svd(
        np.linalg.solve(core, sketch.T).T, full_matrices=False
    )
    singular_values = np.sqrt(np.maximum(spectrum[:rank] ** 2 - shift, 0))
    return LatentSpace(
        weights, np.ascontiguousarray(basis[:, :rank], np.float32), singular_values
    )


def _build_segments(terms: Terms, term_weights: np.ndarray) -> Segments:
    lengths = np.diff(terms.offsets)
    n_segments = -(-lengths // STRIDE)
    padded_indices = concat_ranges(
        lengths_to_offsets(n_segments)[:-1] * STRIDE, lengths
    )
    padded = np.full(n_segments.sum() * STRIDE, -1, np.int32)
    padded[padded_indices] = top_bits(terms.hashes, TERM_BITS)
    term_ids = np.sort(padded.reshape(-1, STRIDE))
    weights = term_weights[term_ids] * (np.diff(term_ids, prepend=np.int32(-1)) != 0)
    text_indices = np.repeat(np.arange(len(lengths)), n_segments)
    first_word = terms.offsets[text_indices] + STRIDE * concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    return Segments(term_ids & (NUM_FEATURES - 1), weights, text_indices, first_word)


def _project(segments: Segments, matrix: np.ndarray) -> np.ndarray:
    """Multiply the sparse rows by a dense matrix, in batches small enough to fit in the CPU cache."""
    product = np.empty((len(segments.text), 1, matrix.shape[1]), np.float32)
    for start in range(0, len(product), ROW_BATCH_SIZE):
        rows = slice(start, start + ROW_BATCH_SIZE)
        np.matmul(
            segments.weights[rows, None],
            matrix.take(segments.features[rows], axis=0),
            out=product[rows],
        )
    return product[:, 0]


def _document_frequencies(terms: Terms) -> np.ndarray:
    """Return the document frequency of each hashed term, followed by the total document count."""
    lengths = np.diff(terms.offsets)
    pairs = np.sort(
        np.repeat(np.arange(len(lengths)) << TERM_BITS, lengths)
        | top_bits(terms.hashes, TERM_BITS)
    )
    distinct = pairs[np.diff(pairs, prepend=-1) != 0]
    return np.append(
        np.bincount(distinct & ((1 << TERM_BITS) - 1), minlength=1 << TERM_BITS),
        len(lengths),
    )


def _gram_product(terms: Terms, weights: np.ndarray, probe: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ probe``, where the rows of ``A`` are the segments scaled to approximately unit length."""
    segments = _build_segments(terms, weights)
    projected = _project(segments, probe)
    projected /= np.maximum(
        np.einsum("ij,ij->i", projected, projected) * len(probe) / probe.shape[1], 1e-12
    )[:, None]
    features = segments.features.ravel()
    feature_order = np.argsort(features.astype(np.uint16), kind="stable")
    rows = feature_order // STRIDE
    values = segments.weights.ravel()[feature_order]
    bounds = lengths_to_offsets(np.bincount(features, minlength=NUM_FEATURES)).tolist()
    return np.stack(
        [
            values[start:end] @ projected.take(rows[start:end], axis=0)
            for start, end in pairwise(bounds)
        ]
    )


def _tree_sum(
    texts: DataFrame, map_fn: Callable[[Terms], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``map_fn`` over all text chunks, merging partition sums slice by slice in a two-level tree aggregation."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch["text"][rows]
            for batch in batches
            for rows in chunk_texts(batch["text"], CHUNK_BYTES)
        )
        partial_sum = sum(
            (map_fn(extract_terms(chunk)) for chunk in chunks), np.zeros(shape)
        ).ravel()
        starts = range(0, len(partial_sum), VALUES_PER_SLICE)
        if partial_sum.any():
            serialized_slices = [
                partial_sum[start : start + VALUES_PER_SLICE].tobytes()
                for start in starts
            ]
            yield pa.record_batch({"start": starts, "values": serialized_slices})

    def sum_slices(group: pa.Table) -> pa.Table:
        values = sum(np.frombuffer(values) for values in group["values"].to_pylist())
        return pa.table({"start": group["start"][:1], "values": [values.tobytes()]})

    schema = "start long, values binary"
    slices = (
        texts.mapInArrow(sum_partition, schema)
        .withColumn("team", F.floor(F.spark_partition_id() / MERGE_FAN_IN))
        .groupBy("team", "start")
        .applyInArrow(sum_slices, schema)
        .groupBy("start")
        .applyInArrow(sum_slices, schema)
    )
    total = np.zeros(math.prod(shape))
    for start, values in slices.collect():
        total[start : start + VALUES_PER_SLICE] = np.frombuffer(values)
    return total.reshape(shape)
