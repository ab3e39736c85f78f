"""Extract the main content of web pages with a recurrent block labeller.

Each page is split into leaf blocks. A block's features are the markup tokens on its DOM path, its hashed word
frequencies and a few structural features. A bidirectional LSTM labels each block using the whole page as context.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import chain, compress, pairwise
from operator import and_
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import (
    find_words,
    hash_spans,
    map_chunks,
    lengths_to_offsets,
    top_bits,
)
from earshot.llm.html_blocks import Block, extract_leaf_blocks, extract_markup_tokens
from earshot.llm.lstm import BiLSTM
from earshot.llm.optimizer import Adam
from earshot.llm.page_layouts import LabelledPage, generate_synthetic_pages
from earshot.llm.tables import bounded_sample

MAX_MARKUP_TOKENS = 256
WORD_BITS = 8
HIDDEN_SIZE = 32
NUM_SYNTHETIC_PAGES = 4_000
MAX_LABELLED_PAGES = 2_000
EPOCHS = 4
PAGES_PER_STEP = 24
BLOCK_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class BlockLabeller:
    """A trained network and its vocabulary, which maps tag and class tokens to bit positions."""

    vocabulary: dict[str, int]
    network: BiLSTM

    @classmethod
    def fit(cls, pages: Sequence[LabelledPage], seed: int = 42) -> Self:
        """Train on labelled pages. A block is a positive example if it equals a line of the page's main text."""
        token_counts = Counter(
            chain.from_iterable(
                sorted(set(extract_markup_tokens(page.html))) for page in pages
            )
        )
        vocabulary = {
            token: bit
            for bit, (token, _) in enumerate(
                token_counts.most_common(MAX_MARKUP_TOKENS)
            )
        }
        parsed = [
            (
                extract_leaf_blocks(page.html, vocabulary),
                set(page.main_text.split("\n")),
            )
            for page in pages
        ]
        # Batch pages of similar length together, since the longest page determines the cost of a step.
        parsed = sorted(
            (page for page in parsed if page[0]), key=lambda page: len(page[0])
        )
        batches = [
            _build_training_batch(parsed[i : i + PAGES_PER_STEP])
            for i in range(0, len(parsed), PAGES_PER_STEP)
        ]
        if not batches:
            raise ValueError("There is no page with text to learn from")

        network = BiLSTM.random(batches[0][0].shape[1], HIDDEN_SIZE, seed)
        rng = np.random.default_rng(seed)
        optimizer = Adam(network)
        batch_order = np.concatenate(
            [rng.permutation(len(batches)) for _ in range(EPOCHS)]
        )
        for step, batch_index in enumerate(batch_order):
            features, offsets, labels = batches[batch_index]
            gradients = network.gradients(features.astype(np.float32), offsets, labels)
            optimizer.step(gradients, rate=0.02 * (1 - step / len(batch_order)))
        return cls(vocabulary, network)

    def main_texts(self, pages: pa.Array) -> pa.Array:
        """Return each page's main content blocks, joined by newlines."""
        parsed = [
            extract_leaf_blocks(page or "", self.vocabulary)
            for page in pages.to_pylist()
        ]
        offsets = lengths_to_offsets(np.array(list(map(len, parsed))))
        embeddings = [
            features @ self.network.embedding for features in _extract_features(parsed)
        ]
        is_main = (
            (self.network.log_odds(np.concatenate(embeddings), offsets) > 0).tolist()
            if embeddings
            else []
        )
        main_blocks = (
            compress(blocks, is_main[start:end])
            for blocks, (start, end) in zip(parsed, pairwise(offsets))
        )
        return pa.array(
            ["\n".join(block.text for block in blocks) for blocks in main_blocks],
            pa.string(),
        )


@cache
def get_default_labeller(seed: int = 42) -> BlockLabeller:
    """Return a labeller trained on synthetic pages, for use when there is no labelled data. Cached per process."""
    return BlockLabeller.fit(
        list(generate_synthetic_pages(NUM_SYNTHETIC_PAGES, seed)), seed
    )


def train_labeller(
    labelled: DataFrame, max_pages: int = MAX_LABELLED_PAGES, seed: int = 42
) -> BlockLabeller:
    """Train on at most ``max_pages`` distinct ``html`` and ``main_text`` pairs, skipping pairs that contain a null."""
    sample = bounded_sample(
        labelled.select("html", "main_text").dropna(), max_pages, "html"
    )
    return BlockLabeller.fit([LabelledPage(*row) for row in sample.collect()], seed)


def extract_main_text(
    pages: DataFrame,
    labeller: BlockLabeller,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``text_column`` with the main content blocks in document order, joined by newlines.

    Pages are parsed in full, even if long or malformed. Null HTML and pages with no main content yield an
    empty string. Rows are processed independently without a shuffle, and no rows are dropped.
    """

    @F.arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        return map_chunks(labeller.main_texts, html)

    return pages.withColumn(text_column, main_text(html_column))


def _build_training_batch(
    pages: Sequence[tuple[list[Block], set[str]]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parsed = [blocks for blocks, _ in pages]
    labels = np.array(
        [block.text in main_lines for blocks, main_lines in pages for block in blocks],
        np.float32,
    )
    return (
        np.concatenate(list(_extract_features(parsed)), dtype=np.float16),
        lengths_to_offsets(list(map(len, parsed))),
        labels,
    )


def _extract_features(pages: Sequence[list[Block]]) -> Iterator[np.ndarray]:
    """Yield feature matrices with one row per block, in batches of at most ``BLOCK_BATCH_SIZE`` rows."""
    all_blocks = list(chain.from_iterable(pages))
    markup_masks = list(chain.from_iterable(map(_markup_features, pages)))
    structural = np.array(
        list(chain.from_iterable(map(_structural_features, pages))), np.float32
    )
    for start in range(0, len(all_blocks), BLOCK_BATCH_SIZE):
        rows = slice(start, start + BLOCK_BATCH_SIZE)
        packed = np.frombuffer(
            b"".join(
                mask.to_bytes(MAX_MARKUP_TOKENS // 4) for mask in markup_masks[rows]
            ),
            np.uint8,
        )
        parts = [
            np.unpackbits(packed).reshape(-1, 2 * MAX_MARKUP_TOKENS),
            _word_frequencies(all_blocks[rows]),
            structural[rows],
        ]
        yield np.concatenate(parts, axis=1, dtype=np.float32)


def _markup_features(blocks: Sequence[Block]) -> Iterator[int]:
    """Yield a bitmask of the markup tokens on each block's DOM path and on its own element.

    Path tokens shared by all blocks are masked out because they are not discriminative.
    """
    common_mask = (
        reduce(and_, (block.element.path for block in blocks)) if len(blocks) > 1 else 0
    )
    return (
        (block.element.path & ~common_mask) << MAX_MARKUP_TOKENS | block.element.marks
        for block in blocks
    )


def _word_frequencies(blocks: Sequence[Block]) -> np.ndarray:
    words = find_words(pa.array([block.text for block in blocks], pa.string()))
    counts = np.diff(words.offsets)
    buckets = top_bits(
        hash_spans(words.data.lower(), words.starts, words.ends), WORD_BITS
    )
    indices = np.repeat(np.arange(len(blocks)) << WORD_BITS, counts) | buckets
    return np.bincount(indices, minlength=len(blocks) << WORD_BITS).reshape(
        len(blocks), -1
    ) / (counts[:, None] + 2)


def _structural_features(blocks: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    """Yield each block's length, link density, depth, DOM distance to its neighbours, and sibling text fraction."""
    sibling_chars = Counter()
    for block in blocks:
        sibling_chars[block.element.parent] += len(block.text)
    page_chars = sibling_chars.total()
    for block, next_shared_depth in zip(
        blocks, [*(block.shared_depth for block in blocks[1:]), 0]
    ):
        depth = block.element.depth
        yield (
            math.log(min(len(block.text), 2_000)) / 2 - 2,
            block.link_share,
            min(depth, 12) / 6 - 1,
            min(depth - block.shared_depth, 4) - 1,
            min(depth - next_shared_depth, 4) - 1,
            2 * sibling_chars[block.element.parent] / page_chars - 1,
        )
