"""Byte-pair encoding as a deterministic automaton over tokens (Berglund, Martens and van der Merwe, 2024).

The automaton accepts exactly the token sequences that BPE can produce. Construction starts from one state
that accepts any sequence of base symbols. Each merge ``u v -> uv`` then adds arcs labelled ``uv`` with the
same target as ``v``, and redirects the arcs labelled ``u`` to a new copy of their target that has no arc
for ``v``. Every word and word prefix corresponds to exactly one path, so encoding needs no search: it
extends that path from left to right.

All arcs with the same label share a target, so the transition table only needs one row per state, marking
its missing arcs. Tokens are ordered so that the extensions of ``v`` created by later merges directly follow
it. Each merge then removes one contiguous range of labels, and labels that no range separates share a column.
"""

import zlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

from earshot.llm.arrays import lengths_to_offsets, concat_ranges

START_STATE = 0


class Merge(NamedTuple):
    """A BPE merge rule: the ids of two adjacent tokens and of the token that replaces them."""

    left: int
    right: int
    merged: int


@dataclass(frozen=True)
class TokenAutomaton:
    """Compiled lookup tables of the BPE automaton. Token ids below ``n_symbols`` are the base symbols.

    Attributes:
        target: The target state of the arcs labelled with each token.
        column: Each token's bit index in a row of ``missing``.
        deflated: The rows of ``missing``, compressed for transfer to the executors.
        edges: A trie of the tokens' symbol sequences. Node ``n_symbols + i`` is reached by ``edges[i]``, which is
            ``parent * n_symbols + symbol``; the first ``n_symbols`` nodes are the symbols themselves.
        spelled: The id of the token that ends at each trie node, or -1 if there is none.
        length: The number of symbols in each token.
    """

    n_symbols: int
    target: np.ndarray
    column: np.ndarray
    deflated: bytes
    edges: pd.Index
    spelled: np.ndarray
    length: np.ndarray

    @classmethod
    def compile(cls, n_symbols: int, merges: Sequence[Merge]) -> Self:
        """Build the automaton from ``merges`` in priority order. Each must create a new token from existing ones."""
        token_symbols = {symbol: (symbol,) for symbol in range(n_symbols)}
        for left, right, merged in merges:
            if (
                merged in token_symbols
                or left not in token_symbols
                or right not in token_symbols
            ):
                raise ValueError(
                    f"The merge of {left} and {right} does not make a new token out of earlier ones"
                )
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
        n_tokens = max(token_symbols) + 1
        column, removed_ranges = _assign_columns(n_symbols, n_tokens, merges)

        # Represent each state as a bitmask of its missing arcs, so identical states are deduplicated.
        missing_arcs = dict.fromkeys(range(n_symbols), 0)
        for (left, right, merged), (low, high) in zip(merges, removed_ranges):
            can_merge = (
                left in missing_arcs
                and right in missing_arcs
                and not missing_arcs[left] >> low & 1
            )
            if can_merge:
                missing_arcs[merged] = missing_arcs[right]
                missing_arcs[left] |= (1 << high) - (1 << low)

        state_ids = {0: START_STATE}
        target = np.zeros(n_tokens, np.int64)
        length = np.zeros(n_tokens, np.int64)
        for token, mask in missing_arcs.items():
            target[token], length[token] = state_ids.setdefault(
                mask, len(state_ids)
            ), len(token_symbols[token])
        row_bytes = int(column.max()) // 8 + 1
        deflated = zlib.compress(
            b"".join(mask.to_bytes(row_bytes, "little") for mask in state_ids), 1
        )
        edges, node_tokens = _build_trie(
            n_symbols, {token: token_symbols[token] for token in missing_arcs}
        )
        return cls(n_symbols, target, column, deflated, edges, node_tokens, length)

    @cached_property
    def missing(self) -> np.ndarray:
        """The packed bitmask of missing arcs for each state."""
        return np.frombuffer(zlib.decompress(self.deflated), np.uint8).reshape(
            -1, self.column.max() // 8 + 1
        )

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Check whether each state has an outgoing arc for the corresponding token."""
        column = self.column[tokens]
        return self.missing[states, column >> 3] >> (column & 7) & 1 == 0

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise the words ``symbols[offsets[w]:offsets[w + 1]]`` as one batch; return tokens and their offsets."""
        lengths = np.diff(offsets)
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        starts, tokens = self._spellings(
            symbols, np.repeat(lengths, lengths) - positions
        )
        match_positions = positions[starts].astype(
            np.min_scalar_type(lengths.max(initial=0))
        )
        order = np.argsort(match_positions, kind="stable")
        starts = starts[order]
        tokens = tokens[order]
        bounds = lengths_to_offsets(np.bincount(match_positions))

        # For each symbol, the last token in the encoding of the word prefix that ends with that symbol.
        last_token = np.zeros(len(symbols), np.int64)
        for depth in range(len(bounds) - 1):
            start = starts[bounds[depth] : bounds[depth + 1]]
            token = tokens[bounds[depth] : bounds[depth + 1]]
            if depth:
                is_valid = self.has_arc(self.target[last_token[start - 1]], token)
                start, token = start[is_valid], token[is_valid]
            last_token[start + self.length[token] - 1] = token

        is_token_end = np.zeros(len(symbols), bool)
        end_idx = offsets[1:][lengths > 0] - 1
        while len(end_idx):
            is_token_end[end_idx] = True
            token_lengths = self.length[last_token[end_idx]]
            end_idx = (end_idx - token_lengths)[positions[end_idx] >= token_lengths]
        return last_token[is_token_end], lengths_to_offsets(is_token_end)[offsets]

    def _spellings(
        self, symbols: np.ndarray, remaining_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and token ids of all trie matches that do not cross a word boundary."""
        start = np.arange(len(symbols))
        node = symbols
        depth = 1
        starts, tokens = [start], [symbols]
        while len(start):
            can_extend = remaining_lengths[start] > depth
            start = start[can_extend]
            edge = self.edges.get_indexer(
                node[can_extend] * self.n_symbols + symbols[start + depth]
            )
            has_edge = edge >= 0
            start = start[has_edge]
            node = edge[has_edge] + self.n_symbols
            depth = depth + 1
            token = self.spelled[node]
            starts.append(start[token >= 0])
            tokens.append(token[token >= 0])
        return np.concatenate(starts), np.concatenate(tokens)


def _assign_columns(
    n_symbols: int, n_tokens: int, merges: Sequence[Merge]
) -> tuple[np.ndarray, list[list[int]]]:
    """Return each token's column and, per merge, the column range of its right token and any later extensions."""
    subtree_sizes = [1] * n_tokens
    range_sizes = []
    extensions = defaultdict(list)
    for left, right, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
        range_sizes.append(subtree_sizes[right])
    for left, _, merged in merges:
        extensions[left].append(merged)

    # Traverse depth-first, visiting each token's most recent extension first.
    positions = np.zeros(n_tokens, np.int64)
    stack = list(range(n_symbols))
    n_visited = 0
    while stack:
        token = stack.pop()
        positions[token], n_visited = n_visited, n_visited + 1
        stack += extensions[token]

    range_starts = positions[[merge.right for merge in merges]]
    ranges = np.stack(
        [range_starts, range_starts + np.array(range_sizes[::-1], np.int64)], axis=1
    )
    boundaries = np.unique(ranges)
    return (
        np.searchsorted(boundaries, positions, "right"),
        np.searchsorted(boundaries, ranges, "right").tolist(),
    )


def _build_trie(
    n_symbols: int, token_symbols: dict[int, tuple[int, ...]]
) -> tuple[pd.Index, np.ndarray]:
    nodes, terminal_nodes = {}, []
    for node, *suffix in token_symbols.values():
        for symbol in suffix:
            node = nodes.setdefault(node * n_symbols + symbol, n_symbols + len(nodes))
        terminal_nodes.append(node)
    node_tokens = np.full(n_symbols + len(nodes), -1)
    node_tokens[terminal_nodes] = list(token_symbols)
    return pd.Index(list(nodes), dtype=np.int64), node_tokens
