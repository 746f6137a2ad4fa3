"""Segmentation lattice for a batch of texts, built on a trie of its distinct pre-tokens.

Texts are split into pre-tokens only at boundaries that no vocabulary piece can span, so
segmenting each pre-token independently preserves every segmentation of the full text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.texts import Texts, sizes_to_offsets, positions_in_group
from tillcast.llm.vocabulary import Vocabulary

ROOT = 0
_INVALID_UTF8_BYTE = 0xFF


class Trie:
    """Prefix trie of distinct, non-empty byte strings, with nodes numbered by depth and then lexicographically.

    ``terminal`` holds each string's terminal node, and ``levels`` the first node at each depth, starting at 1.
    """

    def __init__(self, strings: pa.Array):
        order = pc.sort_indices(strings).to_numpy()
        sorted_strings = Texts.of(strings.take(order))
        data = sorted_strings.data
        lengths = np.diff(sorted_strings.offsets)
        depth = positions_in_group(sorted_strings.offsets)

        # In sorted order, a string only needs new nodes after its common prefix with the previous string.
        positions = np.arange(len(data))
        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        is_mismatch = (depth >= prev_lengths) | (data != data[positions - prev_lengths])
        is_new = (
            np.maximum.accumulate(np.where(is_mismatch, positions, -1))
            >= positions - depth
        )

        depth_order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        node_ids = np.empty(len(data), np.intp)
        node_ids[depth_order] = np.cumsum(is_new[depth_order])
        new_positions = depth_order[is_new[depth_order]]

        self.label = np.append(np.uint8(_INVALID_UTF8_BYTE), data[new_positions])
        self.parent = np.append(
            ROOT, np.where(depth[new_positions] > 0, node_ids[new_positions - 1], ROOT)
        )
        self.levels = 1 + sizes_to_offsets(np.bincount(depth[new_positions]))
        self.terminal = np.empty(len(strings), np.intp)
        self.terminal[order] = node_ids[sorted_strings.offsets[1:] - 1]

    def __len__(self) -> int:
        return len(self.parent)


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice in which edge ``e`` matches ``piece[e]`` from trie node ``start[e]`` to ``end[e]``.

    The incoming edges of node ``n`` are ``first_edge[n]:first_edge[n + 1]``, longest first.
    ``pre_tokens`` holds the terminal node of every pre-token; those of text ``i`` begin at ``offsets[i]``.
    """

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    first_edge: np.ndarray
    levels: np.ndarray
    pre_tokens: np.ndarray
    offsets: np.ndarray

    @property
    def n_nodes(self) -> int:
        return len(self.first_edge) - 1

    def by_depth(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield each depth's node slice, edge slice and per-node offsets into that edge slice, top-down."""
        for low, high in pairwise(self.levels.tolist()):
            edge_offsets = self.first_edge[low : high + 1]
            yield slice(low, high), slice(
                edge_offsets[0], edge_offsets[-1]
            ), edge_offsets[:-1] - edge_offsets[0]


class LatticeBuilder:
    """Builds lattices by matching each trie node's path to the root against a trie of reversed pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        pieces = vocabulary.pieces.take(vocabulary.ordinary)
        trie = Trie(pc.binary_reverse(pieces))
        children = np.arange(1, len(trie))
        self._before_children = np.searchsorted(trie.parent[1:], np.arange(len(trie)))
        self._nth_child = np.zeros((len(trie), 256), np.uint8)
        self._nth_child[trie.parent[1:], trie.label[1:]] = (
            children - self._before_children[trie.parent[1:]]
        )
        self._piece = np.full(len(trie), -1, np.int32)
        self._piece[trie.terminal] = vocabulary.ordinary

        piece_texts = Texts.of(pieces)
        inner_positions = np.flatnonzero(positions_in_group(piece_texts.offsets))
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[
            piece_texts.data[inner_positions - 1], piece_texts.data[inner_positions]
        ] = False
        self._may_cut[:, 0x80:0xC0] = False

    def build(self, texts: Texts) -> Lattice:
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.ravel()[
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        ]
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        pre_tokens = Texts(texts.data, bounds).to_arrow().dictionary_encode()

        trie = Trie(pre_tokens.dictionary)
        start, end, piece = self._edges(trie)
        first_edge = sizes_to_offsets(np.bincount(end, minlength=len(trie)))
        terminals = trie.terminal[pre_tokens.indices.to_numpy()]
        return Lattice(
            start,
            end,
            piece,
            first_edge,
            trie.levels,
            terminals,
            np.searchsorted(bounds, texts.offsets),
        )

    def _edges(self, trie: Trie) -> list[np.ndarray]:
        edges = []
        unmatched = np.arange(len(trie)) != ROOT
        start = end = np.arange(1, len(trie))
        state = np.full(len(end), ROOT)
        while len(end):
            child_rank = self._nth_child[state, trie.label[start]]
            active = np.flatnonzero(child_rank)
            start = trie.parent[start[active]]
            end = end[active]
            state = self._before_children[state[active]] + child_rank[active]
            matches = np.flatnonzero(self._piece[state] >= 0)
            edges.append((start[matches], end[matches], self._piece[state[matches]]))
            unmatched[end[matches]] = False

        end = np.flatnonzero(unmatched)
        edges.append(
            (trie.parent[end], end, self._vocabulary.byte_ids[trie.label[end]])
        )
        columns = [np.concatenate(column) for column in zip(*reversed(edges))]
        order = np.argsort(columns[1], kind="stable")
        return [column[order] for column in columns]
