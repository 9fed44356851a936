"""Subword segmentation lattices with Viterbi decoding and n-best search.

The search is the forward-DP backward-A* algorithm of Nagata (1994), as applied to subword pieces in
Kudo, "Subword regularization" (2018).
"""

from __future__ import annotations

import itertools
from bisect import insort
from collections.abc import Callable, Iterator
from pathlib import Path
from sys import maxsize

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from starloom.llm.batches import flatten_bytes

_SPACE_MARKER = "▁"
_UNKNOWN_SURFACE = " ⁇ "

# SentencePiece scores unknown tokens this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10

# Sentinel outside the byte range, appended to each text in a lattice.
_END = 256

# With fewer active texts than this, a plain loop is faster than a vectorised step.
_MIN_TEXTS_PER_STEP = 16


class Vocabulary:
    """The pieces of a SentencePiece model as bytes, with their scores and a lookup trie."""

    def __init__(self, model_file: str | Path):
        model = SentencePieceProcessor(model_file=str(model_file))
        self.unknown_id = model.unk_id()
        self.adds_blank = model.normalize("a") != "a"
        self.scores = np.array(model.get_score(list(range(len(model)))))
        self.is_character = np.zeros(len(model), bool)
        surface_forms, pieces, byte_ids = [], {}, {}
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surface_forms.append(bytes([int(piece[1:-1], 16)]))
                byte_ids[surface_forms[-1]] = piece_id
            elif model.is_unknown(piece_id):
                surface_forms.append(_UNKNOWN_SURFACE.encode())
            elif model.is_control(piece_id) or model.is_unused(piece_id):
                surface_forms.append(b"")
            else:
                surface_forms.append(piece.replace(_SPACE_MARKER, " ").encode())
                pieces[surface_forms[-1]] = piece_id
                self.is_character[piece_id] = len(piece) == 1
        self.spellings = pa.array(surface_forms, pa.binary())
        self.byte_ids = np.array(
            [byte_ids[byte] for byte in sorted(byte_ids)], np.int32
        )
        min_score = self.scores[list(pieces.values())].min()
        self.scores[[self.unknown_id, *self.byte_ids]] = min_score - _UNKNOWN_PENALTY

        # Byte pairs that can occur within a piece or character; every path splits all other pairs.
        self.may_join = np.zeros((256, 256), bool)
        self.may_join[:, 0x80:0xC0] = True
        for pair in {pair for piece in pieces for pair in itertools.pairwise(piece)}:
            self.may_join[pair] = True

        # A trie node's id is the index of its incoming edge in `_branches`; the root is -1.
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(1, len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes], -1)}
        self._branches = pd.Index(
            [nodes[path[:-1]] * (_END + 1) + path[-1] for path in prefixes]
        )
        self._node_pieces = np.array(
            [pieces.get(path, -1) for path in prefixes], np.int32
        )

    def occurrences(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (starts, ends, ids) for the pieces in `symbols`, shortest first, then fallbacks.

        Out-of-vocabulary characters use byte fallback, or the unknown id if the model lacks it.
        """
        starts = np.arange(len(symbols), dtype=np.int32)
        nodes = np.full(len(symbols), -1)
        is_covered, length = symbols == _END, 0
        while len(starts):
            nodes = self._branches.get_indexer(
                nodes * (_END + 1) + symbols[length:].take(starts)
            )
            active = np.flatnonzero(nodes >= 0)
            starts = starts.take(active)
            nodes = nodes.take(active)
            length = length + 1
            ids = self._node_pieces.take(nodes)
            matches = np.flatnonzero(ids >= 0)
            match_starts = starts.take(matches)
            ids = ids.take(matches)
            char_starts = match_starts[self.is_character.take(ids)]
            is_covered[char_starts[:, None] + np.arange(length)] = True
            yield match_starts, match_starts + length, ids
        if len(self.byte_ids):
            uncovered = np.flatnonzero(~is_covered).astype(np.int32)
            yield uncovered, uncovered + 1, self.byte_ids[symbols[uncovered]]
        else:
            starts, ends = (
                np.flatnonzero(np.diff(~is_covered, prepend=False)).reshape(-1, 2).T
            )
            yield starts, ends, np.full(len(starts), self.unknown_id, np.int32)


class Lattice:
    """Concatenated lattices for a batch of texts: nodes are byte positions and edges are pieces."""

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array):
        data, offsets = flatten_bytes(texts)
        symbols = np.insert(data.astype(np.int16), offsets[1:], _END)
        self._firsts = offsets[:-1] + np.arange(len(texts))
        self._lasts = offsets[1:] + np.arange(len(texts))
        edges = zip(*vocabulary.occurrences(symbols))
        self._starts, self._ends, self._ids = map(np.concatenate, edges)

        depths = np.arange(len(symbols)) - np.repeat(self._firsts, np.diff(offsets) + 1)
        self._depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        scores = vocabulary.scores.take(self._ids)
        self._forward = self._viterbi(scores)

        # An edge's loss is the best score at its end node minus the best score via that edge.
        scores += self._forward.take(self._starts)
        self._losses = self._forward.take(self._ends) - scores

    def best_paths(self) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each text's best path: its piece ids, score and margin over the second best.

        Ties are broken in favour of longer pieces towards the end of the text.
        """
        best_edges = np.zeros(len(self._forward), np.int64)
        zero_loss_edges = np.flatnonzero(self._losses == 0)
        best_edges[self._ends.take(zero_loss_edges)] = zero_loss_edges
        is_on_path = np.zeros(len(self._forward), bool)
        nodes = self._lasts
        while len(nodes := nodes[self._depths[nodes] > 0]) >= _MIN_TEXTS_PER_STEP:
            is_on_path[nodes] = True
            nodes = self._starts[best_edges[nodes]]
        depths, starts, edges = map(
            memoryview, (self._depths, self._starts, best_edges)
        )
        for node in nodes.tolist():
            while depths[node]:
                is_on_path[node] = True
                node = starts[edges[node]]
        nodes = np.flatnonzero(is_on_path)
        offsets = np.append(nodes.searchsorted(self._firsts), len(nodes))
        ids = pa.ListArray.from_arrays(offsets, self._ids[best_edges[nodes]])

        # The second-best path merges into the best path through a single alternative edge.
        is_alternative = is_on_path.take(self._ends)
        is_alternative[best_edges[nodes]] = False
        margins = np.full(len(self._forward), np.inf)
        np.minimum.at(margins, self._ends[is_alternative], self._losses[is_alternative])
        return (
            ids,
            self._forward[self._lasts],
            np.minimum.reduceat(margins, self._firsts),
        )

    def searcher(self) -> Callable[..., Iterator[tuple[float, list[list[int]]]]]:
        """Return a function that yields paths through a range of texts, best first.

        The function yields all paths, or the top `count`. Each result holds the loss relative to
        the best path and the piece ids for each text. A* extends paths backwards from the end.
        The forward score is an exact heuristic, so a partial path's priority equals its final
        loss. No expansion is wasted, and the queue can be pruned to the number of paths left
        to yield.
        """
        edges_by_end = self._ends.argsort(kind="stable")
        incoming = memoryview(
            self._ends[edges_by_end].searchsorted(np.arange(len(self._forward) + 1))
        )
        columns = self._starts, self._ids, self._losses
        starts, ids, losses = (memoryview(column[edges_by_end]) for column in columns)
        depths = memoryview(self._depths)

        def search(
            text_range: range, count: int = maxsize
        ) -> Iterator[tuple[float, list[list[int]]]]:
            # Break ties by distance to the goal so that equal losses don't widen the search.
            queue = [
                (0.0, int(self._lasts[last_idx]), 0, None)
                for last_idx in text_range[-1:]
            ]
            insertion_counter = itertools.count()
            while queue:
                loss, node, _, tail = queue.pop(0)
                if depths[node]:
                    for edge in range(incoming[node], incoming[node + 1]):
                        priority = (
                            loss + losses[edge],
                            starts[edge],
                            next(insertion_counter),
                        )
                        insort(queue, (*priority, (ids[edge], tail)))
                elif node > self._firsts[text_range.start]:
                    insort(
                        queue, (loss, node - 1, next(insertion_counter), (None, tail))
                    )
                else:
                    yield loss, _unpack_linked_list(tail)
                    count -= 1
                del queue[count:]

        return search

    def _viterbi(self, scores: np.ndarray) -> np.ndarray:
        """Compute the score of the best path to each node.

        Vectorised steps advance all texts one byte at a time. The remainder of the few longest
        texts is processed edge by edge.
        """
        forward = np.where(self._depths == 0, 0.0, -np.inf)
        end_depths = self._depths.take(self._ends)
        order = end_depths.argsort(kind="stable")
        max_batch_depth = np.sort(self._lasts - self._firsts)[
            :-_MIN_TEXTS_PER_STEP
        ].max(initial=0)
        *edge_batches, remaining_edges = np.split(
            order, np.cumsum(np.bincount(end_depths)[: max_batch_depth + 1])
        )
        for batch in edge_batches:
            candidate_scores = forward.take(self._starts.take(batch)) + scores.take(
                batch
            )
            np.maximum.at(forward, self._ends.take(batch), candidate_scores)
        best, starts, ends, edge_scores = map(
            memoryview, (forward, self._starts, self._ends, scores)
        )
        for edge in memoryview(remaining_edges):
            if (score := best[starts[edge]] + edge_scores[edge]) > best[ends[edge]]:
                best[ends[edge]] = score
        return forward


def _unpack_linked_list(tail: tuple | None) -> list[list[int]]:
    """Convert a linked list of piece ids into one list per text, using None as the separator."""
    path = [[]]
    while tail:
        piece_id, tail = tail
        if piece_id is None:
            path.append([])
        else:
            path[-1].append(piece_id)
    return path
