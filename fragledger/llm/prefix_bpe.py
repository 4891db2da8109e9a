"""Byte-pair encoding as dynamic programming over prefixes.

A token sequence is a valid encoding if and only if each adjacent pair re-encodes to the same two
tokens. So of all tokens ending at a given byte, only one can follow the last token of the preceding
prefix. The *prefix table* stores that last token for every prefix. Entries never depend on later
bytes, so appending input extends the table, and backtracking through it yields the encoding.
"""

from collections.abc import Callable
from functools import cached_property, lru_cache
from math import inf

import numpy as np
import pandas as pd

from fragledger.llm.arrays import sizes_to_offsets

_CACHED_PAIRS = 2**17
# Below this many pieces, the overhead of a vectorized step outweighs the speedup.
_BULK_PIECES = 200


class PrefixEncoder:
    """BPE encoder that derives merges from token ranks, which must cover all 256 bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for token in sorted(ranks, key=ranks.get):
            if pair := self._last_merge(token):
                self._parts[ranks[token]], self._merged[pair] = pair, ranks[token]
        if any(
            self._last_merge(token)
            for token in ranks
            if ranks[token] not in self._parts
        ):
            raise ValueError(
                "a token is ranked before the parts that it is merged from"
            )
        self._reachable = {
            token: rank for token, rank in ranks.items() if self._is_reachable(rank)
        }

    def tables(self, pieces: list[bytes]) -> np.ndarray:
        """Build the concatenated prefix tables, vectorizing each byte position across pieces."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        offsets = _offsets(pieces)
        table = np.zeros(len(data), np.int32)
        sizes = np.diff(offsets)
        position, pending = 0, np.flatnonzero(sizes)
        while len(pending) >= _BULK_PIECES:
            self._fill(table, data, offsets[pending] + position, position)
            position += 1
            pending = pending[sizes[pending] > position]
        for i in pending:
            piece_table = table[offsets[i] : offsets[i + 1]]
            piece_table[:] = self.extend(piece_table[:position].tolist(), pieces[i])
        return table

    def extend(self, table: list[int], piece: bytes) -> list[int]:
        """Extend the table of any prefix of ``piece`` in place to cover the whole piece."""
        get_rank = self._reachable.get
        can_follow = self._cached_can_follow
        for end in range(len(table) + 1, len(piece) + 1):
            for start in reversed(range(end)):
                token = get_rank(piece[start:end])
                if token is not None and (
                    not start or can_follow(table[start - 1], token)
                ):
                    table.append(token)
                    break
        return table

    def tokens(
        self, pieces: list[bytes], tables: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for non-empty pieces. An in-vocabulary piece is one token."""
        offsets = _offsets(pieces)
        tables = np.array(tables, np.int32)
        starts, ends = offsets[:-1], offsets[1:] - 1
        piece_ranks = np.array(
            [self._ranks.get(piece, -1) for piece in pieces], np.int32
        )
        tables[ends[piece_ranks >= 0]] = piece_ranks[piece_ranks >= 0]
        is_end = np.zeros(len(tables), bool)
        while len(ends):
            is_end[ends] = True
            ends = ends - self._size_table[tables[ends]]
            starts, ends = starts[ends >= starts], ends[ends >= starts]
        return tables[is_end], sizes_to_offsets(is_end)[offsets]

    def _fill(
        self, table: np.ndarray, data: np.ndarray, ends: np.ndarray, position: int
    ) -> None:
        """Fill ``table`` at ``ends`` (byte ``position`` of each piece), trying short tokens first."""
        (edges, node_tokens), nodes, depth = (
            self._endings,
            np.zeros(len(ends), np.int64),
            0,
        )
        while len(ends):
            nodes = edges.get_indexer(nodes << 8 | data[ends - depth]) + 1
            tokens = node_tokens[nodes]
            is_valid = tokens >= 0
            if depth < position:
                left = table[ends[is_valid] - depth - 1].astype(np.int64)
                pair_indices, pairs = pd.factorize(left << 32 | tokens[is_valid])
                unpacked_pairs = (pairs >> 32).tolist(), pairs.astype(np.int32).tolist()
                is_compatible = np.fromiter(
                    map(self._cached_can_follow, *unpacked_pairs), bool
                )
                is_valid[np.flatnonzero(is_valid)] = is_compatible[pair_indices]
            table[ends[is_valid]] = tokens[is_valid]
            ends = ends[~is_valid]
            nodes = nodes[~is_valid]
            depth = depth + 1

    def _can_follow(self, left: int, right: int) -> bool:
        """Undo both tokens' merges, latest first, checking that no cross-boundary merge precedes them."""
        parts, rank_limit = self._parts, inf
        while self._merged.get((left, right), inf) >= rank_limit:
            if left in parts and (left > right or right not in parts):
                rank_limit, left = left, parts[left][1]
            elif right in parts:
                # Among merges of equal rank, the leftmost is applied first.
                rank_limit, right = right + 1, parts[right][0]
            else:
                return True
        return False

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        """Return the pair that ``token`` encodes to under the merges known so far, or None."""
        for split_at in range(1, len(token)):
            pair = self._ranks.get(token[:split_at]), self._ranks.get(token[split_at:])
            if all(map(self._is_reachable, pair)) and self._can_follow(*pair):
                return pair
        return None

    def _is_reachable(self, rank: int | None) -> bool:
        return rank in self._parts or self._sizes.get(rank) == 1

    @cached_property
    def _cached_can_follow(self) -> Callable[[int, int], bool]:
        return lru_cache(_CACHED_PAIRS)(self._can_follow)

    @cached_property
    def _size_table(self) -> np.ndarray:
        return np.array(
            [self._sizes.get(rank, 1) for rank in range(max(self._sizes) + 1)]
        )

    @cached_property
    def _endings(self) -> tuple[pd.Index, np.ndarray]:
        """A trie of reversed tokens: each node's incoming edge, and its token id or -1."""
        nodes = {b"": 0}
        for token in self._reachable:
            for size in range(1, len(token) + 1):
                nodes.setdefault(token[-size:], len(nodes))
        edges = pd.Index(
            [nodes[suffix[1:]] << 8 | suffix[0] for suffix in nodes if suffix]
        )
        return edges, np.array([self._reachable.get(suffix, -1) for suffix in nodes])


def _offsets(pieces: list[bytes]) -> np.ndarray:
    return sizes_to_offsets(np.fromiter(map(len, pieces), np.int64, len(pieces)))
