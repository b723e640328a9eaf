"""Byte-pair encoding of many words at once, by replaying the merges over the whole batch.

All distinct words of a batch form one sequence of tokens. An inverted index
leads from each mergeable token pair to its positions; merges are applied in
rank order, each to all its positions together, and only the neighbours of
merged tokens are looked up anew. A merge never makes a pair of lower rank than
its own (the pair's token did not exist before), so this gives the same tokens
as encoding each word alone.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np

_NONE = np.int64(1) << 40


class MergeReplay:
    """Applies merges ``(left, right) -> merged``; a lower merged id goes first."""

    def __init__(self, left: list[int], right: list[int], merged: list[int]):
        keys = np.array(left, dtype=np.int64) << 32 | np.array(right, dtype=np.int64)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.int64(1) << 62)
        self._merged = np.append(np.array(merged, dtype=np.int64)[order], _NONE)

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._merged[at], _NONE)

    def encode(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in order and the number of tokens of each word.

        ``symbols`` holds the first tokens of all words, ``lengths`` (each at least 1) their number by word.
        """
        n = len(symbols)
        if not n:
            return symbols.astype(np.int64), np.zeros(len(lengths), dtype=np.int64)
        # One more position, n, stands before the first token and after the last.
        tokens = np.append(symbols.astype(np.int64), 0)
        follows, precedes = np.arange(1, n + 2), np.arange(-1, n)
        follows[n], precedes[0] = n, n
        ends_word = np.zeros(n + 1, dtype=bool)
        ends_word[np.cumsum(lengths) - 1] = ends_word[n] = True
        alive = np.ones(n + 1, dtype=bool)
        merge = np.full(n + 1, _NONE)  # what the pair starting here merges into
        inner = np.flatnonzero(~ends_word)
        merge[inner] = self._lookup(tokens[inner], tokens[inner + 1])

        inner = inner[merge[inner] < _NONE]
        inner = inner[np.argsort(merge[inner], kind="stable")]
        found, first = np.unique(merge[inner], return_index=True)
        old = dict(zip(found.tolist(), np.split(inner, first[1:])))
        new: dict[int, list[int]] = defaultdict(list)
        ranks = found.tolist()  # sorted, so a heap
        none = inner[:0]
        while ranks:
            rank = heapq.heappop(ranks)
            at = old.pop(rank, none)
            if rank in new:
                at = np.unique(np.concatenate([at, np.array(new.pop(rank), dtype=np.int64)]))
            at = at[merge[at] == rank]
            if len(at) > 1 and (overlap := follows[at[:-1]] == at[1:]).any():
                # Of a run of the same token, every other pair merges, from the left.
                run_starts = np.flatnonzero(np.append(True, ~overlap))
                place = np.arange(len(at)) - np.repeat(run_starts, np.diff(np.append(run_starts, len(at))))
                at = at[place % 2 == 0]
            if not len(at):
                continue
            gone = follows[at]
            after = follows[gone]
            tokens[at] = rank
            follows[at] = after
            precedes[after] = at
            ends_word[at] = ends_word[gone]
            alive[gone] = False
            merge[gone] = merge[at] = _NONE
            before = precedes[at]
            touched = np.concatenate([at[~ends_word[at]], before[~ends_word[before]]])
            merge[touched] = into = self._lookup(tokens[touched], tokens[follows[touched]])
            useful = into < _NONE
            for position, k in zip(touched[useful].tolist(), into[useful].tolist()):
                if k not in new and k not in old:
                    heapq.heappush(ranks, k)
                new[k].append(position)
        kept = np.flatnonzero(alive[:n])
        return tokens[kept], np.bincount(np.repeat(np.arange(len(lengths)), lengths)[kept], minlength=len(lengths))
