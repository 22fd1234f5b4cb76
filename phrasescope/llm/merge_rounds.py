"""BPE merges of many words at once, in rounds over flat arrays.

BPE merges, again and again, the neighbouring symbols whose union is the best piece of a
vocabulary. Here one array holds the symbols of all words, and each round

1. looks up the rank of every pair of neighbours,
2. finds the best rank within each word,
3. merges the pairs of that rank from the left, and
4. closes the gaps and sets finished words aside,

until no word has a pair left. Characters that no piece joins part words, too, so a text
without blanks costs no more rounds than ordinary prose.
"""

from __future__ import annotations

import numpy as np

_NO_PAIR = np.iinfo(np.int32).max


class MergeTables:
    """What the merge rounds look up: symbols of characters, and rank and union of pairs.

    ``pieces`` gives the id of every piece, ``merges`` the order of every pair of pieces or
    characters that may merge: lower values go first, and equal ones from the left.
    """

    def __init__(self, pieces: dict[str, int], merges: dict[tuple[str, str], float]) -> None:
        characters = sorted({char for piece in pieces for char in piece} - pieces.keys())
        first_extra = max(pieces.values(), default=0) + 1
        #: Ids of pieces, then of characters that occur only within longer pieces.
        symbols = pieces | {char: first_extra + n for n, char in enumerate(characters)}
        self.first_extra, self.width = first_extra, first_extra + len(characters) + 1
        self.unknown = self.width - 1

        known = sorted((ord(char), symbol) for char, symbol in symbols.items() if len(char) == 1)
        self._characters, self._symbols = np.array(known, np.int64).reshape(-1, 2).T

        _, ranks = np.unique(list(merges.values()), return_inverse=True)
        ranked = dict(zip(merges, ranks.tolist(), strict=True))
        latest: dict[str, int] = {}
        for (left, right), rank in ranked.items():
            latest[left + right] = max(rank, latest.get(left + right, -1))
        #: Whether a symbol may merge on before other pairs of the rank that made it.
        self._hasty = np.zeros(self.width, bool)
        for (left, right), rank in ranked.items():
            for part in (left, right):
                self._hasty[symbols[part]] |= rank <= latest.get(part, -1)
        pairs = sorted((symbols[a] * self.width + symbols[b], n, symbols[a + b]) for (a, b), n in ranked.items())
        self._pairs, self._ranks, self._unions = np.array(pairs, np.int64).reshape(-1, 3).T
        joined = {ord(a) << 21 | ord(b) for piece in pieces for a, b in zip(piece, piece[1:], strict=False)}
        self._joined = np.array(sorted(joined), np.int64)

    @staticmethod
    def _find(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each value among sorted ``keys``, and whether it is there."""
        if not len(keys):
            return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
        place = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
        return place, keys[place] == values

    def borders(self, characters: np.ndarray) -> np.ndarray:
        """Whether no piece joins each character to the one before it."""
        _, joined = self._find(self._joined, characters[:-1] << 21 | characters[1:])
        return np.concatenate([[True], ~joined])

    def merge(self, characters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols after all merges, and the place of the first character of each.

        ``starts`` marks the characters that begin a word.
        """
        place, known = self._find(self._characters, characters)
        symbols = np.where(known, self._symbols[place], self.unknown)
        at, first = np.arange(len(symbols)), starts.copy()
        done_symbols, done_at = [], []
        while len(symbols):
            begin = np.flatnonzero(first)
            place, known = self._find(self._pairs, symbols[:-1] * self.width + symbols[1:])
            ranks = np.append(np.where(known & ~first[1:], self._ranks[place], _NO_PAIR), _NO_PAIR)
            lengths = np.diff(np.append(begin, len(symbols)))
            best = np.repeat(np.minimum.reduceat(ranks, begin), lengths)

            finished = best == _NO_PAIR
            if finished.any():
                done_symbols.append(symbols[finished])
                done_at.append(at[finished])
                going = ~finished
                symbols, at, first, ranks, best = symbols[going], at[going], first[going], ranks[going], best[going]
                place = np.append(place, 0)[going]
            merged = np.flatnonzero(ranks == best)
            if not len(merged):
                continue
            unions = self._unions[place[merged]]
            # Pairs that overlap in a row merge alternately, from the left.
            follows = np.append(False, merged[1:] == merged[:-1] + 1)
            row = merged[~follows][np.cumsum(~follows) - 1]
            keep = (merged - row) % 2 == 0
            # A union that may merge on before its word's other pairs of this rank goes alone.
            word = np.cumsum(first)[merged]
            leading = np.append(True, word[1:] != word[:-1])
            keep &= leading | ~self._hasty[unions[leading][np.cumsum(leading) - 1]]
            merged, unions = merged[keep], unions[keep]
            symbols[merged] = unions
            left = np.ones(len(symbols), bool)
            left[merged + 1] = False
            symbols, at, first = symbols[left], at[left], first[left]
        if not done_at:
            return symbols, at
        at = np.concatenate(done_at)
        order = np.argsort(at)
        return np.concatenate(done_symbols)[order], at[order]
