"""A word-level FM-index for a single shard, with batched phrase search.

Based on Ferragina and Manzini, "Opportunistic data structures with applications" (2000).
"""

import numpy as np

from footfall.llm.batches import lengths_to_offsets, run_start_mask

# Suffix array sampling interval. Locating a match takes fewer steps than this.
SAMPLE_INTERVAL = 16


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self._words[at >> 6] >> (at & 63).view(np.uint64)) & 1 == 1

    def rank(self, at: np.ndarray) -> np.ndarray:
        low_bits_mask = (np.uint64(1) << (at & 63).view(np.uint64)) - 1
        return self._ones_before[at >> 6] + np.bitwise_count(
            self._words[at >> 6] & low_bits_mask
        )

    def follow(self, at: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions through a stable zeros-first partition, into the side given by ``bits``."""
        ones = self.rank(at)
        return np.where(bits, self.zeros + ones, at - ones)


class WaveletTree:
    """A symbol sequence stored as one bit vector per level, with each level's nodes concatenated."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = {}
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            is_set = symbols & (1 << bit) != 0
            self._levels[bit] = RankBitVector(is_set)
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(alphabet_size, np.int64)
        self._leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for bit, level in self._levels.items():
            at = level.follow(at, symbols & (1 << bit))
        return at - self._leaf_starts[symbols]

    def symbol_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros_like(at)
        for level in self._levels.values():
            bits = level[at]
            symbols = 2 * symbols + bits
            at = level.follow(at, bits)
        return symbols, at - self._leaf_starts[symbols]


class FMIndex:
    """The Burrows-Wheeler transform and sampled suffix array of a sequence of positive symbols."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._counts = np.bincount(text)
        self._first_rows = lengths_to_offsets(self._counts)
        self._preceding = WaveletTree(text[suffixes - 1], len(self._counts))
        is_sampled = suffixes % SAMPLE_INTERVAL == 0
        self._sampled = RankBitVector(is_sampled)
        self._positions = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count of each phrase, given as a range of ``symbols``.

        Uses backward search, dropping a phrase as soon as its suffix array range is empty. Symbols
        missing from the index, such as negative ones, never match.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._first_rows[-1])
        active = np.arange(len(starts))
        for num_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > num_matched) & (low[active] < high[active])
            ]
            symbol = symbols[starts[active] + lengths[active] - num_matched - 1]
            is_known = (symbol > 0) & (symbol < len(self._counts))
            is_known[is_known] = self._counts[symbol[is_known]] > 0
            high[active[~is_known]] = low[active[~is_known]]
            active = active[is_known]
            symbol = symbol[is_known]
            for bound in (low, high):
                bound[active] = self._first_rows[symbol] + self._preceding.rank(
                    symbol, bound[active]
                )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to the nearest sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._positions[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. ``text`` must end with a unique 0 sentinel.

    Each pass sorts only the suffixes that are still tied.
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]
    suffixes = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = sorted_suffixes = suffixes[tied][order]
        is_first = run_start_mask(keys[order])
        ranks[sorted_suffixes] = np.maximum.accumulate(tied * is_first)
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        keys = ranks[suffixes[tied]] * size + ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes
