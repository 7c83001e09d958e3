"""An FM-index over sequences of integer symbols, for computing matching statistics of many sequences at once.

The index does not store the sequences themselves, only their Burrows-Wheeler transform as a bit-packed wavelet tree
and their longest common prefix (LCP) intervals.
The search follows Ohlebusch, Gog and Kügel, "Computing Matching Statistics and
Maximal Exact Matches on Compressed Full-Text Indexes" (2010).
"""

import numpy as np

from creaseline.llm.words import lengths_to_offsets


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_through = np.bitwise_count(self._words).cumsum(dtype=np.int64)
        self.zeros = len(bits) - int(self._ones_through[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        high_bits = self._words.take(word_index) >> (positions & 63).view(np.uint64)
        return self._ones_through.take(word_index) - np.bitwise_count(high_bits)


class _WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, with no pointers."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            self._levels.append(_RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's leaf offset plus its rank (the number of occurrences before the position)."""
        for level, bits in enumerate(self._levels):
            ones = bits.rank(positions)
            zeros = positions - ones
            positions = zeros + (symbols >> level & 1) * (ones + bits.zeros - zeros)
        return positions


class FMIndex:
    """An FM-index of one or more sequences, given as their concatenated zero-based ``symbols`` and ``lengths``.

    Occurrences in a sequence flagged as ``doubled`` count twice, so duplicates do not need to be indexed.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, doubled: np.ndarray):
        text = np.insert(
            symbols.astype(np.int32) + 1, lengths_to_offsets(lengths)[1:], 0
        )
        suffix_array, self._common = _build_suffix_array(text)
        self._wider_from = _previous_smaller(self._common)
        self._wider_to = len(text) - _previous_smaller(self._common[::-1])[::-1]
        self._doubled = _RankBitVector(np.repeat(doubled, lengths + 1)[suffix_array])
        self._rows = len(text)

        # Reserve one extra symbol to represent all out-of-vocabulary symbols.
        counts = np.append(np.bincount(text), 0)
        self._tree = _WaveletTree(text[suffix_array - 1], len(counts))
        alphabet = np.arange(len(counts))
        self._leaf_to_row = lengths_to_offsets(counts)[:-1] - self._tree.descend(
            alphabet, np.zeros_like(alphabet)
        )

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, occurrences: int = 1
    ) -> np.ndarray:
        """Return, per query position, the length of the longest match starting there with at least ``occurrences`` hits.

        Backward search is vectorized across sequences. Each tracks the suffix array interval of its current match
        and tries to prepend the next symbol; on failure, it shortens the match by moving to the parent interval.
        """
        symbols = np.minimum(symbols.astype(np.int64) + 1, len(self._leaf_to_row) - 1)
        statistics = np.zeros(len(symbols), np.int32)
        offsets = lengths_to_offsets(lengths[lengths > 0])
        starts, pos = offsets[:-1], offsets[1:] - 1
        match_len = np.zeros(len(pos), np.int64)
        intervals = np.stack([match_len, match_len + self._rows])
        while len(pos):
            symbol = symbols[pos]
            extended = self._leaf_to_row[symbol] + self._tree.descend(symbol, intervals)
            low, high = extended + self._doubled.rank(extended)
            can_extend = high - low >= occurrences
            to_shorten = np.flatnonzero(~can_extend & (match_len > 0))

            intervals = np.where(can_extend, extended, intervals)
            match_len += can_extend
            statistics[pos] = match_len
            pos -= 1
            pos[to_shorten] += 1
            intervals[:, to_shorten], match_len[to_shorten] = self._parents(
                *intervals[:, to_shorten]
            )

            if not (active := pos >= starts).all():
                starts = starts[active]
                pos = pos[active]
                match_len = match_len[active]
                intervals = intervals.compress(active, axis=1)
        return statistics

    def _parents(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each interval's parent LCP interval and that parent's common prefix length."""
        boundary = np.where(self._common[low] >= self._common[high], low, high)
        return (
            np.stack([self._wider_from[boundary], self._wider_to[boundary]]),
            self._common[boundary],
        )


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its LCP array, which is padded with 0 at both ends.

    Zeros terminate the sequences and are treated as distinct sentinels, so no common prefix extends past one.
    """
    size = len(text)
    sentinels = np.flatnonzero(text == 0)
    rank = text + np.int32(len(sentinels))
    rank[sentinels] = np.arange(len(sentinels))
    ranks = []
    while True:
        step = 1 << len(ranks)
        ranks.append(rank)
        sort_key = rank.astype(np.int64) << 32
        sort_key[:-step] |= rank[step:]
        suffix_array = np.argsort(sort_key)
        rank = np.empty(size, np.int32)
        rank[suffix_array] = lengths_to_offsets(np.diff(sort_key[suffix_array]) != 0)
        if rank[suffix_array[-1]] == size - 1:
            break

    lcp = np.zeros(size - 1, np.int32)
    while ranks:
        rank = ranks.pop()
        lcp += (
            rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]
        ) << np.int32(len(ranks))
    return suffix_array, np.pad(lcp, 1)


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 if there is none.

    ``values`` must be non-negative and start with 0.
    """
    previous = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    unresolved = np.flatnonzero(values)
    while len(
        unresolved := unresolved[values[previous[unresolved]] >= values[unresolved]]
    ):
        previous[unresolved] = previous[previous[unresolved]]
    return previous
