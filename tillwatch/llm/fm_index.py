"""An FM-index (Ferragina and Manzini, FOCS 2000) over one shard's word ids, with batched phrase search."""

import numpy as np

from tillwatch.llm.ragged import lengths_to_offsets, run_start_mask

# Suffix array sampling interval, in text positions. Locating a match takes fewer steps than this.
SAMPLE_RATE = 8

# Phrases per search batch, sized so that the working arrays fit in the CPU cache.
_PHRASE_BATCH_SIZE = 1 << 14


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    prefix_len = 1
    while len(tied):
        suffixes = order.take(tied)
        keys = rank.take(suffixes) << 32 | rank.take(suffixes + prefix_len, mode="clip")
        key_order = keys.argsort()
        suffixes = suffixes.take(key_order)
        is_first = run_start_mask(keys.take(key_order))
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_first)
        tied = tied.compress(~(is_first & np.append(is_first[1:], True)))
        prefix_len *= 2
    return order


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - int(self.ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words.take(positions >> 6) >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self.ones_before.take(word_indices) + np.bitwise_count(
            self.words.take(word_indices) & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree stored level by level, with the zero branches of a level before its one branches.

    Levels test bits from least to most significant, so the leaves end up in symbol order. Traversing from a
    position down to a leaf therefore gives the number of smaller symbols plus the symbol's rank.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for level in range((alphabet - 1).bit_length()):
            is_one = symbols & (1 << level) != 0
            self.levels.append(RankBitVector(is_one))
            symbols = np.concatenate(
                (symbols.compress(~is_one), symbols.compress(is_one))
            )

    def follow(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to leaf positions for ``symbols``, defaulting to the symbols stored at those positions."""
        for level, bits in enumerate(self.levels):
            is_one = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ranks = bits.rank(positions)
            positions = np.where(is_one, bits.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """A phrase search index over symbols less than ``alphabet``. The text must end with a unique 0 sentinel."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % SAMPLE_RATE == 0
        self.symbol_rows = lengths_to_offsets(np.bincount(symbols, minlength=alphabet))
        self.preceding = WaveletTree(symbols.take(suffixes - 1), alphabet)
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and the match count of each non-empty phrase, using backward search."""
        last_symbols = symbols.take(starts + lengths - 1)
        rows = self.symbol_rows.take(np.stack((last_symbols, last_symbols + 1)))
        active, matched_len = np.arange(len(starts)), 1
        while len(
            active := active[
                (rows[0, active] < rows[1, active]) & (lengths[active] > matched_len)
            ]
        ):
            matched_len += 1
            for batch in np.split(
                active, range(_PHRASE_BATCH_SIZE, len(active), _PHRASE_BATCH_SIZE)
            ):
                previous_symbols = symbols.take(
                    starts[batch] + lengths[batch] - matched_len
                )
                rows[:, batch] = self.preceding.follow(
                    rows.take(batch, axis=1), previous_symbols
                )
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self.sampled.at(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self.preceding.follow(rows[~is_sampled])
        return positions
