"""Shingle sets, their b-bit MinHash signatures, and multi-index hashing of those signatures."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yardcast.functions.arrays import from_matrix
from yardcast.functions.sql import SqlExpr, array_of
from yardcast.llm import ragged
from yardcast.llm.corpus import Columns
from yardcast.llm.words import split_words, window_hashes

# A signature keeps 8 bits of each minimum hash, so a chunk of 8 symbols fits in a 64-bit integer.
CHUNK_SYMBOLS = 8
MAX_CHUNKS = 128
SKETCH_SCHEMA = {"n_shingles": "bigint", "signature": "array<bigint>"}

_SHINGLE_BATCH_SIZE = 1024
# Probability that the Hamming distance cutoff rejects a pair exactly at the similarity threshold.
_MISS_PROBABILITY = 1e-8


@dataclass(frozen=True)
class MinHashSimilarity:
    """When two texts are near duplicates, and how signatures find such pairs.

    Words lie between ASCII white space, with A to Z lowered. A text's set holds its distinct runs
    of ``shingle_words`` words, or all its words as one if it has fewer. Two sets are alike if their
    intersection is at least ``percent`` of their union.

    Signatures are split into ``chunks``. By the pigeonhole principle, two that differ in at most
    `radius` symbols have a chunk with at most ``chunk_errors`` differences, so enumerating those
    errors finds every such pair, and nearly all that lie a little further apart. `miss_chance` is
    what remains, below one in a million by default. A lower ``percent`` needs more chunks.
    """

    shingle_words: int = 5
    percent: int = 80
    chunks: int = 20
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold is 1 to 100 percent"
            )
        if not (
            0 < self.chunks <= MAX_CHUNKS and 0 <= self.chunk_errors < CHUNK_SYMBOLS
        ):
            raise ValueError(
                f"use 1 to {MAX_CHUNKS} chunks with under {CHUNK_SYMBOLS} errors each"
            )

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which signatures are guaranteed to share an index key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def miss_chance(self) -> float:
        """The probability that a pair exactly at the threshold shares no index key."""
        return (
            1 - self._errors_at_most(CHUNK_SYMBOLS)[self.chunk_errors]
        ) ** self.chunks

    @property
    def farthest(self) -> int:
        """The maximum Hamming distance at which a candidate is worth an exact comparison."""
        cdf = self._errors_at_most(self.chunks * CHUNK_SYMBOLS)
        return max(
            self.radius, sum(probability < 1 - _MISS_PROBABILITY for probability in cdf)
        )

    def blanked(self, chunk: SqlExpr) -> SqlExpr:
        """Build an array of masked chunks, one per combination of symbols allowed to differ."""
        position_sets = combinations(range(CHUNK_SYMBOLS), self.chunk_errors)
        masks = (
            [f"shiftleft(255L, {8 * position})" for position in positions]
            for positions in position_sets
        )
        return array_of(" | ".join([chunk, *mask]) for mask in masks)

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the `SKETCH_SCHEMA` columns for each text."""
        rng = np.random.RandomState(0)
        multipliers, increments = rng.randint(
            0, 2**32, (2, self.chunks * CHUNK_SYMBOLS, 1), np.uint32
        )
        multipliers |= 1
        min_hashes = np.full((len(texts), len(multipliers)), 2**32 - 1, np.uint32)
        sizes = []
        for row, shingles in zip(min_hashes, self.shingle_hashes(texts)):
            sizes.append(len(shingles))
            values = (shingles >> np.uint64(32)).astype(np.uint32)
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * values[start : start + _SHINGLE_BATCH_SIZE]
                permuted += increments
                np.minimum(row, permuted.min(axis=1), out=row)
        return {
            "n_shingles": sizes,
            "signature": from_matrix(min_hashes.astype(np.uint8).view("<i8")),
        }

    def shingle_hashes(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the shingle set of each text as 64-bit hashes."""
        words = split_words(pc.ascii_lower(texts))
        hashes = words.hashes()
        windows = window_hashes(hashes, self.shingle_words)
        for start, end in pairwise(ragged.counts_to_offsets(words.counts).tolist()):
            if end - start < self.shingle_words:
                yield window_hashes(hashes[start:end], end - start)
            else:
                shingles = np.sort(windows[start : end - self.shingle_words + 1])
                yield shingles[ragged.run_start_mask(shingles)]

    def room(self, size: SqlExpr, max_overlap: SqlExpr) -> SqlExpr:
        """Return the largest set size that can match a set of ``size``, given ``max_overlap``."""
        return f"({max_overlap}) * {100 + self.percent} div {self.percent} - {size}"

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the exact shingle set of a UTF-8 encoded text."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[shift:] for shift in range(width)))))

    def alike(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether the Jaccard similarity of two sets meets the threshold."""
        overlap = len(left & right)
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def _errors_at_most(self, num_symbols: int) -> list[float]:
        """Return the binomial CDF of the number of mismatched symbols for a pair at the threshold."""
        p_match = self.percent / 100
        return list(
            accumulate(
                math.comb(num_symbols, errors)
                * (1 - p_match) ** errors
                * p_match ** (num_symbols - errors)
                for errors in range(num_symbols + 1)
            )
        )
