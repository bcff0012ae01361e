"""Tokenize text batches into dictionary-encoded words, so costly work runs once per unique word."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from yardcast.llm import ragged

# Byte class lookup table: 0 for ASCII whitespace, 1 for bytes that are part of a word.
NON_WHITESPACE_CLASSES = np.array(
    [not bytes([byte]).isspace() for byte in range(256)], dtype=np.uint8
)

_APOSTROPHES = "'’"
_SPACE = ord(" ")


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order."""

    # The number of words in each text.
    counts: np.ndarray
    # The vocabulary index of each word.
    codes: np.ndarray
    # The distinct words, as UTF-8.
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        terms = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64)[self.codes]


class PositionedWords(NamedTuple):
    """Words with their offsets into the code point array returned by `to_code_points`."""

    words: Words
    starts: np.ndarray
    ends: np.ndarray
    points: np.ndarray
    text_starts: np.ndarray


def split_words(
    texts: pa.Array, class_table: np.ndarray = NON_WHITESPACE_CLASSES
) -> Words:
    """Split texts into maximal runs of bytes of the same class, dropping runs of class 0."""
    data, offsets = ragged.get_string_buffers(texts)
    byte_classes = np.frombuffer(
        data.tobytes().translate(class_table.tobytes()), np.uint8
    )
    is_boundary = np.append(ragged.run_start_mask(byte_classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    codes, vocabulary = ragged.factorize(
        ragged.to_binary_array(data, boundaries).take(word_runs)
    )
    return Words(
        np.diff(np.searchsorted(boundaries[word_runs], offsets)), codes, vocabulary
    )


def split_letter_words(texts: pa.Array) -> PositionedWords:
    """Split texts into lowercased runs of letters in any script.

    Combining marks and word-internal apostrophes count as part of a word.
    """
    code_points, text_starts = to_code_points(texts)
    unique_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(unique_points[-1] + 1, np.uint32)
    lookup_table[unique_points] = [
        ord(_normalize_char(chr(point))) for point in unique_points
    ]
    normalized = lookup_table.take(code_points)
    apostrophes = np.flatnonzero(normalized == ord("'"))
    is_outside_word = np.minimum(
        normalized[apostrophes - 1], normalized[apostrophes + 1]
    ) <= ord("'")
    normalized[apostrophes[is_outside_word]] = _SPACE

    boundaries = np.flatnonzero(np.diff(normalized != _SPACE)) + 1
    words = split_words(
        pa.array([normalized.tobytes().decode("utf-32-le")], pa.large_string())
    )
    starts, ends = boundaries.reshape(-1, 2).T.copy()
    counts = np.diff(np.searchsorted(starts, text_starts))
    return PositionedWords(
        words._replace(counts=counts), starts, ends, code_points, text_starts
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts into one code point array and return it with each text's start offset.

    Each text is surrounded by newlines. One extra offset marks the end of the array.
    """
    data, offsets = ragged.get_string_buffers(texts)
    joined = np.insert(data, offsets, ord("\n")).tobytes().decode()
    lengths = pc.utf8_length(texts.cast(pa.large_string())).to_numpy()
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        ragged.counts_to_offsets(lengths + 1) + 1,
    )


def extend_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash of each sequence after appending one more element."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += next_hashes
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` elements. The high bits are the best mixed."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows]
    for shift in range(1, width):
        windows = extend_hashes(windows, hashes[shift : shift + n_windows])
    return windows


def _normalize_char(character: str) -> str:
    if unicodedata.category(character)[0] in "LM":
        return character.lower()[0]
    return "'" if character in _APOSTROPHES else " "
