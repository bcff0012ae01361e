"""Task-local, word-level suffix trees truncated at a fixed depth.

A tree is stored as its sorted leaves. A node is a contiguous run of leaves with a common prefix,
and the frequency of its phrase is the sum of their counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yardcast.llm import ragged
from yardcast.llm.corpus import Columns
from yardcast.llm.words import Words, extend_hashes, split_words

# Each row holds leaves of one language: their space-terminated words and their counts.
PACKED_SUFFIXES_SCHEMA = {"lang": "string", "words": "binary", "totals": "array<int>"}

# Spaces and tabs delimit words. This punctuation and line breaks also end a segment; phrases never
# cross segment boundaries.
_SPACES = b" \t"
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_SPACE, _WORD, _PIECE_END = range(3)
_BYTE_CLASSES = np.full(256, _WORD, np.uint8)
_BYTE_CLASSES[list(_SPACES)], _BYTE_CLASSES[list(_PIECE_ENDS)] = _SPACE, _PIECE_END


class Suffixes(NamedTuple):
    """Fixed-depth suffixes of text segments; shorter ones are padded with the empty word."""

    # One column per suffix, holding its language code followed by its word codes.
    paths: np.ndarray
    # Occurrence count of each suffix.
    totals: np.ndarray
    langs: pa.Array
    # The distinct words, each with a trailing space.
    vocabulary: pa.Array

    @classmethod
    def of_texts(cls, texts: pa.Array, langs: pa.Array, depth: int) -> Suffixes:
        """Build one suffix per word of the texts, after ASCII lowercasing."""
        counts, codes, unique_words = split_words(pc.ascii_lower(texts), _BYTE_CLASSES)
        data, offsets = ragged.get_string_buffers(unique_words)
        pad_code = len(unique_words)
        is_segment_end = _BYTE_CLASSES[data[offsets[:-1]]] == _PIECE_END
        stream = np.insert(
            np.where(is_segment_end[codes], pad_code, codes), counts.cumsum(), pad_code
        )
        positions = np.flatnonzero(stream != pad_code)
        lang_codes, unique_langs = ragged.factorize(langs)
        paths = np.empty((1 + depth, len(positions)), np.int32)
        paths[0] = lang_codes.repeat(counts + 1)[positions]
        for word_codes in paths[1:]:
            word_codes[:] = stream.take(positions)
            positions += word_codes != pad_code
        ends = np.append(offsets[1:], len(data))
        vocab_offsets = np.append(0, ends + np.arange(1, len(ends) + 1))
        vocabulary = ragged.to_binary_array(
            np.insert(data, ends, ord(" ")), vocab_offsets
        )
        return cls(paths, np.ones(len(positions), np.int64), unique_langs, vocabulary)

    @classmethod
    def unpack(cls, table: pa.Table, depth: int) -> Suffixes:
        """Deserialize suffixes from `PACKED_SUFFIXES_SCHEMA` rows."""
        data, _ = ragged.get_string_buffers(
            table["words"].cast(pa.large_binary()).combine_chunks()
        )
        offsets = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
        codes, vocabulary = ragged.factorize(ragged.to_binary_array(data, offsets))
        lang_codes, unique_langs = ragged.factorize(table["lang"].combine_chunks())
        totals = table["totals"].combine_chunks()
        suffix_langs = lang_codes.repeat(totals.value_lengths())
        paths = np.vstack([suffix_langs, codes.reshape(-1, depth).T], dtype=np.int32)
        return cls(
            paths,
            totals.flatten().to_numpy().astype(np.int64),
            unique_langs,
            vocabulary,
        )

    def pack(self, groups: np.ndarray) -> Columns:
        """Serialize sorted suffixes to one `PACKED_SUFFIXES_SCHEMA` row per ``group`` and language."""
        order = groups.argsort(kind="stable")
        groups, (paths, totals, *_) = groups[order], self.take(order)
        run_starts = np.flatnonzero(ragged.run_start_mask(groups, paths[0]))
        run_offsets = np.append(run_starts, len(order))
        data, word_offsets = ragged.get_string_buffers(
            self.vocabulary.take(paths[1:].T.ravel())
        )
        return {
            "group": groups[run_starts],
            "lang": self.langs.take(paths[0, run_starts]),
            "words": ragged.to_binary_array(
                data, word_offsets[run_offsets * self.depth]
            ),
            "totals": ragged.to_list_array(totals.astype(np.int32), run_offsets),
        }

    @property
    def depth(self) -> int:
        """The number of words in a suffix."""
        return len(self.paths) - 1

    def take(self, indices: np.ndarray) -> Suffixes:
        """Return the suffixes at the given indices."""
        return self._replace(
            paths=self.paths.take(indices, axis=1), totals=self.totals[indices]
        )

    def leaves(self) -> Suffixes:
        """Build the tree by sorting the suffixes and summing the counts of duplicates."""
        keys = self.paths[0].astype(np.int64)
        base = len(self.vocabulary)
        for word_codes in self.paths[1:]:
            if keys.max(initial=0) >= 2**62 // base:
                _, keys = np.unique(keys, return_inverse=True)
            keys = keys * base + word_codes
        return self.take(keys.argsort()).nodes(self.depth)

    def nodes(self, depth: int) -> Suffixes:
        """Return the tree's nodes at ``depth``, each with the summed count of its leaves."""
        paths = self.paths[: 1 + depth]
        run_starts = np.flatnonzero(ragged.run_start_mask(*paths))
        totals = np.add.reduceat(self.totals, run_starts)
        return self._replace(paths=paths.take(run_starts, axis=1), totals=totals)

    def has_ended(self, depth: int) -> np.ndarray:
        """Return a mask of the suffixes with fewer than ``depth`` words."""
        if not depth:
            return np.zeros(len(self.totals), dtype=bool)
        return (pc.binary_length(self.vocabulary).to_numpy() == 1).take(
            self.paths[depth]
        )

    def prefix_hashes(self) -> list[np.ndarray]:
        """Hash each suffix's language and first n words, for every n from 0 to the full depth."""
        hashes = [
            Words(self.totals, self.paths[0], self.langs.cast(pa.binary())).hashes()
        ]
        for word_hashes in Words(self.totals, self.paths[1:], self.vocabulary).hashes():
            hashes.append(extend_hashes(hashes[-1], word_hashes))
        return [level_hashes.view(np.int64) for level_hashes in hashes]

    def phrases(self) -> pa.Array:
        """Return the words of each suffix as a space-separated string."""
        data, word_offsets = ragged.get_string_buffers(
            self.vocabulary.take(self.paths[1:].T.ravel())
        )
        joined = ragged.to_binary_array(
            data, word_offsets[np.arange(len(self.totals) + 1) * self.depth]
        )
        return pc.ascii_rtrim(joined.view(pa.large_string()), " ")
