"""Split texts into fragments so that identical substrings are shuffled to the same task.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the short
substring within it that has the smallest hash, so identical windows have the same anchor at the
same offset. A *fragment* is a run of consecutive windows that share an anchor. Every window
belongs to exactly one fragment.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from yardcast.llm import ragged
from yardcast.llm.words import extend_hashes

ANCHOR_BYTES = 16
# Anchors are computed in chunks of this many windows, regardless of text length.
_STRIP_BYTES = 2**16
# An anchor's sort key stores its position in these low bits, and its hash in the high bits.
_POSITION_BITS = np.uint64(20)
_POSITION_MASK = np.uint64(2**20 - 1)


class Spans(NamedTuple):
    """Byte ranges in documents, with exclusive ends."""

    doc_id: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def merged(self) -> Spans:
        """Merge adjacent or overlapping ranges within each document."""
        order = np.lexsort((self.start, self.doc_id))
        doc_id, start, end = (column[order] for column in self)
        doc_offset = ragged.run_start_mask(doc_id).cumsum() << 32
        running_max_end = np.maximum.accumulate(end + doc_offset)
        run_starts = np.flatnonzero(
            start + doc_offset > np.append(0, running_max_end)[:-1]
        )
        return Spans(
            doc_id[run_starts], start[run_starts], np.maximum.reduceat(end, run_starts)
        )


class Fragments(NamedTuple):
    """A columnar batch of fragments and their positions in the documents."""

    # Partition key: a hash that is equal for any two fragments that share a window.
    route: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    # In periodic text, one row represents overlapping copies. This is the byte offset to the last.
    stretch: np.ndarray
    # Offset of the anchor's midpoint within the fragment.
    centre: np.ndarray
    text: pa.Array

    @classmethod
    def concatenate(cls, parts: Sequence[Fragments]) -> Fragments:
        """Concatenate several batches into one."""
        *int_columns, texts = zip(*parts)
        return cls(*map(np.concatenate, int_columns), pa.concat_arrays(texts))

    @classmethod
    def unpack(cls, packed_ints: bytes, packed_text: bytes) -> Fragments:
        """Deserialize the output of `pack`."""
        *columns, sizes = decompress_int_columns(packed_ints, len(cls._fields))
        data = zstandard.decompress(packed_text)
        return cls(
            *columns, ragged.to_binary_array(data, ragged.counts_to_offsets(sizes))
        )

    def pack(self) -> tuple[bytes, bytes]:
        """Serialize to two compressed blobs: the integer columns and the text."""
        data, offsets = ragged.get_string_buffers(self.text)
        return compress_int_columns([*self[:-1], np.diff(offsets)]), zstandard.compress(
            data, 1
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each fragment."""
        return np.diff(ragged.get_string_buffers(self.text)[1])

    def take(self, indices: np.ndarray) -> Fragments:
        """Return the fragments at the given indices."""
        return Fragments(*(column.take(indices) for column in self))

    def split(self, group_ids: np.ndarray) -> Iterator[tuple[int, Fragments]]:
        """Yield each group id with its fragments, preserving their order."""
        order = np.argsort(
            group_ids.astype(np.min_scalar_type(group_ids.max())), kind="stable"
        )
        for indices in np.split(
            order, np.flatnonzero(ragged.run_start_mask(group_ids[order]))
        )[1:]:
            yield int(group_ids[indices[0]]), self.take(indices)

    def without_copies(self, window: int) -> tuple[Fragments, Spans]:
        """Deduplicate without a shuffle, dropping fragments identical to one in an earlier document.

        Returns the remaining fragments, with overlapping copies merged, and the removed spans.
        """
        text_codes, _ = ragged.factorize(self.text)
        is_repeated = np.bincount(text_codes)[text_codes] > 1
        indices = np.flatnonzero(is_repeated)
        indices = indices[
            np.lexsort((self.start[indices], self.doc_id[indices], text_codes[indices]))
        ]
        doc_id, start = self.doc_id[indices], self.start[indices]
        last_start, is_new_text = start + self.stretch[indices], ragged.run_start_mask(
            text_codes[indices]
        )
        is_duplicate = doc_id != doc_id[is_new_text][is_new_text.cumsum() - 1]
        removed_spans = Spans(
            doc_id[is_duplicate],
            start[is_duplicate],
            (last_start + self.sizes[indices])[is_duplicate],
        )

        indices, start, last_start, is_new_text = (
            a[~is_duplicate] for a in (indices, start, last_start, is_new_text)
        )
        run_starts = np.flatnonzero(
            is_new_text | (start - np.roll(last_start, 1) > window)
        )
        stretch = self.stretch.copy()
        keep_mask = ~is_repeated
        stretch[indices[run_starts]] = (
            np.maximum.reduceat(last_start, run_starts) - start[run_starts]
        )
        keep_mask[indices[run_starts]] = True
        return (
            self._replace(stretch=stretch).take(np.flatnonzero(keep_mask)),
            removed_spans.merged(),
        )

    def single_windows(self, window: int) -> Fragments:
        """Explode into one fragment per window, keyed by the window's hash instead of its anchor."""
        data, offsets = ragged.get_string_buffers(self.text)
        window_counts = np.diff(offsets) - window + 1
        indices = ragged.parent_indices(window_counts)
        shifts = ragged.local_indices(window_counts)
        text = _extract_substrings(
            data, offsets[indices] + shifts, np.full(len(indices), window)
        )
        hashes = map(xxhash.xxh32_intdigest, text.to_numpy(zero_copy_only=False))
        start = self.start[indices] + shifts
        centre = self.centre[indices] - shifts
        partition_key = np.fromiter(hashes, np.int64)
        return Fragments(
            partition_key,
            self.doc_id[indices],
            start,
            self.stretch[indices],
            centre,
            text,
        )


def split_into_fragments(
    doc_ids: np.ndarray, texts: pa.Array, window: int
) -> Iterator[Fragments]:
    """Yield the fragments of the given documents, one chunk at a time."""
    data, offsets = ragged.get_string_buffers(texts)
    for (
        partition_key,
        doc_index,
        first_window,
        window_count,
        anchor,
    ) in _find_anchored_runs(data, offsets, window):
        chunk = data[first_window[0] : first_window[-1] + window_count[-1] + window]
        text = _extract_substrings(
            chunk, first_window - first_window[0], window_count + window - 1
        )
        start = first_window - offsets[doc_index]
        centre = anchor + ANCHOR_BYTES // 2 - first_window
        yield Fragments(
            partition_key, doc_ids[doc_index], start, np.zeros_like(start), centre, text
        )


def fragment_partition_keys(texts: pa.Array, window: int) -> Iterator[np.ndarray]:
    """Yield only the partition keys of the fragments that `split_into_fragments` would produce."""
    return (
        partition_key
        for partition_key, *_ in _find_anchored_runs(
            *ragged.get_string_buffers(texts), window
        )
    )


def compress_int_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length integer columns, after splitting them into byte planes."""
    planes = np.array(columns, "<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.copy(), 1)


def decompress_int_columns(compressed: bytes, num_columns: int) -> np.ndarray:
    """Decompress the output of `compress_int_columns`."""
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(8, -1)
    return planes.T.copy().view("<i8").reshape(num_columns, -1)


def _find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the fragments' partition keys, text indices, starts, window counts and anchor positions."""
    anchors_per_window = window - ANCHOR_BYTES + 1
    # A new fragment always starts at each of these positions.
    boundaries = np.sort(np.concatenate((offsets, offsets - window + 1)))
    for chunk_start in range(0, len(data) - window + 1, _STRIP_BYTES):
        chunk = data[chunk_start : chunk_start + _STRIP_BYTES + window - 1]
        uint64_words = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1).copy()
        anchor_keys = extend_hashes(uint64_words[:-8], uint64_words[8:])
        anchor_keys &= ~_POSITION_MASK
        anchor_keys |= np.arange(len(anchor_keys), dtype=np.uint64)
        covered = 1
        while covered < anchors_per_window:
            step = min(covered, anchors_per_window - covered)
            anchor_keys = np.minimum(anchor_keys[:-step], anchor_keys[step:])
            covered += step

        is_run_start = ragged.run_start_mask(anchor_keys)
        in_chunk = slice(
            *boundaries.searchsorted([chunk_start, chunk_start + len(anchor_keys)])
        )
        is_run_start[boundaries[in_chunk] - chunk_start] = True
        run_starts = np.flatnonzero(is_run_start)
        window_count, run_keys = (
            np.diff(run_starts, append=len(anchor_keys)),
            anchor_keys[run_starts],
        )
        doc_index = offsets.searchsorted(chunk_start + run_starts, side="right") - 1
        in_bounds = chunk_start + run_starts + window <= offsets[doc_index + 1]
        partition_key = (run_keys >> _POSITION_BITS).astype(np.int64)
        anchor = chunk_start + (run_keys & _POSITION_MASK).astype(np.int64)
        if in_bounds.any():
            yield tuple(
                column[in_bounds]
                for column in (
                    partition_key,
                    doc_index,
                    chunk_start + run_starts,
                    window_count,
                    anchor,
                )
            )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    max_size = int(sizes.max(initial=1))
    padded_rows = sliding_window_view(
        np.append(data, np.zeros(max_size, np.uint8)), max_size
    )[starts]
    in_bounds = np.arange(max_size, dtype=np.int16) < sizes.astype(np.int16)[:, None]
    return ragged.to_binary_array(
        padded_rows[in_bounds], ragged.counts_to_offsets(sizes)
    )
