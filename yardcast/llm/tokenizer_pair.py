"""Task-local alignment of two tokenizers, using sparse incidence matrices of their tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from yardcast.llm import ragged
from yardcast.llm.byte_pairs import BpeTokenizer
from yardcast.llm.csr import CsrMatrix, SparseEntries

DEFAULT_PIECES_FILE = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"
_TOKEN_ID_DTYPE = np.dtype("<i4")


class PlainBpeTokenizer(BpeTokenizer):
    """A byte-level BPE tokenizer that encodes special token strings as ordinary text."""

    def _merge(self, data: np.ndarray) -> np.ndarray:
        text = data.tobytes().decode()
        return self._encoding.encode_to_numpy(text, disallowed_special=()).view(
            np.int32
        )


class SentencePieceTokenizer:
    """A SentencePiece tokenizer; loads `DEFAULT_PIECES_FILE` from ``$TOKENIZER_DIR`` by default."""

    def __init__(self, path: str | None = None):
        model_path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_PIECES_FILE)
        self._model = SentencePieceProcessor(model_file=str(model_path))
        self.tokens = pa.array(
            map(self._bytes_of, range(len(self._model))), pa.large_binary()
        )
        if any(re.search(b"[^ ] ", token) for token in self.tokens.to_pylist()):
            raise ValueError(
                f"{model_path} has pieces that run on from one word into the next"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts to token ids. Texts must start with the prefix space the model would add.

        No piece extends into the spaces after a word, so each distinct word is encoded only once.
        """
        data, offsets = ragged.get_string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        # Keep a trailing space with its word: alone it would be encoded as empty text, with no pieces.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        codes, words = ragged.factorize(ragged.to_binary_array(data, word_offsets))
        ids = self._model.encode(
            [word[1:].decode() for word in words.to_pylist()], num_threads=1
        )
        ids_by_word = pa.array(ids, pa.list_(pa.int32())).take(codes)
        doc_offsets = ids_by_word.offsets.to_numpy()[word_offsets.searchsorted(offsets)]
        return ragged.to_list_array(ids_by_word.flatten(), doc_offsets)

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_SPACE_MARKER, " ").encode()


class TokenBatch(NamedTuple):
    """One tokenizer's concatenated tokens for a batch of documents."""

    ids: np.ndarray
    # Length of each token in bytes.
    sizes: np.ndarray
    # Start offset of each document's tokens, followed by the end offset of the last document.
    offsets: np.ndarray

    def documents_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the document index of each token. ``token_indices`` must be in ascending order."""
        return ragged.parent_indices(np.diff(token_indices.searchsorted(self.offsets)))


class TokenAlignment(NamedTuple):
    """Two tokenizations of the same bytes.

    Documents are concatenated, so every matrix is block diagonal with one block per document.
    """

    a: TokenBatch
    b: TokenBatch

    def overlap_links(self) -> Iterator[SparseEntries]:
        """Return the overlapping (A, B) token pairs, with the size of each overlap in bytes."""
        return CsrMatrix.of_runs(self.a.sizes).times(
            CsrMatrix.of_runs(self.b.sizes).transposed()
        )

    def group_links(self) -> Iterator[SparseEntries]:
        """Return the (A, B) token pairs that belong to the same group."""
        a_groups, b_groups = self.groups()
        return a_groups.times(b_groups.transposed())

    def groups(self) -> tuple[CsrMatrix, CsrMatrix]:
        """Return each side's token-group incidence matrix. Groups end at shared token boundaries."""
        token_ends = [batch.sizes.cumsum() for batch in self]
        is_shared_boundary = np.bincount(np.concatenate(token_ends)) == 2
        group_end_masks = [is_shared_boundary.take(ends) for ends in token_ends]
        return tuple(
            CsrMatrix.of_choices(mask.cumsum() - mask, mask.sum())
            for mask in group_end_masks
        )


class TokenizerPair:
    """A byte-level tokenizer A and a SentencePiece model B, both applied with a prefix space."""

    def __init__(self, a: PlainBpeTokenizer, b: SentencePieceTokenizer):
        self._sides = (a, b)
        self._sizes = [
            pc.binary_length(tokenizer.tokens).to_numpy() for tokenizer in self._sides
        ]
        token_ids = range(max(map(len, self._sizes)))
        self._numerals = pa.array(
            [f"{n}{delimiter}" for n in token_ids for delimiter in ",|;"], pa.binary()
        )

    @classmethod
    def load(
        cls, a_path: str | None = None, b_path: str | None = None
    ) -> TokenizerPair:
        """Load a ``tokenizer.json`` file and a SentencePiece model, using defaults if omitted."""
        return cls(PlainBpeTokenizer.load(a_path), SentencePieceTokenizer(b_path))

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return both sides' packed ids; empty if a text is empty or fails either round trip."""
        data, offsets = ragged.get_string_buffers(texts)
        is_nonempty = np.diff(offsets) > 0
        prefixed_data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        prefixed_texts = ragged.to_binary_array(
            prefixed_data, offsets + ragged.counts_to_offsets(is_nonempty)
        )
        packed, is_lossless = [], is_nonempty
        for tokenizer in self._sides:
            id_lists = tokenizer.encode(prefixed_texts)
            (
                ids,
                doc_offsets,
            ) = id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy().astype(
                np.int64
            )
            decoded, token_offsets = ragged.get_string_buffers(
                tokenizer.tokens.take(ids)
            )
            round_trips = pc.equal(
                ragged.to_binary_array(decoded, token_offsets[doc_offsets]),
                prefixed_texts,
            )
            is_lossless = is_lossless & round_trips.to_numpy(zero_copy_only=False)
            packed.append(
                ragged.to_binary_array(
                    ids.astype(_TOKEN_ID_DTYPE), doc_offsets * _TOKEN_ID_DTYPE.itemsize
                )
            )
        return [pc.if_else(is_lossless, ids.cast(pa.binary()), b"") for ids in packed]

    def align(self, a_ids: pa.Array, b_ids: pa.Array) -> TokenAlignment:
        """Build a `TokenAlignment` from two columns of packed ids."""
        token_batches = []
        for packed, sizes in zip((a_ids, b_ids), self._sizes):
            data, offsets = ragged.get_string_buffers(packed)
            ids = np.frombuffer(data, _TOKEN_ID_DTYPE).astype(np.int64)
            token_batches.append(
                TokenBatch(ids, sizes.take(ids), offsets // _TOKEN_ID_DTYPE.itemsize)
            )
        return TokenAlignment(*token_batches)

    def spell_groups(
        self, alignment: TokenAlignment, a_groups: CsrMatrix, b_groups: CsrMatrix
    ) -> pa.Array:
        """Format each document's groups as ``a1,a2|b1;a3|b2,b3``."""
        a, b = alignment
        a_offsets, b_offsets = (
            ragged.counts_to_offsets(matrix.column_sizes)
            for matrix in (a_groups, b_groups)
        )
        lookup_indices = np.empty(len(a.ids) + len(b.ids), np.int64)
        lookup_indices[np.arange(len(a.ids)) + b_offsets.take(a_groups.columns)] = (
            3 * a.ids
        )
        lookup_indices[np.arange(len(b.ids)) + a_offsets.take(b_groups.columns + 1)] = (
            3 * b.ids
        )
        lookup_indices[a_offsets[1:] + b_offsets[:-1] - 1] += 1
        lookup_indices[a_offsets[1:] + b_offsets[1:] - 1] += 2
        data, offsets = ragged.get_string_buffers(self._numerals.take(lookup_indices))
        formatted = ragged.to_binary_array(data, offsets[a.offsets + b.offsets])
        return pc.ascii_rtrim(formatted.view(pa.large_string()), ";")
