"""A byte-level BPE vocabulary at work inside a task: encoding texts and joining encodings."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from yardcast.llm import ragged

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# How byte-level tokenizers split text before merging. The atomic group changes no match; it lets
# the matcher cross millions of blanks without keeping a step back for each.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?>\s{1,4096}(?=\s\s))*\s+(?!\S)|\s+"
)
# Whether that pattern splits at a place depends on at most four characters to either side.
_PATTERN_LOOKAHEAD_BYTES = 16
# The first bytes, beyond ASCII, of white space in UTF-8.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_FIRST_WINDOW_TOKENS = 48


class BpeTokenizer:
    """The vocabulary of a ``tokenizer.json`` file, giving the ids that ``tokenizers`` gives.

    Special tokens that are spelt out in a text become their own id.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        self._encoding = tiktoken.Encoding(
            "byte pairs",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )
        ids = ranks | {token.encode(): number for token, number in special.items()}
        self.tokens = pa.array(sorted(ids, key=ids.get), pa.large_binary())
        data, offsets = ragged.get_string_buffers(self.tokens)
        self._sizes = np.diff(offsets)
        self._starts_mid_character = data[offsets[:-1]] & 0xC0 == 0x80
        self._margin = _PATTERN_LOOKAHEAD_BYTES + max(
            (len(s.encode()) for s in special), default=0
        )
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special)]
        ] = False

    @classmethod
    def load(cls, path: str | None = None) -> BpeTokenizer:
        """Read a tokenizer file, by default `DEFAULT_FILE` in the folder ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        spec = json.loads(file.read_text(encoding="utf-8"))
        splitter = spec["pre_tokenizer"] or {}
        if (
            spec["model"]["type"] != "BPE"
            or spec["normalizer"]
            or splitter.get("type") != "ByteLevel"
            or splitter["add_prefix_space"]
        ):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        # The file spells each unprintable byte as a character from U+0100 on.
        hidden = [
            byte
            for byte in range(256)
            if chr(byte) == " " or not chr(byte).isprintable()
        ]
        unhide = dict(enumerate(hidden, 256))
        ranks = {
            token.translate(unhide).encode("latin-1"): number
            for token, number in spec["model"]["vocab"].items()
            if token not in special
        }
        return cls(ranks, special)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text. A word that recurs among the texts is merged only once."""
        data, offsets = ragged.get_string_buffers(texts)
        # No token crosses the place before a blank that is followed by a visible character.
        is_border = np.zeros(len(data) + 1, dtype=bool)
        is_border[:-2] = (data[:-1] == ord(" ")) & self._opens_word.take(data[1:])
        is_border[offsets - 1] = False
        is_border[offsets] = True
        borders = np.flatnonzero(is_border)
        codes, words = ragged.factorize(ragged.to_binary_array(data, borders))
        first_words = np.searchsorted(borders, offsets)

        # So distinct words can be strung together again, except for those that open a text.
        spelling, word_offsets = ragged.get_string_buffers(words)
        openers = np.unique(codes[first_words[first_words < len(codes)]])
        runs = pairwise([*word_offsets[openers], len(spelling)])
        merged = [self._merge(spelling[start:end]) for start, end in runs]
        ids = np.concatenate([np.zeros(0, np.int32), *merged])
        word_starts = np.searchsorted(
            ragged.counts_to_offsets(self._sizes[ids]), word_offsets
        )
        by_word = ragged.to_list_array(ids, word_starts).take(codes)
        return ragged.to_list_array(
            by_word.flatten(), by_word.offsets.to_numpy()[first_words]
        )

    def concatenate(self, parts: Sequence[np.ndarray]) -> np.ndarray:
        """The ids of a text from those of its consecutive parts, joined pairwise in a tree."""
        if len(parts) == 1:
            return parts[0]
        middle = len(parts) // 2
        return self._join(
            self.concatenate(parts[:middle]), self.concatenate(parts[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Encode a growing window around the join again, until it agrees with both sides.

        An encoding is right if every two neighbouring tokens are. Two right encodings that share a
        token, far enough from where either was cut off, can therefore be spliced at that token.
        """
        reach = _FIRST_WINDOW_TOKENS
        while True:
            start = max(len(left) - reach, 0)
            end = min(reach, len(right))
            while start and self._starts_mid_character[left[start]]:
                start -= 1
            while end < len(right) and self._starts_mid_character[right[end]]:
                end += 1
            tail, head = left[start:], right[:end]
            fresh = self._merge(
                ragged.get_string_buffers(self.tokens.take(np.append(tail, head)))[0]
            )
            before = self._agreement(tail, fresh) if start else (0, 0)
            after = (
                self._agreement(head[::-1], fresh[::-1]) if end < len(right) else (0, 0)
            )
            if before and after:
                bridge = fresh[before[1] : len(fresh) - after[1]]
                return np.concatenate(
                    (left[: start + before[0]], bridge, right[end - after[0] :])
                )
            reach *= 4

    def _agreement(self, old: np.ndarray, fresh: np.ndarray) -> tuple[int, int] | None:
        """The places in both of a token that covers the same bytes, clear of the old ends."""
        old_starts, fresh_starts = (
            ragged.counts_to_offsets(self._sizes[ids]) for ids in (old, fresh)
        )
        facing = np.searchsorted(fresh_starts, old_starts[:-1], side="right") - 1
        same = (fresh_starts[facing] == old_starts[:-1]) & (fresh[facing] == old)
        clear = (
            np.minimum(old_starts[:-1], old_starts[-1] - old_starts[1:]) >= self._margin
        )
        places = np.flatnonzero(same & clear)
        return (places[0], facing[places[0]]) if len(places) else None

    def _merge(self, data: np.ndarray) -> np.ndarray:
        text = data.tobytes().decode()
        return self._encoding.encode_to_numpy(text, allowed_special="all").view(
            np.int32
        )
