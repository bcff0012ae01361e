"""Finding and masking personal data by anchor expansion.

One Aho-Corasick pass over a text finds every anchor: at-signs, digits, URL schemes and cue words.
Only there do the parsers of `pii_parsers` run, so most of a corpus is read once and no more.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from yardcast.llm.corpus import Columns, map_texts, repartition_if_small
from yardcast.llm.pii_parsers import BASE_PARSERS, EXTENDED_PARSERS
from yardcast.operators.frames import extend

BASE_KINDS = tuple(parser.kind for parser in BASE_PARSERS)
SPANS_SCHEMA = {"spans": "array<struct<kind: string, start: bigint, end: bigint>>"}

_ALL_PARSERS = (*BASE_PARSERS, *EXTENDED_PARSERS)


class PiiSpan(NamedTuple):
    """A piece of personal data, in code points with an exclusive end."""

    kind: str
    start: int
    end: int


class PiiScanner:
    """An Aho-Corasick automaton that maps each anchor to the parsers it triggers."""

    def __init__(self) -> None:
        parser_ids_by_anchor = defaultdict(list)
        for parser_id, parser in enumerate(_ALL_PARSERS):
            for anchor in parser.anchors:
                parser_ids_by_anchor[anchor].append(parser_id)
        self._automaton = ahocorasick.Automaton()
        for anchor, parser_ids in parser_ids_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parser_ids))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[PiiSpan]:
        """Return spans by start, then parser order, omitting extended duplicates of base spans."""
        min_starts, matches = [0] * len(_ALL_PARSERS), []
        for last_index, (length, parser_ids) in self._automaton.iter(text):
            anchor = last_index + 1 - length
            for parser_id in parser_ids:
                parser = _ALL_PARSERS[parser_id]
                min_start = min_starts[parser_id]
                if anchor >= min_start and (
                    match := parser.expand(text, anchor, min_start)
                ):
                    # A match that fails validation still consumes its characters.
                    start, min_starts[parser_id] = match
                    if parser.valid(text[start : min_starts[parser_id]]):
                        matches.append((start, parser_id, min_starts[parser_id]))
        base_spans = {
            (start, end)
            for start, parser_id, end in matches
            if parser_id < len(BASE_PARSERS)
        }
        return [
            PiiSpan(_ALL_PARSERS[parser_id].kind, start, end)
            for start, parser_id, end in sorted(matches)
            if parser_id < len(BASE_PARSERS) or (start, end) not in base_spans
        ]

    def mask(self, text: str) -> str:
        """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans share one tag."""
        parts, cursor = [], 0
        for kind, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def find_personal_data(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return each row's ``keep`` columns and the PII ``spans`` found in its full text.

    Spans of different kinds may overlap. A null or empty text has no spans.
    """

    def find_spans(texts: pa.Array) -> Columns:
        return {"spans": list(map(PiiScanner().spans, texts.to_pylist()))}

    return map_texts(repartition_if_small(docs), find_spans, SPANS_SCHEMA, keep)


def mask_pii(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return each row's ``keep`` columns and its ``text`` with PII masked. Nulls are preserved."""

    def mask_texts(texts: pa.Array) -> Columns:
        return {"text": list(map(PiiScanner().mask, texts.to_pylist()))}

    flagged_df = extend(repartition_if_small(docs), {"_missing": "text IS NULL"})
    masked_df = map_texts(
        flagged_df, mask_texts, {"text": "string"}, [*keep, "_missing"]
    )
    return extend(masked_df, {"text": "if(_missing, NULL, text)"}).drop("_missing")
