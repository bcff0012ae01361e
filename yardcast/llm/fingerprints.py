"""I-Match document fingerprints, implemented in pure Spark SQL.

The *lexicon* contains the terms whose inverse document frequency (IDF) is within a given range:
common terms are uninformative, and very rare ones are mostly noise. A text's first signature is
the hash of its sorted distinct lexicon terms. Changing a single term changes that hash, so each
additional signature hashes a random subset of the lexicon. Smaller subsets tolerate more edits.

Terms are lower-cased runs of letters and digits, represented as 64-bit hashes throughout.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from yardcast.functions.sql import SqlExpr, array_of, double_literal, quoted
from yardcast.llm.corpus import extend_with_scalar_subquery, repartition_if_small
from yardcast.operators.frames import extend, aggregate_by_key
from yardcast.operators.groups import MAX_BROADCAST_ROWS, salted_join
from yardcast.sources.workspace import Workspace

# Natural-log IDF bounds: terms in at most 22% of documents, and in at least 1 in 8,100.
IDF_BAND = (1.5, 9.0)
# (bits, count) per subset family: ``count`` subsets, each sampling one in 2**bits terms.
SUBSETS = ((2, 4), (4, 16), (6, 16), (8, 16), (10, 16))

_TERM_SEPARATOR_PATTERN = r"[^a-z\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class Lexicon:
    """A materialized table of each ``term`` in the IDF range and its document ``count``."""

    terms: DataFrame
    size: int

    @classmethod
    def of(cls, docs: DataFrame, idf_band: Sequence[float] = IDF_BAND) -> Lexicon:
        """Build the lexicon from document frequencies. Every row is a document, even if empty."""
        num_docs = docs.count()
        max_count, min_count = (
            double_literal(num_docs * math.exp(-idf)) for idf in idf_band
        )
        doc_terms = repartition_if_small(docs).selectExpr(
            f"explode({_distinct_terms('text')}) AS term"
        )
        filtered_terms = (
            doc_terms.groupBy("term")
            .count()
            .filter(f"count BETWEEN {min_count} AND {max_count}")
        )
        terms = Workspace.open(docs.sparkSession).settle("lexicon", filtered_terms)
        return cls(terms, terms.count())


def with_fingerprint(
    rows: DataFrame, lexicon: Lexicon, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of the ``text`` column as ``name``, replacing any column of that name.

    A fingerprint is a colon-separated list of hex signatures, with an empty entry for each subset
    that contains none of the text's terms. A text with no lexicon terms is hashed in full instead,
    so it only matches exact duplicates. Null text is treated as empty. All rows are preserved,
    including duplicates.
    """
    # The upper IDF bound caps the lexicon size by the mean terms per text, regardless of corpus size.
    lookup_terms = (
        _lookup_terms_broadcast
        if lexicon.size <= MAX_BROADCAST_ROWS
        else _lookup_terms_join
    )
    primary_signature = (
        f"hex(if(size(_terms) = 0, xxhash64(coalesce({text}, '')), xxhash64(_terms)))"
    )
    family_signatures, bit_offset = [], 0
    for bits, count in SUBSETS:
        # Term hashes are random, so each family selects its subsets from a separate bit range.
        subset_id = f"(term & {(2**bits - 1) << bit_offset}L)"
        sampled_terms = f"filter(_terms, term -> {subset_id} < {count << bit_offset}L)"
        subset_terms = (
            f"filter(drawn, term -> {subset_id} = {n << bit_offset}L)"
            for n in range(count)
        )
        signatures = f"transform({array_of(subset_terms)}, own -> {_signature('own')})"
        family_signatures.append(
            f"transform(array({sampled_terms}), drawn -> {signatures})[0]"
        )
        bit_offset += bits
    fingerprint = f"concat_ws(':', {primary_signature}, {', '.join(family_signatures)})"
    return extend(lookup_terms(rows, lexicon, text), {name: fingerprint}).drop("_terms")


def fingerprint_similarity(left: SqlExpr, right: SqlExpr) -> SqlExpr:
    """Return the fraction (0 to 1) of matching signatures, ignoring those empty on both sides."""
    matches = f"""array_compact(zip_with(
        split({left}, ':'), split({right}, ':'), (a, b) -> if(a = '' AND b = '', NULL, a = b)))"""
    return f"transform(array({matches}), same -> size(array_remove(same, false)) / size(same))[0]"


def _distinct_terms(text: SqlExpr) -> SqlExpr:
    words = f"split(lower(coalesce({text}, '')), {quoted(_TERM_SEPARATOR_PATTERN)})"
    return f"array_remove(array_distinct(transform({words}, word -> xxhash64(word))), xxhash64(''))"


def _signature(terms: SqlExpr) -> SqlExpr:
    return f"if(size({terms}) = 0, '', hex(shiftrightunsigned(xxhash64({terms}), 32)))"


def _lookup_terms_broadcast(rows: DataFrame, lexicon: Lexicon, text: str) -> DataFrame:
    """Broadcast the lexicon as a hash table (an array of arrays) to avoid shuffling the rows."""
    num_slots = lexicon.size // 2 + 1
    slot_expr = f"int(pmod(term, {num_slots}))"
    empty_slots = rows.sparkSession.range(num_slots).selectExpr(
        "int(id) AS slot", "bigint(NULL) AS term"
    )
    entries = lexicon.terms.selectExpr(f"{slot_expr} AS slot", "term").unionByName(
        empty_slots
    )
    buckets = aggregate_by_key(entries, ["slot"], {"terms": "collect_list(term)"})
    hash_table = buckets.selectExpr(
        "sort_array(collect_list(struct(slot, terms))).terms"
    )
    terms = f"filter({_distinct_terms(text)}, term -> array_contains(_table[{slot_expr}], term))"
    return extend_with_scalar_subquery(
        rows, hash_table, {"_terms": f"sort_array({terms})"}
    )


def _lookup_terms_join(rows: DataFrame, lexicon: Lexicon, text: str) -> DataFrame:
    """Join the exploded terms to the lexicon and regroup by text. Scales to any lexicon size."""
    keyed_rows = extend(
        rows.drop("_terms"), {"_text": f"unhex(sha2(coalesce({text}, ''), 256))"}
    )
    distinct_texts = keyed_rows.select("_text", text).distinct()
    exploded_terms = distinct_texts.selectExpr(
        "_text", f"explode({_distinct_terms(text)}) AS term"
    )
    matched_terms = salted_join(
        exploded_terms, lexicon.terms, ["term"], "_text", "left_semi", lexicon.terms
    )
    terms_by_text = aggregate_by_key(
        matched_terms, ["_text"], {"_terms": "sort_array(collect_list(term))"}
    )
    joined = salted_join(keyed_rows, terms_by_text, ["_text"], "doc_id", "left")
    return extend(joined, {"_terms": "coalesce(_terms, array())"}).drop("_text")
