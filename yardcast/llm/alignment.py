"""Token alignment between two tokenizers applied to the same texts, for distillation.

A *link* pairs a token from tokenizer A with one from tokenizer B. If A and B are the token-byte
incidence matrices, the nonzero entries of A times B transposed are the overlapping tokens. Token
boundaries common to both tokenizers split a text into *groups*, and the same product of the
token-group incidence matrices links the tokens that share a group.

`tokenize` runs the tokenizers. All other steps read its output, so materialize it as a table.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from yardcast.functions.sql import to_select_exprs
from yardcast.llm import ragged
from yardcast.llm.corpus import (
    SLICE_BYTES,
    Columns,
    arrow_schema,
    map_texts,
    deduplicate_by_key,
    repartition_if_small,
)
from yardcast.llm.tokenizer_pair import TokenAlignment, TokenizerPair
from yardcast.operators.frames import extend, aggregate_by_key
from yardcast.operators.groups import align
from yardcast.operators.tasks import map_batches, broadcast_by_value
from yardcast.schema import Schema

# Maximum number of id pairs whose counts are broadcast; each takes 17 bytes.
MAX_BROADCAST_PAIRS = 2**21

TOKENS_SCHEMA = {"a_ids": "binary", "b_ids": "binary"}
LINKS_SCHEMA = dict.fromkeys(("a_place", "b_place", "a_id", "b_id", "shared"), "bigint")
GROUPS_SCHEMA = dict.fromkeys(("n_a", "n_b", "n_groups", "n_group_links"), "bigint") | {
    "groups": "string"
}
SUPPORT_SCHEMA = dict.fromkeys(("n_links", "n_best", "count_sum"), "bigint")

_PAIR_KEY = "shiftleft(a_id, 32) | b_id"


def tokenize(docs_df: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Encode each document into ``a_ids`` and ``b_ids``, packed as little-endian 32-bit integers.

    Special-token strings are treated as plain text. A text has no tokens if it is null or empty, or
    if either tokenizer's output does not decode to exactly a space followed by the text. A very
    long text is encoded whole in one task. Null and duplicate ids are handled by
    `deduplicate_by_key`.
    """
    tokenizers_bc = broadcast_by_value(docs_df.sparkSession, tokenizers)
    deduped_df = repartition_if_small(
        deduplicate_by_key(docs_df.selectExpr("bigint(doc_id) AS doc_id", "text"))
    )
    return map_texts(
        deduped_df,
        lambda texts: dict(zip(TOKENS_SCHEMA, tokenizers_bc.value.encode(texts))),
        TOKENS_SCHEMA,
    )


def token_links(
    tokens_df: DataFrame, tokenizers: TokenizerPair, by_group: bool = False
) -> DataFrame:
    """Return one `LINKS_SCHEMA` row per token pair that overlaps or (``by_group``) shares a group.

    ``a_place`` and ``b_place`` are zero-based token positions within the document. ``shared`` is
    the number of overlapping bytes, or 1 when linking by group.
    """

    def compute_links(
        alignment: TokenAlignment, _: TokenizerPair
    ) -> Iterator[tuple[np.ndarray, Columns]]:
        a, b = alignment
        link_chunks = alignment.group_links() if by_group else alignment.overlap_links()
        for a_idx, b_idx, shared in link_chunks:
            doc_idx = a.documents_of(a_idx)
            positions = (a_idx - a.offsets[doc_idx], b_idx - b.offsets[doc_idx])
            yield doc_idx, dict(
                zip(LINKS_SCHEMA, (*positions, a.ids[a_idx], b.ids[b_idx], shared))
            )

    return _map_alignments(tokens_df, tokenizers, compute_links, LINKS_SCHEMA)


def token_groups(tokens_df: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each document's token id ``groups`` and the counts in `GROUPS_SCHEMA`.

    Groups are formatted as ``a1,a2|b1;a3|b2,b3``. A document without tokens gets an empty string
    and zero counts.
    """

    def compute_groups(
        alignment: TokenAlignment, task_tokenizers: TokenizerPair
    ) -> Iterator[tuple[np.ndarray, Columns]]:
        (a, b), (a_groups, b_groups) = alignment, alignment.groups()
        group_offsets = np.append(a_groups.columns, a_groups.width)[a.offsets]
        # Each token is in exactly one group, so links can be counted without the matrix product.
        link_offsets = ragged.counts_to_offsets(
            b_groups.column_sizes.take(a_groups.columns)
        )[a.offsets]
        counts = map(np.diff, (a.offsets, b.offsets, group_offsets, link_offsets))
        columns = (*counts, task_tokenizers.spell_groups(alignment, a_groups, b_groups))
        yield np.arange(len(a.offsets) - 1), dict(zip(GROUPS_SCHEMA, columns))

    return _map_alignments(tokens_df, tokenizers, compute_groups, GROUPS_SCHEMA)


def link_counts(tokens_df: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Count the ``documents`` in which each (``a_id``, ``b_id``) pair overlaps.

    ``is_best`` flags the highest count per ``a_id``, including ties: its best translation into B.
    """

    def count_documents(
        alignment: TokenAlignment, _: TokenizerPair
    ) -> Iterator[tuple[None, Columns]]:
        doc_idx, codes, pairs = _index_linked_pairs(alignment)
        doc_pair_keys = np.sort(doc_idx * len(pairs) + codes)
        doc_counts = np.bincount(
            doc_pair_keys[ragged.run_start_mask(doc_pair_keys)] % len(pairs)
        )
        yield None, {
            "a_id": pairs >> 32,
            "b_id": pairs & (2**32 - 1),
            "documents": doc_counts,
        }

    schema = dict.fromkeys(("a_id", "b_id", "documents"), "bigint")
    partial_counts_df = _map_alignments(tokens_df, tokenizers, count_documents, schema)
    counts_df = aggregate_by_key(
        partial_counts_df, ["a_id", "b_id"], {"documents": "sum(documents)"}
    )
    # Each window partition is bounded: an a_id has at most one row per entry in B's vocabulary.
    return extend(
        counts_df, {"is_best": "documents = max(documents) OVER (PARTITION BY a_id)"}
    )


def link_support(
    tokens_df: DataFrame,
    tokenizers: TokenizerPair,
    counts_df: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return each document's ``n_links``, number of best links and sum of their `link_counts`.

    Up to ``max_broadcast_pairs`` of the most frequent id pairs use a broadcast lookup. The rest are
    too rare to be hot keys and use a join; the result is the same either way. ``counts_df`` may
    come from another corpus, in which case missing pairs count as 0. Pass it from a materialized
    table.
    """
    min_count = _find_broadcast_min_count(counts_df, max_broadcast_pairs)
    keyed_df = counts_df.selectExpr(f"{_PAIR_KEY} AS pair", "documents", "is_best")
    frequent_pairs = (
        keyed_df.filter(f"documents >= {min_count}").toArrow().sort_by("pair")
    )
    # Append a sentinel that sorts after every pair and holds the defaults for lookup misses.
    columns = [
        np.append(column, sentinel)
        for column, sentinel in zip(frequent_pairs.columns, (2**63 - 1, 0, False))
    ]
    lookup_bc = tokens_df.sparkSession.sparkContext.broadcast(columns)

    def look_up(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sorted_pairs, doc_counts, is_best = lookup_bc.value
        indices = sorted_pairs.searchsorted(pairs)
        indices[sorted_pairs[indices] != pairs] = -1
        return is_best[indices], doc_counts[indices]

    def compute_support(
        alignment: TokenAlignment, _: TokenizerPair
    ) -> Iterator[tuple[np.ndarray, Columns]]:
        doc_idx, codes, pairs = _index_linked_pairs(alignment)
        link_offsets = doc_idx.searchsorted(np.arange(len(alignment.a.offsets)))
        prefix_sums = (
            ragged.counts_to_offsets(values.take(codes))[link_offsets]
            for values in look_up(pairs)
        )
        yield np.arange(len(link_offsets) - 1), dict(
            zip(SUPPORT_SCHEMA, map(np.diff, (link_offsets, *prefix_sums)))
        )

    def count_rare_links(
        alignment: TokenAlignment, _: TokenizerPair
    ) -> Iterator[tuple[np.ndarray, Columns]]:
        doc_idx, codes, pairs = _index_linked_pairs(alignment)
        is_rare = (look_up(pairs)[1] == 0).take(codes)
        doc_pair_keys, num_links = np.unique(
            doc_idx[is_rare] * len(pairs) + codes[is_rare], return_counts=True
        )
        yield doc_pair_keys // len(pairs), {
            "pair": pairs[doc_pair_keys % len(pairs)],
            "links": num_links,
        }

    support_df = _map_alignments(tokens_df, tokenizers, compute_support, SUPPORT_SCHEMA)
    if min_count == 1:
        return support_df
    rare_df = _map_alignments(
        tokens_df, tokenizers, count_rare_links, {"pair": "bigint", "links": "bigint"}
    )
    rare_exprs = {
        "n_links": "0L",
        "n_best": "links * int(is_best)",
        "count_sum": "links * documents",
    }
    joined_df = align(rare_df, keyed_df.filter(f"documents < {min_count}"), ["pair"])
    rare_support_df = joined_df.selectExpr("doc_id", *to_select_exprs(rare_exprs))
    agg_exprs = {name: f"sum({name})" for name in SUPPORT_SCHEMA}
    return aggregate_by_key(
        support_df.unionByName(rare_support_df), ["doc_id"], agg_exprs
    )


def _find_broadcast_min_count(counts_df: DataFrame, pair_budget: int) -> int:
    """Return the smallest power-of-two count threshold met by at most ``pair_budget`` pairs."""
    histogram_df = (
        counts_df.selectExpr("length(bin(documents)) AS bits").groupBy("bits").count()
    )
    for bits, num_pairs in sorted(histogram_df.collect(), reverse=True):
        pair_budget -= num_pairs
        if pair_budget < 0:
            return 2**bits
    return 1


def _index_linked_pairs(
    alignment: TokenAlignment,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each overlap link's document index and pair code, and the distinct pairs by code."""
    a, b = alignment
    token_indices = [np.zeros(0, np.int64)]
    pairs = [np.zeros(0, np.int64)]
    for a_idx, b_idx, _ in alignment.overlap_links():
        token_indices.append(a_idx)
        pairs.append(a.ids.take(a_idx) << 32 | b.ids.take(b_idx))
    codes, distinct_pairs = ragged.factorize(np.concatenate(pairs))
    return (
        a.documents_of(np.concatenate(token_indices)),
        codes,
        distinct_pairs.to_numpy(),
    )


def _map_alignments(
    tokens_df: DataFrame,
    tokenizers: TokenizerPair,
    compute: Callable[
        [TokenAlignment, TokenizerPair], Iterable[tuple[np.ndarray | None, Columns]]
    ],
    schema: Schema,
) -> DataFrame:
    """Apply ``compute`` to slices of documents.

    It yields each output row's document index (or None for a null ``doc_id``) and the columns.
    """
    tokenizers_bc = broadcast_by_value(tokens_df.sparkSession, tokenizers)
    output_schema = {"doc_id": "bigint", **schema}
    pa_schema = arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_ids = (
                pc.binary_length(batch["a_ids"]).to_numpy().cumsum() // SLICE_BYTES
            )
            for start, stop in pairwise(
                [*np.flatnonzero(ragged.run_start_mask(slice_ids)), len(batch)]
            ):
                doc_ids, a_ids, b_ids = batch[start:stop].columns
                for doc_idx, columns in compute(
                    tokenizers_bc.value.align(a_ids, b_ids), tokenizers_bc.value
                ):
                    output_batch = pa.record_batch(columns)
                    output_doc_ids = (
                        pa.nulls(len(output_batch))
                        if doc_idx is None
                        else doc_ids.take(doc_idx)
                    )
                    yield output_batch.add_column(0, "doc_id", output_doc_ids).cast(
                        pa_schema
                    )

    return map_batches(
        tokens_df.select("doc_id", *TOKENS_SCHEMA), process_batches, output_schema
    )
