"""Pack tokenized documents into training sequences using cutting-stock patterns.

Each document is split into full-length chunks and one shorter remainder. Only the histogram of
chunk lengths is collected to the driver, where `cutting_stock` turns it into packing patterns. A
chunk's rank among chunks of the same length determines its pattern and which copy of it to fill.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardcast.llm import bpe
from yardcast.llm.byte_pairs import BpeTokenizer
from yardcast.llm.cutting_stock import choose_patterns
from yardcast.operators.frames import extend, create_small_dataframe, aggregate_by_key
from yardcast.operators.groups import align
from yardcast.sources.workspace import Workspace

DEFAULT_CAPACITY = 1024
# Limits memory use: the linear program holds two square matrices with one row per chunk length.
MAX_CAPACITY = 8192
EOS_TOKEN_ID = 0
# Patterns that would pad more than this fraction of a sequence are discarded.
MAX_PADDING_RATIO = 0.05

# Chunks of each length are ranked in this many hash buckets to avoid skew on common lengths.
_NUM_RANK_BUCKETS = 4096
_ID_BYTES = 4
# A slot holds ``pieces`` chunks of one length, starting at ``first_rank``. They are placed in runs
# of ``abreast`` chunks, ``stride`` tokens apart, from ``position`` (an offset across all sequences).
_SLOTS_SCHEMA = dict.fromkeys(
    ("slot_length", "first_rank", "pieces", "abreast", "position", "stride"), "bigint"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    capacity: int = DEFAULT_CAPACITY,
    eos_token_id: int = EOS_TOKEN_ID,
    max_padding_ratio: float = MAX_PADDING_RATIO,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id``, and assign every token to exactly one chunk.

    Returns the `plan_layout` columns plus each chunk's ``ids``, as little-endian 32-bit integers. A
    null or empty text yields only the EOS token. Rows with a missing or duplicate document ID are
    handled by `corpus.deduplicate_by_key`.
    """
    ids_with_eos_expr = (
        f"concat(ids, X'{eos_token_id.to_bytes(_ID_BYTES, 'little').hex()}') AS ids"
    )
    token_count_expr = f"length(ids) div {_ID_BYTES} + 1 AS doc_tokens"
    encoded_df = bpe.encode(docs, tokenizer, packed=True).selectExpr(
        "doc_id", token_count_expr, ids_with_eos_expr
    )
    tokens_df = Workspace.open(docs.sparkSession).settle("tokens", encoded_df)
    chunks_df = plan_layout(tokens_df.drop("ids"), capacity, max_padding_ratio)
    # Group by document before joining, so a long document's token IDs are not copied per chunk.
    doc_chunks_df = aggregate_by_key(
        chunks_df, ["doc_id"], {"pieces": "collect_list(struct(*))"}
    )
    chunk_ids_expr = (
        f"substring(ids, int({_ID_BYTES} * p.start + 1), int({_ID_BYTES} * p.length))"
    )
    explode_expr = (
        f"inline(transform(pieces, p -> struct(p AS piece, {chunk_ids_expr} AS ids)))"
    )
    return (
        align(tokens_df, doc_chunks_df, ["doc_id"])
        .selectExpr(explode_expr)
        .select("piece.*", "ids")
    )


def plan_layout(
    lengths_df: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    max_padding_ratio: float = MAX_PADDING_RATIO,
) -> DataFrame:
    """Assign documents of length ``doc_tokens`` to sequences numbered consecutively from 0.

    Each chunk has a ``start`` in its document, a ``length``, a ``sequence_id`` and an ``offset`` in
    that sequence. Chunks from discarded patterns are concatenated and split at sequence boundaries,
    so only the last sequence can exceed ``max_padding_ratio``. Ties between equal lengths are broken
    by a hash of the document ID. ``lengths_df`` is read several times, so materialize it first.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"a sequence holds 1 to {MAX_CAPACITY} ids, not {capacity}")
    starts_expr = f"explode(sequence(0L, doc_tokens - 1, {capacity})) AS start"
    chunks_df = extend(
        lengths_df.filter("doc_tokens > 0").selectExpr(
            "doc_id", "doc_tokens", starts_expr
        ),
        {"length": f"least(doc_tokens - start, {capacity})"},
    )
    histogram = sorted(chunks_df.groupBy("length").count().collect())
    # There are at most a few patterns per length, so the capacity bounds the slot table's size.
    slots_df = create_small_dataframe(
        lengths_df.sparkSession,
        _allocate_slots(histogram, capacity, max_padding_ratio),
        _SLOTS_SCHEMA,
    )
    join_condition = F.expr(
        "length = slot_length AND rank - first_rank BETWEEN 0 AND pieces - 1"
    )
    assigned_df = extend(
        _with_rank(chunks_df).join(F.broadcast(slots_df), join_condition),
        {
            "nth": "rank - first_rank",
            "place": "position + (nth div abreast) * stride + (nth % abreast) * length",
            "fitting": f"least(length, {capacity} - place % {capacity})",
        },
    )
    split_expr = """inline(array(
        struct(start, fitting AS length, place),
        struct(start + fitting AS start, length - fitting AS length, place + fitting AS place)))"""
    split_df = assigned_df.selectExpr("doc_id", split_expr, "doc_tokens").filter(
        "length > 0"
    )
    position_columns = {
        "sequence_id": f"place div {capacity}",
        "offset": f"place % {capacity}",
    }
    return extend(split_df, position_columns).drop("place")


def assemble_sequences(
    chunks_df: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    pad_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Concatenate chunks into sequences with ``doc_ids``, ``offsets``, ``n_tokens`` and ``ids``.

    Sequences are padded to ``capacity`` unless their token count is a power of two.
    """
    sorted_chunks_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    sequences_df = aggregate_by_key(
        chunks_df,
        ["sequence_id"],
        {"parts": sorted_chunks_expr, "n_tokens": "sum(length)"},
    )
    pad_length_expr = f"int(if(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens))"
    padding_expr = f"unhex(repeat('{pad_token_id.to_bytes(_ID_BYTES, 'little').hex()}', {pad_length_expr}))"
    concat_ids_expr = "aggregate(parts.ids, X'', (done, part) -> concat(done, part))"
    columns = {
        "doc_ids": "parts.doc_id",
        "offsets": "parts.offset",
        "ids": f"concat({concat_ids_expr}, {padding_expr})",
    }
    return extend(sequences_df, columns).drop("parts")


def _with_rank(chunks_df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per chunk length: the bucket's offset plus the rank within it."""
    bucketed_df = extend(
        chunks_df, {"lane": f"pmod(xxhash64(doc_id, start), {_NUM_RANK_BUCKETS})"}
    )
    offset_expr = "sum(count) OVER (PARTITION BY length ORDER BY lane) - count AS ahead"
    offsets_df = (
        bucketed_df.groupBy("length", "lane")
        .count()
        .selectExpr("length", "lane", offset_expr)
    )
    local_rank_expr = (
        "row_number() OVER (PARTITION BY length, lane ORDER BY doc_id, start) - 1"
    )
    return extend(
        align(bucketed_df, offsets_df, ["length", "lane"]),
        {"rank": f"ahead + {local_rank_expr}"},
    )


def _allocate_slots(
    histogram: Sequence[tuple[int, int]], capacity: int, max_padding_ratio: float
) -> Iterator[dict[str, int]]:
    if not histogram:
        return
    lengths, demand = np.array(
        [tuple(row) for row in histogram], dtype=np.int64
    ).T.copy()
    allocated, position = np.zeros_like(demand), 0
    for pattern, copies in choose_patterns(lengths, demand, capacity):
        if pattern @ lengths < (1 - max_padding_ratio) * capacity:
            continue
        slot_position = position
        for idx in np.flatnonzero(pattern)[::-1]:
            slot = (lengths[idx], allocated[idx], copies * pattern[idx], pattern[idx])
            yield dict(zip(_SLOTS_SCHEMA, (*slot, slot_position, capacity)))
            allocated[idx] += copies * pattern[idx]
            slot_position += pattern[idx] * lengths[idx]
        position += copies * capacity
    for length, first_rank, remaining in zip(lengths, allocated, demand - allocated):
        if remaining:
            yield dict(
                zip(_SLOTS_SCHEMA, (length, first_rank, remaining, 1, position, length))
            )
            position += remaining * length
