"""BPE encoding by tree concatenation, and decoding.

Short texts are encoded in the task that reads them. Long texts are recursively split in half, at
any character, into chunks that are encoded in parallel across the cluster. The chunks' token ids
are then merged in a binary tree; each merge re-encodes only a window around the chunk boundary.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from yardcast.llm import ragged
from yardcast.llm.byte_pairs import BpeTokenizer
from yardcast.llm.corpus import (
    Columns,
    arrow_schema,
    extend_with_scalar_subquery,
    map_texts,
    deduplicate_by_key,
    repartition_if_small,
)
from yardcast.operators.frames import create_small_dataframe, repartition_for_compute
from yardcast.operators.tasks import map_batches, broadcast_by_value
from yardcast.schema import to_ddl

CHUNK_BYTES = 2**15

_CHUNK_SCHEMA = {"doc_id": "bigint", "leaf_no": "int", "text": "string"}
# Larger slices contain more duplicate words, and each distinct word is encoded once per slice.
_SLICE_BYTES = 2**23


def encode(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    packed: bool = False,
    leaf_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the ``doc_id`` and token ``ids`` of each document, independent of ``leaf_bytes``.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian 32-bit integers. Null or
    empty text yields no ids. Null and duplicate document ids are handled by `deduplicate_by_key`.
    """
    tokenizer_bc = broadcast_by_value(docs.sparkSession, tokenizer)
    texts = deduplicate_by_key(
        docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    )
    output_schema = {"doc_id": "bigint", "ids": "binary" if packed else "array<int>"}
    pa_schema = arrow_schema(output_schema)

    def format_ids(ids: pa.Array) -> Columns:
        return {"ids": _pack_ids(ids) if packed else ids}

    def merge_chunks(doc_chunks: pa.Table) -> pa.Table:
        chunk_ids = [
            ids.values.to_numpy() for ids in doc_chunks.sort_by("leaf_no")["ids"]
        ]
        merged_ids = tokenizer_bc.value.concatenate(chunk_ids)
        ids = ragged.to_list_array(
            merged_ids, ragged.counts_to_offsets([len(merged_ids)])
        )
        return pa.table(
            {"doc_id": doc_chunks["doc_id"][:1], **format_ids(ids)}, pa_schema
        )

    encoded_short_docs = map_texts(
        repartition_if_small(texts.filter(f"octet_length(text) <= {leaf_bytes}")),
        lambda batch: format_ids(tokenizer_bc.value.encode(batch)),
        {"ids": output_schema["ids"]},
        slice_bytes=_SLICE_BYTES,
    )
    chunks = _split_into_chunks(
        texts.filter(f"octet_length(text) > {leaf_bytes}"), leaf_bytes
    )
    encoded_chunks = map_texts(
        repartition_for_compute(chunks, ["doc_id", "leaf_no"]),
        lambda batch: {"ids": tokenizer_bc.value.encode(batch)},
        {"ids": "array<int>"},
        keep=["doc_id", "leaf_no"],
        slice_bytes=_SLICE_BYTES,
    )
    # Each group holds the ids of one document, so it is about the size of one input row.
    return encoded_short_docs.unionByName(
        encoded_chunks.groupBy("doc_id").applyInArrow(
            merge_chunks, to_ddl(output_schema)
        )
    )


def decode(encoded: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode each ``ids`` array into a ``text`` column, replacing any existing one.

    Invalid UTF-8 becomes U+FFFD, unknown ids are skipped, and a null array decodes to ''.
    """
    vocab_rows = [{"tokens": tokenizer.tokens.to_pylist()}]
    vocab = create_small_dataframe(
        encoded.sparkSession, vocab_rows, {"tokens": "array<binary>"}
    )
    decode_expr = (
        "make_valid_utf8(concat_ws('', transform(ids, id -> get(_table, id))))"
    )
    vocab_strings = vocab.selectExpr("CAST(tokens AS array<string>)")
    return extend_with_scalar_subquery(encoded, vocab_strings, {"text": decode_expr})


def _split_into_chunks(texts: DataFrame, leaf_bytes: int) -> DataFrame:
    pa_schema = arrow_schema(_CHUNK_SCHEMA)

    def split_text(text: str) -> list[str]:
        if len(text) == 1 or len(text.encode()) <= leaf_bytes:
            return [text]
        return split_text(text[: len(text) // 2]) + split_text(text[len(text) // 2 :])

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [
                {"doc_id": doc["doc_id"], "leaf_no": chunk_index, "text": chunk}
                for doc in batch.to_pylist()
                for chunk_index, chunk in enumerate(split_text(doc["text"]))
            ]
            yield pa.RecordBatch.from_pylist(chunks, pa_schema)

    return map_batches(texts, split_batches, _CHUNK_SCHEMA)


def _pack_ids(ids: pa.Array) -> pa.Array:
    offsets = ragged.counts_to_offsets(4 * ids.value_lengths().to_numpy())
    return ragged.to_binary_array(ids.flatten().to_numpy().astype("<u4"), offsets)
