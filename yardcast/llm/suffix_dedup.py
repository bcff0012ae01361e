"""Exact substring deduplication across documents, using a distributed suffix array.

1. Texts are split into `fragments`, which are partitioned by anchor into buckets of bounded size.
   Duplicates found map-side are resolved before the shuffle. Fragments with a hot anchor, such as
   part of a header shared by every page, are split into windows and partitioned by full content.
   A task writes to at most `FAN_OUT` partitions, so large bucket counts take two or three shuffle
   rounds (*hops*).
2. Within each bucket, `suffix_sort` sorts the forward and backward suffixes that start at the
   anchors. Two windows are equal if and only if they share an LCP interval in both suffix arrays.
3. The byte spans of windows that also occur under a smaller ``doc_id`` are joined back to their
   documents.
"""

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardcast.functions.sql import SqlExpr, double_literal
from yardcast.llm import fragments, ragged
from yardcast.llm.corpus import (
    deduplicate_by_key,
    iter_text_slices,
    repartition_if_small,
)
from yardcast.llm.fragments import ANCHOR_BYTES, Fragments, Spans
from yardcast.llm.suffix_sort import SuffixArray, sort_suffixes
from yardcast.operators.frames import extend, get_shuffle_partitions, aggregate_by_key
from yardcast.operators.groups import align
from yardcast.operators.tasks import map_batches
from yardcast.sources.workspace import Workspace

WINDOW_BYTES = 50
# Longer strings can be crafted to collide under any polynomial hash modulo 2**64.
MAX_WINDOW_BYTES = 500
TASK_BYTES = 2**24
# Packed rows are compressed individually, so they must not shrink as the bucket count grows.
FAN_OUT = 256
# Past this limit, buckets grow in size instead of in number.
MAX_BUCKETS = 2**21

# Each row holds either the fragments for one bucket or, if text is null, known duplicate spans.
_PACKED_FRAGMENTS_SCHEMA = {"bucket": "int", "numbers": "binary", "text": "binary"}
_SPANS_SCHEMA = dict.fromkeys(Spans._fields, "bigint")
# Number of independently sorted sub-partitions per bucket, each small enough for the CPU cache.
_PARTS = 16
# Route loads are quantized into steps; a route is hot once its load reaches this many steps.
_HOT_ROUTE_STEPS = 32
# Maximum number of hot routes to broadcast per bucket, set above the number that can truly be hot.
_HOT_ROUTES_PER_BUCKET = 8


class _Routing(NamedTuple):
    """A multi-hop shuffle plan, with the sorted hot routes that are too large for one bucket."""

    radix: int
    hops: int
    crowded: np.ndarray

    @classmethod
    def to_at_least(cls, buckets: int, crowded: np.ndarray) -> "_Routing":
        hops = next(hops for hops in itertools.count(1) if FAN_OUT**hops >= buckets)
        return cls(
            next(n for n in itertools.count(1) if n**hops >= buckets), hops, crowded
        )

    @property
    def buckets(self) -> int:
        return self.radix**self.hops

    def receiver(self, partition_id: int, digit: int) -> int:
        """Return the target partition: shift a route digit into the id and drop its top digit."""
        return (partition_id * self.radix + digit) % self.buckets

    def dispatch(
        self, chunk: Fragments, partition_id: int, hop: int
    ) -> Iterator[tuple]:
        """Pack fragments into `_PACKED_FRAGMENTS_SCHEMA` rows for the given 1-based hop."""
        remaining_route, digits = np.divmod(chunk.route, self.radix)
        outgoing = chunk._replace(
            route=remaining_route % (self.radix ** (self.hops - hop) * _PARTS)
        )
        return (
            (self.receiver(partition_id, digit), *group.pack())
            for digit, group in outgoing.split(digits)
        )


def mark_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    keep: Sequence[str] = ("doc_id",),
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Mark every byte in a ``window``-byte substring that also occurs under a smaller ``doc_id``.

    Returns the ``keep`` columns, the UTF-8 ``bytes`` of the text, the maximal ``removed`` spans as
    end-exclusive byte offsets, the ``kept_bytes`` between them, and the ``kept_text``, which also
    drops the remaining bytes of any partially removed character.

    Substrings never cross document boundaries and are matched against the original input; repeats
    confined to one document are retained. Null text is treated as empty. Rows with a null or
    duplicate id are handled by `deduplicate_by_key`. Output columns replace any ``keep`` columns of
    the same name. Very long texts are fragmented in chunks and searched across the whole cluster.
    Each task needs several times ``task_bytes`` of memory, so scale it with executor size. It does
    not affect the result.
    """
    if not ANCHOR_BYTES <= window <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"a window has {ANCHOR_BYTES} to {MAX_WINDOW_BYTES} bytes, not {window}"
        )
    keep = [
        name
        for name in keep
        if name not in ("bytes", "removed", "kept_bytes", "kept_text")
    ]
    unique_docs = deduplicate_by_key(
        docs.select(*dict.fromkeys(("doc_id", "text", *keep)))
    )
    texts = repartition_if_small(
        unique_docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    )
    routing = _plan_routes(texts, window, task_bytes)
    packed_df = _pack_fragments(texts, routing, window, task_bytes).repartitionById(
        routing.buckets, "bucket"
    )
    for hop in range(2, routing.hops + 1):
        forward_fn = partial(
            _forward_fragments, routing=routing, hop=hop, task_bytes=task_bytes
        )
        packed_df = map_batches(
            packed_df, forward_fn, _PACKED_FRAGMENTS_SCHEMA
        ).repartitionById(routing.buckets, "bucket")
    duplicate_spans = map_batches(
        packed_df,
        lambda batches: _find_bucket_duplicates(batches, window),
        _SPANS_SCHEMA,
    )
    merged_spans = _merge_spans(
        Workspace.open(docs.sparkSession).settle("repeated_spans", duplicate_spans)
    )
    marked_df = align(unique_docs, merged_spans, ["doc_id"], "left").selectExpr(
        *keep,
        "binary(coalesce(text, '')) AS bytes",
        "coalesce(removed, array()) AS removed",
    )
    retained_exprs = {
        "kept_bytes": f"binary({_concat_retained_text('since', 'until')})",
        "kept_text": _concat_retained_text(
            _snap_to_char_boundary("since", 1), _snap_to_char_boundary("until", -1)
        ),
    }
    return extend(marked_df, retained_exprs)


def _plan_routes(texts: DataFrame, window: int, task_bytes: int) -> _Routing:
    """Count fragments per route across all documents to size the buckets and detect hot routes."""
    (n_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    windows_per_fragment = (window - ANCHOR_BYTES + 2) / 2
    expected_fragments = n_bytes / windows_per_fragment
    shuffle_bytes = n_bytes + expected_fragments * (window - 1)
    buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(shuffle_bytes / task_bytes),
    )
    buckets = min(buckets, MAX_BUCKETS)
    # The hot threshold is a quarter of the mean bucket load, allowing about four hot routes per bucket.
    load_step = max(expected_fragments / buckets / 4 / _HOT_ROUTE_STEPS, 1)

    def count_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text_slice in iter_text_slices(batches, task_bytes):
            if partition_keys := list(
                fragments.fragment_partition_keys(text_slice, window)
            ):
                routes, counts = np.unique(
                    np.concatenate(partition_keys), return_counts=True
                )
                # Stochastic rounding keeps the sums unbiased and most rare routes out of the shuffle.
                noise = np.random.default_rng(routes[:8]).random(len(routes))
                loads = load_step * np.floor(counts / load_step + noise)
                yield pa.record_batch(
                    {"route": routes[loads > 0], "load": loads[loads > 0]}
                )

    partial_loads = map_batches(
        texts.select("text"), count_routes, {"route": "bigint", "load": "double"}
    )
    loads = aggregate_by_key(partial_loads, ["route"], {"load": "sum(load)"})
    hot_routes_df = loads.filter(
        f"load >= {double_literal(_HOT_ROUTE_STEPS * load_step)}"
    ).orderBy(F.desc("load"))
    hot_routes = hot_routes_df.limit(_HOT_ROUTES_PER_BUCKET * buckets).toArrow()
    split_bytes = (
        min(hot_routes["load"].to_numpy().sum() * windows_per_fragment, n_bytes)
        * window
    )
    buckets = max(buckets, math.ceil((shuffle_bytes + split_bytes) / task_bytes))
    return _Routing.to_at_least(
        min(buckets, MAX_BUCKETS), np.sort(hot_routes["route"].to_numpy())
    )


def _pack_fragments(
    texts: DataFrame, routing: _Routing, window: int, task_bytes: int
) -> DataFrame:
    hot_routes_bc = texts.sparkSession.sparkContext.broadcast(routing.crowded)

    def split_hot_fragments(table: Fragments) -> list[Fragments]:
        left, right = (
            hot_routes_bc.value.searchsorted(table.route, side)
            for side in ("left", "right")
        )
        is_hot = left < right
        if not is_hot.any():
            return [table]
        hot_windows = table.take(np.flatnonzero(is_hot)).single_windows(window)
        return [table.take(np.flatnonzero(~is_hot)), hot_windows]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tables = (
            table
            for rows, text_slice in iter_text_slices(batches)
            for raw_table in fragments.split_into_fragments(
                rows["doc_id"].to_numpy(), text_slice, window
            )
            for table in split_hot_fragments(raw_table)
        )
        deduplicate = partial(Fragments.without_copies, window=window)
        for chunk, duplicate_spans in map(
            deduplicate, _chunk_fragments(tables, task_bytes)
        ):
            spans_row = (
                partition_id % routing.buckets,
                fragments.compress_int_columns(duplicate_spans),
                None,
            )
            yield _to_packed_batch(
                [spans_row, *routing.dispatch(chunk, partition_id, 1)]
            )
            del chunk

    return map_batches(texts, pack_partition, _PACKED_FRAGMENTS_SCHEMA)


def _forward_fragments(
    batches: Iterator[pa.RecordBatch], routing: _Routing, hop: int, task_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge the packed fragments shuffled to this partition and repack them for the next hop."""
    partition_id = TaskContext.get().partitionId()
    span_batches = []

    def unpack_fragments() -> Iterator[Fragments]:
        for batch in batches:
            span_batches.append(batch.filter(batch["text"].is_null()))
            for row in batch.drop_null().to_pylist():
                yield Fragments.unpack(row["numbers"], row["text"])

    for chunk in _chunk_fragments(unpack_fragments(), task_bytes):
        yield _to_packed_batch(routing.dispatch(chunk, partition_id, hop))
    yield from span_batches


def _chunk_fragments(
    tables: Iterable[Fragments], task_bytes: int
) -> Iterator[Fragments]:
    buffer, buffered_bytes = [], 0

    def flush() -> Fragments:
        chunk = Fragments.concatenate(buffer)
        buffer.clear()
        return chunk

    for table in tables:
        buffer.append(table)
        buffered_bytes += table.text.get_total_buffer_size()
        if buffered_bytes >= task_bytes:
            yield flush()
            buffered_bytes = 0
    if buffer:
        yield flush()


def _to_packed_batch(rows: Iterable[tuple]) -> pa.RecordBatch:
    columns = map(pa.array, zip(*rows), (pa.int32(), pa.binary(), pa.binary()))
    return pa.record_batch(list(columns), list(_PACKED_FRAGMENTS_SCHEMA))


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for row in batch.to_pylist():
            if row["text"] is None:
                yield _spans_to_batch(
                    Spans(
                        *fragments.decompress_int_columns(
                            row["numbers"], len(_SPANS_SCHEMA)
                        )
                    )
                )
            else:
                buffer.append(Fragments.unpack(row["numbers"], row["text"]))
    if buffer:
        bucket = Fragments.concatenate(buffer)
        buffer.clear()
        for _, part in bucket.split(bucket.route):
            yield _spans_to_batch(_find_duplicate_spans(part, window))


def _find_duplicate_spans(part: Fragments, window: int) -> Spans:
    """Return the byte spans of windows that also occur in a fragment with a smaller ``doc_id``."""
    data, offsets = ragged.get_string_buffers(part.text)
    centres = offsets[:-1] + part.centre
    left_lengths = part.centre
    right_lengths = part.sizes - part.centre
    forward = _LcpIndex(sort_suffixes(data, centres, right_lengths))
    backward = _LcpIndex(sort_suffixes(data[::-1], len(data) - centres, left_lengths))
    candidates = np.flatnonzero(backward.reach + forward.reach >= window)
    max_left_lcp = backward.reach[candidates]
    max_right_lcp = forward.reach[candidates]

    # All windows of a fragment overlap, so only the first and last duplicates need tracking.
    first = np.full(len(left_lengths), -1)
    last = np.full(len(left_lengths), -1)
    for left_bytes in range(ANCHOR_BYTES // 2, window - ANCHOR_BYTES // 2 + 1):
        rows = candidates[
            (max_left_lcp >= left_bytes) & (max_right_lcp >= window - left_bytes)
        ]
        window_keys = backward.classes(rows, left_bytes) << 32 | forward.classes(
            rows, window - left_bytes
        )
        window_codes, unique_keys = ragged.factorize(window_keys)
        min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_codes, part.doc_id[rows])
        duplicates = rows[part.doc_id[rows] > min_doc_ids[window_codes]]
        first[duplicates] = left_lengths[duplicates] - left_bytes
        last[duplicates] = np.maximum(last[duplicates], first[duplicates])
    duplicates = last >= 0
    end = part.start + part.stretch + last + window
    return Spans(
        part.doc_id[duplicates], (part.start + first)[duplicates], end[duplicates]
    )


class _LcpIndex:
    """Longest common prefix (LCP) lookups over a suffix array."""

    def __init__(self, suffix_array: SuffixArray):
        self._shared = suffix_array.shared
        self._rank = np.empty_like(suffix_array.order)
        self._rank[suffix_array.order] = np.arange(len(suffix_array.order))
        # Maximum LCP, in bytes, between each suffix and any other.
        self.reach = np.maximum(
            suffix_array.shared, np.append(suffix_array.shared[1:], 0)
        )[self._rank]

    def classes(self, suffixes: np.ndarray, depth: int) -> np.ndarray:
        """Return equivalence class ids that group suffixes by their first ``depth`` bytes."""
        return np.cumsum(self._shared < depth, dtype=np.int64)[self._rank[suffixes]]


def _spans_to_batch(spans: Spans) -> pa.RecordBatch:
    return pa.record_batch(spans._asdict())


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = (
        "PARTITION BY doc_id ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    is_run_start = (
        f"int(coalesce(start > max(end) OVER ({window_spec} 1 PRECEDING), true))"
    )
    run_no = "sum(opens) OVER (PARTITION BY doc_id ORDER BY start, end)"
    numbered_df = extend(extend(spans, {"opens": is_run_start}), {"run_no": run_no})
    merged_df = aggregate_by_key(
        numbered_df, ["doc_id", "run_no"], {"start": "min(start)", "end": "max(end)"}
    )
    return aggregate_by_key(
        merged_df,
        ["doc_id"],
        {"removed": "sort_array(collect_list(struct(start, end)))"},
    )


def _concat_retained_text(start_expr: SqlExpr, end_expr: SqlExpr) -> SqlExpr:
    """Build SQL that concatenates the gaps between removed spans, using the given gap bounds."""
    gap = f"string(substring(bytes, int({start_expr}) + 1, int({end_expr} - {start_expr})))"
    return f"""array_join(zip_with(
        array_prepend(removed.end, 0L), array_append(removed.start, bigint(length(bytes))),
        (since, until) -> {gap}), '')"""


def _snap_to_char_boundary(position: SqlExpr, step: int) -> SqlExpr:
    """Build SQL for the nearest UTF-8 character boundary in the direction of ``step``."""
    candidates = [f"{position} + {step * distance}" for distance in range(4)]
    cases = " ".join(
        f"WHEN substring(bytes, int({offset}) + 1, 1) NOT BETWEEN X'80' AND X'BF' THEN {offset}"
        for offset in candidates[:-1]
    )
    return f"(CASE {cases} ELSE {candidates[-1]} END)"
