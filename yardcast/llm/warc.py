"""Write web pages to WARC archives, and read archives in parallel at verified record boundaries.

A task that starts in the middle of an archive cannot rely on a record's magic bytes, because a
payload may contain them, or even a whole archive. Each task therefore reports every candidate
record in its byte range along with the offset of its successor. The real records are exactly those
on the successor chain from the start of the file, which pointer jumping finds in O(log n) steps.

Executors open the files through Arrow, so the directory must be on a file system Arrow supports.
"""

import itertools
import string
import uuid
from collections.abc import Iterator
from typing import Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from yardcast.llm.corpus import (
    TABLE_SCHEMAS,
    arrow_schema,
    conform_to_schema,
    deduplicate_by_key,
    repartition_if_small,
)
from yardcast.llm.warc_format import (
    HTTP_CONTENT,
    ArchiveRange,
    WarcRecord,
    resolve_filesystem,
    format_record,
    payload_digest,
)
from yardcast.operators.frames import extend, repartition_for_compute, aggregate_by_key
from yardcast.operators.groups import align, lookup_join, salted_join
from yardcast.operators.tasks import map_batches
from yardcast.sources.workspace import (
    Workspace,
    resolve_hadoop_path,
    get_checkpoint_dir,
)

ARCHIVE_BYTES = 2**30
RANGE_BYTES = 4 * 2**20
# Pages have no capture timestamp, so the caller supplies one for the whole crawl.
CRAWL_DATE = "1970-01-01T00:00:00Z"
# Record type of the sentinel row that marks where a corrupt archive stops being readable.
UNREADABLE = "unreadable"

ARCHIVES_SCHEMA = {"path": "string", "size": "bigint"}
MANIFEST_SCHEMA = {**ARCHIVES_SCHEMA, "records": "bigint"}
RECORDS_SCHEMA = {
    "path": "string",
    "offset": "bigint",
    "record_type": "string",
    "headers": "map<string, string>",
    "payload": "binary",
    "payload_digest": "string",
}

_CANDIDATES_SCHEMA = {
    "path": "string",
    "offset": "bigint",
    "successor": "bigint",
    "target": "bigint",
}
# URI schemes of the file systems that Arrow can open.
_SUPPORTED_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs", "abfs", "abfss")


class CorruptArchiveError(OSError):
    """Raised when an archive does not contain the records that were written to it."""


def write_archives(
    pages: DataFrame,
    output: Workspace,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    crawl_date: str = CRAWL_DATE,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page to ``archives``, and list the files in ``manifest``.

    Among pages with identical ``html`` of at least ``min_revisit_bytes``, the smallest ``page_id``
    is written as a response record and the rest as revisit records. Null html is treated as empty,
    a null URL becomes a URN built from the id, and missing or duplicate ids are handled by
    `deduplicate_by_key`. Only files in the manifest are valid, since a failed task may leave orphan
    files behind. Even a very long page is written as a single record.
    """
    prefix = f"{_resolve_executor_path(output.spark, output.path('archives'))}/{uuid.uuid4().hex[:8]}"
    unique_pages = deduplicate_by_key(
        conform_to_schema(pages, TABLE_SCHEMAS["pages"]), "page_id"
    )
    payloads = unique_pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    schema = arrow_schema(MANIFEST_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        records = (
            _format_page_record(p, crawl_date, compress)
            for b in batches
            for p in b.to_pylist()
        )
        for file_index, first_record in enumerate(records):
            name = f"{context.partitionId():05}-{context.taskAttemptId()}-{file_index}"
            path = f"{prefix}-{name}.warc{'.gz' * compress}"
            file_stats = _write_archive_file(
                path, itertools.chain([first_record], records), archive_bytes
            )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(MANIFEST_SCHEMA, (path, *file_stats)))], schema
            )

    with Workspace.scratch(pages.sparkSession) as workspace:
        revisits = _find_revisits(
            payloads.filter(f"length(payload) >= {min_revisit_bytes}"), workspace
        )
        with_revisits = lookup_join(
            repartition_if_small(payloads, "page_id"), revisits, ["page_id"], how="left"
        )
        return output.settle(
            "manifest", map_batches(with_revisits, write_partition, MANIFEST_SCHEMA)
        )


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``path`` and ``size`` of the archives in a directory that has no manifest."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(directory).selectExpr("path", "length AS size")


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read plain or gzipped archives into `RECORDS_SCHEMA` rows.

    The result does not depend on ``range_bytes``. Header names are lowercased, and
    ``payload_digest`` is computed from the payload as read. A corrupt or truncated record produces
    one `UNREADABLE` row, and the rest of that file is skipped.
    """
    files = archives.select(*ARCHIVES_SCHEMA).filter("size > 0")
    entry_offsets = align(
        _find_range_entry_offsets(files, range_bytes), files, ["path"]
    ).filter("offset < size")
    end_expr = f"least((offset div {range_bytes} + 1) * {range_bytes}, size) AS end"
    ranges = entry_offsets.selectExpr("path", "offset AS start", end_expr)
    schema = arrow_schema(RECORDS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, offset, end, archive in _open_ranges(batches):
            rows = []
            while offset < end:
                record = archive.record(offset)
                rows.append({"path": path, "offset": offset, **_record_to_row(record)})
                offset = record.successor if record else end
            yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(
        repartition_for_compute(ranges, ["path", "start"]),
        read_partition,
        RECORDS_SCHEMA,
    )


def validate_against_manifest(records: DataFrame, manifest: DataFrame) -> None:
    """Raise `CorruptArchiveError` if a manifest file is unreadable or its record count differs."""
    is_unreadable = f"record_type <=> '{UNREADABLE}'"
    aggregations = {
        "found": f"count_if(NOT {is_unreadable})",
        "offset": f"min(offset) FILTER (WHERE {is_unreadable})",
    }
    file_stats = align(
        manifest, aggregate_by_key(records, ["path"], aggregations), ["path"], "left"
    )
    corrupt_file = (
        file_stats.filter("offset IS NOT NULL OR NOT found <=> records")
        .orderBy("path")
        .first()
    )
    if corrupt_file:
        offset_message = (
            ""
            if corrupt_file.offset is None
            else f" is unreadable at offset {corrupt_file.offset} and"
        )
        count_message = (
            f"{corrupt_file.found or 0} of its {corrupt_file.records} records"
        )
        raise CorruptArchiveError(
            f"{corrupt_file.path}{offset_message} gave {count_message}"
        )


def _resolve_executor_path(spark: SparkSession, directory: str) -> str:
    """Resolve a directory to a fully qualified URI that every executor can open without Spark."""
    filesystem, path = resolve_hadoop_path(spark, directory)
    if filesystem.getUri().getScheme() == "viewfs":
        filesystem.mkdirs(path)
        filesystem, path = resolve_hadoop_path(
            spark, filesystem.resolvePath(path).toString()
        )
    scheme = filesystem.getUri().getScheme()
    if scheme not in _SUPPORTED_SCHEMES:
        raise ValueError(
            f"executors cannot write archives to {scheme} folders such as {directory}"
        )
    if scheme == "file" and not spark.sparkContext._jsc.isLocal():
        if resolve_hadoop_path(spark, get_checkpoint_dir(spark))[
            0
        ].getUri().getScheme() not in ("file", "viewfs"):
            raise ValueError(
                f"{directory} is a local folder, which executors do not share"
            )
    return filesystem.makeQualified(path).toString()


def _find_revisits(payloads: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each duplicate's ``page_id`` to ``refers_to``, the smallest id with the same payload."""
    # Deduplicate on SHA-256, because the SHA-1 digest stored in archives has known collisions.
    hashed = payloads.selectExpr("page_id", "unhex(sha2(payload, 256)) AS digest")
    digests = workspace.settle("digests", hashed)
    digest_stats = aggregate_by_key(
        digests, ["digest"], {"refers_to": "min(page_id)", "count": "count(*)"}
    )
    joined = salted_join(
        digests,
        digest_stats.filter("count > 1"),
        ["digest"],
        "page_id",
        sizes=digest_stats,
    )
    duplicates = joined.filter("page_id > refers_to")
    return workspace.settle("revisits", duplicates.select("page_id", "refers_to"))


def _format_page_record(page: dict[str, Any], crawl_date: str, compress: bool) -> bytes:
    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{crawl_date}').urn}>"

    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": crawl_date,
        "WARC-Target-URI": quote(
            page["url"] or f"urn:page:{page['page_id']}", string.punctuation
        ),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": HTTP_CONTENT,
    }
    if is_revisit:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = make_record_id(page["refers_to"])
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return format_record(
        fields, http_header.encode() + (b"" if is_revisit else payload), compress
    )


def _write_archive_file(
    path: str, records: Iterator[bytes], target_bytes: int
) -> tuple[int, int]:
    """Write records until exhausted or ``target_bytes`` is reached. Return the size and count."""
    filesystem, fs_path = resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    size = count = 0
    with filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=2**20
    ) as archive:
        for record in records:
            size, count = size + archive.write(record), count + 1
            if size >= target_bytes:
                break
    return size, count


def _find_range_entry_offsets(files: DataFrame, range_bytes: int) -> DataFrame:
    """Find the ``offset`` at which each file's record chain enters each byte range it reaches."""
    spark = files.sparkSession
    (max_size,) = files.selectExpr("coalesce(max(size), 1)").first()
    starts = files.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {range_bytes})) AS start"
    )
    ranges = extend(starts, {"end": f"least(start + {range_bytes}, size)"})
    reached = files.selectExpr("path", "0L AS offset")
    join_keys = ["path", "offset"]
    with Workspace.scratch(spark) as workspace:
        scanned = map_batches(
            repartition_for_compute(ranges, ["path", "start"]),
            _find_candidates,
            _CANDIDATES_SCHEMA,
        )
        candidates = workspace.settle("candidates", scanned).drop("successor")
        # Keep only the candidates at which some chain enters a range.
        entry_points = (
            candidates.selectExpr("path", "target AS offset").union(reached).distinct()
        )
        jumps = align(candidates, entry_points, join_keys, "left_semi")
        # Pointer jumping: step n starts with each chain's first 2**n entries and jumps 2**n ranges.
        for step in range(((max_size - 1) // range_bytes).bit_length()):
            jumps = workspace.settle(f"jumps_{step}", jumps)
            newly_reached = align(reached, jumps, join_keys).selectExpr(
                "path", "target AS offset"
            )
            reached = workspace.settle(f"reached_{step}", reached.union(newly_reached))
            next_jumps = jumps.selectExpr(
                "path", "offset AS target", "target AS beyond"
            )
            doubled_jumps = align(jumps, next_jumps, ["path", "target"])
            jumps = doubled_jumps.selectExpr("path", "offset", "beyond AS target")
        return Workspace.open(spark).settle("archive_entries", reached)


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate with its successor and the ``target`` where its chain exits the range."""
    for path, _, end, archive in _open_ranges(batches):
        offsets, successors = (
            np.array([*archive.candidates().items()], np.int64).reshape(-1, 2).T
        )
        next_indices = np.minimum(offsets.searchsorted(successors), len(offsets) - 1)
        tails = np.where(
            offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
        )
        while not np.array_equal(tails[tails], tails):
            tails = tails[tails]
        exits_range = successors[tails] >= end
        columns = [
            column[exits_range] for column in (offsets, successors, successors[tails])
        ]
        paths = pa.repeat(path, int(exits_range.sum()))
        yield pa.record_batch([paths, *columns], list(_CANDIDATES_SCHEMA))


def _open_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, int, ArchiveRange]]:
    for batch in batches:
        for row in batch.to_pylist():
            filesystem, fs_path = resolve_filesystem(row["path"])
            with filesystem.open_input_file(fs_path) as file:
                bounds = row["start"], row["end"]
                yield row["path"], *bounds, ArchiveRange(file, *bounds)


def _record_to_row(record: WarcRecord | None) -> dict[str, Any]:
    if record is None:
        return {"record_type": UNREADABLE}
    payload = record.payload
    return {
        "record_type": record.fields.get("warc-type"),
        "headers": list(record.fields.items()),
        "payload": payload,
        "payload_digest": payload_digest(payload),
    }
