"""Write web pages to WARC archives and recover records from corrupt archives.

Reads and writes use Spark's built-in file sources, so they work on any storage that Spark supports,
and output from failed tasks is never committed.
"""

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import Any, TypeVar
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct

from tallyard.llm import byte_streams
from tallyard.llm.tasks import (
    Batches,
    Columns,
    limit_batch_size,
    map_batches,
    repartition_small_input,
    store,
)
from tallyard.llm.warc_format import (
    Gap,
    Record,
    serialize_record,
    salvage_records,
    sha1_base32,
)
from tallyard.operators.frames import union_by_name
from tallyard.operators.keyed import first_per_key
from tallyard.operators.lookups import look_up
from tallyard.sources.folders import Folder

Item = TypeVar("Item")

_CHUNK_BYTES = 1024 * 1024
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_SCAN_COLUMNS = {
    "archive": "string",
    "offset": "long",
    "length": "long",
    "problem": "string",
    "record_type": "string",
    "record_id": "string",
    "refers_to_record": "string",
    "page_id": "long",
    "url": "string",
    "captured_at": "string",
    "payload_digest": "string",
    "payload_bytes": "long",
    "payload": "binary",
}


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    smallest_revisit: int = 0,
    compress: bool = True,
    archive_megabytes: int = 64,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to archives in a new directory.

    Payloads of at least `smallest_revisit` bytes are deduplicated: the page with the highest ID is the
    response, and the rest are revisits that refer to it. With `compress`, each record is a gzip member.

    A null `html` becomes an empty payload, a null `url` becomes `about:blank`, and a null ID sorts
    lowest. Rows tied for the highest ID are all responses, and duplicate rows produce
    duplicate records. Other columns are ignored. Empty input produces an empty archive.
    """
    html = coalesce("html", lit("")).cast("binary")
    payloads_df = pages_df.select(
        col("page_id").cast("long"),
        "url",
        html.alias("payload"),
        sha2(html, 256).alias("key"),
    )
    originals_df = (
        payloads_df.filter(length("payload") >= smallest_revisit)
        .groupBy("key")
        .agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("count")
        )
    )
    originals_df = store(originals_df.filter("count > 1"))
    joined_df = look_up(
        payloads_df,
        originals_df.drop("count"),
        "key",
        "left",
        row_id="page_id",
        key_counts=originals_df,
    )
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    # Spark's text writer appends a separator to each row, so rows omit their last byte. For gzip, that is
    # the high byte of the member's size field; if it is nonzero, an empty member is appended first.
    line_sep = b"\0" if compress else b"\n"

    def serialize(batches: Batches) -> Iterator[Columns]:
        rows = (
            page
            for batch in limit_batch_size(batches, "payload")
            for page in batch.to_pylist()
        )
        records = (_build_page_record(page, warc_date, compress) for page in rows)
        for chunk in map(
            b"".join, _chunk_by_size((record, len(record)) for record in records)
        ):
            terminated_chunk = (
                chunk
                if chunk.endswith(line_sep)
                else chunk + zlib.compress(b"", wbits=31)
            )
            yield [[terminated_chunk[:-1]]]

    chunks_df = map_batches(
        repartition_small_input(joined_df, read_from=pages_df),
        serialize,
        "chunk binary",
    )
    writer = chunks_df.select(col("chunk").cast("string")).write.option(
        "maxRecordsPerFile", archive_megabytes
    )
    writer.text(output_dir, compression="none", lineSep=line_sep.decode())
    output_folder = Folder(pages_df.sparkSession, output_dir)
    for name in output_folder.names():
        if name.endswith(".txt"):
            output_folder.rename(
                name, name.removesuffix(".txt") + (".warc.gz" if compress else ".warc")
            )


class SalvagedArchives:
    """Valid records and corrupt byte ranges from the `.warc` and `.warc.gz` files under a directory.

    Each record's gzip checksum, header syntax, length and digest are validated. On failure, the
    reader scans to the next valid record and logs the skipped bytes as a gap. A record or
    gzip member larger than `max_record_bytes` is also logged as a gap.

    Each archive is streamed into an intermediate table by a single task, which buffers about one record
    at a time. If `keep_payloads` is false, payloads are validated and measured but stored as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        keep_payloads: bool = True,
        max_record_bytes: int = 1024**3,
    ) -> None:
        def scan(batches: Batches) -> Iterator[Columns]:
            rows = (
                _build_scan_row(path, entry, keep_payloads)
                for path, byte_chunks in byte_streams.iter_file_streams(batches)
                for entry in salvage_records(byte_chunks, max_record_bytes)
            )
            for chunk in _chunk_by_size(
                (row, row["length"] + len(row.get("payload") or b"")) for row in rows
            ):
                yield [[row.get(name) for row in chunk] for name in _SCAN_COLUMNS]

        schema = ", ".join(map(" ".join, _SCAN_COLUMNS.items()))
        archives_df = union_by_name(
            byte_streams.read(spark, input_dir, suffix)
            for suffix in (".warc", ".warc.gz")
        )
        self._scanned = store(map_batches(archives_df, scan, schema))

    @property
    def gaps(self) -> DataFrame:
        """The quarantine log: `archive`, `offset`, `length` and `problem` for each unreadable byte range."""
        return self._scanned.filter("problem IS NOT NULL").select(
            "archive", "offset", "length", "problem"
        )

    @property
    def records(self) -> DataFrame:
        """Every valid record of any type, with its location, main header fields and its own payload."""
        return self._scanned.filter("problem IS NULL").drop("problem")

    def captures(self) -> DataFrame:
        """Return responses and revisits. Each revisit gets its response's payload, and its `page_id` as `refers_to`.

        If the response is missing, both are null and only the digest is available.
        """
        inherited_cols = ["payload_digest", "payload_bytes", "payload"]
        is_revisit = col("record_type") == "revisit"
        responses_df = self.records.filter("record_type = 'response'")
        revisits_df = self.records.filter(is_revisit)
        originals_df = responses_df.select(
            col("record_id").alias("refers_to_record"),
            struct("page_id", *inherited_cols).alias("original"),
        ).join(
            revisits_df.select("refers_to_record").distinct(),
            "refers_to_record",
            "left_semi",
        )
        originals_df = store(
            first_per_key(originals_df, ["refers_to_record"], ["original"])
        )
        resolved_df = (
            look_up(
                revisits_df,
                originals_df,
                "refers_to_record",
                "left",
                row_id="record_id",
            )
            .withColumns(
                {name: coalesce(f"original.{name}", name) for name in inherited_cols}
            )
            .withColumn("refers_to", col("original.page_id"))
        )
        return responses_df.unionByName(
            resolved_df.drop("original"), allowMissingColumns=True
        )


def _build_page_record(page: dict[str, Any], warc_date: str, compress: bool) -> bytes:
    original = page["original"]
    payload = page["payload"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, page["key"], warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_page_uri(page),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["key"], warc_date),
            "WARC-Refers-To-Target-URI": _escape_page_uri(original),
            "WARC-Refers-To-Date": warc_date,
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return serialize_record(
        fields, http_header if is_revisit else http_header + payload, compress
    )


def _record_id(page: dict[str, Any], payload_hash: str, warc_date: str) -> str:
    """Return a deterministic record ID, so a revisit can reference a response written by another task."""
    name = f"{page['page_id']} {_escape_page_uri(page)} {payload_hash} {warc_date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_page_uri(page: dict[str, Any]) -> str:
    return _UNSAFE_IN_URI.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _build_scan_row(
    archive_path: str, entry: Record | Gap, keep_payload: bool
) -> dict[str, Any]:
    row = {"archive": archive_path, "offset": entry.offset, "length": entry.length}
    if isinstance(entry, Gap):
        return row | {"problem": entry.problem}
    fields = entry.fields
    row |= {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": _parse_long(fields.get("page-id", "")),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields["warc-date"],
    }
    if fields["warc-type"] == "revisit":
        return row | {
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix(
                "sha1:"
            )
            or None
        }
    return row | {
        "payload_digest": sha1_base32(entry.payload),
        "payload_bytes": len(entry.payload),
        "payload": entry.payload if keep_payload else None,
    }


def _parse_long(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _chunk_by_size(sized_items: Iterable[tuple[Item, int]]) -> Iterator[list[Item]]:
    chunk, chunk_bytes = [], 0
    for item, size in sized_items:
        chunk.append(item)
        chunk_bytes += size
        if chunk_bytes >= _CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk
