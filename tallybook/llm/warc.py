"""Write web pages to WARC archives with payload deduplication, and read the captures back.

Tasks stream the files through PyArrow, so the output directory must be on storage that PyArrow can access: a shared
mount, HDFS, S3 or GCS.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    struct,
    timestamp_add,
    unix_seconds,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallybook.llm import warc_format
from tallybook.llm.batches import limit_arrow_batch_size
from tallybook.llm.tables import broadcast_if_small
from tallybook.operators.relational import lookup_join
from tallybook.session import get_parallelism, staged
from tallybook.sources.filesystem import FileSystem

ARCHIVE_BYTES = 1 << 30
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
UNKNOWN_URL = "about:blank"

_PAGE_BATCH_SIZE = 256
_CAPTURE_BATCH_SIZE = 4096
_ARCHIVE_SCHEMA = pa.schema(
    {"archive": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_CAPTURE_SCHEMA = pa.schema(
    dict.fromkeys(["page_id", "payload_bytes", "offset", "length"], pa.int64())
    | dict.fromkeys(
        ["archive", "url", "date", "record_type", "payload_digest"], pa.string()
    )
    | dict.fromkeys(["record_id", "refers_to_id"], pa.string())
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row and return each file's `archive`, `records` and `bytes`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest `page_id` is written as the
    response, and the others as revisits that refer to it. `captured_at` provides each row's timestamp. Each task
    attempt writes uniquely named files and only files from successful attempts are returned, so use the returned
    manifest rather than a directory listing.

    A null `html` becomes an empty payload, and payloads are never truncated. A null or empty `url` becomes
    `UNKNOWN_URL`, whitespace in URLs is percent-encoded, and a missing timestamp defaults to `UNKNOWN_TIME`. A null
    `page_id` ranks lowest, and ties on `page_id` are broken by record ID. Duplicate rows are each written with the same
    record ID. Other columns are ignored, and empty input writes no files.
    """
    output_uri = (
        FileSystem(pages.sparkSession, output_dir)
        .uri(output_dir)
        .replace("s3a://", "s3://", 1)
        .rstrip("/")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in _slice_page_batches(batches) for row in batch.to_pylist()
        )
        gzip_members = (_serialize_page(row, compression_level) for row in rows)
        for file_index, first_member in enumerate(gzip_members):
            filename = f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}-{uuid.uuid4().hex[:12]}.warc.gz"
            manifest_entry = _write_archive(
                output_uri, filename, chain([first_member], gzip_members), archive_bytes
            )
            yield pa.RecordBatch.from_pylist([manifest_entry], _ARCHIVE_SCHEMA)

    limit_arrow_batch_size(pages.sparkSession)
    records = _join_revisit_originals(
        _build_record_fields(pages, captured_at), min_revisit_bytes
    )
    return staged(
        records.mapInArrow(write_partition, from_arrow_schema(_ARCHIVE_SCHEMA))
    )


def read_captures(archives: DataFrame) -> DataFrame:
    """Return one metadata row per response or revisit record in the files listed in the `archive` column.

    Each row has `page_id`, `url`, `date`, `record_type`, `payload_bytes`, `payload_digest` and the record's location
    (`archive`, `offset`, `length`). For a revisit, `refers_to` and `payload_bytes` are the `page_id` and size of the
    original response, or null if that response is not in the input files. Payloads are not returned, but each one is
    rehashed, and a SHA-1 digest mismatch fails the job. Null `archive` values are skipped and duplicates are read
    again. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            capture
            for batch in batches
            for uri in batch["archive"].to_pylist()
            for capture in _iter_archive_captures(uri)
        )
        while chunk := list(islice(rows, _CAPTURE_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk, _CAPTURE_SCHEMA)

    files = (
        archives.select("archive")
        .dropna()
        .repartition(get_parallelism(archives.sparkSession))
    )
    captures = staged(
        files.mapInArrow(read_partition, from_arrow_schema(_CAPTURE_SCHEMA))
    )

    referenced_ids = broadcast_if_small(
        captures.select("refers_to_id").dropna().distinct(),
        octet_length("refers_to_id"),
    )
    originals = (
        captures.where(col("record_type") == "response")
        .select(col("record_id").alias("refers_to_id"), "page_id", "payload_bytes")
        .join(referenced_ids, "refers_to_id", "left_semi")
        .groupBy("refers_to_id")
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("original_bytes"),
        )
    )
    return (
        lookup_join(
            captures,
            broadcast_if_small(originals, octet_length("refers_to_id")),
            "refers_to_id",
        )
        .withColumn("payload_bytes", coalesce("payload_bytes", "original_bytes"))
        .drop("refers_to_id", "original_bytes")
    )


def fetch_payloads(captures: DataFrame) -> DataFrame:
    """Return the `page_id` and `payload` of each response capture, reading directly from its archive offset.

    Revisits and rows with a null `record_type` are skipped, duplicate captures are read again, and `page_id` may be
    null. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_page_batches(batches):
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "payload": list(_read_payloads_at_offsets(batch.to_pylist())),
                }
            )

    locations = captures.where(col("record_type") == "response").select(
        "page_id", "archive", "offset", "length"
    )
    return locations.sortWithinPartitions("archive", "offset").mapInArrow(
        fetch_partition, "page_id long, payload binary"
    )


def _slice_page_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _PAGE_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _PAGE_BATCH_SIZE)
    )


def _build_record_fields(pages: DataFrame, captured_at: Column | None) -> DataFrame:
    """Derive the WARC record fields for each page."""
    url = coalesce(nullif(make_valid_utf8("url"), lit("")), lit(UNKNOWN_URL))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    timestamp = coalesce(lit(captured_at).cast("timestamp"), lit(UNKNOWN_TIME))
    utc_timestamp = timestamp_add(
        "second", unix_seconds(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    records = pages.select(
        "page_id",
        url.alias("url"),
        concat(
            replace(utc_timestamp.cast("string"), lit(" "), lit("T")), lit("Z")
        ).alias("date"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("sha1", sha1("payload"))
    record_hash = md5(concat_ws(" ", "page_id", "url", "date", "sha1"))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return records.withColumn("record_id", record_id)


def _join_revisit_originals(records: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the `original` record that each revisit refers to. Finding it shuffles digests rather than payloads."""
    originals = (
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.max(struct("page_id", "record_id", "url", "date")).alias("original"),
            count("*").alias("pages"),
        )
        .where(col("pages") > 1)
        .drop("pages")
    )
    joined = lookup_join(
        records,
        broadcast_if_small(originals, octet_length("original.url") + 160),
        "sha1",
    ).drop("sha1")
    return joined.withColumn(
        "original", when(col("original.record_id") != col("record_id"), col("original"))
    )


def _serialize_page(page: dict, compression_level: int) -> bytes:
    original = page["original"] or {}
    payload = page["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": page["date"],
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(payload)}",
        "WARC-Profile": warc_format.REVISIT_PROFILE if original else None,
        "WARC-Refers-To": original.get("record_id"),
        "WARC-Refers-To-Target-URI": original.get("url"),
        "WARC-Refers-To-Date": original.get("date"),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = warc_format.build_http_headers(len(payload)) + (
        b"" if original else payload
    )
    return warc_format.build_compressed_record(fields, block, compression_level)


def _write_archive(
    output_uri: str, filename: str, gzip_members: Iterator[bytes], archive_bytes: int
) -> dict:
    """Write `gzip_members` to one file until it reaches `archive_bytes`, leaving the rest unconsumed.

    The file has an `.open` suffix until the write completes.
    """
    filesystem, output_dir = fs.FileSystem.from_uri(output_uri)
    filesystem.create_dir(output_dir)
    record_count = bytes_written = 0
    with filesystem.open_output_stream(
        f"{output_dir}/{filename}.open", compression=None, buffer_size=1 << 20
    ) as file:
        for member in gzip_members:
            record_count, bytes_written = record_count + 1, bytes_written + file.write(
                member
            )
            if bytes_written >= archive_bytes:
                break
    filesystem.move(f"{output_dir}/{filename}.open", f"{output_dir}/{filename}")
    return {
        "archive": f"{output_uri}/{filename}",
        "records": record_count,
        "bytes": bytes_written,
    }


def _iter_archive_captures(archive_uri: str) -> Iterator[dict]:
    filesystem, path = fs.FileSystem.from_uri(archive_uri)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=1 << 20
    ) as file:
        for offset, length, record in warc_format.records(file):
            fields = record.fields
            if fields.get("warc-type") not in ("response", "revisit"):
                continue
            algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
            payload_bytes = None
            if fields["warc-type"] == "response":
                payload, expected_digest = record.payload, digest
                payload_bytes, digest = len(payload), warc_format.payload_digest(
                    payload
                )
                if algorithm == "sha1" and expected_digest != digest:
                    raise ValueError(
                        f"The payload at offset {offset} of {archive_uri} contradicts its digest."
                    )
            yield {
                "page_id": int(fields["page-id"]) if "page-id" in fields else None,
                "payload_bytes": payload_bytes,
                "offset": offset,
                "length": length,
                "archive": archive_uri,
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "record_type": fields["warc-type"],
                "record_id": fields.get("warc-record-id"),
                "refers_to_id": fields.get("warc-refers-to"),
                "payload_digest": digest,
            }


def _read_payloads_at_offsets(locations: list[dict]) -> Iterator[bytes]:
    for archive_uri, archive_locations in groupby(locations, itemgetter("archive")):
        filesystem, path = fs.FileSystem.from_uri(archive_uri)
        with filesystem.open_input_file(path) as file:
            for location in archive_locations:
                _, _, record = next(
                    warc_format.records(
                        io.BytesIO(file.read_at(location["length"], location["offset"]))
                    )
                )
                yield record.payload
