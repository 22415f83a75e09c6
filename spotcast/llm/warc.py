"""Write pages to WARC files, deduplicated with revisit records, and recover corrupt archives."""

import hashlib
import logging
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from spotcast.llm.files import (
    MANIFEST,
    create_file,
    resolve_folder_uri,
    new_file_name,
    open_file,
)
from spotcast.llm.tasks import SLICE_BYTES, Columns, map_partition_slices
from spotcast.llm.warc_format import Gap, Record, pack_record, salvage_records
from spotcast.storage import exists

log = logging.getLogger(__name__)

ARCHIVE_BYTES = 256 << 20
# Below this size, storing a duplicate payload is cheaper than writing a revisit record.
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length: *([0-9]{1,18})\s*$")
_ROW_BYTES = 500
_SCAN_COLUMN_TYPES = {
    "file": "string",
    "offset": "long",
    "length": "long",
    "gap_reason": "string",
    "record_type": "string",
    "record_id": "string",
    "url": "string",
    "page_id": "long",
    "refers_to": "long",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
}


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    compress: bool = True,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``MIN_REVISIT_BYTES`` are deduplicated: rows with the smallest non-null id become response
    records and the rest become revisit records. Spaces, control characters and non-ASCII characters
    in URLs are percent-encoded, and a null URL becomes ``about:blank``. Other columns are ignored.
    Empty input produces an empty manifest. Fails if the folder already has a manifest.
    """
    spark = pages_df.sparkSession
    uri = resolve_folder_uri(spark, folder, create=True)
    extension = "warc.gz" if compress else "warc"
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    build_record = partial(_build_page_record, date, compress)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (
            build_record(**page) for batch in batches for page in batch.to_pylist()
        )
        for file_number, first_record in enumerate(records):
            file_name = new_file_name(file_number, extension)
            n_records = _write_archive(
                f"{uri}/{file_name}", chain([first_record], records), archive_bytes
            )
            yield {"file": [file_name], "n_records": [n_records]}

    manifest_df = map_partition_slices(
        _with_revisit_targets(pages_df), write_partition, "file string, n_records long"
    )
    manifest_df.write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return a row for each valid record and each corrupt byte range, using one task per file.

    Scans the files in the folder's manifest or, if there is none, all ``*.warc`` and ``*.warc.gz``
    files recursively. Every row has ``file``, ``offset`` and ``length``; a corrupt range (gap) adds
    only ``gap_reason``. ``payload_bytes`` and the SHA-256 ``payload_digest`` describe the full
    payload, even for revisit records, which do not store it. Page ids are null for third-party
    archives.
    """
    if exists(spark, f"{folder}/{MANIFEST}"):
        manifest_df = spark.read.parquet(f"{folder}/{MANIFEST}")
        files_df = manifest_df.select(
            concat(lit(f"{resolve_folder_uri(spark, folder)}/"), "file")
        )
    else:
        reader = spark.read.options(
            pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
        )
        files_df = reader.load(folder, format="binaryFile").select(
            "_metadata.file_path"
        )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _SCAN_COLUMN_TYPES.items()
    )
    return map_partition_slices(
        files_df.toDF("file").repartition(max(files_df.count(), 1)), _scan_files, schema
    )


def salvage_archives(
    spark: SparkSession, folder: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Scan archives once into a new table at ``output_path``; return its valid records and gaps."""
    scanned_df = scan_archives(spark, folder).withColumn(
        "quarantined", isnotnull("gap_reason")
    )
    scanned_df.write.parquet(output_path, partitionBy="quarantined")
    stored_df = spark.read.schema(scanned_df.schema).parquet(output_path)
    return (
        stored_df.filter("NOT quarantined").drop("quarantined", "gap_reason"),
        stored_df.filter("quarantined").select(
            "file", "offset", "length", "gap_reason"
        ),
    )


def _with_revisit_targets(pages_df: DataFrame) -> DataFrame:
    """Add payload size and digest, and replace duplicate payloads with a link to the original."""
    payload = coalesce("html", lit("")).cast("binary")
    payloads_df = pages_df.select(
        payload.alias("payload"),
        col("page_id").cast("long"),
        "url",
        octet_length(payload).alias("size"),
        sha2(payload, 256).alias("digest"),
    )
    originals_df = (
        payloads_df.filter((col("size") >= MIN_REVISIT_BYTES) & isnotnull("page_id"))
        .groupBy("digest")
        .agg(F.min(struct("page_id", "url")).alias("original"))
    )
    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    return payloads_df.join(originals_df, "digest", "left").select(
        when(~is_revisit, col("payload")).alias("payload"),
        *payloads_df.columns[1:],
        when(is_revisit, col("original")).alias("original"),
    )


def _build_page_record(
    date: str,
    compress: bool,
    payload: bytes | None,
    page_id: int | None,
    url: str | None,
    size: int,
    digest: str,
    original: dict | None,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, digest, **original),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return pack_record(
        fields, _HTTP_HEADER_TEMPLATE % size + (payload or b""), compress
    )


def _record_id(date: str, digest: str, page_id: int | None, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {date} {digest}').urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _write_archive(uri: str, records: Iterable[bytes], archive_bytes: int) -> int:
    n_records = bytes_written = 0
    with create_file(uri) as archive:
        for record in records:
            n_records, bytes_written = n_records + 1, bytes_written + archive.write(
                record
            )
            if bytes_written >= archive_bytes:
                break
    return n_records


def _scan_files(parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in parts for uri in batch["file"].to_pylist()):
        with open_file(uri) as archive:
            for entry in salvage_records(archive):
                rows.append(_to_scan_row(uri, entry))
                buffered_bytes += _ROW_BYTES + len(rows[-1].get("payload") or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield _rows_to_columns(rows)
                    rows, buffered_bytes = [], 0
    yield _rows_to_columns(rows)


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row.get(name) for row in rows] for name in _SCAN_COLUMN_TYPES}


def _to_scan_row(uri: str, entry: Record | Gap) -> dict:
    location = {"file": uri, "offset": entry.start, "length": entry.end - entry.start}
    if isinstance(entry, Gap):
        log.warning("Quarantined %s in %s", entry, uri)
        return location | {"gap_reason": entry.reason}
    return location | {
        "record_type": entry.fields["warc-type"],
        "record_id": entry.fields["warc-record-id"],
        "url": entry.fields.get("warc-target-uri"),
        "page_id": _parse_page_id(entry.fields.get("warc-page-id", "")),
        "refers_to": _parse_page_id(entry.fields.get("warc-refers-to-page-id", "")),
        **_payload_metadata(entry),
    }


def _payload_metadata(record: Record) -> dict:
    http_header, payload = b"", record.block
    if record.fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(b"\r\n\r\n")
    if record.fields["warc-type"] != "revisit":
        digest = hashlib.sha256(payload).hexdigest()
        return {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    algorithm, _, digest = record.fields.get("warc-payload-digest", "").partition(":")
    length_match = _CONTENT_LENGTH_PATTERN.search(http_header)
    return {
        "payload_bytes": length_match and int(length_match[1]),
        "payload_digest": (
            digest.lower() if algorithm == "sha256" and len(digest) == 64 else None
        ),
    }


def _parse_page_id(text: str) -> int | None:
    is_int64 = re.fullmatch("-?[0-9]{1,19}", text) and -(1 << 63) <= int(text) < 1 << 63
    return int(text) if is_int64 else None
