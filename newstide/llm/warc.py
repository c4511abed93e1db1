"""Read and write WARC 1.1 archives (ISO 28500), with one gzip member per record and revisits for duplicate payloads."""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newstide.llm.arrays import split_batches
from newstide.llm.corpus import DOC_KEY, key_columns, sanitize_text
from newstide.llm.shard_files import (
    NewFile,
    commit_manifest,
    folder_uri,
    open_file,
    range_partition_and_sort,
    read_manifest,
)
from newstide.operators.joins import join_summary
from newstide.scratch import Scratch

# WARC format constants.
VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="

MANIFEST_SCHEMA = "file string, bytes bigint, sha256 string, pages bigint, first_id bigint, last_id bigint"
PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
READ_BYTES = 4 << 20

# Fixed so that the output files do not depend on cluster size.
MIN_SHARDS = 12


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    file_bytes: int = 10**9,
    shard_bytes: int = 8 << 30,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a new ``folder``, sorted by id, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first page is a response record and the rest,
    including duplicate rows, are revisit records. Each task processes about ``shard_bytes`` of HTML and rolls over to
    a new file before the compressed size would exceed ``file_bytes``. Headers, digests and record ids are derived from
    the rows and ``date``, so the output is deterministic. Page ids are stored in extension fields.

    Null HTML becomes an empty payload, null ids sort last (see ``corpus``), and a missing URL becomes ``about:blank``.
    Invalid URL characters are percent-encoded. Other columns are ignored; empty input produces no archive files.
    """
    spark = pages.sparkSession
    page_id = pages[id_col].cast("bigint")
    url = pages[url_col]
    html = pages[html_col]
    uri = folder_uri(spark, folder)
    pages = pages.select(
        *key_columns(page_id, sanitize_text(url), sanitize_text(html)),
        page_id.alias("page_id"),
        sanitize_text(url).alias("url"),
        sanitize_text(html).cast("binary").alias("text"),
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches)
        )
        for entry in _write_rolling_files(
            _page_records(rows, date), uri, date, file_bytes
        ):
            yield pa.RecordBatch.from_pylist([entry])

    with Scratch(spark, "payloads") as scratch:
        metadata_cols = {
            "digest": F.unhex(F.sha2("text", 256)),
            "bytes": F.octet_length("text"),
        }
        payloads = scratch.table(pages.withColumns(metadata_cols).drop("text"))
        originals = (
            payloads.where(F.col("bytes") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(
                F.min(F.struct(*DOC_KEY, "page_id", "url")).alias("original"),
                F.count("*").alias("rows"),
            )
            .where("rows > 1")
        )
        # Sort a reference to each page's original directly before the page, to avoid shuffling the HTML for a join.
        original_refs = join_summary(
            payloads, scratch.table(originals), "digest", "rows"
        ).select(*DOC_KEY, "original")
        annotated = pages.unionByName(original_refs, allowMissingColumns=True)
        ordered = range_partition_and_sort(
            annotated, payloads, shard_bytes, "url", min_shards=MIN_SHARDS
        )
        return commit_manifest(ordered.mapInArrow(write_shard, MANIFEST_SCHEMA), folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages from the archives listed in the manifest of ``folder``, one record at a time.

    Returns ``page_id, url, record_type``, ``refers_to`` (a revisit's original page), ``payload_bytes, payload_digest``
    (of the full payload, even for revisits) and ``payload`` (responses only). Corrupt or truncated files fail the read.
    """
    uri = folder_uri(spark, folder)
    manifest = read_manifest(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            buffer = []
            buffer_bytes = 0
            remaining = entry["pages"]
            with open_file(uri, entry["file"]) as file, gzip.GzipFile(
                fileobj=file
            ) as stream:
                for fields, block in read_records(stream):
                    if fields["WARC-Type"] != "warcinfo":
                        buffer.append(_read_page(fields, block))
                        buffer_bytes, remaining = (
                            buffer_bytes + len(block),
                            remaining - 1,
                        )
                    if buffer_bytes >= READ_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, PAGES_SCHEMA)
                        buffer, buffer_bytes = [], 0
            if remaining:
                raise ValueError(
                    f"{entry['file']} is damaged: it lacks {remaining} of its {entry['pages']} pages."
                )
            yield pa.RecordBatch.from_pylist(buffer, PAGES_SCHEMA)

    return manifest.repartition(manifest.count() or 1).mapInArrow(
        read_files, from_arrow_schema(PAGES_SCHEMA)
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and digest-verified content block of each record in an uncompressed archive."""
    while version := stream.readline():
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = _parse_fields(lines)
        block = stream.read(int(fields.get("Content-Length", 0)))
        if (version, stream.read(4), fields.get("WARC-Block-Digest")) != (
            VERSION_LINE,
            BLANK_LINE,
            _digest(block),
        ):
            raise ValueError(f"The record {fields.get('WARC-Record-ID')} is damaged.")
        yield fields, block


def _write_rolling_files(
    records: Iterator[tuple[dict, bytes]], uri: str, date: str, file_bytes: int
) -> Iterator[dict]:
    """Write a shard's compressed records, rolling over at ``file_bytes``, and yield a manifest entry per file."""
    page, record = next(records, (None, None))
    file_index = 0
    while page:
        with NewFile(
            uri, f"pages-{page['shard']:06d}-{file_index:05d}.warc.gz"
        ) as file:
            fields = {
                "WARC-Filename": file.name,
                "Content-Type": "application/warc-fields",
            }
            warcinfo = _serialize_record(
                "warcinfo", file.name, date, fields, b"format: WARC File Format 1.1\r\n"
            )
            file.write(warcinfo)
            checksum, page_count, first_id = hashlib.sha256(warcinfo), 0, page["id"]
            while page and (not page_count or file.size + len(record) <= file_bytes):
                file.write(record)
                checksum.update(record)
                page_count, last_id = page_count + 1, page["id"]
                page, record = next(records, (None, None))
        page_stats = {"pages": page_count, "first_id": first_id, "last_id": last_id}
        yield {
            "file": file.name,
            "bytes": file.size,
            "sha256": checksum.hexdigest(),
            **page_stats,
        }
        file_index += 1


def _page_records(rows: Iterable[dict], date: str) -> Iterator[tuple[dict, bytes]]:
    for _, group in groupby(rows, itemgetter(*DOC_KEY)):
        original, occurrence = None, 0
        for row in group:
            if row["original"]:
                original = row["original"]
            else:
                yield row, _page_record(
                    row, _record_name(row, occurrence), original, date
                )
                occurrence += 1


def _page_record(page: dict, name: str, original: dict | None, date: str) -> bytes:
    payload = page["text"]
    http_fields = _format_fields(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    http_header = b"HTTP/1.1 200 OK\r\n" + http_fields
    fields = {
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    if original is None or _record_name(original, 0) == name:
        return _serialize_record("response", name, date, fields, http_header + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(_record_name(original, 0), date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record("revisit", name, date, fields, http_header)


def _serialize_record(
    record_type: str, name: str, date: str, fields: dict, block: bytes
) -> bytes:
    required = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(name, date),
        "WARC-Date": date,
    }
    header = _format_fields(
        {
            **required,
            **fields,
            "WARC-Block-Digest": _digest(block),
            "Content-Length": len(block),
        }
    )
    return zlib.compress(
        b"".join([VERSION_LINE, header, block, BLANK_LINE]), wbits=16 + zlib.MAX_WBITS
    )


def _read_page(fields: dict[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(BLANK_LINE)
    is_response = fields["WARC-Type"] == "response"
    if is_response and _digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(f"The payload of {fields['WARC-Record-ID']} is damaged.")
    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(
            _parse_fields(http_header.splitlines()[1:])["Content-Length"]
        ),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if is_response else None,
    }


def _record_name(page: dict, occurrence: int) -> str:
    return f"{page['id']}/{page['row']}/{occurrence}"


def _record_id(name: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{name}').urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"], safe=URI_PUNCTUATION) or "about:blank"


def _digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _format_fields(fields: dict) -> bytes:
    return "".join(
        [
            *(
                f"{name}: {value}\r\n"
                for name, value in fields.items()
                if value is not None
            ),
            "\r\n",
        ]
    ).encode()


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    return {
        name: value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }
