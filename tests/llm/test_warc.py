"""Tests for WARC archives: round trips, record format, deterministic output and corruption detection."""

import gzip
import hashlib
import re
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from newstide.llm.__main__ import main
from newstide.llm.shard_files import NewFile
from newstide.llm.warc import read_warc, write_warc
from newstide.session import create_local_dataframe
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_words,
    read_sample_columns,
)

COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def pages(spark, rows):
    pages_df = create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )
    return pages_df.withColumns(
        {name: F.lit(0) for name in [*CONFLICTING_COLUMNS, "text", "original"]}
    )


def make_edge_case_pages() -> list[tuple]:
    # The WARC record nested in a payload and the header injected into a URL are synthetic test data.
    nested_records = "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n" * 5
    html_bodies = [
        *EDGE_CASE_TEXTS,
        nested_records,
        "x" * 99,
        "é" * 50,
        " ".join(generate_words(0, 30_000)),
    ] * 2
    html_bodies += [" ".join(generate_words(n % 150, 60)) for n in range(200)]
    rows = [(n, f"http://example.com/{n}", html) for n, html in enumerate(html_bodies)]
    duplicate_row = (900, "http://example.com/a b\r\nWARC-Type: é", "y" * 200)
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (901, None, "short"),
        (901, "short", None),
        (None, "", nested_records),
        (None, None, None),
    ]


def brute_force(rows: list[tuple]) -> Counter:
    first_id_by_payload, expected = {}, Counter()
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        expected[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_reference,
        ] += 1
        if len(payload) >= 100:
            first_id_by_payload.setdefault(payload, page_id)
    return expected


def read_gzip_members(file: Path) -> list[bytes]:
    data, members = file.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("warc")
    write_warc(pages(spark, make_edge_case_pages()), str(output_dir), file_bytes=4000)
    return output_dir


def test_edge_case_rows_round_trip(spark, archives):
    records = read_warc(spark, str(archives)).collect()
    assert Counter(
        tuple(row[name] for name in COLUMNS) for row in records
    ) == brute_force(make_edge_case_pages())
    assert {row.payload for row in records} == {
        None,
        *((html or "").encode() for *_, html in make_edge_case_pages()),
    }
    assert {"about:blank", "http://example.com/a%20b%0D%0AWARC-Type:%20%C3%A9"} <= {
        row.url for row in records
    }


def test_each_gzip_member_is_one_record_and_revisits_follow_responses(archives):
    seen_records, page_ids = {}, []
    for record in (
        record
        for file in sorted(archives.glob("*.warc.gz"))
        for record in read_gzip_members(file)
    ):
        header, block = record.split(b"\r\n\r\n", 1)
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert (
            fields["WARC-Block-Digest"]
            == f"sha256:{hashlib.sha256(block[:-4]).hexdigest()}"
        )
        assert fields["WARC-Record-ID"] not in seen_records
        seen_records[fields["WARC-Record-ID"]] = (
            fields["WARC-Type"],
            fields.get("WARC-Payload-Digest"),
        )
        if fields["WARC-Type"] == "revisit":
            assert seen_records[fields["WARC-Refers-To"]] == (
                "response",
                fields["WARC-Payload-Digest"],
            )
        page_ids += [int(fields["WARC-Page-ID"])] if "WARC-Page-ID" in fields else []
    assert page_ids == sorted(
        row[0] for row in make_edge_case_pages() if row[0] is not None
    )


def test_files_roll_over_at_size_limit_and_match_manifest(spark, archives):
    manifest = spark.read.parquet(f"{archives}/manifest").collect()
    assert {entry.file for entry in manifest} | {"manifest"} == {
        path.name for path in archives.iterdir()
    }
    assert any(entry.file.endswith("-00001.warc.gz") for entry in manifest)
    for entry in manifest:
        data = (archives / entry.file).read_bytes()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (
            entry.bytes,
            entry.sha256,
        )
        assert entry.bytes <= 4000 or entry.pages == 1


def test_output_is_independent_of_row_order_and_partitioning(spark, archives, tmp_path):
    write_warc(
        pages(spark, make_edge_case_pages()[::-1]).repartition(5),
        str(tmp_path),
        file_bytes=4000,
    )
    expected, actual = (
        {file.name: file.read_bytes() for file in output_dir.glob("*.gz")}
        for output_dir in (archives, tmp_path)
    )
    assert expected == actual


def test_failed_write_leaves_no_file_and_retry_overwrites(tmp_path):
    with pytest.raises(OSError), NewFile(tmp_path.as_uri(), "a") as file:
        file.write(b"half")
        raise OSError
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with NewFile(tmp_path.as_uri(), "a") as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]


def test_read_raises_on_truncated_file(spark, tmp_path):
    write_warc(pages(spark, [(1, "u", "text")]), str(tmp_path))
    (file,) = tmp_path.glob("*.gz")
    # Simulate truncation by keeping only the first gzip member.
    file.write_bytes(gzip.compress(read_gzip_members(file)[0]))
    with pytest.raises(PythonException, match="lacks 1"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_cli_archives_sample_data(spark, sample_dir, tmp_path):
    main(["warc_round_trip", "--input", sample_dir, "--output", str(tmp_path)])
    rows = read_sample_columns(sample_dir, "pages", "page_id", "url", "html")
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/result"), *COLUMNS
    ) == brute_force(rows)
    assert list(tmp_path.glob("files/*.warc.gz"))
