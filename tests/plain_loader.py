"""Pure-Python, line-by-line reference implementation of the loader, used to validate the Spark jobs."""

import io
import math
import re
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime

from newstide.sources.schemas import EVENTS, GKG, MENTIONS, Feed
from tests.support import read_stored_rows


@dataclass
class FeedFile:
    url: str
    feed: Feed
    batch_ts: datetime
    readable: bool = False
    rows: list[tuple] = field(default_factory=list)
    rejected: list[tuple] = field(default_factory=list)


def load_downloaded_files(data_dir: str) -> list[FeedFile]:
    downloads = read_stored_rows(data_dir, "feed_archives")
    return _load_files({download["url"] for download in downloads}, downloads)


def load_indexed_files(data_dir: str) -> list[FeedFile]:
    index_entries = (
        re.split("[ \t]+", row["line"].strip(" \t"))
        for row in read_stored_rows(data_dir, "feed_index")
    )
    return _load_files(
        {fields[2] for fields in index_entries if len(fields) == 3},
        read_stored_rows(data_dir, "feed_archives"),
    )


def filter_last_hour(files: list[FeedFile]) -> list[FeedFile]:
    latest_batch_ts = max(
        (file.batch_ts for file in files if file.readable), default=None
    )
    return [
        file
        for file in files
        if file.readable and (latest_batch_ts - file.batch_ts).total_seconds() <= 3600
    ]


def count_by_slice(files: list[FeedFile]) -> list[tuple]:
    row_counts_by_slice = defaultdict(list)
    for file in files:
        row_counts_by_slice[file.feed.name, file.batch_ts].append(len(file.rows))
    return [
        (*key, len(row_counts), sum(row_counts))
        for key, row_counts in row_counts_by_slice.items()
    ]


def _load_files(urls: Iterable[str], downloads: list[dict]) -> list[FeedFile]:
    files_by_url = {url: file for url in urls if (file := _route_url(url))}
    texts_by_url = {}
    for download in sorted(downloads, key=lambda row: row["fetched_at"]):
        if (
            download["url"] in files_by_url
            and (text := _unzip(download["content"])) is not None
        ):
            texts_by_url[download["url"]] = text
    for url, text in texts_by_url.items():
        _parse_lines(files_by_url[url], text)
    return list(files_by_url.values())


def _route_url(url: str) -> FeedFile | None:
    feeds_in_url = [
        feed for feed in (EVENTS, GKG, MENTIONS) if feed.name in url.lower()
    ]
    feeds = [EVENTS] if ".export." in url.lower() else feeds_in_url
    digits = re.match("[0-9]*", url.split("/")[-1])[0]
    try:
        return (
            FeedFile(url, feeds[0], datetime.strptime(digits, "%Y%m%d%H%M%S"))
            if feeds and len(digits) == 14
            else None
        )
    except ValueError:
        return None


def _unzip(content: bytes) -> str | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            (name,) = archive.namelist()
            return archive.read(name).decode()
    except (zipfile.BadZipFile, zlib.error, ValueError):
        return None


def _parse_lines(file: FeedFile, text: str) -> None:
    file.readable = True
    for line_number, line in enumerate(re.split("\r?\n", text), start=1):
        fields = line.split("\t")
        try:
            values = [
                _parse_value(raw, data_type)
                for raw, (_, data_type) in zip(fields, file.feed.fields, strict=True)
            ]
            file.rows.append((*values, file.batch_ts))
        except ValueError:
            reason = (
                "bad_number" if len(fields) == len(file.feed.fields) else "field_count"
            )
            if line:
                file.rejected.append(
                    (file.url, line_number, file.feed.name, reason, len(fields), line)
                )


def _parse_value(raw: str, data_type: str) -> str | int | float | None:
    if not raw or data_type == "string":
        return raw or None
    if data_type == "double":
        if re.fullmatch(
            r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", raw, re.ASCII
        ) and math.isfinite(float(raw)):
            return float(raw)
    elif re.fullmatch(r"[+-]?\d+", raw, re.ASCII):
        limit = 2 ** (31 if data_type == "int" else 63)
        if -limit <= int(raw) < limit:
            return int(raw)
    raise ValueError(raw)
