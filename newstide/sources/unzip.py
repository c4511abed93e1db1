"""Decompress zip archives on executors. Spark has no zip codec, so this is the loader's only Python step."""

import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate amount of decompressed text a task buffers at a time, regardless of the member's size.
BLOCK_BYTES = 4 << 20

# Exceptions raised by ``zipfile`` and its codecs on truncated, corrupt, encrypted or non-zip input.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _iter_blocks(content: bytes) -> Iterator[bytes]:
    """Yield an archive's only member in blocks of whole lines; its checksum is verified at the end."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        members = archive.infolist()
        if len(members) != 1:
            raise zipfile.BadZipFile(f"expected one member, found {len(members)}")
        with archive.open(members[0]) as member:
            while block := member.read(BLOCK_BYTES):
                yield block + member.readline()


def _is_intact(content: bytes) -> bool:
    try:
        for _ in _iter_blocks(content):
            pass
    except CORRUPT_ARCHIVE_ERRORS:
        return False
    return True


def are_intact(contents: pa.Array) -> pa.Array:
    """Return whether each download is a complete, single-member zip archive with a valid checksum."""
    return pa.array([_is_intact(content.as_py()) for content in contents], pa.bool_())


def unzip_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode the ``content`` of valid archives into one row per line, with ``line_no`` (1-based) and ``line``."""
    for batch in batches:
        metadata = batch.drop_columns("content")
        for row_indices, line_numbers, lines in _iter_numbered_lines(
            batch.column("content")
        ):
            yield (
                metadata.take(row_indices)
                .append_column("line_no", pa.array(line_numbers, pa.int64()))
                .append_column("line", pa.array(lines, pa.string()))
            )


def unzip_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like :func:`unzip_lines`, but add a null line 0 per file; files with null ``content`` yield only that row."""
    for batch in batches:
        marker_rows = batch.drop_columns("content").append_column(
            "line_no", pa.repeat(0, len(batch))
        )
        yield marker_rows.append_column("line", pa.nulls(len(batch), pa.string()))
        yield from unzip_lines([batch.filter(batch["content"].is_valid())])


def _iter_numbered_lines(
    contents: pa.Array,
) -> Iterator[tuple[list[int], list[int], list[str]]]:
    """Yield about ``BLOCK_BYTES`` of lines at a time, with each line's index into ``contents`` and line number."""
    row_indices = []
    line_numbers = []
    lines = []
    buffered_bytes = 0
    for row_index, content in enumerate(contents):
        lines_read = 0
        for block in _iter_blocks(content.as_py()):
            block_lines = (
                block.decode(errors="replace")
                .replace("\r\n", "\n")
                .removesuffix("\n")
                .split("\n")
            )
            row_indices += [row_index] * len(block_lines)
            line_numbers += range(lines_read + 1, lines_read + len(block_lines) + 1)
            lines += block_lines
            lines_read += len(block_lines)
            buffered_bytes += len(block)
            if buffered_bytes >= BLOCK_BYTES:
                yield row_indices, line_numbers, lines
                row_indices = []
                line_numbers = []
                lines = []
                buffered_bytes = 0
    if lines:
        yield row_indices, line_numbers, lines
