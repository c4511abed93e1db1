"""Plain-text tables for reports."""

from collections.abc import Sequence


def _format_cell(value: object) -> str:
    text = "NULL" if value is None else str(value)
    return text if text and text.isprintable() and text == text.strip() else repr(text)


def format_table(header: Sequence[str], rows: Sequence[Sequence]) -> str:
    """Format a small set of rows as aligned columns under a header.

    Nulls are shown as ``NULL``. Strings that are empty, padded or contain control characters are quoted for visibility.
    """
    cells = [list(header), *([_format_cell(value) for value in row] for row in rows)]
    widths = [max(map(len, column)) for column in zip(*cells)]
    cells.insert(1, ["-" * width for width in widths])
    return "\n".join("  ".join(map(str.ljust, line, widths)).rstrip() for line in cells)
