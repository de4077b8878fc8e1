"""Split the contents of raw JSON files into payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    posexplode,
    replace,
    size,
    split,
    when,
)

WHOLE_FILE_SUFFIX = ".json"


def normalize_line_endings(text: Column) -> Column:
    """Replace CRLF and CR with LF. No other character is treated as a line terminator."""
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def split_payloads(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split files, given as ``path`` and ``content``, into one row per payload.

    Returns the ``keep`` columns plus ``line_index`` and ``value``. A ``.json`` file is a single
    payload. Other files yield one payload per line, including blank lines, but a trailing newline
    does not add a row. Empty files yield no rows.
    """
    content = col("content")
    lines = split(normalize_line_endings(content), "\n")
    has_trailing_newline = content.endswith("\n") | content.endswith("\r")
    payloads = when(col("path").endswith(WHOLE_FILE_SUFFIX), array(content)).otherwise(
        F.slice("lines", 1, size("lines") - has_trailing_newline.cast("int"))
    )
    return (
        files.filter(content != "")
        .withColumn("lines", lines)
        .select(*keep, posexplode(payloads).alias("line_index", "value"))
    )
