"""String expressions for splitting words, parsing identifiers and decoding UTF-8."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(line: Column) -> Column:
    """Split ``line`` on single spaces, dropping trailing empty tokens.

    Leading and consecutive spaces produce empty tokens. An empty line yields one empty token, whereas
    a line containing only spaces yields none. Tabs and other whitespace are not delimiters.
    """
    only_spaces = line.startswith(" ") & (F.rtrim(line) == "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(F.rtrim(line), " ")
    )


def extract_site(sensor_id: Column) -> Column:
    """Return the prefix of a sensor id before the first hyphen, or the whole id if it has no hyphen."""
    return F.substring_index(sensor_id, "-", 1)


def try_decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(raw_bytes.cast("string"))
