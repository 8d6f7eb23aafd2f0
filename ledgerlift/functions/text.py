"""Whitespace and line rules written as Java regular expressions.

Python's ``str.strip``, ``str.splitlines`` and ``\\s`` treat a wider set of characters as
white space or line breaks than Java's defaults. These patterns reproduce the Python
sets inside Spark: ``(?U)`` turns on Unicode classes, and the information separators
``\\x1c``-``\\x1f`` are added by hand because Java does not count them as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS = r"[\s\x1c-\x1f]"
STRIP = rf"(?U)^{WS}+|{WS}+$"
LINE_BREAK = r"\r\n|[\n\r\x0b\x0c\x1c\x1d\x1e\x85\u2028\u2029]"
CELL_GAP = rf"(?U){WS}{{2,}}"
RULER = r"^[-=]+$"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does."""
    return F.regexp_replace(col, STRIP, "")


def split_lines(col: Column) -> Column:
    """Split text into lines at the same breaks as Python's ``str.splitlines()``."""
    return F.split(col, LINE_BREAK, -1)


def normalize_newlines(col: Column) -> Column:
    """Turn ``\\r\\n`` and lone ``\\r`` into ``\\n`` (universal newlines)."""
    return F.regexp_replace(col, r"\r\n?", "\n")


def normalise_title(text: Column) -> Column:
    """Lower case with runs of white space collapsed to one space and ends stripped."""
    return strip(F.regexp_replace(F.lower(text), rf"(?U){WS}+", " "))
