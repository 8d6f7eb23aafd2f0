"""JSON validity and staged repair of model answers as native column expressions.

Spark's JSON readers accept trailing text (``{"a":1},{"a":2}`` reads as ``{"a":1}``), so
they cannot serve as a strict validity test on their own. ``is_strict_json`` appends a
random sentinel element and reads ``[<text>,"<sentinel>"]`` as an array of strings: the
text is one complete JSON value exactly when the array has two elements and ends with
the sentinel. The sentinel is drawn when the plan is built, so no stored text can hold it.

Repair runs in fixed stages; no stage knows about string literals:

1. drop code fences (optionally tagged ``json``) at line starts and ends, strip, parse;
2. slice from the first ``{`` to the last ``}`` (only if either is missing, ``[`` to
   ``]``; neither: fail), delete white space and comma before ``}`` or ``]``, wrap in
   brackets when ``}``, ``,``, ``{`` occur in sequence and the text does not start with
   ``[``, parse;
3. append the missing ``}`` and then the missing ``]``, parse or fail.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.text import WS, split_lines, strip

FENCE = rf"(?mdU)^```(?:json)?{WS}*|{WS}*```$"
TRAILING_COMMA = rf"(?U),{WS}*([}}\]])"
OBJECT_SEQUENCE = rf"(?U)\}}{WS}*,{WS}*\{{"


def is_strict_json(text: Column) -> Column:
    """True when the text is exactly one JSON value (white space around it allowed)."""
    sentinel = "sentinel-" + uuid.uuid4().hex
    wrapped = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',"{sentinel}"]')),
        "array<string>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    exact = (F.size(wrapped) == 2) & (F.element_at(wrapped, 2) == F.lit(sentinel))
    return F.coalesce(exact & F.try_parse_json(text).isNotNull(), F.lit(False))


def json_shape(text: Column) -> Column:
    """'object', 'array' or 'other' for text already known to be valid JSON."""
    first = F.substring(strip(text), 1, 1)
    return F.when(first == "{", "object").when(first == "[", "array").otherwise("other")


def without_fence_lines(text: Column) -> Column:
    """Drop lines that begin with a code fence in column 0, rejoin with newlines, strip."""
    lines = F.filter(split_lines(text), lambda line: ~line.startswith("```"))
    return strip(F.array_join(lines, "\n"))


def _last_index(text: Column, ch: str) -> Column:
    """1-based position of the last occurrence of ``ch``, 0 when absent."""
    rev = F.instr(F.reverse(text), ch)
    return F.when(rev > 0, F.length(text) - rev + 1).otherwise(F.lit(0))


def _count(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def with_repair(df: DataFrame, raw: str, stage: str = "stage", text: str = "repaired") -> DataFrame:
    """Add the repair ``stage`` (1-3, null when no stage parses) and the repaired ``text``.

    Each stage is a separate projection guarded by the previous outcome, so a text is
    parsed again only when the earlier stages failed, and the optimizer keeps each
    parse as one evaluation instead of inlining it into every later reference.
    """
    s1 = strip(F.regexp_replace(F.col(raw), FENCE, ""))
    df = df.withColumn("_s1", s1).withColumn("_ok1", is_strict_json(F.col("_s1")))

    t = F.col("_s1")
    ob, cb = F.instr(t, "{"), _last_index(t, "}")
    os_, cs = F.instr(t, "["), _last_index(t, "]")
    blob = (
        F.when((ob > 0) & (cb > 0), F.substring(t, ob, cb - ob + 1))
        .when((os_ > 0) & (cs > 0), F.substring(t, os_, cs - os_ + 1))
    )
    blob = F.regexp_replace(blob, TRAILING_COMMA, "$1")
    df = df.withColumn("_b2", F.when(~F.col("_ok1"), blob))
    b = F.col("_b2")
    wrapped = F.when(b.rlike(OBJECT_SEQUENCE) & ~strip(b).startswith("["), F.concat(F.lit("["), b, F.lit("]"))).otherwise(b)
    df = df.withColumn("_b2", wrapped).withColumn(
        "_ok2", F.when(~F.col("_ok1"), is_strict_json(F.col("_b2"))).otherwise(F.lit(False))
    )
    b = F.col("_b2")
    balanced = F.concat(
        b,
        F.repeat(F.lit("}"), F.greatest(_count(b, "{") - _count(b, "}"), F.lit(0))),
        F.repeat(F.lit("]"), F.greatest(_count(b, "[") - _count(b, "]"), F.lit(0))),
    )
    df = df.withColumn("_b3", F.when(~F.col("_ok1") & ~F.col("_ok2"), balanced)).withColumn(
        "_ok3", F.coalesce(is_strict_json(F.col("_b3")), F.lit(False))
    )
    return df.withColumn(stage, F.when(F.col("_ok1"), 1).when(F.col("_ok2"), 2).when(F.col("_ok3"), 3)).withColumn(
        text, F.when(F.col("_ok1"), F.col("_s1")).when(F.col("_ok2"), F.col("_b2")).when(F.col("_ok3"), F.col("_b3"))
    ).drop("_s1", "_ok1", "_b2", "_ok2", "_b3", "_ok3")
