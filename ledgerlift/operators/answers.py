"""Model answers to fact rows: strict parsing, staged repair, flattening by shape.

Answers are parsed into Spark's Variant type; nested objects are read with
``try_variant_get(v, '$', 'map<string,variant>')``, which is null for anything that is
not an object, and arrays with ``array<variant>``. Facts are built per answer with
higher-order functions and exploded once, so one pass over the answers yields every
fact row and every error row without a union or a self-join.

Two readings exist:

* strict (basic run): fence lines dropped, strict parse, nested shape only; a single
  item that is not an object rejects the whole answer;
* lenient (enhanced run): staged repair, then nested objects (items that are not objects
  are skipped) or flat arrays of records; anything else is an error row.

Leaf keys ``Statement``, ``Year`` and ``Item`` override the path, also with null; ``value`` and
``unit`` are read case-sensitively; other leaf keys go to ``extras`` as JSON text. Object keys
come back in sorted order from Variant, so fact order inside an answer is not the document order.

Numbers stay as written (``1250.0``, ``1e5``, any number of digits). Variant would store them as
decimals or doubles, so before parsing they become strings that begin with a control character,
which no JSON text holds as such. The mark also tells a JSON number from the same digits in quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.amounts import AMOUNT_TYPE, parse_amount
from ledgerlift.functions.jsontext import is_strict_json, json_shape, with_repair, without_fence_lines

LEAF_KEYS = ["Statement", "Year", "Item", "value", "unit"]
FACT_FIELDS = ["statement", "year", "item", "value", "unit", "extras"]
NUMBER_MARK = "\x01"
JSON_NUMBER = r"(-?[0-9][0-9.eE+-]*)"


def distinct_calls(responses: DataFrame) -> DataFrame:
    """One row per call_id; stored copies of a delivery are identical."""
    return responses.dropDuplicates(["call_id"])


def parsed_answer(text: Column) -> Column:
    """The answer as Variant, its numbers as marked strings.

    Cut at its quotes, a JSON text alternates between structure and string contents once escaped
    quotes are out of the way; only the structure's numbers are marked.
    """
    backslash, quote = "\x02", "\x03"
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit(backslash)), F.lit('\\"'), F.lit(quote))
    marked = F.transform(
        F.split(plain, '"', -1),
        lambda part, at: F.when(at % 2 == 0, F.regexp_replace(part, JSON_NUMBER, r'"\\u0001$1"')).otherwise(part),
    )
    joined = F.replace(F.array_join(marked, '"'), F.lit(quote), F.lit('\\"'))
    return F.try_parse_json(F.replace(joined, F.lit(backslash), F.lit("\\\\")))


def _obj(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _marked_field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "string")


def _field(v: Column, key: str) -> Column:
    return F.translate(_marked_field(v, key), NUMBER_MARK, "")


def _extras(v: Column) -> Column:
    others = F.map_filter(_obj(v), lambda k, _: ~k.isin(*LEAF_KEYS))
    return F.transform_values(others, lambda _, x: F.regexp_replace(F.to_json(x), r'"\\u0001([^"]*)"', "$1"))


def _override(leaf: Column, key: str, path_value: Column) -> Column:
    """The leaf's own value of ``key`` where it has that key, even a null one, else the path's."""
    return F.when(F.map_contains_key(_obj(leaf), key), _field(leaf, key)).otherwise(path_value)


def _leaf_fact(statement: Column, year: Column, item: Column, leaf: Column) -> Column:
    return F.struct(
        _override(leaf, "Statement", statement).alias("statement"),
        _override(leaf, "Year", year).alias("year"),
        _override(leaf, "Item", item).alias("item"),
        _marked_field(leaf, "value").alias("value"),
        _field(leaf, "unit").alias("unit"),
        _extras(leaf).alias("extras"),
    )


def _object_entries(v: Column) -> Column:
    """Entries (key, value) of an object whose value is itself an object."""
    return F.filter(F.map_entries(_obj(v)), lambda e: _obj(e["value"]).isNotNull())


def nested_facts(v: Column) -> Column:
    """Array of fact structs of a nested answer; items that are not objects are skipped."""
    return F.flatten(
        F.transform(
            _object_entries(v),
            lambda s: F.flatten(
                F.transform(
                    _object_entries(s["value"]),
                    lambda y: F.transform(
                        _object_entries(y["value"]),
                        lambda i: _leaf_fact(s["key"], y["key"], i["key"], i["value"]),
                    ),
                )
            ),
        )
    )


def nested_rejected(v: Column) -> Column:
    """True when an item of an object year of an object statement is not an object."""
    return F.exists(
        _object_entries(v),
        lambda s: F.exists(
            _object_entries(s["value"]),
            lambda y: F.exists(F.map_values(_obj(y["value"])), lambda i: _obj(i).isNull()),
        ),
    )


def record_facts(v: Column) -> Column:
    """Array of fact structs of a flat answer: one per element that is a non-empty object."""
    elements = F.filter(
        F.try_variant_get(v, "$", "array<variant>"),
        lambda e: F.coalesce(F.size(_obj(e)) > 0, F.lit(False)),
    )
    return F.transform(
        elements,
        lambda e: F.struct(
            _field(e, "Statement").alias("statement"),
            _field(e, "Year").alias("year"),
            _field(e, "Item").alias("item"),
            _marked_field(e, "value").alias("value"),
            _field(e, "unit").alias("unit"),
            _extras(e).alias("extras"),
        ),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Strict reading of each answer: call_id, filing_id, query, call_type, valid, shape, text."""
    calls = distinct_calls(responses).where(F.col("response_text").isNotNull())
    cleaned = calls.withColumn("text", without_fence_lines(F.col("response_text"))).withColumn(
        "valid", is_strict_json(F.col("text"))
    )
    return cleaned.select(
        "call_id", "filing_id", "query", "call_type", "valid",
        F.when(F.col("valid"), json_shape(F.col("text"))).alias("shape"),
        "text",
    )


def repair_responses(responses: DataFrame) -> DataFrame:
    """Staged repair of each answer: call_id, stage, json (canonical text), failed."""
    calls = distinct_calls(responses).where(F.col("response_text").isNotNull())
    repaired = with_repair(calls, "response_text")
    return repaired.select(
        "call_id",
        "filing_id",
        "query",
        "call_type",
        "stage",
        F.to_json(F.try_parse_json("repaired")).alias("json"),
        F.col("stage").isNull().alias("failed"),
        "repaired",
    )


def flatten_strict(parsed: DataFrame) -> DataFrame:
    """Fact rows of strictly valid nested answers; a rejected answer gives one marker row.

    Input is ``parse_responses`` output. Columns: call_id, the fact fields, rejected and amount;
    a rejected answer yields a single row with null fact fields and rejected true.
    """
    # ``rejected`` is a field of the generated rows, as ``error`` is in ``answer_facts``: a filter on a
    # projection beside them would be pushed below the generator and parse every answer once more.
    objects = parsed.where(F.col("valid") & (F.col("shape") == "object")).withColumn("_v", parsed_answer(F.col("text")))
    v = F.col("_v")
    facts = F.when(nested_rejected(v), _marker_row("rejected")).otherwise(_unmarked(nested_facts(v), "rejected"))
    keep = [c for c in parsed.columns if c in ("call_id", "filing_id", "query", "call_type")]
    return _with_amount(objects.select(*keep, F.inline(facts)))


_FACT_TYPES = [
    ("statement", "string"), ("year", "string"), ("item", "string"),
    ("value", "string"), ("unit", "string"), ("extras", "map<string,string>"),
]


def _marker_row(flag: str) -> Column:
    """One row without fact fields for an answer that gives no facts; ``flag`` is true."""
    return F.array(F.struct(*[F.lit(None).cast(t).alias(n) for n, t in _FACT_TYPES], F.lit(True).alias(flag)))


def _unmarked(facts: Column, flag: str) -> Column:
    """The facts with ``flag`` false, so that they fit beside marker rows."""
    return F.transform(facts, lambda f: F.struct(*[f[n].alias(n) for n, _ in _FACT_TYPES], F.lit(False).alias(flag)))


def _with_amount(facts: DataFrame) -> DataFrame:
    """Add ``amount`` and take the mark of JSON numbers off ``value``: those count as they are, text by its format."""
    written = F.translate("value", NUMBER_MARK, "")
    amount = F.when(F.startswith("value", F.lit(NUMBER_MARK)), written.try_cast(AMOUNT_TYPE)).otherwise(parse_amount(written))
    return facts.withColumn("amount", amount).withColumn("value", written)


def flatten_lenient(repaired: DataFrame) -> DataFrame:
    """Fact rows of repaired answers that are objects; non-object parts are skipped."""
    # The object test sits inside the generator: a filter on the repaired text would be
    # pushed below the repair projections and inline the whole repair chain into itself.
    objects = repaired.withColumn("_v", parsed_answer(F.col("repaired")))
    v = F.col("_v")
    keep = [c for c in repaired.columns if c in ("call_id", "filing_id", "query", "call_type")]
    return _with_amount(objects.select(*keep, F.inline(F.when(_obj(v).isNotNull(), nested_facts(v)))))


def answer_facts(df: DataFrame, text: str = "response_text", keep_errors: bool = True) -> DataFrame:
    """Repair and read every answer by shape; adds the fact fields, ``error`` and ``amount``.

    Objects are flattened leniently and arrays read as records; a failed repair or a
    scalar gives one row with null fact fields and ``error`` true (no row at all with
    ``keep_errors=False``); an answer whose shape is right but holds no facts gives no
    rows. Other input columns pass through.

    ``error`` is a field of the generated rows rather than a projection beside them, so
    a later filter on it stays above the generator instead of being pushed into the
    repair projections, where it would inline the repair chain many times over.
    """
    repaired = with_repair(df, text, stage="_stage", text="_repaired").withColumn(
        "_v", parsed_answer(F.col("_repaired"))
    )
    v = F.col("_v")
    is_object = _obj(v).isNotNull()
    is_array = F.try_variant_get(v, "$", "array<variant>").isNotNull()
    facts = F.when(is_object, _unmarked(nested_facts(v), "error")).when(is_array, _unmarked(record_facts(v), "error"))
    if keep_errors:
        facts = facts.otherwise(_marker_row("error"))
    keep = [c for c in df.columns if c != text]
    return _with_amount(repaired.select(*keep, F.inline(facts)))


def responses_to_facts(responses: DataFrame, keep_errors: bool = True) -> DataFrame:
    """Facts of every distinct answer with text: call columns, fact fields, extras, error."""
    calls = distinct_calls(responses).where(F.col("response_text").isNotNull()).select(
        "call_id", "filing_id", "query", "call_type", "response_text"
    )
    return answer_facts(calls, keep_errors=keep_errors)
