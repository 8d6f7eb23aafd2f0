"""Native fact extraction: statement, year, item, value and unit straight from harvested tables.

This is the extraction path that needs no model backend. It reads the cell arrays that the
table harvester keeps for each document route (numeric tables of styled filings, every table
of plain filings) and applies fixed rules:

* **Statement.** A table belongs to the statement of the keyword that occurs earliest in
  its lower-cased text (a longer keyword wins a tie). Titles written outside ``<table>``
  are lost in cleaning, so item names such as "total assets" are keywords too. A query
  maps to a statement by the same rule applied to its lower-cased, space-normalised text.
* **Header.** The first row with a cell that is a four-digit year (19xx or 20xx) gives the
  years, in cell order. A table with no such row gives no facts.
* **Items.** Every later row whose first non-empty cell holds a letter is an item. Its
  values are the following non-empty cells, dropping currency-only cells and attaching a
  lone ``)`` to the cell before it. Each value must look like an amount (digits with
  optional thousands commas, decimals, sign, ``$`` or parentheses) or be a missing-value
  dash. Values pair with years by position; a row whose value count differs from the year
  count, or that holds another kind of value (such as the cells of a nested table), gives
  no facts (``mismatched_rows`` counts them).
* **Unit.** The scale word of "in thousands", "in millions" or "in billions" in the table
  text, else null. ``amount`` is not multiplied by it.

Everything here is native Spark and stays within a table's row: cells are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.amounts import parse_amount
from ledgerlift.functions.text import normalise_title, strip
from ledgerlift.operators.tables import kept_tables, readable_documents

YEAR_CELL = r"^(19|20)[0-9]{2}$"
LETTER = r"(?U)\p{L}"
CURRENCY_ONLY = r"^[$€£¥]$"
AMOUNT_OR_DASH = r"^(\(?[-−]?[$€£¥]?\s*[0-9][0-9,]*(\.[0-9]+)?\s*\)?|[-–—]+)$"
SCALE = r"(?i)\bin\s+(thousands|millions|billions)\b"
NATIVE_CALL_TYPE = "native"


def harvested_tables(docs: DataFrame) -> DataFrame:
    """One row per kept table of each readable document: path, filing_id, table_index, rows."""
    return readable_documents(docs).select("path", "filing_id", F.inline(kept_tables(F.col("markup"))))


def normalised_keywords(keywords: DataFrame) -> DataFrame:
    """Normalised keywords (``_kw``, statement)."""
    return keywords.select(normalise_title(F.col("keyword")).alias("_kw"), "statement")


def with_statement(df: DataFrame, text: Column, keywords: DataFrame) -> DataFrame:
    """Add the statement of the keyword that occurs earliest in ``text`` (the longest of those); rows without one go.

    ``keywords`` is ``normalised_keywords`` output, a short lookup that reaches every row as one value.
    """
    def earliest(lowered: Column) -> Column:
        hits = F.transform("_known", lambda k: F.struct(
            F.instr(lowered, k["_kw"]).alias("place"), (-F.length(k["_kw"])).alias("shortness"), k["statement"].alias("statement")
        ))
        return F.array_min(F.filter(hits, lambda h: h["place"] > 0))["statement"]

    known = keywords.agg(F.collect_list(F.struct("_kw", "statement"))).scalar()
    # One evaluation of the text serves all keywords and, as a generator's, also the choice of rows.
    found = F.filter(F.transform(F.array(text), earliest), lambda statement: statement.isNotNull())
    return df.withColumn("_known", known).select(*df.columns, F.explode(found).alias("statement"))


def query_statements(queries: DataFrame, keywords: DataFrame) -> DataFrame:
    """query_id, query and the statement its title names; queries naming none are left out."""
    return with_statement(queries.select("query_id", "query"), normalise_title(F.col("query")), keywords)


def table_statements(tables: DataFrame, keywords: DataFrame) -> DataFrame:
    """Harvested tables with the statement their text names; tables naming none are left out."""
    return with_statement(tables, F.lower(F.array_join(F.flatten(F.col("rows")), " ")), keywords)


def _with_lone_parens_attached(values: Column) -> Column:
    empty = F.array().cast("array<string>")
    return F.aggregate(
        values,
        empty,
        lambda acc, c: F.when(
            (c == ")") & (F.size(acc) > 0),
            F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(F.concat(F.try_element_at(acc, F.lit(-1)), F.lit(")")))),
        ).otherwise(F.concat(acc, F.array(c))),
    )


def _row_facts(years: Column, row: Column) -> Column:
    """Struct of item, values and whether the row is an item row."""
    cells = F.filter(F.transform(row, strip), lambda c: c != "")
    item = F.get(cells, 0)
    values = _with_lone_parens_attached(
        F.filter(F.slice(cells, 2, F.greatest(F.size(cells) - 1, F.lit(0))), lambda c: ~c.rlike(CURRENCY_ONLY))
    )
    is_item = F.coalesce(item.rlike(LETTER), F.lit(False))
    return F.struct(item.alias("item"), values.alias("values"), is_item.alias("is_item"))


def table_rows_to_facts(rows: Column) -> Column:
    """Struct (facts, mismatched_rows) of one table's rows; facts is an array of (year, item, value)."""
    indexed = F.transform(rows, lambda r, i: F.struct(i.alias("i"), F.transform(r, strip).alias("cells")))
    headers = F.filter(indexed, lambda e: F.exists(e["cells"], lambda c: c.rlike(YEAR_CELL)))
    header = F.get(headers, 0)
    years = F.filter(header["cells"], lambda c: c.rlike(YEAR_CELL))
    body = F.slice(rows, header["i"] + 2, F.greatest(F.size(rows) - header["i"] - 1, F.lit(0)))
    items = F.filter(F.transform(body, lambda r: _row_facts(years, r)), lambda r: r["is_item"])
    matched = F.filter(
        items,
        lambda r: (F.size(r["values"]) == F.size(years)) & F.forall(r["values"], lambda v: v.rlike(AMOUNT_OR_DASH)),
    )
    facts = F.flatten(
        F.transform(
            matched,
            lambda r: F.transform(
                F.arrays_zip(years.alias("year"), r["values"].alias("value")),
                lambda z: F.struct(z["year"].alias("year"), r["item"].alias("item"), z["value"].alias("value")),
            ),
        )
    )
    has_header = F.size(headers) > 0
    return F.struct(
        F.when(has_header, facts).alias("facts"),
        F.when(has_header, F.size(items) - F.size(matched)).otherwise(F.lit(0)).alias("mismatched_rows"),
    )


def table_unit(rows: Column) -> Column:
    """Scale word of the table text ('thousands', 'millions', 'billions') or null."""
    word = F.regexp_extract(F.array_join(F.flatten(rows), " "), SCALE, 1)
    return F.when(word != "", F.lower(word))


def table_facts(docs: DataFrame, keywords: DataFrame, queries: DataFrame) -> DataFrame:
    """Facts of every (filing, query): tables whose statement is the query's statement.

    ``docs`` is ``tables.markup_documents`` output. Columns: filing_id, path, query_id,
    query, statement, table_index, year, item, value, unit, amount.
    """
    kw = normalised_keywords(keywords)
    tables = table_statements(harvested_tables(docs), kw)
    parsed = tables.select(
        "path", "filing_id", "table_index", "statement",
        table_unit(F.col("rows")).alias("unit"),
        F.inline(table_rows_to_facts(F.col("rows"))["facts"]),
    )
    asked = query_statements(queries, kw)
    return parsed.join(asked, "statement").select(
        "filing_id", "path", "query_id", "query", "statement", "table_index", "year", "item", "value", "unit",
        parse_amount(F.col("value")).alias("amount"),
    )


def native_facts(docs: DataFrame, keywords: DataFrame, queries: DataFrame, recency: DataFrame) -> DataFrame:
    """Facts of every filing and query in the shape of a model run's facts, without a model.

    ``recency`` is ``scoring.filing_recency`` output. The confidence columns are null
    because no model scored these rows; ``call_type`` is ``native``.
    """
    from ledgerlift.functions import paths as P

    facts = table_facts(docs, keywords, queries)
    return facts.join(recency, "filing_id", "left").select(
        "filing_id", "path", "query_id", "query", F.lit(NATIVE_CALL_TYPE).alias("call_type"),
        "statement", "year", "item", "value", "unit", "amount",
        F.lit(None).cast("double").alias("model_probability"),
        F.lit(None).cast("string").alias("confidence_level"),
        F.lit(None).cast("boolean").alias("needs_review"),
        P.filing_ticker_of(F.col("filing_id")).alias("ticker"),
        P.filing_file_year_of(F.col("filing_id")).alias("file_year"),
        "file_index",
    )


def table_fact_quality(docs: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per kept table with a statement: facts, rows whose value count did not match, unit."""
    tables = table_statements(harvested_tables(docs), normalised_keywords(keywords))
    parsed = tables.select("path", "table_index", "statement", table_rows_to_facts(F.col("rows")).alias("_p"))
    return parsed.select(
        "path", "table_index", "statement",
        F.coalesce(F.size("_p.facts"), F.lit(0)).alias("fact_rows"),
        F.col("_p.mismatched_rows").alias("mismatched_rows"),
    )


__all__ = [
    "NATIVE_CALL_TYPE", "normalised_keywords", "harvested_tables", "query_statements", "table_statements", "native_facts",
    "table_rows_to_facts", "table_unit", "table_facts", "table_fact_quality",
]
