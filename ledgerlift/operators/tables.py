"""Table harvesting: from staged filings to indexed Markdown tables and passages.

Each document is read once by the markup reader (a ``mapInArrow`` stage, the only Python
in this path). Everything after it is native Spark: the per-document ``tables`` array is
filtered, split into lines and cells, and rendered to Markdown with higher-order array
functions inside the same row, so assembling a filing's passage needs no shuffle.

Routing follows the whole document: a styled document (any ``<style>``, stylesheet
``<link>`` or ``style`` attribute) keeps only numeric tables and reads their cells; a
plain one keeps every table and splits its text into lines and whitespace-separated
cells.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlift.functions import paths as P
from ledgerlift.functions.markup import MARKUP_DDL, MIN_NUMERIC_ROWS, NOTES_DDL, read_heading_batches, read_markup_batches
from ledgerlift.functions.text import CELL_GAP, RULER, normalise_title, split_lines, strip
from ledgerlift.operators.catalog import decoded_content, scan_filings, submission_files


def markup_documents(submissions: DataFrame, complete_folders_only: bool = False, note: re.Pattern | None = None) -> DataFrame:
    """Submission files with their markup struct: path, filing_id, valid, markup.

    ``markup`` is null for files whose bytes are not UTF-8; ``markup.error`` is set when
    the parser rejects the document. Only path and decoded text cross into Python. With a pattern
    ``note`` there is a column ``notes``: what it finds in the texts over each outermost table.
    """
    files = submission_files(submissions)
    if complete_folders_only:
        files = files.where(P.folder_is_complete(P.path_folder(F.col("path"))))
    valid, text = decoded_content(F.col("content"))
    docs = files.select(
        "path",
        P.filing_id_of(F.col("path")).alias("filing_id"),
        valid.alias("valid"),
        text.alias("content"),
    )
    schema = f"path string, filing_id string, valid boolean, markup {MARKUP_DDL}"
    if note is None:
        return docs.mapInArrow(read_markup_batches, T.StructType.fromDDL(schema))
    return docs.mapInArrow(lambda batches: read_markup_batches(batches, note=note), T.StructType.fromDDL(f"{schema}, notes {NOTES_DDL}"))


def readable_documents(docs: DataFrame) -> DataFrame:
    """Documents that are valid UTF-8 and whose markup could be read."""
    return docs.where(F.col("valid") & F.col("markup").isNotNull() & F.col("markup.error").isNull())


def classify_markup(docs: DataFrame) -> DataFrame:
    """path, is_styled for every readable document."""
    return readable_documents(docs).select("path", F.col("markup.is_styled").alias("is_styled"))


def explode_tables(docs: DataFrame) -> DataFrame:
    """One row per table element: path, table_index, tr_count, has_digit."""
    return readable_documents(docs).select(
        "path", F.col("markup.is_styled").alias("is_styled"), F.inline("markup.tables")
    ).select("path", "table_index", "tr_count", "has_digit")


def _is_numeric(table: Column) -> Column:
    return table["has_digit"] & (table["tr_count"] >= MIN_NUMERIC_ROWS)


def filter_numeric_tables(docs: DataFrame) -> DataFrame:
    """Tables of styled documents with a digit and more than five rows; indexes keep gaps."""
    return (
        readable_documents(docs)
        .where("markup.is_styled")
        .select("path", F.inline("markup.tables"))
        .where(F.col("has_digit") & (F.col("tr_count") >= MIN_NUMERIC_ROWS))
        .select("path", "table_index", "tr_count")
    )


def plain_rows(text: Column) -> Column:
    """Lines of a plain table, stripped, without blanks and rulers, split into cells."""
    lines = F.transform(split_lines(text), strip)
    kept = F.filter(lines, lambda line: (line != F.lit("")) & ~line.rlike(RULER))
    return F.transform(kept, lambda line: F.split(line, CELL_GAP, -1))


def kept_tables(markup: Column) -> Column:
    """Array of (table_index, rows) for the tables the document's route keeps."""
    styled = markup["is_styled"]
    kept = F.filter(markup["tables"], lambda t: ~styled | _is_numeric(t))
    return F.transform(
        kept,
        lambda t: F.struct(
            t["table_index"].alias("table_index"),
            F.when(styled, t["rows"]).otherwise(plain_rows(t["text"])).alias("rows"),
        ),
    )


def _row_line(row: Column) -> Column:
    return F.concat(F.lit("| "), F.array_join(row, " | "), F.lit(" |"))


def markdown(rows: Column) -> Column:
    """Markdown of a table's rows: header, a rule of header width, then the body rows.

    Null for a table without rows. Ragged rows are not padded and cell text is not escaped.
    """
    header = F.element_at(rows, 1)
    rule = F.concat(
        F.lit("| "), F.array_join(F.array_repeat(F.lit("---"), F.size(header)), " | "), F.lit(" |")
    )
    body = F.transform(F.slice(rows, 2, F.greatest(F.size(rows) - 1, F.lit(0))), _row_line)
    return F.when(
        F.size(rows) > 0, F.array_join(F.concat(F.array(_row_line(header), rule), body), "\n")
    )


def html_table_rows(docs: DataFrame) -> DataFrame:
    """Rows with cells of the numeric tables of styled documents."""
    tables = (
        readable_documents(docs)
        .where("markup.is_styled")
        .select("path", F.inline("markup.tables"))
        .where(F.col("has_digit") & (F.col("tr_count") >= MIN_NUMERIC_ROWS))
    )
    return tables.select("path", "table_index", F.posexplode("rows").alias("pos", "cells")).select(
        "path", "table_index", (F.col("pos") + 1).alias("row_index"), "cells"
    )


def text_table_rows(docs: DataFrame) -> DataFrame:
    """Lines and cells of every table of plain documents."""
    tables = readable_documents(docs).where("NOT markup.is_styled").select("path", F.inline("markup.tables"))
    return tables.select(
        "path", "table_index", F.posexplode(plain_rows(F.col("text"))).alias("pos", "cells")
    ).select("path", "table_index", (F.col("pos") + 1).alias("row_index"), "cells")


def markdown_tables(markup: Column) -> Column:
    """Array of (table_index, markdown) for the kept tables that have at least one row."""
    rendered = F.transform(
        kept_tables(markup),
        lambda t: F.struct(t["table_index"].alias("table_index"), markdown(t["rows"]).alias("markdown")),
    )
    return F.filter(rendered, lambda t: t["markdown"].isNotNull())


def render_markdown(docs: DataFrame) -> DataFrame:
    """One row per kept table with rows: path, table_index, markdown."""
    return readable_documents(docs).select("path", F.inline(markdown_tables(F.col("markup"))))


def clean_documents(docs: DataFrame) -> DataFrame:
    """path, is_styled and the array of (table_index, markdown) of each readable document."""
    return readable_documents(docs).select(
        "path",
        F.col("markup.is_styled").alias("is_styled"),
        markdown_tables(F.col("markup")).alias("tables"),
    )


def passage_of(tables: Column) -> Column:
    """Blocks ``Table <index>\\n<markdown>`` joined by blank lines, in table order."""
    blocks = F.transform(
        tables,
        lambda t: F.concat(F.lit("Table "), t["table_index"].cast("string"), F.lit("\n"), t["markdown"]),
    )
    return F.array_join(blocks, "\n\n")


def assemble_passages(cleaned: DataFrame) -> DataFrame:
    """path, filing_id, table_count, passage from ``clean_documents`` output."""
    return cleaned.select(
        "path",
        P.zone_filing_id(F.col("path")).alias("filing_id"),
        F.size("tables").alias("table_count"),
        passage_of(F.col("tables")).alias("passage"),
    )


def cut_passage(blocks: list[list[str]], max_chars: int) -> Iterator[str]:
    """Pieces of one passage; each block is its title line, header, rule and body rows."""
    piece = None
    for block in blocks:
        text = "\n".join(block)
        if piece is not None and len(piece) + 2 + len(text) <= max_chars:
            piece += "\n\n" + text
            continue
        if piece is not None:
            yield piece
        piece = text
        if len(text) > max_chars:
            piece = None
            head = block[:3]
            least = sum(map(len, head)) + 2
            part, size = [], least
            for row in block[3:]:
                if part and size + 1 + len(row) > max_chars:
                    yield "\n".join(head + part)
                    part, size = [], least
                part.append(row)
                size += 1 + len(row)
            yield "\n".join(head + part)
    if piece is not None:
        yield piece


def passage_pieces(docs: DataFrame, max_chars: int) -> DataFrame:
    """Passages cut into pieces of at most ``max_chars`` characters: path, piece, filing_id, text, too_long.

    A table stays whole where it fits. One that is too long by itself is cut between its rows, and each part
    repeats the table's number and header. ``too_long`` marks a piece that a single long row or header keeps above the
    limit. Pieces count from 1 in each file; a file without tables has none.
    """
    def lines(table: Column) -> Column:
        rows = table["rows"]
        rule = F.concat(F.lit("| "), F.array_join(F.array_repeat(F.lit("---"), F.size(F.element_at(rows, 1))), " | "), F.lit(" |"))
        title = F.concat(F.lit("Table "), table["table_index"].cast("string"))
        return F.concat(F.array(title, _row_line(F.element_at(rows, 1)), rule), F.transform(F.slice(rows, 2, F.size(rows)), _row_line))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, filing_id, blocks in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                texts = list(cut_passage(blocks.as_py(), max_chars))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(texts), pa.string()), pa.array(range(1, len(texts) + 1), pa.int32()),
                     pa.array([filing_id] * len(texts), pa.string()), pa.array(texts, pa.string()), pa.array([len(t) > max_chars for t in texts], pa.bool_())],
                    names=["path", "piece", "filing_id", "text", "too_long"],
                )

    with_rows = F.filter(kept_tables(F.col("markup")), lambda t: F.size(t["rows"]) > 0)
    blocks = readable_documents(docs).select("path", P.zone_filing_id(F.col("path")).alias("filing_id"), F.transform(with_rows, lines).alias("blocks"))
    return blocks.mapInArrow(cut, "path string, piece int, filing_id string, text string, too_long boolean")


def filing_cleaning(docs: DataFrame) -> DataFrame:
    """Cleaning outcome of every document: status ok or failed_cleaning, and its passage.

    Columns: path, filing_id, status, is_styled, table_count, passage, error.
    """
    markup = F.col("markup")
    ok = F.col("valid") & markup.isNotNull() & markup["error"].isNull()
    tables = markdown_tables(markup)
    return docs.select(
        "path",
        "filing_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed_cleaning")).alias("status"),
        F.when(ok, markup["is_styled"]).alias("is_styled"),
        F.when(ok, F.size(tables)).alias("table_count"),
        F.when(ok, passage_of(tables)).alias("passage"),
        F.when(~F.col("valid"), F.lit("content is not valid UTF-8"))
        .when(~ok, markup["error"])
        .alias("error"),
    )


def titled_tables(submissions: DataFrame, queries: DataFrame) -> DataFrame:
    """Outermost tables that stand under a query's title: path, table_index, query_id, query.

    A title is a line in the table's caption or between the table before it and the table itself, equal to
    the query but for case and white space. Lines longer than any query are dropped while reading, so
    the prose between tables never leaves the reader; the rest is an equality join.
    """
    asked = queries.select("query_id", "query", normalise_title(F.col("query")).alias("title")).where("title <> ''")
    longest = asked.agg(F.max(F.length("title"))).first()[0]
    # Lower-casing can lengthen a letter, so headings may be a little shorter than their titles.
    most_chars = 2 * (longest or 0)
    texts = scan_filings(submissions).where("valid").select("path", "content")
    headings = texts.mapInArrow(
        lambda batches: read_heading_batches(batches, most_chars), "path string, table_index int, heading string"
    )
    named = headings.select("path", "table_index", normalise_title(F.col("heading")).alias("title"))
    return named.join(asked, "title").select("path", "table_index", "query_id", "query").distinct()
