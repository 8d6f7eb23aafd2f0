"""Per-document markup reader: style flags and table structure in one pass.

This is the only per-document Python in the cleaning path. It walks the document with
the standard library's ``html.parser`` and keeps a stack of open elements with these
tree rules:

* tag and attribute names are case-insensitive;
* an end tag closes every element opened after the most recent open element of that
  name, and an end tag with no such open element is ignored;
* a new cell ends the open cell of the same table, and a new row the open row; other
  unclosed elements, tables among them, nest;
* void elements such as ``<br>`` and ``<link>`` never hold content;
* text inside ``<script>``, ``<style>``, ``<template>``, ``<rt>`` and ``<rp>``, comments,
  declarations and processing instructions is not document text;
* adjacent text is merged into one string until the next tag or comment, so
  ``a < b`` stays one string; entities are decoded.

A table's rows are all ``<tr>`` elements inside it, nested tables included; a row's cells
are all ``<th>``/``<td>`` inside it. A cell's text is its strings, each stripped, empty
ones dropped, joined by one space.

While reading, every string, cell and row is kept once, in document order; what an element
holds is a range of each. Text is written out only for the tables that are kept. There a
nested table's text also counts to the tables around it, so broken markup that opens
hundreds of tables and closes none could repeat one text without end: a document whose
tables would come to more than ``MOST_REPEATS`` times its own length gets an error instead.

The reader returns, per document, whether it is styled and for every table (numbered
from 1 in start-tag order): the number of rows, whether its text holds an ASCII digit,
the cell texts of its rows when it is a numeric table of a styled document (more than
five rows and a digit), and its strings joined by newlines when the document is plain.
The rest of the cleaning (line splitting, cell splitting, Markdown) is done by Spark.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa

VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
    "menuitem", "meta", "param", "source", "track", "wbr",
    "basefont", "bgsound", "command", "frame", "image", "isindex", "nextid", "spacer",
})
NON_TEXT_CONTAINERS = frozenset({"script", "style", "template", "rt", "rp"})
CELL_TAGS = frozenset({"td", "th"})
ASCII_DIGIT = re.compile(r"[0-9]")
MIN_NUMERIC_ROWS = 6
MOST_REPEATS = 20

TABLE_TYPE = pa.struct([
    pa.field("table_index", pa.int32()),
    pa.field("tr_count", pa.int32()),
    pa.field("has_digit", pa.bool_()),
    pa.field("rows", pa.list_(pa.list_(pa.string()))),
    pa.field("text", pa.string()),
])
MARKUP_TYPE = pa.struct([
    pa.field("error", pa.string()),
    pa.field("is_styled", pa.bool_()),
    pa.field("tables", pa.list_(TABLE_TYPE)),
])
MARKUP_DDL = (
    "struct<error:string,is_styled:boolean,tables:array<struct<table_index:int,tr_count:int,"
    "has_digit:boolean,rows:array<array<string>>,text:string>>>"
)
NOTES_TYPE = pa.list_(pa.struct([pa.field("table_index", pa.int32()), pa.field("note", pa.string())]))
NOTES_DDL = "array<struct<table_index:int,note:string>>"


class _Range:
    """What an element holds: strings ``first`` to ``last`` and parts ``part`` to ``last_part``, ends exclusive.

    The parts of a table are rows, those of a row are cells.
    """

    __slots__ = ("first", "last", "part", "last_part", "captions", "outermost")

    def __init__(self, first: int, part: int = 0, outermost: bool = False):
        self.first = self.last = first
        self.part = self.last_part = part
        self.captions: list[_Range] = []
        self.outermost = outermost


class _DocumentReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, _Range | None]] = []
        self.strings: list[str] = []
        self.tables: list[_Range] = []
        self.rows: list[_Range] = []
        self.cells: list[_Range] = []
        self.open_tables: list[_Range] = []
        self.hidden = 0
        self.styled = False
        self.pending: list[str] = []

    # text handling -------------------------------------------------------
    def _flush(self) -> None:
        if self.pending:
            if not self.hidden:
                self.strings.append("".join(self.pending))
            self.pending = []

    def handle_data(self, data: str) -> None:
        self.pending.append(data)

    def handle_comment(self, data: str) -> None:
        self._flush()

    def handle_decl(self, decl: str) -> None:
        self._flush()

    def handle_pi(self, data: str) -> None:
        self._flush()

    def unknown_decl(self, data: str) -> None:
        self._flush()
        if data.startswith("CDATA["):
            self.pending.append(data[len("CDATA["):])
            self._flush()

    # element handling ----------------------------------------------------
    def _open(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self.styled:
            if tag == "style":
                self.styled = True
            else:
                rel = None
                for key, value in attrs:
                    if key == "style":
                        self.styled = True
                    elif key == "rel":
                        rel = value
                if tag == "link" and rel and "stylesheet" in rel.lower():
                    self.styled = True
        held = None
        if tag == "table":
            held = _Range(len(self.strings), len(self.rows), not self.open_tables)
            self.tables.append(held)
            self.open_tables.append(held)
        elif tag == "tr":
            held = _Range(len(self.strings), len(self.cells))
            self.rows.append(held)
        elif tag in CELL_TAGS:
            held = _Range(len(self.strings))
            self.cells.append(held)
        elif tag == "caption" and self.open_tables:
            held = _Range(len(self.strings))
            self.open_tables[-1].captions.append(held)
        elif tag in NON_TEXT_CONTAINERS:
            self.hidden += 1
        self.stack.append((tag, held))

    def _pop_to(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._pop(i)
                return

    def _pop(self, left: int) -> None:
        """Close open elements until ``left`` remain."""
        while len(self.stack) > left:
            name, held = self.stack.pop()
            if held is not None:
                held.last = len(self.strings)
                if name == "table":
                    held.last_part = len(self.rows)
                    self.open_tables.pop()
                elif name == "tr":
                    held.last_part = len(self.cells)
            elif name in NON_TEXT_CONTAINERS:
                self.hidden -= 1

    def _end_implied(self, tag: str) -> None:
        """Close the open cell before a new cell of the same table, and the open row before a new row."""
        ended = CELL_TAGS if tag in CELL_TAGS else ("tr",)
        for name, _ in reversed(self.stack):
            if name == "table" or tag in CELL_TAGS and name == "tr":
                return
            if name in ended:
                self._pop_to(name)
                return

    def handle_starttag(self, tag: str, attrs) -> None:
        self._flush()
        if tag == "tr" or tag in CELL_TAGS:
            self._end_implied(tag)
        self._open(tag, attrs)
        if tag in VOID_ELEMENTS:
            self._pop_to(tag)

    def handle_startendtag(self, tag: str, attrs) -> None:
        self._flush()
        self._open(tag, attrs)
        self._pop_to(tag)

    def handle_endtag(self, tag: str) -> None:
        self._flush()
        if tag not in VOID_ELEMENTS:
            self._pop_to(tag)

    def finish(self) -> None:
        self.close()
        self._flush()
        self._pop(0)


def _sums(values) -> list[int]:
    """Running totals with a leading 0, so a range's total is one difference."""
    return list(accumulate(values, initial=0))


def _read(document: str) -> _DocumentReader:
    reader = _DocumentReader()
    reader.feed(document)
    reader.finish()
    return reader


def _tables(reader: _DocumentReader, most_chars: int) -> list[dict]:
    """The output rows of all tables; ``ValueError`` when their text would exceed ``most_chars``."""
    strings, rows, cells = reader.strings, reader.rows, reader.cells
    digits = _sums(ASCII_DIGIT.search(text) is not None for text in strings)
    lengths = _sums(len(text) + 1 for text in strings)
    cell_lengths = _sums(lengths[c.last] - lengths[c.first] + 1 for c in cells)
    row_lengths = _sums(cell_lengths[r.last_part] - cell_lengths[r.part] + 1 for r in rows)
    out, chars = [], 0
    for index, table in enumerate(reader.tables, 1):
        found = {
            "table_index": index, "tr_count": table.last_part - table.part, "has_digit": digits[table.last] > digits[table.first],
            "rows": None, "text": None,
        }
        numeric = found["has_digit"] and found["tr_count"] >= MIN_NUMERIC_ROWS
        if numeric if reader.styled else True:
            chars += row_lengths[table.last_part] - row_lengths[table.part] if reader.styled else lengths[table.last] - lengths[table.first]
            if chars > most_chars:
                raise ValueError(f"nested tables repeat their text to more than {most_chars} characters")
            if reader.styled:
                found["rows"] = [
                    [" ".join(filter(None, map(str.strip, strings[c.first : c.last]))) for c in cells[r.part : r.last_part]]
                    for r in rows[table.part : table.last_part] if r.last_part > r.part
                ]
            else:
                found["text"] = "\n".join(strings[table.first : table.last])
        out.append(found)
    return out


def _texts_over_tables(reader: _DocumentReader):
    """Each outermost table's number with the texts in its captions and since the table before it."""
    since = 0
    for index, table in enumerate(reader.tables, 1):
        if table.outermost:
            yield index, [*reader.strings[since : table.first], *(s for c in table.captions for s in reader.strings[c.first : c.last])]
            since = table.last


def read_markup(document: str, note: re.Pattern | None = None) -> dict:
    """Read one decoded document; returns the struct described in the module docstring.

    With a pattern ``note``, ``notes`` lists what it finds in the texts over each outermost table.
    """
    try:
        reader = _read(document)
        tables = _tables(reader, MOST_REPEATS * len(document) + 10_000)
    except Exception as exc:  # a document the parser rejects is a cleaning failure
        return {"error": f"{type(exc).__name__}: {exc}", "is_styled": None, "tables": None, "notes": None}
    notes = note and [
        {"table_index": index, "note": found}
        for index, texts in _texts_over_tables(reader) for found in sorted({m.group() for text in texts for m in note.finditer(text)})
    ]
    return {"error": None, "is_styled": reader.styled, "tables": tables, "notes": notes}


def read_headings(document: str, most_chars: int) -> list[dict]:
    """Short lines of text that stand over each outermost table: in its captions, or since the table before it.

    White space is normalised. A text counts as a whole and line by line; longer ones than
    ``most_chars`` are left out. A document that the parser rejects has none.
    """
    try:
        reader = _read(document)
    except Exception:  # reported as a cleaning failure by read_markup
        return []
    out = []
    for index, over in _texts_over_tables(reader):
        lines = {" ".join(part.split()) for text in over for part in (text, *text.split("\n"))}
        out += [{"table_index": index, "heading": line} for line in sorted(lines) if 0 < len(line) <= most_chars]
    return out


def read_markup_batches(batches, content_column: str = "content", out_column: str = "markup", note: re.Pattern | None = None):
    """``mapInArrow`` body: replace the document column of each batch by its markup struct, and add ``notes`` if asked for.

    Each document is returned before the next is read: cells as Python strings take many times the
    room of their markup, and a batch can hold thousands of documents.
    """
    for batch in batches:
        at = batch.schema.get_field_index(content_column)
        keep = [i for i in range(batch.num_columns) if i != at]
        names = [batch.schema.names[i] for i in keep] + [out_column] + (["notes"] if note is not None else [])
        for row in range(batch.num_rows):
            document = batch.column(at)[row].as_py()
            result = None if document is None else read_markup(document, note)
            arrays = [batch.column(i).slice(row, 1) for i in keep] + [pa.array([result], type=MARKUP_TYPE)]
            if note is not None:
                arrays.append(pa.array([result and result["notes"]], type=NOTES_TYPE))
            yield pa.RecordBatch.from_arrays(arrays, names=names)


def read_heading_batches(batches, most_chars: int):
    """``mapInArrow`` body: (path, content) rows to one row per heading of an outermost table."""
    for batch in batches:
        for path, document in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = read_headings(document.as_py(), most_chars)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(found), pa.string()), pa.array([f["table_index"] for f in found], pa.int32()),
                 pa.array([f["heading"] for f in found], pa.string())], names=["path", "table_index", "heading"],
            )
