"""Scans of the staged archive: submission files, the filing catalog and the raw zone.

All of these read the file listing; only ``scan_filings`` and ``ingest_outcomes`` touch
the file bytes. Catalog work runs on the path column alone, so the scan reads no content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions import paths as P
from ledgerlift.functions.text import normalize_newlines, strip


def decoded_content(content: Column) -> tuple[Column, Column]:
    """(valid, text): the bytes as UTF-8 with normalised line ends, null when not UTF-8."""
    raw = content.cast("string")
    valid = F.is_valid_utf8(raw)
    return valid, F.when(valid, normalize_newlines(raw))


def submission_files(submissions: DataFrame) -> DataFrame:
    """Rows of the listing that are full submission files, with their filing id."""
    return submissions.where(P.is_submission_file(F.col("path")))


def scan_filings(submissions: DataFrame) -> DataFrame:
    """Every full submission file read whole as UTF-8 with normalised line ends.

    Columns: path, filing_id, valid, content (null when the bytes are not UTF-8).
    """
    valid, text = decoded_content(F.col("content"))
    return submission_files(submissions).select(
        "path",
        P.filing_id_of(F.col("path")).alias("filing_id"),
        valid.alias("valid"),
        text.alias("content"),
    )


def filing_catalog(submissions: DataFrame) -> DataFrame:
    """One row per staged filing folder, derived from paths only (any file, both layouts)."""
    path = F.col("path")
    folder = P.path_folder(path)
    return (
        submissions.select(
            P.path_ticker(path).alias("ticker"),
            P.path_form(path).alias("form_type"),
            folder.alias("folder"),
        )
        .where(P.folder_is_complete(F.col("folder")))
        .select(
            "ticker",
            "form_type",
            P.folder_part(F.col("folder"), 1).alias("cik"),
            P.folder_part(F.col("folder"), 2).alias("year"),
            P.folder_part(F.col("folder"), 3).alias("filer_number"),
        )
        .distinct()
    )


def staged_filings(submissions: DataFrame) -> DataFrame:
    """Submission files whose folder has three or more parts, with catalog columns.

    One row per path (a filing staged under both layouts gives two rows). Reads no bytes.
    """
    return (
        submission_files(submissions)
        .where(P.folder_is_complete(P.path_folder(F.col("path"))))
        .select("path", *P.catalog_columns(F.col("path")))
    )


def staged_filing_ids(submissions: DataFrame) -> DataFrame:
    """Distinct filing ids of staged filings, with their catalog columns."""
    return staged_filings(submissions).drop("path").dropDuplicates(["filing_id"])


RAW = "raw"
QUARANTINE = "quarantine"


def ingest_outcomes(submissions: DataFrame) -> DataFrame:
    """Every submission file once, with its ``zone`` (raw or quarantine) and ``reason``.

    One pass over the file bytes serves both outputs of an ingest: writing this frame
    partitioned by zone stores the raw zone and the quarantine together, so the archive is
    read and decoded once. Quarantined rows carry no content.
    """
    path = F.col("path")
    valid, text = decoded_content(F.col("content"))
    checked = submission_files(submissions).select(
        "path",
        *P.zone_columns(path),
        P.folder_is_complete(P.path_folder(path)).alias("_complete"),
        valid.alias("_valid"),
        text.alias("content"),
    )
    ok = F.col("_complete") & F.col("_valid")
    return checked.select(
        "path", "filing_id", "ticker", "form_type", "cik", "year", "filer_number",
        F.when(ok, F.col("content")).alias("content"),
        F.when(ok, F.lit(RAW)).otherwise(F.lit(QUARANTINE)).alias("zone"),
        F.when(~F.col("_complete"), F.lit("folder has fewer than three parts"))
        .when(~F.col("_valid"), F.lit("content is not valid UTF-8"))
        .alias("reason"),
    )


def company_directory(company_tickers: DataFrame) -> DataFrame:
    """One directory row per entry with the registrant number zero-padded to ten digits."""
    cik = F.col("cik_str").cast("string")
    return company_tickers.select(
        "entry_key",
        F.lpad(cik, F.greatest(F.lit(10), F.length(cik)), "0").alias("cik"),
        "ticker",
        "title",
    )


def duplicate_staged_content(submissions: DataFrame) -> DataFrame:
    """Sets of two or more non-empty submission files with byte-identical content.

    Grouping shuffles only a fingerprint (length, SHA-256 and xxHash64 of the bytes), never
    the bytes themselves, so the cost of the shuffle does not grow with file size.
    """
    files = submission_files(submissions).where(F.col("length") > 0).select(
        "path",
        P.filing_id_of(F.col("path")).alias("filing_id"),
        F.length("content").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
        F.xxhash64("content").alias("xx"),
    )
    return (
        files.groupBy("n_bytes", "sha256", "xx")
        .agg(
            F.sort_array(F.collect_list("path")).alias("paths"),
            F.count(F.lit(1)).alias("n_files"),
            F.sort_array(F.collect_set("filing_id")).alias("filing_ids"),
        )
        .where(F.col("n_files") >= 2)
        .select("paths", "n_files", "filing_ids")
    )


# Ticker and form of a staged path cut into folders ``s``; amended forms take two folders.
LISTED_TICKER_SQL = "CASE WHEN s[-3] = 'A' THEN s[-5] ELSE s[-4] END"
LISTED_FORM_SQL = "CASE WHEN s[-3] = 'A' THEN s[-4] || '/A' ELSE s[-3] END"
LISTED_ID_SQL = f"{LISTED_TICKER_SQL} || '/' || {LISTED_FORM_SQL} || '/' || s[-2]"

# DuckDB statements of the directory and catalog over the stored tables, used to test the jobs above.
COMPANY_DIRECTORY_SQL = """
SELECT entry_key,
       CASE WHEN length(CAST(cik_str AS VARCHAR)) >= 10 THEN CAST(cik_str AS VARCHAR)
            ELSE lpad(CAST(cik_str AS VARCHAR), 10, '0') END AS cik,
       ticker, title
FROM company_tickers
"""

FILING_CATALOG_SQL = f"""
WITH parts AS (SELECT string_split(path, '/') AS s FROM submissions),
folders AS (SELECT {LISTED_TICKER_SQL} AS ticker, {LISTED_FORM_SQL} AS form_type, string_split(s[-2], '-') AS f FROM parts)
SELECT DISTINCT ticker, form_type, f[1] AS cik, f[2] AS year, f[3] AS filer_number
FROM folders WHERE len(f) >= 3
"""

STAGED_FILING_IDS_SQL = f"""
SELECT DISTINCT {LISTED_ID_SQL} AS filing_id
FROM (SELECT string_split(path, '/') AS s FROM submissions WHERE ends_with(path, '/full-submission.txt'))
"""

SCAN_FILINGS_SQL = f"""
WITH f AS (
  SELECT path, TRY(decode(content)) AS text, string_split(path, '/') AS s
  FROM submissions WHERE ends_with(path, '/full-submission.txt')
)
SELECT path, {LISTED_ID_SQL} AS filing_id, text IS NOT NULL AS valid,
       regexp_replace(text, '\\r\\n?', chr(10), 'g') AS content
FROM f
"""

FILING_INGEST_SQL = """
WITH f AS (
  SELECT path, TRY(decode(content)) AS text, string_split(path, '/') AS s
  FROM submissions WHERE ends_with(path, '/full-submission.txt')
),
g AS (SELECT *, string_split(s[-2], '-') AS parts FROM f)
SELECT path, s[-4] || '/' || s[-3] || '/' || s[-2] AS filing_id, s[-4] AS ticker, s[-3] AS form_type,
       parts[1] AS cik, parts[2] AS year, parts[3] AS filer_number,
       regexp_replace(text, '\\r\\n?', chr(10), 'g') AS content
FROM g WHERE len(parts) >= 3 AND text IS NOT NULL
"""

DUPLICATE_STAGED_CONTENT_SQL = f"""
WITH f AS (
  SELECT path, content, string_split(path, '/') AS s
  FROM submissions WHERE ends_with(path, '/full-submission.txt') AND length > 0
)
SELECT list(path ORDER BY path) AS paths, count(*) AS n_files,
       list(DISTINCT {LISTED_ID_SQL} ORDER BY {LISTED_ID_SQL}) AS filing_ids
FROM f GROUP BY content HAVING count(*) >= 2
"""


def _tag_value(text: Column, pattern: str) -> Column:
    """Trimmed first group of the first match, null when missing or empty."""
    return F.nullif(strip(F.regexp_extract(text, pattern, 1)), F.lit(""))


def filing_headers(submissions: DataFrame) -> DataFrame:
    """What each readable submission file says about itself, checked against its folders.

    Only the text before the first line that begins with ``<DOCUMENT>`` counts as header, and the
    first line with a label gives its value. ``agrees`` is null where number or form is missing.
    """
    files = scan_filings(submissions).where("valid").select(
        "path", "filing_id", F.substring_index(F.concat(F.lit("\n"), F.col("content")), "\n<DOCUMENT>", 1).alias("header")
    )

    def value(label: str) -> Column:
        return _tag_value(F.col("header"), rf"\n[^\S\n]*{label}([^\n]*)")

    day = value("FILED AS OF DATE:")
    number, form = F.col("accession_number"), F.col("form_type")
    folder, filed_form = F.substring_index("filing_id", "/", -1), P.filing_form_of(F.col("filing_id"))
    return files.select(
        "path", "filing_id", value("ACCESSION NUMBER:").alias("accession_number"),
        value("CONFORMED SUBMISSION TYPE:").alias("form_type"), value("CENTRAL INDEX KEY:").alias("cik"),
        F.when(day.rlike("^[0-9]{8}$"), F.regexp_replace(day, "^(....)(..)(..)$", "$1-$2-$3")).try_cast("date").alias("filed_date"),
    ).withColumn(
        "agrees", F.when(number.isNotNull() & form.isNotNull(), (number == folder) & (form == filed_form))
    )


def submission_documents(submissions: DataFrame) -> DataFrame:
    """The documents that each readable submission file bundles: the report, exhibits, attachments.

    A document runs from a line that begins with ``<DOCUMENT>`` to one that begins with
    ``</DOCUMENT>``, to the next document or to the end of the file. Its ``text`` stands between
    the lines ``<TEXT>`` and the last ``</TEXT>``. Each file is split within its row, so a file of many
    exhibits causes no shuffle. Columns: path, position (from 1), filing_id, type, file_name, description, text.
    """
    parts = F.split(F.concat(F.lit("\n"), F.col("content")), "\n<DOCUMENT>", -1)
    documents = scan_filings(submissions).where("valid").select(
        "path", "filing_id", F.posexplode(F.slice(parts, 2, F.size(parts))).alias("at", "part")
    ).select("path", "filing_id", "at", F.substring_index("part", "\n</DOCUMENT>", 1).alias("document"))
    split = documents.select(
        "path", "filing_id", "at", F.substring_index("document", "\n<TEXT>", 1).alias("head"), "document"
    ).withColumn("body", F.when(F.length("head") < F.length("document"), F.expr("substring(document, length(head) + 8)")))
    closing = "\n</TEXT>"
    kept = F.when(
        F.contains("body", F.lit(closing)),
        F.expr(f"left(body, length(body) - length(substring_index(body, '{closing}', -1)) - {len(closing)})"),
    ).otherwise(F.col("body"))
    return split.withColumn("body", kept).select(
        "path", (F.col("at") + 1).alias("position"), "filing_id",
        _tag_value(F.col("head"), r"\n<TYPE>([^\n]*)").alias("type"),
        _tag_value(F.col("head"), r"\n<FILENAME>([^\n]*)").alias("file_name"),
        _tag_value(F.col("head"), r"\n<DESCRIPTION>([^\n]*)").alias("description"),
        # The rest of the <TEXT> line itself is no text.
        F.when(F.contains("body", F.lit("\n")), F.expr("substring(body, instr(body, '\n') + 1)"))
        .when(F.col("body").isNotNull(), F.lit("")).alias("text"),
    )
