"""Column expressions that read filing identity from staged paths and file names.

A staged submission lives at
``<root>/[sec-edgar-filings/]<ticker>/<form>/<cik>-<yy>-<filer number>/full-submission.txt``.
Everything here works on the path string alone, so catalog jobs never read file bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUBMISSION_FILE = "/full-submission.txt"
WRAPPER_FOLDER = "sec-edgar-filings"
AMENDED_FOLDER = "A"


def _seg(path: Column, idx: int) -> Column:
    return F.try_element_at(F.split(path, "/"), F.lit(idx))


def is_submission_file(path: Column) -> Column:
    """True for a full submission file; the suffix test is case-sensitive."""
    return path.endswith(SUBMISSION_FILE)


def _in_amended_form(path: Column) -> Column:
    """Amended forms are staged in two folders: ``10-K/A``."""
    return _seg(path, -3) == AMENDED_FOLDER


def path_ticker(path: Column) -> Column:
    """The company folder, also above the two folders of an amended form."""
    return F.when(_in_amended_form(path), _seg(path, -5)).otherwise(_seg(path, -4))


def path_form(path: Column) -> Column:
    """The form as filed: ``10-K``, or ``10-K/A`` for an amended one."""
    return F.when(_in_amended_form(path), F.concat_ws("/", _seg(path, -4), _seg(path, -3))).otherwise(_seg(path, -3))


def path_folder(path: Column) -> Column:
    return _seg(path, -2)


def filing_id_of(path: Column) -> Column:
    """``ticker/form/folder`` with the form as filed, as the response store names filings."""
    return F.concat_ws("/", path_ticker(path), path_form(path), path_folder(path))


def zone_filing_id(path: Column) -> Column:
    """The three folder names before the file name, by which raw zone and passage tables name filings."""
    return F.concat_ws("/", _seg(path, -4), _seg(path, -3), _seg(path, -2))


def folder_parts(folder: Column) -> Column:
    return F.split(folder, "-")


def folder_part(folder: Column, n: int) -> Column:
    """The n-th (1-based) dash-separated part of a filing folder, null when absent."""
    return F.try_element_at(folder_parts(folder), F.lit(n))


def folder_is_complete(folder: Column) -> Column:
    """A filing folder needs at least three dash-separated parts."""
    return F.size(folder_parts(folder)) >= 3


def catalog_columns(path: Column) -> list[Column]:
    """filing_id, ticker, form_type, cik, year and filer_number from a path."""
    folder = path_folder(path)
    return [
        filing_id_of(path).alias("filing_id"),
        path_ticker(path).alias("ticker"),
        path_form(path).alias("form_type"),
        folder_part(folder, 1).alias("cik"),
        folder_part(folder, 2).alias("year"),
        folder_part(folder, 3).alias("filer_number"),
    ]


def zone_columns(path: Column) -> list[Column]:
    """The columns of ``catalog_columns`` for the raw zone, where each folder is one column as it stands."""
    return [
        zone_filing_id(path).alias("filing_id"), _seg(path, -4).alias("ticker"), _seg(path, -3).alias("form_type"),
        *catalog_columns(path)[3:],
    ]


def year4(yy: Column, century_pivot: int | None = 70, digits: str = "+") -> Column:
    """Four-digit year from a two-digit one: 2000+yy below the pivot, else 1900+yy.

    ``digits`` is the regex quantifier the text must satisfy (``"+"`` any run of digits,
    ``"{2}"`` exactly two); other text gives null. With ``century_pivot=None`` the
    two-digit value itself is returned, which ranks ``99`` above ``24``.
    """
    ok = yy.rlike(f"^[0-9]{digits}$")
    n = yy.try_cast("int")
    if century_pivot is None:
        return F.when(ok, n)
    return F.when(ok, F.when(n < century_pivot, n + 2000).otherwise(n + 1900))


def file_name_of(path: Column) -> Column:
    """The last segment of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def filing_ticker_of(filing_id: Column) -> Column:
    return F.try_element_at(F.split(filing_id, "/"), F.lit(1))


def filing_form_of(filing_id: Column) -> Column:
    """What stands between ticker and folder: ``10-K``, or ``10-K/A`` for an amended filing."""
    return F.regexp_extract(filing_id, "^[^/]*/(.*)/[^/]*$", 1)


def filing_file_year_of(filing_id: Column) -> Column:
    """The folder's second dash part, null when the folder has fewer than three parts."""
    folder = F.try_element_at(F.split(filing_id, "/"), F.lit(-1))
    return F.when(folder_is_complete(folder), folder_part(folder, 2))
