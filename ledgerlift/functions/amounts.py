"""Signed decimal amounts from the formatted values of extracted facts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlift.functions.text import WS

AMOUNT_TYPE = "decimal(38,6)"
PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?$"


def parse_amount(value: Column) -> Column:
    """``1,250`` gives 1250, ``(40)`` and ``-40`` give -40, ``$ (1,234.50)`` gives -1234.5.

    The text is stripped and ``$``, ``,`` and white space are removed; an outer pair of
    parentheses or a leading minus makes it negative; the rest must be a plain decimal
    number, else the amount is null. The unit never scales the amount.
    """
    compact = F.regexp_replace(value, rf"(?U)[$,]|{WS}", "")
    paren = compact.rlike(r"^\(.*\)$")
    minus = compact.startswith("-")
    body = (
        F.when(paren, F.regexp_extract(compact, r"^\((.*)\)$", 1))
        .when(minus, F.substring(compact, 2, 1 << 30))
        .otherwise(compact)
    )
    magnitude = F.when(body.rlike(PLAIN_NUMBER), body.try_cast(AMOUNT_TYPE))
    signed = F.when(paren | minus, -magnitude).otherwise(magnitude)
    return signed.cast(AMOUNT_TYPE)
