"""ledgerlift: turn archives of company filings into tables of financial facts with Spark.

The package is a set of plain functions that map DataFrames to DataFrames:

* ``sources``   read the staged archive, the company directory and stored passages;
* ``functions`` column expressions and small per-row helpers (path parsing, the
  markup reader, JSON validity and repair, amount parsing, confidence bands);
* ``operators`` the building blocks: filing selection, table harvesting, answer
  parsing, scoring and reporting;
* ``plans``     whole jobs over a folder of tables, one function per job;
* ``streaming`` incremental and streaming variants of ingest and call scoring.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
