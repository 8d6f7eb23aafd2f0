"""Jobs over a folder of input tables: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the inputs as ``<name>.parquet`` (see ``sources.tables``). Jobs whose
work includes writing an output (a raw zone, a CSV export, a history table) write it
under a fresh folder below the session's shared checkpoint folder and return what they
read back, so the result shows exactly what was stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift import sinks
from ledgerlift.functions import paths as P
from ledgerlift.functions.confidence import DEFAULT_REVIEW_THRESHOLD
from ledgerlift.operators import accounting as AC
from ledgerlift.operators import answers as A
from ledgerlift.operators import calls as C
from ledgerlift.operators import catalog as CAT
from ledgerlift.operators import harmonise as HM
from ledgerlift.operators import history as H
from ledgerlift.operators import native as N
from ledgerlift.operators import request_files as RF
from ledgerlift.operators import requests as RQ
from ledgerlift.operators import reports as R
from ledgerlift.operators import scales as SC
from ledgerlift.operators import scoring as S
from ledgerlift.operators import selection as SEL
from ledgerlift.operators import statements as ST
from ledgerlift.operators import tables as TB
from ledgerlift.operators import tracing as TR
from ledgerlift.operators.inference import Model, RetryPolicy, call_ids, stored_answers_model
from ledgerlift.plans import runs
from ledgerlift.plans.commits import Commits
from ledgerlift.plans.curated import CuratedFacts
from ledgerlift.plans.requested import RequestedRun
from ledgerlift.session import ensure_checkpoint_dir, ship_package, work_dir
from ledgerlift.sources.tables import read_table
from ledgerlift.streaming.ingest import IncrementalIngest

RAW_ZONE_PARTITIONS = ["form_type", "year"]
# Stored answers need no waits between attempts.
REPLAY = RetryPolicy(waits=())


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# --- archive and catalog -------------------------------------------------------------

def company_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directory rows with ten-digit CIKs, written as a Parquet table and read back."""
    directory = CAT.company_directory(_t(spark, base_dir, "company_tickers"))
    return sinks.write_parquet_and_read_back(spark, directory, work_dir(spark, "company_directory"))


def scan_filings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every full submission file of the staged listing, decoded as UTF-8 with line ends normalised."""
    return CAT.scan_filings(_t(spark, base_dir, "submissions"))


def filing_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog of staged filing folders, exported as CSV with a header and read back."""
    catalog = CAT.filing_catalog(_t(spark, base_dir, "submissions"))
    return sinks.write_csv_and_read_back(spark, catalog, work_dir(spark, "filing_catalog"))


def filing_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode and validate staged filings into a raw zone partitioned by form and year.

    The raw zone (``zone=raw``) and the quarantine (``zone=quarantine``: path and reason)
    are written by one job over the file bytes; the catalog CSV, which needs paths only,
    is written beside them. Returns the raw zone as read back with its declared schema.
    """
    out = work_dir(spark, "filing_ingest")
    submissions = _t(spark, base_dir, "submissions")
    outcomes = CAT.ingest_outcomes(submissions)
    sinks.write_catalog(CAT.filing_catalog(submissions), f"{out}/catalog")
    schema = outcomes.schema
    sinks.write_parquet(outcomes, f"{out}/zones", ["zone", *RAW_ZONE_PARTITIONS])
    raw_columns = ["path", "filing_id", "ticker", "form_type", "cik", "year", "filer_number", "content"]
    return sinks.read_parquet(spark, f"{out}/zones/zone={CAT.RAW}", schema).select(*raw_columns)


def incremental_filing_ingest(spark: SparkSession, base_dir: str, batch_size: int = 64) -> DataFrame:
    """Ingest in batches by modification time, stop after two batches, restart, finish.

    The restart uses a new ingest object over the same zone, as a new process would, so
    the result shows that progress and plans survive a stop.
    """
    zone = work_dir(spark, "incremental_ingest")
    submissions = _t(spark, base_dir, "submissions")
    IncrementalIngest(spark, zone, batch_size).run(submissions, max_batches=2)
    restarted = IncrementalIngest(spark, zone, batch_size)
    restarted.run(submissions)
    return restarted.raw_zone()


def _staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return CAT.staged_filings(_t(spark, base_dir, "submissions"))


def select_filings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged filings matched by the stored requests, by upper-cased ticker or numeric CIK and form."""
    return SEL.select_filings(_t(spark, base_dir, "filing_requests"), CAT.staged_filing_ids(_t(spark, base_dir, "submissions")))


def request_selection(spark: SparkSession, base_dir: str, k: int = 1, century_pivot: int = 70) -> DataFrame:
    """Requested filings, newest k per ticker and form."""
    ids = CAT.staged_filing_ids(_t(spark, base_dir, "submissions"))
    return SEL.newest_requested(_t(spark, base_dir, "filing_requests"), ids, k, century_pivot)


def unresolved_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that select no staged filing, with the reason: no form, unknown company or no such form."""
    return SEL.unresolved_requests(_t(spark, base_dir, "filing_requests"), CAT.staged_filing_ids(_t(spark, base_dir, "submissions")))


def canonical_filings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One filing per canonical name, stored with its text in a raw zone and read back."""
    submissions = _t(spark, base_dir, "submissions")
    named = SEL.canonical_filings(_staged(spark, base_dir))
    valid, text = CAT.decoded_content(F.col("content"))
    contents = CAT.submission_files(submissions).select("path", valid.alias("valid"), text.alias("content"))
    zone = named.join(contents, "path").select(
        "file_name", "filing_id", "ticker", "form_type", "year", "filer_number", "path", "valid", "content"
    )
    out = work_dir(spark, "canonical_filings")
    schema = zone.schema
    sinks.write_raw_filings(zone, out)
    return sinks.read_parquet(spark, out, schema).select(
        "file_name", "filing_id", "ticker", "form_type", "year", "filer_number"
    )


def latest_filings(spark: SparkSession, base_dir: str, k: int = 1, century_pivot: int = 70) -> DataFrame:
    """The newest k canonically named filings per ticker and form, two-digit years ranked with a century pivot."""
    named = SEL.canonical_filings(_staged(spark, base_dir))
    ranked = SEL.newest_per_company(named, k, century_pivot, digits="+")
    return ranked.select("file_name", "filing_id", "ticker", "form_type", "year4", "file_index")


def match_filing_names(spark: SparkSession, base_dir: str, ticker: str = "QRVXL", form_type: str = "10-K") -> DataFrame:
    """Stored cleaned files named for one ticker and form with an integer year, names parsed from the right."""
    return SEL.match_filing_names(_t(spark, base_dir, "cleaned_texts"), ticker, form_type)


def scan_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages stored by earlier cleaning runs, newest per file name, with ticker and year from the name."""
    return SEL.scan_passages(_t(spark, base_dir, "cleaned_texts"))


def ticker_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker and form: filings staged, first and last year, and the years missing in between."""
    return SEL.ticker_coverage(_staged(spark, base_dir))


def duplicate_staged_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of non-empty submission files with byte-identical content, such as one filing staged twice."""
    return CAT.duplicate_staged_content(_t(spark, base_dir, "submissions"))


def orphan_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored model answers whose filing id names no staged submission file."""
    submissions = _t(spark, base_dir, "submissions")
    staged = CAT.submission_files(submissions).select(P.filing_id_of(F.col("path")).alias("filing_id"))
    return R.orphan_responses(_t(spark, base_dir, "responses"), staged)


# --- table harvesting ----------------------------------------------------------------

def _docs(spark: SparkSession, base_dir: str, complete_only: bool = False) -> DataFrame:
    ship_package(spark)
    return TB.markup_documents(_t(spark, base_dir, "submissions"), complete_only)


def classify_markup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each readable submission file is styled HTML or plain text, which decides its table route."""
    return TB.classify_markup(_docs(spark, base_dir))


def explode_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per table element of each readable file, numbered in document order, with row count and digits."""
    return TB.explode_tables(_docs(spark, base_dir))


def filter_numeric_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tables of styled files that hold a digit and more than five rows; indexes keep their gaps."""
    return TB.filter_numeric_tables(_docs(spark, base_dir))


def html_table_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and cell texts of the kept tables of styled files, one row per table row that has cells."""
    return TB.html_table_rows(_docs(spark, base_dir))


def text_table_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the tables of plain files split into cells at runs of white space, without blanks and rulers."""
    return TB.text_table_rows(_docs(spark, base_dir))


def render_markdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each harvested table with rows rendered as Markdown: header, rule line, body rows."""
    return TB.render_markdown(_docs(spark, base_dir))


def clean_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each readable file's indexed Markdown tables, routed by its markup style."""
    return TB.clean_documents(_docs(spark, base_dir))


def assemble_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of all readable filings, written one row per filing and read back."""
    passages = TB.assemble_passages(TB.clean_documents(_docs(spark, base_dir)))
    out = work_dir(spark, "passages")
    sinks.write_passages(passages, out)
    return sinks.read_parquet(spark, out, passages.schema)


def passage_pieces(spark: SparkSession, base_dir: str, max_chars: int = 400) -> DataFrame:
    """Passages cut to a model's input limit, tables whole where possible; the default limit suits very small models."""
    return TB.passage_pieces(_docs(spark, base_dir), max_chars)


def filing_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages and cleaning outcomes; failures keep their error text in the stored table."""
    cleaned = TB.filing_cleaning(_docs(spark, base_dir, complete_only=True))
    out = work_dir(spark, "filing_cleaning")
    sinks.write_passages(cleaned, out)
    back = sinks.read_parquet(spark, out, cleaned.schema)
    return back.select("path", "filing_id", "status", "is_styled", "table_count", "passage")


# --- native extraction ---------------------------------------------------------------

def table_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts read by fixed rules from the harvested tables of every valid filing, per query."""
    return N.table_facts(
        _docs(spark, base_dir, complete_only=True),
        _t(spark, base_dir, "statement_keywords"),
        _t(spark, base_dir, "extraction_queries"),
    )


def native_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Native run over the archive: table facts with provenance, stored once and read back."""
    submissions = _t(spark, base_dir, "submissions")
    files = CAT.submission_files(submissions).select("path")
    facts = N.native_facts(
        _docs(spark, base_dir, complete_only=True),
        _t(spark, base_dir, "statement_keywords"),
        _t(spark, base_dir, "extraction_queries"),
        S.filing_recency(files),
    )
    return sinks.write_parquet_and_read_back(spark, facts, work_dir(spark, "native_extraction"))


def latest_filing_facts(spark: SparkSession, base_dir: str, form_type: str = "10-K") -> DataFrame:
    """Line items of each company's newest filing of one form, read natively from its tables.

    The newest filing is the one ranked first among the company's filings of that form that
    lie in a complete folder and can be read (four-digit year, then filing id). Columns: ticker, file_year, filing_id, query,
    statement, year, item, value, amount, unit.
    """
    ship_package(spark)
    submissions = _t(spark, base_dir, "submissions")
    files = CAT.submission_files(submissions).where(
        (P.path_form(F.col("path")) == form_type)
        & P.folder_is_complete(P.path_folder(F.col("path")))
        & CAT.decoded_content(F.col("content"))[0]
        & (F.length("content") > 0)
    ).select("path")
    newest = S.filing_recency(files).where(F.col("file_index") == 1).select("filing_id")
    # Only the newest filings are parsed: their paths select the documents ahead of the Python stage.
    newest_paths = files.select("path", P.filing_id_of(F.col("path")).alias("filing_id")).join(
        newest, "filing_id", "left_semi"
    ).select("path")
    wanted = submissions.join(newest_paths, "path", "left_semi")
    facts = N.table_facts(
        TB.markup_documents(wanted, complete_folders_only=True),
        _t(spark, base_dir, "statement_keywords"),
        _t(spark, base_dir, "extraction_queries"),
    )
    return facts.select(
        P.filing_ticker_of(F.col("filing_id")).alias("ticker"),
        P.filing_file_year_of(F.col("filing_id")).alias("file_year"),
        "filing_id", "query", "statement", "year", "item", "value", "amount", "unit",
    )


def table_fact_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per harvested table with a statement: facts read and rows the native rules could not pair."""
    return N.table_fact_quality(_docs(spark, base_dir, complete_only=True), _t(spark, base_dir, "statement_keywords"))


def native_model_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Native table facts against the enhanced run's refined facts, per filing, query and item."""
    native = table_facts(spark, base_dir)
    _, run = _enhanced(spark, base_dir)
    refined = run.facts.where(F.col("call_type") == "refinement_call")
    return R.native_model_agreement(native, refined)


# --- extraction requests -------------------------------------------------------------

def _passages(spark: SparkSession, base_dir: str) -> DataFrame:
    return TB.assemble_passages(TB.clean_documents(_docs(spark, base_dir)))


def initial_requests(spark: SparkSession, base_dir: str, shape: str = "flat") -> DataFrame:
    """First-pass requests: every passage with tables times every stored query title."""
    return RQ.initial_requests(_passages(spark, base_dir), _t(spark, base_dir, "extraction_queries"), shape)


def refinement_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second-pass requests from the stored first answers and the filings' passages."""
    return RQ.refinement_requests(_passages(spark, base_dir), _t(spark, base_dir, "responses"))


def batch_inference(spark: SparkSession, base_dir: str, model: Model | None = None) -> DataFrame:
    """First-pass answers to every passage and query, stored once; without a model the stored answers are replayed."""
    asked = model or stored_answers_model(_responses(spark, base_dir))
    scored = asked.score(initial_requests(spark, base_dir), RetryPolicy() if model else REPLAY)
    answers = call_ids(scored).select(
        "call_id", "filing_id", "path", "query_id", "query", "call_type", "response_text", "logprobs", "attempts", "error", "model"
    )
    return sinks.write_parquet_and_read_back(spark, answers, work_dir(spark, "batch_inference"))


def two_pass_extract(spark: SparkSession, base_dir: str, model: Model | None = None) -> DataFrame:
    """Both passes for every passage and query in the shape of the response store; replays stored answers without a model."""
    return runs.two_pass_extract(
        spark, _passages(spark, base_dir), _t(spark, base_dir, "extraction_queries"),
        model or stored_answers_model(_responses(spark, base_dir)), work_dir(spark, "two_pass_extract"), policy=None if model else REPLAY,
    )


# --- answers -------------------------------------------------------------------------

def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "responses")


def parse_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict reading of every stored answer after dropping code-fence lines: valid or not, and its shape."""
    return A.parse_responses(_responses(spark, base_dir)).drop("text")


def repair_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged repair of every stored answer: the stage that made it parse, the parsed JSON, or failure."""
    return A.repair_responses(_responses(spark, base_dir)).select("call_id", "stage", "json", "failed")


def flatten_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows of strictly valid nested answers; one item that is not an object rejects the whole answer."""
    out = A.flatten_strict(A.parse_responses(_responses(spark, base_dir)))
    return out.select("call_id", "statement", "year", "item", "value", "unit", "extras", "rejected")


def flatten_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows of repaired nested answers, skipping parts that are not objects."""
    out = A.flatten_lenient(A.repair_responses(_responses(spark, base_dir)))
    return out.select("call_id", "statement", "year", "item", "value", "unit", "extras")


def responses_to_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts of every repaired answer read by its shape, with an error row for answers of no usable shape."""
    return A.responses_to_facts(_responses(spark, base_dir)).drop("amount")


def parse_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed decimal amounts of all extracted fact values, accepting parentheses and minus signs."""
    facts = A.responses_to_facts(_responses(spark, base_dir), keep_errors=False)
    return facts.select("call_id", "statement", "year", "item", "value", "amount")


def approx_distinct_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct line items per statement and year, from mergeable sketches."""
    return R.approx_distinct_items(A.responses_to_facts(_responses(spark, base_dir), keep_errors=False))


def response_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored answer: fact rows and distinct statements, years and items."""
    responses = _responses(spark, base_dir)
    calls = A.distinct_calls(responses).where(F.col("response_text").isNotNull())
    return R.response_profile(calls, A.responses_to_facts(responses))


# --- calls and confidence ------------------------------------------------------------

def logprob_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per successful call: token count and mean, minimum, maximum and geometric-mean probability."""
    return C.logprob_stats(_responses(spark, base_dir))


def confidence_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each successful call's probability banded HIGH, MEDIUM, LOW or UNKNOWN."""
    return C.confidence_levels(C.logprob_stats(_responses(spark, base_dir)))


def call_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit log of successful calls, written as a table and read back."""
    return sinks.write_parquet_and_read_back(spark, C.call_log(_responses(spark, base_dir)), work_dir(spark, "call_log"))


def call_log_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """History after writing runs r1 and r2 from the same answers and then r1 again."""
    history = work_dir(spark, "call_log_history")
    log = C.call_log(_responses(spark, base_dir)).select(
        "call_id", F.col("file_name").alias("filing_id"), "call_type", "timestamp", "response_length",
        "call_time_seconds", "model", "avg_probability", "confidence_level",
    )
    for run_id in ("r1", "r2", "r1"):
        sinks.write_call_log(log, history, run_id)
    schema = log.withColumn("run_id", F.lit("")).schema
    return sinks.read_parquet(spark, history, schema).select("run_id", *log.columns)


def current_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current successful call per filing, query and pass, with attempt and failure counts."""
    return C.current_calls(_responses(spark, base_dir))


def call_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed calls per error and model, and how many a later successful call recovered."""
    return C.call_failures(_responses(spark, base_dir))


def call_probability_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per filing: successful calls and the mean, minimum and maximum of their probabilities."""
    return C.call_probability_summary(_responses(spark, base_dir))


def model_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model: calls, failures, mean seconds, mean probability and unscored successes."""
    return C.model_summary(_responses(spark, base_dir))


def approx_call_time_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile call seconds per model and pass."""
    return C.approx_call_time_quantiles(_responses(spark, base_dir))


def score_facts_per_call(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_REVIEW_THRESHOLD) -> DataFrame:
    """Facts of each pass's current call stamped with that call's confidence figures."""
    current = S.scored_current_calls(_responses(spark, base_dir))
    return S.score_facts_per_call(current, threshold).drop("amount", "call_time_seconds")


def score_facts_final(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_REVIEW_THRESHOLD) -> DataFrame:
    """Facts of the refinement pass only, with both passes' figures and total model time."""
    return S.score_facts_final(S.scored_current_calls(_responses(spark, base_dir)), threshold)


def flag_for_review(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_REVIEW_THRESHOLD) -> DataFrame:
    """Scored facts flagged for review below a probability threshold; no row is removed."""
    current = S.scored_current_calls(_responses(spark, base_dir))
    flagged = S.flag_for_review(S.score_facts_per_call(current), threshold)
    return flagged.select("filing_id", "query", "call_type", "statement", "year", "item", "model_probability", "needs_review")


def attach_provenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored facts with ticker, file year, recency rank of the filing and extraction time."""
    current = S.scored_current_calls(_responses(spark, base_dir))
    files = CAT.submission_files(_t(spark, base_dir, "submissions")).select("path")
    out = S.attach_provenance(S.score_facts_per_call(current), S.filing_recency(files), S.pair_metrics(current))
    return out.select(
        "filing_id", "query", "call_type", "statement", "year", "item", "ticker", "file_year", "file_index",
        "extraction_time",
    )


def pass_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts on which the two passes of one filing and query disagree, or which only one pass has."""
    current = S.scored_current_calls(_responses(spark, base_dir))
    return R.pass_disagreement(S.score_facts_per_call(current))


# --- runs ----------------------------------------------------------------------------

def _validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which staged files are valid UTF-8, stored once: everything after it reads this small table, not the files' bytes."""
    validity = runs.staged_file_validity(_t(spark, base_dir, "submissions"))
    return sinks.write_parquet_and_read_back(spark, validity, work_dir(spark, "validity"))


def _basic_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    validity = _validity(spark, base_dir)
    return runs.basic_readings(runs.ingested_filing_ids(validity), _responses(spark, base_dir))


def _basic(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.basic_facts(A.flatten_strict(_basic_readings(spark, base_dir)))


def _enhanced(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_REVIEW_THRESHOLD,
              with_file_index: bool = False):
    validity = _validity(spark, base_dir)
    files = CAT.submission_files(_t(spark, base_dir, "submissions")).select("path")
    run = runs.enhanced_run(
        runs.ingested_filing_ids(validity), files, _responses(spark, base_dir), threshold, with_file_index
    )
    return validity, run


def basic_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Basic run; facts are exported per ticker as CSV and the skipped answers are listed.

    The readings and what they flatten to are stored, because facts and skipped answers both come
    from them: each answer is picked, parsed and flattened once.
    """
    out = work_dir(spark, "basic_extraction")
    readings = sinks.write_parquet_and_read_back(spark, _basic_readings(spark, base_dir), f"{out}/readings")
    flat = sinks.write_parquet_and_read_back(spark, A.flatten_strict(readings), f"{out}/flattened")
    facts = runs.basic_facts(flat)
    sinks.write_facts(facts, f"{out}/csv", by=["ticker"])
    sinks.write_csv(runs.skipped_answers(readings, flat), f"{out}/skipped")
    return facts


def enhanced_extraction(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_REVIEW_THRESHOLD,
                        run_dir: str | None = None) -> DataFrame:
    """Enhanced run with all of its outputs, resumable under a ``run_dir`` that the caller names.

    Stores the facts once (Parquet) and exports from that copy: pass 1, pass 2 and the
    combined facts as CSV, filing status and statistics as CSV (written even when no
    filing yields rows). The run's call log joins the history that all runs under the session's
    shared folder have in common, as the partition named like the run's folder. Each output gets a mark when it is
    finished; a stopped run that starts again with the same folder goes on with the first one
    without a mark, and a finished one only reads its facts. Without ``run_dir`` each call is a run of its own.
    """
    out = (run_dir or work_dir(spark, "enhanced_extraction")).rstrip("/")
    commits = Commits(spark, f"{out}/commits")
    validity, run = _enhanced(spark, base_dir, threshold, with_file_index="facts" not in commits.finished())
    commits.once("facts", lambda: sinks.write_parquet(run.facts, f"{out}/facts"))
    facts = sinks.read_parquet(spark, f"{out}/facts", run.facts.schema)
    commits.once("csv", lambda: sinks.write_facts(facts, f"{out}/csv", by=["call_type"]))
    status, stats = runs.enhanced_reports(validity, _responses(spark, base_dir), runs.EnhancedRun(facts, run.current, run.metrics), threshold)
    commits.once("filing_status", lambda: sinks.write_statistics(status, f"{out}/filing_status"))
    commits.once("filing_statistics", lambda: sinks.write_statistics(stats, f"{out}/filing_statistics"))
    history = f"{ensure_checkpoint_dir(spark).rstrip('/')}/ledgerlift/call_log_history"
    commits.once("call_log", lambda: sinks.write_call_log(C.call_log(_responses(spark, base_dir)), history, out.rsplit("/", 1)[-1]))
    return facts


def requested_extraction(spark: SparkSession, base_dir: str, k: int = 1, threshold: float = DEFAULT_REVIEW_THRESHOLD,
                         model: Model | None = None, run_dir: str | None = None) -> DataFrame:
    """From user requests to scored facts: newest k filings per company and form, both passes, every stored query.

    ``model`` is any model; by default the stored answers are replayed. With a ``run_dir`` a stopped run resumes.
    """
    ship_package(spark)
    run = RequestedRun(
        spark, run_dir or work_dir(spark, "requested_extraction"), model or stored_answers_model(_responses(spark, base_dir)),
        RetryPolicy() if model else REPLAY,
    )
    return run.run(
        lambda: request_selection(spark, base_dir, k), _t(spark, base_dir, "submissions"), _t(spark, base_dir, "extraction_queries"), threshold
    )


def _requested_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned files of the requested filings that have tables."""
    submissions = _t(spark, base_dir, "submissions")
    chosen = sinks.write_parquet_and_read_back(spark, select_filings(spark, base_dir).select("filing_id"), work_dir(spark, "chosen"))
    ship_package(spark)
    files = CAT.submission_files(submissions).withColumn("filing_id", P.filing_id_of(F.col("path"))).join(chosen, "filing_id", "left_semi")
    return TB.filing_cleaning(TB.markup_documents(files.drop("filing_id"))).where("table_count > 0")


def _pending(spark: SparkSession, base_dir: str, passages: DataFrame) -> DataFrame:
    wanted = passages.select("filing_id").distinct().crossJoin(_t(spark, base_dir, "extraction_queries").select("query").distinct())
    return RQ.pending_calls(wanted, _responses(spark, base_dir))


def pending_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model calls still to be made for the requested filings that have tables, with earlier failures."""
    return _pending(spark, base_dir, _requested_passages(spark, base_dir))


def batch_request_files(spark: SparkSession, base_dir: str, model: str = "gpt-4o-mini", max_requests: int = 20, max_bytes: int = 50_000) -> DataFrame:
    """Write the pending calls as request files for an offline batch service; returns where each request stands.

    The limits per file are a provider's; the defaults make small files. Requests too large for any file are
    reported without a file name.
    """
    out = work_dir(spark, "batch_requests")
    passages = sinks.write_parquet_and_read_back(
        spark, _requested_passages(spark, base_dir).select("filing_id", "path", "passage"), f"{out}/passages"
    )
    lines = RF.request_lines(_pending(spark, base_dir, passages), RQ.filing_passages(passages), _responses(spark, base_dir), model)
    lines = sinks.write_parquet_and_read_back(spark, lines, f"{out}/lines")
    RF.write_request_files(lines, f"{out}/files", max_requests, max_bytes)
    return RF.request_places(lines, RF.read_request_files(spark, f"{out}/files"))


def _reports(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_REVIEW_THRESHOLD):
    validity, run = _enhanced(spark, base_dir, threshold)
    status, stats = runs.enhanced_reports(validity, _responses(spark, base_dir), run, threshold)
    return run, status, stats


def filing_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every staged filing, written as CSV and read back."""
    _, status, _ = _reports(spark, base_dir)
    return sinks.write_csv_and_read_back(spark, status, work_dir(spark, "filing_status"))


def filing_statistics(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_REVIEW_THRESHOLD) -> DataFrame:
    """Per-filing statistics, always written as CSV and read back."""
    _, _, stats = _reports(spark, base_dir, threshold)
    return sinks.write_csv_and_read_back(spark, stats, work_dir(spark, "filing_statistics"))


def extraction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run totals: filings attempted and with facts, fact rows overall and per pass, distinct keys."""
    run, status, _ = _reports(spark, base_dir)
    return R.extraction_summary(status, run.facts)


def success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, successful and failed filings of the run and the success percentage."""
    _, status, _ = _reports(spark, base_dir)
    return R.success_rate(status)


def confidence_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run-wide probability figures and the rows and share of each confidence band."""
    _, run = _enhanced(spark, base_dir)
    return R.confidence_distribution(run.facts)


def call_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pass: fact rows, mean probability and high-confidence rows."""
    _, run = _enhanced(spark, base_dir)
    return R.call_comparison(run.facts)


def throughput_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and total extraction seconds of successful filings and fact rows per second."""
    _, _, stats = _reports(spark, base_dir)
    return R.throughput_summary(stats)


def union_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts of the basic and enhanced runs stacked by column name, missing columns null."""
    basic = _basic(spark, base_dir)
    _, run = _enhanced(spark, base_dir)
    cols = [
        "filing_id", "query", "call_type", "statement", "year", "item", "value", "unit", "amount",
        "model_probability", "needs_review", "ticker", "file_year",
    ]
    both = runs.union_facts(basic, run.facts)
    return both.select(*cols)


def split_by_call(spark: SparkSession, base_dir: str, call_type: str = "refinement_call") -> DataFrame:
    """Export each pass of the enhanced run as CSV with a header; returns one pass, read back."""
    _, run = _enhanced(spark, base_dir)
    facts = sinks.write_parquet_and_read_back(spark, run.facts.select(
        "filing_id", "query", "call_type", "statement", "year", "item", "value", "model_probability"
    ), work_dir(spark, "facts_by_call"))
    written = {
        name: sinks.write_csv_and_read_back(spark, facts.where(F.col("call_type") == name), work_dir(spark, f"facts_{name}"))
        for name in ("initial_call", "refinement_call")
    }
    return written[call_type]


def restatement_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items whose amount for one year differs between two filings of the same company."""
    facts = _basic(spark, base_dir)
    return R.restatement_check(facts)


def facts_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated newest facts after merging the basic run in two batches and re-merging one."""
    basic = _basic(spark, base_dir)
    facts = sinks.write_parquet_and_read_back(spark, basic, work_dir(spark, "basic_facts"))
    table = CuratedFacts(spark, work_dir(spark, "curated_facts"))
    year4 = P.year4(P.folder_part(F.element_at(F.split("filing_id", "/"), -1), 2))
    newer = facts.where(year4 >= 2000)
    older = facts.where(~(year4 >= 2000) | year4.isNull())
    table.upsert(newer, stored=True)
    table.upsert(older, stored=True)
    table.upsert(newer, stored=True)
    return table.read()


def enhanced_facts(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_REVIEW_THRESHOLD) -> DataFrame:
    """The enhanced run's fact rows without writing any output."""
    _, run = _enhanced(spark, base_dir, threshold, with_file_index=True)
    return run.facts


def filing_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number, form, registrant and filing date from each filing's own header."""
    return CAT.filing_headers(_t(spark, base_dir, "submissions"))


def submission_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report, exhibits and attachments that each submission file bundles, one row each."""
    return CAT.submission_documents(_t(spark, base_dir, "submissions"))


def titled_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tables that stand under a stored query's title."""
    ship_package(spark)
    return TB.titled_tables(_t(spark, base_dir, "submissions"), _t(spark, base_dir, "extraction_queries"))


# --- trust and history ---------------------------------------------------------------

def _traced(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_REVIEW_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """Enhanced facts and their sources; facts and the index of table numbers are stored once."""
    _, run = _enhanced(spark, base_dir, threshold)
    facts = sinks.write_parquet_and_read_back(spark, run.facts, work_dir(spark, "traced_facts"))
    numbers = TR.table_numbers(_docs(spark, base_dir, complete_only=True))
    return facts, TR.fact_sources(facts, sinks.write_parquet_and_read_back(spark, numbers, work_dir(spark, "table_numbers")))


def fact_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every extracted figure with the tables of its filing that hold it; none means it may be invented."""
    return _traced(spark, base_dir)[1]


def confidence_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pass and confidence level, the share of extracted figures that stand in the filing."""
    return TR.confidence_calibration(_traced(spark, base_dir)[1])


def review_list(spark: SparkSession, base_dir: str, threshold: float = DEFAULT_REVIEW_THRESHOLD) -> DataFrame:
    """Extracted figures that a person should check, with the reasons."""
    return TR.review_list(*_traced(spark, base_dir, threshold))


def fact_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reported version of each company figure with the days on which it was the latest known."""
    _, run = _enhanced(spark, base_dir)
    dates = H.filing_dates(CAT.filing_headers(_t(spark, base_dir, "submissions")))
    return H.fact_history(run.facts.where(F.col("call_type") == C.REFINEMENT), dates)


def year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of every company's line items against the year before, each at its latest reported amount."""
    return H.year_over_year(fact_history(spark, base_dir))


def _full_amounts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Enhanced facts in whole units and the stored contents of their tables, read by one parse."""
    ship_package(spark)
    _, run = _enhanced(spark, base_dir)
    docs = TB.markup_documents(_t(spark, base_dir, "submissions"), complete_folders_only=True, note=SC.SCALE_NOTE)
    contents = sinks.write_parquet_and_read_back(spark, SC.table_contents(docs), work_dir(spark, "table_contents"))
    return SC.full_amounts(run.facts, contents), contents


def full_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every extracted figure in whole currency units, and whether its unit contradicts the tables."""
    return _full_amounts(spark, base_dir)[0]


def company_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each company's statements: items in printed order with every year ever reported, in whole units."""
    amounts, contents = _full_amounts(spark, base_dir)
    dates = H.filing_dates(CAT.filing_headers(_t(spark, base_dir, "submissions")))
    return ST.company_statements(amounts.where(F.col("call_type") == C.REFINEMENT), dates, contents)


def harmonised_items(spark: SparkSession, base_dir: str, least_share: float = 0.7) -> DataFrame:
    """The common name of every line item that the companies' statements word in their own way."""
    facts = _basic(spark, base_dir)
    keys = facts.select("filing_id", "statement", "item", "year")
    return HM.harmonised_items(sinks.write_parquet_and_read_back(spark, keys, work_dir(spark, "listed_items")), least_share)


def accounting_checks(spark: SparkSession, base_dir: str, rules: Sequence[AC.Rule] = AC.RULES) -> DataFrame:
    """Whether each filing's refined figures add up as accounts must."""
    _, run = _enhanced(spark, base_dir)
    return AC.accounting_checks(run.facts.where(F.col("call_type") == C.REFINEMENT), rules)
