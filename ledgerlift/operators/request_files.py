"""Request files for a model provider's offline batch service.

Each line is one JSON request. Files have a limit of requests and of bytes. Requests are laid end to end in slices; file
borders lie at multiples of either limit, and a request that crosses a border of bytes gets a file of its own. So every
file keeps both limits without any task seeing more than its slice, and there are at most four times as many files as
the larger of the two limits asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlift.operators.calls import INITIAL
from ledgerlift.operators.requests import current_initial_answers, initial_prompt, refinement_prompt

FILES_PER_SLICE = 4
REQUEST_KEY = ["filing_id", "query", "call_type"]


def request_lines(pending: DataFrame, passages: DataFrame, responses: DataFrame, model: str) -> DataFrame:
    """The JSON line of every pending call: filing_id, query, call_type, custom_id, line_text, n_bytes.

    ``pending`` is ``requests.pending_calls`` output; ``passages`` has one row of filing_id and passage per filing. ``custom_id``
    is a digest of filing, query and pass, so a call keeps its id from run to run. ``n_bytes`` includes the line end.
    """
    answers = current_initial_answers(responses).select("filing_id", "query", "response_text")
    calls = pending.select("filing_id", "query", F.col("next_call").alias("call_type")).join(answers, ["filing_id", "query"], "left").join(
        passages.select("filing_id", "passage"), "filing_id"
    )
    query, passage = F.col("query"), F.col("passage")
    prompt = F.when(F.col("call_type") == INITIAL, initial_prompt(query, passage, "flat")).otherwise(
        refinement_prompt(query, passage, F.col("response_text"))
    )
    line = F.to_json(F.struct(
        "custom_id", F.lit(model).alias("model"), F.lit(0).alias("temperature"), F.lit(True).alias("logprobs"), prompt.alias("prompt")
    ))
    identified = calls.withColumn("custom_id", F.sha2(F.to_json(F.array(*REQUEST_KEY)), 256)).withColumn("line_text", line)
    return identified.select(*REQUEST_KEY, "custom_id", "line_text", (F.octet_length("line_text") + 1).cast("bigint").alias("n_bytes"))


def write_request_files(lines: DataFrame, path: str, max_requests: int, max_bytes: int) -> None:
    """Write the lines that fit into a file as text files below ``path``, one folder each.

    ``lines`` is a stored ``request_lines`` result.
    """
    fitting = lines.where(F.col("n_bytes") <= max_bytes)
    size = fitting.agg(F.count(F.lit(1)).alias("requests"), F.sum("n_bytes").alias("bytes")).first()
    least_files = max(-(-size["requests"] // max_requests), -(-(size["bytes"] or 0) // max_bytes))
    slices = max(1, least_files // FILES_PER_SLICE)
    before = Window.partitionBy("slice").orderBy("custom_id").rowsBetween(Window.unboundedPreceding, -1)
    # Sizes are laid out without the texts, which join their file number afterwards.
    laid = fitting.select("custom_id", "n_bytes", F.pmod(F.xxhash64("custom_id"), F.lit(slices)).alias("slice")).select(
        "custom_id", "slice", "n_bytes", F.coalesce(F.sum("n_bytes").over(before), F.lit(0)).alias("start"), F.count(F.lit(1)).over(before).alias("rank")
    )
    first, last = F.floor(F.col("start") / max_bytes), F.floor((F.col("start") + F.col("n_bytes") - 1) / max_bytes)
    file = F.concat_ws("-", "slice", F.floor(F.col("rank") / max_requests), first, F.when(first != last, F.lit("border")))
    placed = fitting.join(laid.select("custom_id", file.alias("file")), "custom_id")
    placed.select("line_text", "file").repartition("file").write.mode("overwrite").partitionBy("file").text(path)


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the request files: custom_id, file_name (below ``path``), line from 1, n_bytes with the line end."""
    files = spark.read.schema("value string").text(path, wholetext=True).select(
        "value", F.regexp_extract("_metadata.file_path", "([^/]+/[^/]+)$", 1).alias("file_name")
    )
    lines = files.select("file_name", F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("pos", "text"))
    return lines.select(
        F.get_json_object("text", "$.custom_id").alias("custom_id"), "file_name", (F.col("pos") + 1).alias("line"),
        (F.octet_length("text") + 1).cast("bigint").alias("n_bytes"),
    )


def request_places(lines: DataFrame, written: DataFrame) -> DataFrame:
    """Where each request stands; one that no file could take has only its size."""
    read = written.withColumnRenamed("n_bytes", "read_bytes")
    return lines.select(*REQUEST_KEY, "custom_id", "n_bytes").join(read, "custom_id", "left").select(
        *REQUEST_KEY, "custom_id", "file_name", "line", F.coalesce("read_bytes", "n_bytes").alias("n_bytes")
    )
