"""Importance resampling: draw the documents that look most like a target collection.

Texts are lower-cased (A-Z), everything between words becomes one space, and an overlapping
regular-expression scan walks the spans of one word, two words and so on, each counted in a
bucket by its CRC. A bucket gains what the target's share of it exceeds the corpus's share by, as
a logarithm; a document weighs the mean gain of its spans. Weights plus Gumbel noise, highest
first, are a draw without replacement in proportion to the exponential of the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.llm.storage import stored

SPANS = "doc_id long, n_words long, buckets binary"
WEIGHTS = "doc_id long, n_words long, n_features long, weight long"
# Letters, digits and every byte of a character beyond ASCII stay; the rest separates words.
SEPARATED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def span_patterns(most_words: int) -> list[regex.Pattern]:
    """Patterns of one to ``most_words`` whole words of a text with single spaces, for overlapped scans."""
    return [regex.compile(rb"(?<![^ ])[^ ]++" + rb" [^ ]++" * more + rb"(?![^ ])") for more in range(most_words)]


def span_buckets(text: str | None, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each of its spans."""
    spaced = b" ".join((text or "").encode("utf-8", "surrogatepass").translate(SEPARATED).split())
    found = [
        np.fromiter((zlib.crc32(span[0]) % buckets for span in pattern.finditer(spaced, overlapped=True)), np.uint32)
        for pattern in patterns
    ]
    return len(found[0]), np.concatenate(found)


def scan_spans(docs: DataFrame, most_words: int, buckets: int) -> DataFrame:
    """Buckets of all spans of every text (columns ``doc_id``, ``text``), as packed 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = span_patterns(most_words)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [span_buckets(text.as_py(), patterns, buckets) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([b.tobytes() for _, b in found], pa.binary())],
                    names=["doc_id", "n_words", "buckets"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SPANS)


def bucket_totals(spans: DataFrame, buckets: int) -> np.ndarray:
    """How many spans of all rows lie in each bucket; a task sends one number per bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                totals += np.bincount(np.frombuffer(packed.as_buffer(), np.uint32), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(totals)], names=["bucket", "n"])

    rows = spans.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(buckets, np.int64)
    totals[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target share to corpus share per bucket, one added to every count, rounded down."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([
        math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def span_weights(spans: DataFrame, gains: np.ndarray) -> DataFrame:
    """Mean gain of each document's spans, rounded down; 0 for a document without any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(packed.as_buffer(), np.uint32) for packed in batch.column(2)]
            weights = [int(gains[b].sum()) // len(b) if len(b) else 0 for b in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(b) for b in found], pa.int64()), pa.array(weights, pa.int64())],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    return spans.mapInArrow(run, WEIGHTS)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate fixed by seed and id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def ranked_draw(scored: DataFrame, enters: Column, percent: int) -> DataFrame:
    """Add ``rank`` (1 is the highest ``score``, then the smallest ``doc_id``) to the drawn share of the entrants.

    Scores are whole numbers whose range follows from the formulas, not from the number of rows: at
    most some 90,000 values. Their counts tell how many rows stand ahead of each value, so only rows
    of equal score are ever sorted together.
    """
    levels = scored.filter(enters).groupBy("score").count().toArrow().sort_by([("score", "descending")])
    counts = levels.column("count").to_numpy()
    ahead = np.cumsum(counts) - counts
    drawn = int(counts.sum()) * percent // 100
    if not drawn:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    reached = levels.column("score").to_numpy()[ahead < drawn]
    offsets = scored.sparkSession.createDataFrame(
        pa.table({"score": reached, "ahead": ahead[ahead < drawn]})
    )
    among = Window.partitionBy("score").orderBy("doc_id")
    contender = enters & (F.col("score") >= F.lit(int(reached[-1])))
    place = F.col("ahead") + F.row_number().over(among)
    ranked = scored.filter(contender).join(F.broadcast(offsets), "score").withColumn("rank", F.when(place <= drawn, place)).drop("ahead")
    return ranked.unionByName(scored.filter(~contender).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, most_words: int = 2,
             buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Weight, score and rank of every document (columns ``doc_id``, ``text``) for a target (column ``text``).

    Documents of ``least_words`` or more take part in the draw of ``percent`` of them; the rest, and
    those not drawn, have a null rank. A null or empty text has no spans and weight 0. Repeated rows
    count and take part as often as they occur; a null id draws noise like an empty one. An empty
    table gives an empty result, an empty target equal shares. Other columns are not read.
    """
    spans = stored(scan_spans(docs, most_words, buckets), "spans")
    wanted = bucket_totals(scan_spans(target.select(F.lit(0).alias("doc_id"), "text"), most_words, buckets), buckets)
    weighed = stored(span_weights(spans, bucket_gains(bucket_totals(spans, buckets), wanted)), "weights")
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    return ranked_draw(scored, F.col("n_words") >= least_words, percent).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
