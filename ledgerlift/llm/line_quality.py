"""Line-first quality rules.

Every line is judged on its own for shouting, symbol runs, navigation bars, repetition and
page boilerplate. Failing lines are removed, and a document that loses too much of its text
goes as a whole. Two counts over the whole text reject documents outright: too few words, and
too large a share of words in passages that repeat.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.words import WordHashes, shingles, small_batches

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
BOILERPLATE = re.compile(
    r"accept (all )?cookies|cookie (policy|settings)|enable javascript|javascript is (disabled|required)"
    r"|subscribe to our newsletter|sign up for our newsletter|share (this|on) (facebook|twitter|post|article)"
    r"|click here to|skip to (main )?content|back to top|terms of (use|service) .{0,20}privacy policy|log ?in .{0,9}sign ?up",
    re.IGNORECASE,
)
PUNCTUATION_RUN = re.compile(r"([!?*#$%&=~^_+-])\1+(?=[\s.,;:]|$)")
RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_bad_lines long, lost_share double"
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are per word of a line unless named otherwise."""

    least_words: int = 10
    window: int = 5
    most_repeated_percent: int = 20
    most_symbols: float = 0.3
    most_runs: float = 0.3
    most_capitals: float = 0.7
    most_same_neighbours: float = 0.5
    boilerplate_words: int = 25
    most_lost: float = 0.4

    def line_fails(self, line: str) -> bool:
        """Whether one line with at least one word breaks a rule."""
        words = line.split()
        count = max(1, len(words))
        if sum(map(line.count, SYMBOLS)) > self.most_symbols * count and count > 2:
            return True
        if count <= self.boilerplate_words and BOILERPLATE.search(line):
            return True
        if count < 5:
            return False
        if sum(map(str.isupper, words)) > self.most_capitals * count:
            return True
        if any(a + a in line for a in "!?*=~_+") and len(PUNCTUATION_RUN.findall(line)) > self.most_runs * count:
            return True
        return sum(a == b for a, b in zip(words, words[1:])) > self.most_same_neighbours * count


def repeated_words(hashes: np.ndarray, window: int) -> int:
    """Words inside windows of ``window`` words that occur twice or more in the text."""
    if len(hashes) <= window:
        return 0
    _, place, times = np.unique(shingles(hashes, window), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[place] > 1)
    if not len(starts):
        return 0
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def judge(text: str | None, rules: LineRules, known: WordHashes) -> tuple[tuple, str | None]:
    """The figures of one text in the order of ``RESULT`` without doc_id, and its cleaned text."""
    text_now = text or ""
    hashes = known.of(text_now.encode("utf-8", "surrogatepass").split())
    n_words = len(hashes)
    n_chars = len(text_now) - sum(map(text_now.count, SPACE))
    n_repeat = repeated_words(hashes, rules.window)
    seen: set[str] = set()
    good, lost, bad, twice = [], 0, 0, 0
    for line in text_now.split("\n"):
        stripped = line.strip(SPACE)
        if stripped:
            twice += line in seen
            seen.add(line)
            if rules.line_fails(line):
                bad += 1
                lost += len(stripped)
                continue
        good.append(line)
    share = lost / max(1, lost + sum(map(len, good)))
    failed = n_words < rules.least_words or 100 * n_repeat > rules.most_repeated_percent * n_words
    kept = not failed and share <= rules.most_lost
    figures = (n_words, n_chars, sum(map(text_now.count, SYMBOLS)), twice, n_repeat, failed, kept, bad, share)
    return figures, "\n".join(good) if bad else text


def quality_report(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row of figures and a verdict per document (columns ``doc_id``, ``text``).

    A null or empty text has no words and fails. Repeated rows give repeated results, an empty
    table an empty one; a null ``doc_id`` is passed on. Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            rows = [judge(text.as_py(), rules, known)[0] for text in batch.column(1)]
            columns = [batch.column(0), *([r[k] for r in rows] for k in range(9))]
            kinds = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) if isinstance(c, list) else c.cast(k) for c, k in zip(columns, kinds)],
                names=[c.split()[0] for c in RESULT.split(", ")],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, RESULT)


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, without their failing lines, and with all their columns.

    ``n_chars``, if there is one, follows the new text. A document without failing lines stays
    as it is. Null and empty texts go; repeated rows are judged alike.
    """
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        at = names.index("text")
        for batch in small_batches(batches):
            judged = [judge(text.as_py(), rules, known) for text in batch.column(at)]
            keep = pa.array([figures[6] for figures, _ in judged], pa.bool_())
            columns = batch.columns
            columns[at] = pa.array([text for _, text in judged], batch.schema.field(at).type)
            if "n_chars" in names:
                k = names.index("n_chars")
                columns[k] = pa.array(
                    [len(text or "") if figures[7] else old.as_py() for (figures, text), old in zip(judged, columns[k])],
                    batch.schema.field(k).type,
                )
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(keep)

    return docs.mapInArrow(run, docs.schema)
