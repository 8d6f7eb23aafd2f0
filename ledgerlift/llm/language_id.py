"""Language identification by cross-parsing against suffix automata.

For each language a suffix automaton holds labelled text. A text is parsed into the longest
phrases that occur in that text; the language that needs the fewest phrases per letter wins.
Parsing restarts at each word, so a word always parses alike; tasks parse each new word once, many at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.llm.words import small_batches

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
RESULT = "doc_id long, lang_pred string, score double, n_letters long, phrases_per_letter double"
UNKNOWN = "und"


class SuffixAutomaton:
    """All substrings of a text; ``links[state]`` maps a next character to a state."""

    def __init__(self, text: str):
        self.links: list[dict[str, int]] = [{}]
        length, parent = [0], [-1]
        last = 0
        for char in text:
            now = len(length)
            length.append(length[last] + 1)
            parent.append(0)
            self.links.append({})
            state = last
            while state >= 0 and char not in self.links[state]:
                self.links[state][char] = now
                state = parent[state]
            if state >= 0:
                target = self.links[state][char]
                if length[state] + 1 == length[target]:
                    parent[now] = target
                else:
                    copy = len(length)
                    length.append(length[state] + 1)
                    parent.append(parent[target])
                    self.links.append(dict(self.links[target]))
                    while state >= 0 and self.links[state].get(char) == target:
                        self.links[state][char] = copy
                        state = parent[state]
                    parent[target] = parent[now] = copy
            last = now

    def phrases(self, text: str) -> int:
        """Number of phrases when each is the longest that occurs in the automaton's text."""
        count, state, links = 0, 0, self.links
        for char in text:
            following = links[state].get(char)
            if following is None:
                count += 1
                following = links[0].get(char, 0)
            state = following
        return count + 1


class PhraseCounter:
    """Counts the phrases of many words at once, by the transitions of an automaton as a sorted table.

    Words longer than ``long_word`` are parsed one by one instead, as each letter costs a step.
    """

    def __init__(self, automaton: SuffixAutomaton, long_word: int = 1000):
        self.automaton, self.long_word = automaton, long_word
        moves = [(state << 21 | ord(char), target) for state, links in enumerate(automaton.links) for char, target in links.items()]
        table = np.array(sorted(moves) or [(-1, 0)], np.int64)
        self.keys, self.targets = table[:, 0].copy(), table[:, 1].copy()

    def follow(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next state for each key of state and character, and whether there is one."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return np.where(known, self.targets[at], 0), known

    def phrases(self, words: list[str]) -> np.ndarray:
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        counts = np.ones(len(words), np.int64)
        for k in np.flatnonzero(lengths > self.long_word):
            counts[k] = self.automaton.phrases(f" {words[k]} ")
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] <= self.long_word]
        lengths = lengths[order]
        letters = np.frombuffer("".join(f" {words[k]} " for k in order).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        starts, states, found = np.cumsum(lengths) - lengths, np.zeros(len(order), np.int64), np.ones(len(order), np.int64)
        for step in range(int(lengths.max(initial=0))):
            active = int(np.searchsorted(-lengths, -step))  # words with a letter at this step
            char = letters[starts[:active] + step]
            following, known = self.follow(states[:active] << 21 | char)
            ended = np.flatnonzero(~known)
            found[ended] += 1
            following[ended] = self.follow(char[ended])[0]
            states[:active] = following
        counts[order] = found
        return counts


class WordParses:
    """Phrases that words need in each language, remembered for about ``most`` words."""

    def __init__(self, samples: dict[str, str], most: int = 1_000_000):
        self.counters = [PhraseCounter(SuffixAutomaton(text)) for text in samples.values()]
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.counts = np.zeros((0, len(self.counters)), np.int32)

    def totals(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        """Phrases per language of each text, given as words."""
        words = set().union(*texts)
        new = sorted(w for w in words if w not in self.rows)
        if new and len(self.rows) + len(new) > self.most:
            self.forget()
            new = sorted(words)
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.counts = np.concatenate([self.counts, np.column_stack([c.phrases(new) for c in self.counters]).astype(np.int32)])
        for text in texts:
            yield self.counts[np.fromiter(map(self.rows.__getitem__, text), np.int64, len(text))].sum(axis=0, dtype=np.int64)


def letter_words(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def learn_languages(docs: DataFrame, learn_from: Column, docs_per_language: int = 120,
                    chars_per_language: int = 60_000) -> dict[str, str]:
    """Labelled text per language, for the automata: words, the most frequent first.

    A bounded sample serves. Of the distinct texts with a language that ``learn_from`` admits, it
    takes the ``docs_per_language`` first by hash, whole, and of their distinct words as many as
    ``chars_per_language`` characters hold.
    """
    labelled = docs.filter(learn_from & F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        "lang", F.xxhash64("text").alias("draw"), "text"
    )
    order = Window.partitionBy("lang").orderBy("draw")
    distinct = labelled.select("lang", "draw").distinct()
    drawn = distinct.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= docs_per_language)
    draws = sorted({row["draw"] for row in drawn.collect()})
    counts: dict[str, Counter] = {}
    for row in labelled.filter(F.col("draw").isin(draws)).dropDuplicates(["lang", "draw"]).toLocalIterator():
        counts.setdefault(row["lang"], Counter()).update(letter_words(row["text"]))
    samples = {}
    for lang in sorted(counts):
        words = sorted(counts[lang], key=lambda w: (-counts[lang][w], w))
        samples[lang] = " ".join(["", *words])[:chars_per_language] + " "
    return {lang: text for lang, text in samples.items() if text.strip()}


def identify(texts: pa.Array, names: list[str], parses: WordParses, at_once: int = 256) -> Iterator[tuple]:
    """(language, score, letters, phrases per letter) of each text."""
    for start in range(0, len(texts), at_once):
        group = [letter_words(text.as_py()) for text in texts[start : start + at_once]]
        for words, totals in zip(group, parses.totals(group) if names else group):
            letters = sum(map(len, words))
            if not words or not names:
                yield UNKNOWN, 0.0, letters, None
                continue
            rates = totals / (letters + len(words))
            best = int(np.argmin(rates))
            weights = np.exp((rates[best] - rates) * min(letters, 400) / 4)
            yield names[best], float(1 / weights.sum()), letters, float(rates[best])


def detect_language(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """Language of every document (columns ``doc_id``, ``text``).

    ``score`` is near 1 if no other language parses the text about as well. Texts that are null
    or have no letter get ``und`` and score 0; ties go to the first language by name. Repeated
    rows give repeated results; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parses = WordParses(samples)
        for batch in batches:
            found = list(identify(batch.column(1), list(samples), parses))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64()),
                 pa.array([x[2] for x in found], pa.int64()), pa.array([x[3] for x in found], pa.float64())],
                names=[c.split()[0] for c in RESULT.split(", ")],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, RESULT)


def keep_known_languages(docs: DataFrame, samples: dict[str, str], most_phrases_per_letter: float = 0.6) -> DataFrame:
    """The documents whose text parses as one of the languages, with all their columns.

    Texts without letters go, and so do texts that no language parses better than a random string
    of letters (more than ``most_phrases_per_letter``).
    """
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parses = WordParses(samples)
        for batch in small_batches(batches):
            found = identify(batch.column(at), list(samples), parses)
            yield batch.filter(pa.array([x[0] != UNKNOWN and x[3] <= most_phrases_per_letter for x in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
