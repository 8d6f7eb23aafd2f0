"""A bigram language model by deleted interpolation, counted and applied at corpus scale.

The probability of a word after another mixes three estimates: how often it follows that word,
how often it occurs at all, and an equal share for every word. The mixture depends on how often the
context word was seen. Its weights come from expectation-maximisation over all training documents,
each judged by counts that leave it out.

Counts never meet in one place. Documents form chunks; each chunk asks for the counts of its own
distinct words and word pairs, ranges of hashed keys add up what all chunks report and answer each in
the order of its question. Chunks and ranges both grow with the corpus, so they don't all speak to each
other: questions pass through levels, as in a radix exchange. Each level merges the questions of a few
neighbours and cuts the keys into finer ranges, and the answers go back the same way. So every
chunk adds the same number of messages to each level.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.storage import stored
from ledgerlift.llm.words import GOLDEN, lower_words, mix

CHUNKS = "n_tokens long, n_train long, doc_ids binary, missing binary, train binary, lengths binary, words binary, tokens binary"
REQUESTS = "node long, sender long, pairs boolean, keys binary, counts binary"
ANSWERS = "node long, sender long, pairs boolean, totals binary, types long"
COUNTED = "doc_ids binary, missing binary, train binary, lengths binary, word_counts binary, pair_counts binary, cells array<long>, times array<long>"
RESULT = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
KEY_BITS = 56
BUCKETS, PAIR_STEPS, WORD_STEPS = 34, 130, 162
# Weights (pair, word, equal share) of contexts on which no training document has data.
DEFAULT = (0.5, 0.4, 0.1)


def pack(values: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=3).compress(planes.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_counts(counts: np.ndarray) -> bytes:
    """Compress counts as their distinct values and each one's rank among these; ranks take fewer bytes."""
    values, ranks = np.unique(counts, return_inverse=True)
    table = pack(values)
    return len(table).to_bytes(8, "little") + table + pack(ranks.astype(np.uint32))


def unpack_counts(data: bytes) -> np.ndarray:
    end = 8 + int.from_bytes(data[:8], "little")
    return unpack(data[8:end], np.uint64)[unpack(data[end:], np.uint32)]


class Numbering(dict):
    """Numbers words in order of appearance; 0 is the end of a document."""

    def __init__(self):
        super().__init__({b"": 0})

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def chunk_rows(batches: Iterator[pa.RecordBatch], most_tokens: int) -> Iterator[pa.RecordBatch]:
    """Gather (doc_id, text, learn) rows into chunks of about ``most_tokens`` tokens."""
    def close() -> pa.RecordBatch:
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) >> 64 - KEY_BITS for w in numbers), np.uint64, len(numbers))
        train, sizes = np.array(learned, np.uint8), np.array([len(t) for t in tokens], np.uint32)
        row = dict(
            n_tokens=int(sizes.sum()), n_train=int(sizes[train > 0].sum()),
            doc_ids=pack(np.array([i or 0 for i in ids], np.int64)), missing=pack(np.array([i is None for i in ids], np.uint8)),
            train=pack(train), lengths=pack(sizes), words=pack(hashes), tokens=pack(np.concatenate(tokens)),
        )
        kinds = [pa.int64()] * 2 + [pa.binary()] * 6
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))

    numbers, ids, learned, tokens, size = Numbering(), [], [], [], 0
    for batch in batches:
        for doc_id, text, learn in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            words = lower_words(text.as_py())
            words.append(b"")
            ids.append(doc_id)
            learned.append(bool(learn))
            tokens.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            size += len(words)
            if size >= most_tokens:
                yield close()
                numbers, ids, learned, tokens, size = Numbering(), [], [], [], 0
    if ids:
        yield close()


def contexts(tokens: np.ndarray) -> np.ndarray:
    """The word before each token; the end of a document stands before the next one's first word."""
    return np.concatenate((np.zeros(1, tokens.dtype), tokens[:-1]))


def pair_keys(hashes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(hashes[contexts(tokens)] * GOLDEN + hashes[tokens]) >> np.uint64(64 - KEY_BITS)


def word_keys(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes) >> np.uint64(64 - KEY_BITS)


def requests(keys: np.ndarray, counts: np.ndarray, sender: int, place: int, pairs: bool, range_bits: int) -> pa.RecordBatch:
    """Sorted keys with their counts, cut into ranges by their first ``range_bits`` bits, one row per range.

    ``place`` is the sender's position among all chunks. A node stands for the chunks that share the bits
    of the place above ``range_bits``, and for one range of keys.
    """
    ranges = (keys >> np.uint64(KEY_BITS - range_bits)).astype(np.int64)
    edges = np.flatnonzero(np.diff(ranges, prepend=-1, append=-1))
    neighbours = place >> range_bits << range_bits
    rows = [
        ((neighbours | int(ranges[a])) * 2 + pairs, sender, pairs, pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(counts[a:b].astype(np.uint64)))
        for a, b in zip(edges, edges[1:])
    ]
    kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=[c.split()[0] for c in REQUESTS.split(", ")])


def ask(batches: Iterator[pa.RecordBatch], place_bits: int, range_bits: int) -> Iterator[pa.RecordBatch]:
    """The distinct keys of each chunk with its own training counts, cut into ranges of keys."""
    for batch in batches:
        for chunk, train, lengths, words, tokens in zip(*(column.to_pylist() for column in batch.columns)):
            tokens, hashes = unpack(tokens, np.uint32), unpack(words, np.uint64)
            weights = np.repeat(unpack(train, np.uint8), unpack(lengths, np.uint32)).astype(np.float64)
            place = int(mix(np.array([chunk], np.uint64))[0]) >> 64 - place_bits
            keys, index = np.unique(word_keys(hashes), return_inverse=True)
            yield requests(keys, np.bincount(index, np.bincount(tokens, weights, len(hashes)), len(keys)), chunk, place, False, range_bits)
            keys, index = np.unique(pair_keys(hashes, tokens), return_inverse=True)
            yield requests(keys, np.bincount(index, weights, len(keys)), chunk, place, True, range_bits)


def merged(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of one node's requests, their summed counts, each requested key's index, and the end of each request."""
    keys = [np.cumsum(unpack(k.as_py(), np.uint64)) for k in asked.column("keys")]
    counts = [unpack(c.as_py(), np.uint64) for c in asked.column("counts")]
    found, index = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(index, np.concatenate(counts)), index, np.cumsum([len(k) for k in keys])


def pass_on(range_bits: int) -> Callable[[pa.Table], pa.Table]:
    """A function that merges one node's requests into its own to the next level."""
    def merge(asked: pa.Table) -> pa.Table:
        node, pairs = asked.column("node")[0].as_py(), asked.column("pairs")[0].as_py()
        keys, counts, _, _ = merged(asked)
        return pa.Table.from_batches([requests(keys, counts, node, node >> 1, pairs, range_bits)])

    return merge


def replies(asked: pa.Table, totals: np.ndarray, index: np.ndarray, ends: np.ndarray) -> pa.Table:
    types = np.zeros(len(ends), np.int64)
    types[0] = np.count_nonzero(totals)
    return pa.table({
        "node": asked.column("node"), "sender": asked.column("sender"), "pairs": asked.column("pairs"),
        "totals": pa.array([pack(r) for r in np.split(totals[index], ends[:-1])], pa.binary()), "types": types,
    })


def answer(asked: pa.Table) -> pa.Table:
    """Total counts over all chunks for one range of keys, in the order in which each sender asked."""
    _, totals, index, ends = merged(asked)
    return replies(asked, totals.astype(np.uint64), index, ends)


def pass_back(asked: pa.Table, answers: pa.Table) -> pa.Table:
    """The next level's answers to a node, dealt to those who asked it."""
    _, _, index, ends = merged(asked)
    return replies(asked, np.concatenate([unpack(t.as_py(), np.uint64) for t in answers.sort_by("node").column("totals")]), index, ends)


def corpus_counts(chunks: DataFrame, place_bits: int, level_bits: int) -> tuple[DataFrame, int]:
    """Corpus-wide counts of every chunk's keys (``ANSWERS``, the sender being the chunk), and the number of distinct training words.

    There are about 2 ** ``place_bits`` ranges of keys; each level tells 2 ** ``level_bits`` of them apart.
    """
    levels = [*range(level_bits, place_bits, level_bits), place_bits]
    columns = chunks.select("chunk", "train", "lengths", "words", "tokens")
    asked = [columns.mapInArrow(lambda batches: ask(batches, place_bits, levels[0]), REQUESTS)]
    for bits in levels[1:]:
        asked[-1] = stored(asked[-1], "requests")
        asked.append(asked[-1].groupBy("node").applyInArrow(pass_on(bits), REQUESTS))
    answers = stored(asked.pop().groupBy("node").applyInArrow(answer, ANSWERS), "counts")
    # Only here does every key stand in one node.
    n_types = answers.filter("not pairs").agg(F.sum("types")).first()[0] or 0
    while asked:
        answers = stored(asked.pop().groupBy("node").cogroup(answers.groupBy("sender")).applyInArrow(pass_back, ANSWERS), "counts")
    return answers, n_types


def own_counts(values: np.ndarray, document: np.ndarray) -> np.ndarray:
    """How often each token's value occurs in its own document."""
    _, place, times = np.unique(document * (int(values.max()) + 1) + values, return_inverse=True, return_counts=True)
    return times[place]


def steps(probability: np.ndarray, most: int) -> np.ndarray:
    """Quarter-octave steps below 1; ``most`` - 1 stands for zero."""
    found = np.full(len(probability), most - 1, np.int64)
    seen = probability > 0
    found[seen] = np.minimum(np.rint(-4 * np.log2(probability[seen])), most - 2)
    return found


def bucket_of(context_counts: np.ndarray) -> np.ndarray:
    """0 for unseen contexts, then one bucket per doubling."""
    return np.where(context_counts > 0, 1 + np.log2(np.maximum(context_counts, 1)).astype(np.int64), 0)


def count_chunk(chunk: pa.Table, answers: pa.Table, n_train: int) -> pa.Table:
    """Counts of every token of a chunk, and what its training documents say about the weights."""
    row = {name: chunk.column(name)[0].as_py() for name in ("doc_ids", "missing", "train", "lengths", "words", "tokens")}
    tokens, hashes = unpack(row["tokens"], np.uint32), unpack(row["words"], np.uint64)
    lengths, train = unpack(row["lengths"], np.uint32).astype(np.int64), unpack(row["train"], np.uint8) > 0
    answers = answers.sort_by("node")
    totals = {
        pairs: np.concatenate([unpack(t.as_py(), np.uint64) for t, p in zip(answers.column("totals"), answers.column("pairs").to_pylist()) if p == pairs])
        for pairs in (False, True)
    }
    words = totals[False][np.unique(word_keys(hashes), return_inverse=True)[1]][tokens]
    place = np.unique(pair_keys(hashes, tokens), return_inverse=True)[1]
    pairs = totals[True][place]
    document = np.repeat(np.arange(len(lengths)), lengths)
    used = train[document]
    cells = times = np.empty(0, np.int64)
    if used.any():
        first = np.cumsum(lengths) - lengths
        own_word, own_pair = own_counts(tokens[used].astype(np.int64), document[used]), own_counts(place[used], document[used])
        starts = np.isin(np.flatnonzero(used), first)
        own_context = np.where(starts, 1, np.concatenate(([1], own_word[:-1])))
        context = contexts_counts(words, first)[used].astype(np.int64) - own_context
        pair_rate = np.where(context > 0, (pairs[used] - own_pair) / np.maximum(context, 1), 0)
        word_rate = (words[used] - own_word) / np.maximum(n_train - lengths[document[used]], 1)
        cell = (bucket_of(context) * PAIR_STEPS + steps(pair_rate, PAIR_STEPS)) * WORD_STEPS + steps(word_rate, WORD_STEPS)
        cells, times = np.unique(cell, return_counts=True)
    return pa.table({
        **{name: pa.array([row[name]], pa.binary()) for name in ("doc_ids", "missing", "train", "lengths")},
        "word_counts": pa.array([pack_counts(words)], pa.binary()), "pair_counts": pa.array([pack_counts(pairs)], pa.binary()),
        "cells": pa.array([cells], pa.list_(pa.int64())), "times": pa.array([times], pa.list_(pa.int64())),
    })


def contexts_counts(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Count of the word before each token; before a first word stands an end of document."""
    before = np.concatenate((words[-1:], words[:-1]))
    before[first] = words[-1]  # the last token of a chunk is an end
    return before


def learn_weights(cells: np.ndarray, times: np.ndarray, n_types: int, rounds: int = 60) -> np.ndarray:
    """Expectation-maximisation of the weights of each context bucket over binned estimates."""
    weights = np.tile(np.array(DEFAULT), (BUCKETS, 1))
    weights[0] = (0, 1 - DEFAULT[2], DEFAULT[2])
    if not len(cells):
        return weights
    bucket, rest = np.divmod(cells, PAIR_STEPS * WORD_STEPS)
    rates = [np.where(s == most - 1, 0, 2.0 ** (-s / 4)) for s, most in zip(np.divmod(rest, WORD_STEPS), (PAIR_STEPS, WORD_STEPS))]
    parts = np.column_stack([*rates, np.full(len(cells), 1 / (n_types + 1))])
    for _ in range(rounds):
        share = parts * weights[bucket]
        share *= (times / share.sum(axis=1))[:, None]
        summed = np.column_stack([np.bincount(bucket, share[:, k], BUCKETS) for k in range(3)])
        # A little of the defaults keeps every estimate possible.
        summed += np.where(np.arange(BUCKETS)[:, None] > 0, np.array(DEFAULT), np.array((0, 1 - DEFAULT[2], DEFAULT[2])))
        weights = summed / summed.sum(axis=1, keepdims=True)
    return weights


def language_model_scores(docs: DataFrame, learn_from: Column, chunk_tokens: int = 1_000_000, level_bits: int = 7) -> DataFrame:
    """Log10 probability of every document (columns ``doc_id``, ``text``) under a model of the corpus.

    The model learns from the rows that ``learn_from`` admits. Tokens are words without regard to A-Z
    case and one end per document, so a null or empty text has one token. ``base_score`` is the score of
    single-word counts with one added to each. Repeated rows count as often as they occur, an
    empty table gives an empty result; other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learn_from, F.lit(False)))
    gathered = rows.mapInArrow(lambda batches: chunk_rows(batches, chunk_tokens), CHUNKS)
    # The number is stored with its chunk, so chunks of equal rows stay apart and a repeated task finds the same number.
    chunks = stored(gathered.withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    size = chunks.agg(F.sum("n_tokens").alias("all"), F.sum("n_train").alias("train")).first()
    n_train, place_bits = size["train"] or 0, max(0, (size["all"] or 0) // (2 * chunk_tokens)).bit_length()
    answers, n_types = corpus_counts(chunks, place_bits, level_bits)
    counted = stored(
        chunks.groupBy("chunk").cogroup(answers.groupBy("sender")).applyInArrow(lambda c, a: count_chunk(c, a, n_train), COUNTED), "counted"
    )
    cells = (
        counted.select(F.explode(F.arrays_zip("cells", "times")).alias("x")).groupBy("x.cells").agg(F.sum("x.times").alias("times")).toArrow()
    )
    weights = learn_weights(cells.column("cells").to_numpy(), cells.column("times").to_numpy(), n_types)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, missing, train, lengths, words, pairs in zip(*(column.to_pylist() for column in batch.columns)):
                words, pairs, lengths = unpack_counts(words), unpack_counts(pairs), unpack(lengths, np.uint32).astype(np.int64)
                first = np.cumsum(lengths) - lengths
                context = contexts_counts(words, first)
                mixture = weights[bucket_of(context)] if n_train else np.array([[0, 0, 1.0]])
                chance = (
                    mixture[:, 0] * pairs / np.maximum(context, 1) + mixture[:, 1] * words / max(n_train, 1) + mixture[:, 2] / (n_types + 1)
                )
                base = np.log10((words + 1.0) / (n_train + n_types + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(unpack(ids, np.int64), mask=unpack(missing, np.uint8) > 0), pa.array(unpack(train, np.uint8) > 0), pa.array(lengths),
                     pa.array(np.add.reduceat((words > 0).astype(np.int64), first)), pa.array(np.full(len(lengths), n_train, np.int64)),
                     pa.array(np.add.reduceat(base, first)), pa.array(np.add.reduceat(np.log10(chance), first))],
                    names=[c.split()[0] for c in RESULT.split(", ")],
                )

    return counted.select("doc_ids", "missing", "train", "lengths", "word_counts", "pair_counts").mapInArrow(score, RESULT)
