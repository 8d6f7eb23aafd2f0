"""Alignment of two tokenizers over a corpus, with corpus-wide counts of the token pairs.

Both tokenizers cut the same bytes. Wherever a token of each ends, the two are linked, and the
tokens since the last such place form a group. How often two ids are linked in the whole corpus
tells which partner is usual.

Counting is external. A task spills its links as compressed runs of (pair, document, times)
records ordered by the second tokenizer's id and then the first's, so ranges of second ids lie
together. A heap merges the runs of one range pair by pair, a bounded number at a time, until one
count per pair is left; in that order the highest count of each second id is known as soon as its
pairs have passed. The counts then stream back over the runs to their documents.

Of two linked tokens one's bytes end the other's. There are thus no more pairs than the tokens of
both vocabularies have endings, whatever the corpus, and the merged counts fit in every task.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm import interpolated_lm
from ledgerlift.llm.bpe_tree import PATTERN
from ledgerlift.llm.storage import stored
from ledgerlift.llm.token_files import byte_letters

RUNS = (
    "doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, digests array<string>, "
    "pairs binary, links binary, holders binary, documents binary, times binary"
)
COUNTS = "range long, run long, pairs binary, links binary"
RESULT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)
RANGES, FAN_IN = 64, 64


def pack(values: np.ndarray) -> bytes:
    return interpolated_lm.pack(values) if len(values) else b""


def unpack(data: bytes, kind: type) -> np.ndarray:
    return interpolated_lm.unpack(data, kind) if data else np.empty(0, kind)


class FirstTokenizer:
    """Byte-level BPE of a ``tokenizers`` definition: ids of a text and the bytes of each id.

    Where ids are merge ranks, texts of Latin letters go through the faster rank encoder; its split
    pattern and the library's can differ only on letters that one of them does not know yet.
    """

    def __init__(self, definition: str):
        self.library = tokenizers.Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        config = json.loads(definition)
        special = {token["content"] for token in config.get("added_tokens", [])}
        letters = {letter: byte for byte, letter in byte_letters().items()}
        vocabulary = {k: i for k, i in self.library.get_vocab().items() if k not in special}
        self.bytes = [b""] * (max(self.library.get_vocab().values()) + 1)
        for token, k in vocabulary.items():
            self.bytes[k] = bytes(map(letters.__getitem__, token))
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in config["model"]["merges"]]
        by_rank = merged == sorted(merged) and config.get("normalizer") is None
        ranks = {self.bytes[k]: k for k in vocabulary.values()}
        self.ranks = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}) if by_rank else None

    def encode(self, text: str) -> list[int]:
        if self.ranks and max(text) < "ɐ":
            return self.ranks.encode_ordinary(text)
        return self.library.encode(text, add_special_tokens=False).ids


class SecondTokenizer:
    """A ``sentencepiece`` model, given as its file's bytes; it puts a space before each text itself."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [self._bytes(k) for k in range(self.library.get_piece_size())]

    def _bytes(self, k: int) -> bytes:
        piece = self.library.id_to_piece(k)
        if self.library.is_byte(k):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.library.is_control(k) or self.library.is_unknown(k) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self.library.encode(text)


class Aligner:
    """Groups and links of single texts."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = FirstTokenizer(definition), SecondTokenizer(model)
        self.lengths = [np.array([len(x) for x in side.bytes], np.int64) for side in (self.a, self.b)]
        # Digested text of an id: within its side, at the end of its side, at the end of its group.
        self.size = len(self.a.bytes)
        decimals = [[b"%d" % k for k in range(len(side.bytes))] for side in (self.a, self.b)]
        self.written = [d + end for side, last in zip(decimals, (b"|", b";")) for end in (b",", last) for d in side]

    def align(self, text: str | None) -> tuple[int, int, str, np.ndarray]:
        """Token counts, digest of the groups, and for each link ``second id * size + first id``."""
        nothing = 0, 0, "", np.empty(0, np.int64)
        if not text:
            return nothing
        spaced = " " + text
        data = spaced.encode()
        ids = self.a.encode(spaced), self.b.encode(text)
        if any(b"".join(map(side.bytes.__getitem__, found)) != data for side, found in zip((self.a, self.b), ids)):
            return nothing
        a, b = (np.array(x, np.int64) for x in ids)
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        place = np.searchsorted(ends_b, ends_a)
        last_a = np.flatnonzero(ends_b[place] == ends_a)
        last_b = place[last_a]
        return len(a), len(b), self._digest(a, b, last_a, last_b), b[last_b] * self.size + a[last_a]

    def _digest(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """SHA-256 of ``a1,a2|b1;a3|b2,b3``: both sides' ids group by group."""
        written_a, written_b = a.copy(), b + 2 * self.size
        written_a[last_a] += self.size
        written_b[last_b] += len(self.b.bytes)
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        first = np.empty(len(a) + len(b), bool)
        first[:] = np.repeat(np.tile([True, False], len(last_a)), np.column_stack([sizes_a, sizes_b]).ravel())
        order = np.empty(len(first), np.int64)
        order[first], order[~first] = written_a, written_b
        return hashlib.sha256(b"".join(map(self.written.__getitem__, order.tolist()))[:-1]).hexdigest()


def spill_runs(batches: Iterator[pa.RecordBatch], definition: str, model: bytes, most_links: int) -> Iterator[pa.RecordBatch]:
    """Align (doc_id, text) rows and write a run whenever ``most_links`` links have gathered."""
    def close() -> pa.RecordBatch:
        counts = [len(x) for x in links]
        records = np.concatenate(links) * len(links) + np.repeat(np.arange(len(links)), counts)
        records, times = np.unique(records, return_counts=True)
        pairs, documents = np.divmod(records, len(links))
        pairs, first, holders = np.unique(pairs, return_index=True, return_counts=True)
        total = np.add.reduceat(times, first) if len(first) else times
        arrays = [pa.array([[row[k] for row in rows]], pa.list_(kind)) for k, kind in enumerate([pa.int64()] * 4 + [pa.string()])]
        packed = [np.diff(pairs, prepend=0), total, holders, documents.astype(np.uint32), times.astype(np.uint32)]
        return pa.RecordBatch.from_arrays(
            arrays + [pa.array([pack(x)], pa.binary()) for x in packed], names=[c.split()[0] for c in RUNS.split(", ")]
        )

    aligner, rows, links, size = Aligner(definition, model), [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            n_a, n_b, digest, found = aligner.align(text.as_py())
            rows.append((doc_id, n_a, n_b, len(found), digest))
            links.append(found)
            size += len(found)
            if size >= most_links or len(rows) >= 100_000:
                yield close()
                rows, links, size = [], [], 0
    if rows:
        yield close()


def run_counts(batches: Iterator[pa.RecordBatch], second_ids: int, size: int) -> Iterator[pa.RecordBatch]:
    """Each run's links per pair, cut into ranges of second ids."""
    for batch in batches:
        for run, pairs, links in zip(*(column.to_pylist() for column in batch.columns)):
            pairs, links = np.cumsum(unpack(pairs, np.int64)), unpack(links, np.int64)
            ranges = pairs // size * RANGES // second_ids
            edges = np.flatnonzero(np.diff(ranges, prepend=-1, append=-1)).tolist()
            parts = [(int(ranges[i]), run, pack(np.diff(pairs[i:j], prepend=0)), pack(links[i:j])) for i, j in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("range", "run", "pairs", "links"), p)) for p in parts],
                pa.schema([("range", pa.int64()), ("run", pa.int64()), ("pairs", pa.binary()), ("links", pa.binary())]),
            )


def merged(runs: Iterable[Iterable[tuple[int, int]]]) -> Iterator[tuple[int, int]]:
    """(pair, links) of ordered runs in one order, each pair once."""
    for pair, found in groupby(heapq.merge(*runs), itemgetter(0)):
        yield pair, sum(links for _, links in found)


def merge_runs(rows: pa.Table) -> pa.Table:
    """One ordered run from all runs of a group."""
    runs = [
        zip(np.cumsum(unpack(p.as_py(), np.int64)).tolist(), unpack(n.as_py(), np.int64).tolist())
        for p, n in zip(rows.column("pairs"), rows.column("links"))
    ]
    total = np.array(list(merged(runs)), np.int64)
    return pa.table({
        "range": rows.column("range")[:1], "run": rows.column("run")[:1],
        "pairs": pa.array([pack(np.diff(total[:, 0], prepend=0))], pa.binary()), "links": pa.array([pack(total[:, 1])], pa.binary()),
    })


def pair_counts(runs: DataFrame, second_ids: int, size: int, fan_in: int = FAN_IN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All linked pairs in order, their links in the corpus, and whether no pair of the second id has more."""
    left = runs.count()
    parts = runs.select("run", "pairs", "links").mapInArrow(lambda batches: run_counts(batches, second_ids, size), COUNTS)
    while left > 1:
        left = -(-left // fan_in)
        group = F.pmod(F.xxhash64("run"), F.lit(left)) if left > 1 else F.lit(0)
        parts = parts.groupBy("range", group.alias("together")).applyInArrow(merge_runs, COUNTS)
    rows = parts.orderBy("range").select("pairs", "links").toArrow()
    pairs = np.concatenate([np.empty(0, np.int64), *(np.cumsum(unpack(p.as_py(), np.int64)) for p in rows.column("pairs"))])
    links = np.concatenate([np.empty(0, np.int64), *(unpack(n.as_py(), np.int64) for n in rows.column("links"))])
    _, first, partners = np.unique(pairs // size, return_index=True, return_counts=True)
    most = np.repeat(np.maximum.reduceat(links, first), partners) if len(first) else links
    return pairs, links, links == most


def align_tokenizers(docs: DataFrame, definition: str, model: bytes, most_links: int = 1_000_000) -> DataFrame:
    """Groups and links of two tokenizers for every document (columns ``doc_id``, ``text``).

    ``definition`` is the JSON of a byte-level BPE tokenizer, which gets a space and the text, and
    ``model`` a sentencepiece file that adds the space itself. ``n_best`` counts a document's links
    that no other partner of their second id exceeds in the corpus, ``count_sum`` adds up the corpus
    counts of its links. A null or empty text, and one whose tokens do not give back its bytes, has
    no tokens: zeros and an empty digest. Repeated rows count as often as they occur; an empty table
    gives an empty result. Other columns are not read.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    spilled = rows.mapInArrow(lambda batches: spill_runs(batches, definition, model, most_links), RUNS)
    runs = stored(spilled.withColumn("run", F.monotonically_increasing_id()), "runs")
    size, second_ids = len(FirstTokenizer(definition).bytes), len(SecondTokenizer(model).bytes)
    pairs, counts, best = pair_counts(runs, second_ids, size)

    def give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                doc_ids, n_a, n_b, n_groups, digests = (batch.column(c)[k].values for c in range(5))
                own, holders, documents, times = (
                    unpack(batch.column(c)[k].as_py(), kind) for c, kind in ((5, np.int64), (7, np.int64), (8, np.uint32), (9, np.uint32))
                )
                place = np.repeat(np.searchsorted(pairs, np.cumsum(own)), holders)
                n_best, count_sum = np.zeros((2, len(doc_ids)), np.int64)
                np.add.at(n_best, documents, times * best[place])
                np.add.at(count_sum, documents, times * counts[place])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, n_a, n_b, n_groups, n_groups, pa.array(n_best), pa.array(count_sum), digests],
                    names=[c.split()[0] for c in RESULT.split(", ")],
                )

    return runs.select("doc_ids", "n_a", "n_b", "n_groups", "digests", "pairs", "links", "holders", "documents", "times").mapInArrow(give_back, RESULT)
