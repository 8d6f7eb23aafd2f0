"""Benchmark items inside long documents.

A short item hides in a long document, so the share of the item's shingles found in the document
counts, not the similarity of the two. Items are partitioned by size. Each keeps as its signature
the shingles with the smallest hashes, one more than an item of its partition may miss: a document
that contains the item at the asked share must then hold one of them. Signature shingles that a
document holds name the candidates, and all shingles of both confirm them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.words import WordHashes, lower_words, shingles, small_batches

RESULT = "doc_id long, item_id long, containment double, n_shared long, n_item_shingles long"


@dataclass(frozen=True)
class ItemBlock:
    """Signatures and shingle sets of some benchmark items, as sorted flat arrays."""

    ids: np.ndarray
    bounds: np.ndarray
    shingles: np.ndarray
    keys: np.ndarray
    owners: np.ndarray


def signature_length(size: int, percent: int, growth: float = 1.5) -> int:
    """Shingles to keep for an item of ``size`` shingles: by the largest size of its partition."""
    top = 1
    while top < size:
        top = max(top + 1, int(top * growth))
    return min(size, top * (100 - percent) // 100 + 1)


def index_items(rows: list[tuple[int, str | None]], words: int, percent: int) -> ItemBlock:
    known = WordHashes()
    sets = [(i, np.unique(shingles(known.of(lower_words(text)), words))) for i, text in rows]
    sets = [(i, s) for i, s in sets if len(s)]
    keys = [s[: signature_length(len(s), percent)] for _, s in sets]
    owners = np.repeat(np.arange(len(sets)), [len(k) for k in keys])
    flat = np.concatenate(keys) if keys else np.empty(0, np.uint64)
    order = np.argsort(flat, kind="stable")
    return ItemBlock(
        np.array([i for i, _ in sets], np.int64), np.concatenate(([0], np.cumsum([len(s) for _, s in sets]))).astype(np.int64),
        np.concatenate([s for _, s in sets]) if sets else flat, flat[order], owners[order],
    )


def items_in(text: str | None, block: ItemBlock, known: WordHashes, words: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """(item, shared shingles, item's shingles) of each item that the text contains."""
    hashes = known.of(lower_words(text))
    if not len(hashes) or not len(block.keys):
        return
    own = shingles(hashes, words)
    at = np.searchsorted(block.keys, own)
    hit = own[block.keys[np.minimum(at, len(block.keys) - 1)] == own]
    if not len(hit):
        return
    low, high = np.searchsorted(block.keys, hit), np.searchsorted(block.keys, hit, "right")
    for k in sorted({int(o) for a, b in zip(low, high) for o in block.owners[a:b]}):
        item = block.shingles[block.bounds[k] : block.bounds[k + 1]]
        shared = int(np.isin(item, own).sum())
        if 100 * shared >= percent * len(item):
            yield int(block.ids[k]), shared, len(item)


def item_blocks(benchmark: DataFrame, words: int, percent: int, block_chars: int = 32_000_000) -> Iterator[ItemBlock]:
    """The benchmark (columns ``item_id``, ``text``) as indexes of bounded size."""
    rows, chars = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("item_id is not null").toLocalIterator():
        rows.append((row[0], row[1]))
        chars += len(row[1] or "")
        if chars >= block_chars:
            yield index_items(rows, words, percent)
            rows, chars = [], 0
    yield index_items(rows, words, percent)


def find_leaks(docs: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds ``percent`` of the shingles or more.

    The benchmark is searched for in blocks of bounded size, each against all documents. Texts are
    compared by words without regard to A-Z case; one with fewer than ``words`` words is a single
    shingle. Null and empty texts and items without an id match nothing. A repeated document gives
    repeated pairs, an item repeated under one id one pair each. Other columns are not read.
    """
    def search(block: ItemBlock) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = WordHashes()
            for batch in batches:
                found = [
                    (doc_id, item, shared / size, shared, size)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for item, shared, size in items_in(text.as_py(), block, known, words, percent)
                ]
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[k] for x in found], kind) for k, kind in enumerate(kinds)],
                    names=[c.split()[0] for c in RESULT.split(", ")],
                )

        return texts.mapInArrow(run, RESULT)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    result = None
    for block in item_blocks(benchmark, words, percent):
        part = search(block)
        result = part if result is None else result.unionByName(part)
    return result


def drop_leaks(docs: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    at = docs.columns.index("text")

    def without(left: DataFrame, block: ItemBlock) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = WordHashes()
            for batch in small_batches(batches):
                clean = [next(items_in(t.as_py(), block, known, words, percent), None) is None for t in batch.column(at)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return left.mapInArrow(run, left.schema)

    for block in item_blocks(benchmark, words, percent):
        docs = without(docs, block)
    return docs
