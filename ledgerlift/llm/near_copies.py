"""Near copies of documents: SuperMinHash signatures, banding, exact verification, grouping.

Documents with equal shingle sets are one class, represented by its smallest id. The classes'
signatures are cut into bands; classes that share a band fall into one cluster, which holds all
their links but also pairs that are not similar enough. Within each cluster the full shingle sets
are compared, large clusters in pairs of bounded blocks, and a union-find per block keeps only the
links that connect, so that a large group of copies yields one link per document and not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.components import connected_components
from ledgerlift.llm.storage import stored
from ledgerlift.llm.words import GOLDEN, WordHashes, lower_words, mix, pieces, shingles

SIGNED = "doc_id long, n_shingles long, set_key binary, bands array<long>"
LOW = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Similarity:
    """Shingle size, least similarity in percent, and shape of the signatures.

    With 40 bands of 6 values, two documents at 80 percent share no band once in 200,000 times.
    A block holds up to ``block_docs`` documents and about ``block_shingles`` shingles.
    """

    words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6
    block_docs: int = 1_000
    block_shingles: int = 1_500_000


def super_minhash(elements: np.ndarray, owner: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """SuperMinHash signatures of ``n_sets`` sets given as flat ``elements`` with their ``owner``.

    In round j every element draws its next position of a random permutation and a value in
    [j, j + 1), and each position keeps its smallest value. A set is finished, and its elements
    are left out, once no later round can lower any of its values.
    """
    if size > 255:
        raise ValueError("a signature has at most 255 values")
    values = np.full(n_sets * size, 0xFFFFFFFF, np.uint32)
    places = None
    for j in range(size):
        if not len(elements):
            break
        draw = mix(elements + np.uint64(int(GOLDEN) * (j + 1) % 2**64))
        k = j + (((draw & LOW) * np.uint64(size - j)) >> np.uint64(32)).astype(np.int64)
        if places is None:
            places, line = np.tile(np.arange(size, dtype=np.uint8), (len(elements), 1)), np.arange(len(elements))
        taken = places[line, k]
        places[line, k] = places[:, j]
        value = (np.uint32(j) << np.uint32(24)) | (draw >> np.uint64(40)).astype(np.uint32)
        np.minimum.at(values, owner * size + taken, value)
        open_sets = values.reshape(n_sets, size).max(axis=1) >= np.uint32((j + 1) << 24) if j < 254 else np.zeros(n_sets, bool)
        going = open_sets[owner]
        if not going.all():
            elements, owner, places = elements[going], owner[going], places[going]
            line = np.arange(len(elements))
    return values.reshape(n_sets, size)


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    parts = signatures.reshape(len(signatures), bands, rows).astype(np.uint64)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(signatures), 1))
    for k in range(rows):
        keys = mix(keys * GOLDEN + parts[:, :, k])
    return keys.view(np.int64)


def set_key(values: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(values.tobytes())


def sign(docs: DataFrame, how: Similarity) -> DataFrame:
    """Set size, set key and band keys of each text; texts without words have neither key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for part in pieces(list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())), 1_000_000):
                sets = [np.unique(shingles(known.of(lower_words(text)), how.words)) for _, text in part]
                sizes = np.array([len(s) for s in sets])
                owner = np.repeat(np.arange(len(sets)), sizes)
                bands = band_keys(super_minhash(np.concatenate(sets), owner, len(sets), how.bands * how.rows), how.bands, how.rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in part], pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array([set_key(s) if len(s) else None for s in sets], pa.binary()),
                     pa.array([b if n else None for b, n in zip(bands, sizes)], pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_key", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SIGNED)


def possibly_in(docs: DataFrame, chosen: DataFrame, how: str, slots: int = 1 << 20) -> DataFrame:
    """The documents whose id may (``left_semi``) or cannot (``left_anti``) be in ``chosen``, by hash slot.

    At most ``slots`` numbers go to every task, so texts that an exact join would drop need not be
    shuffled for it.
    """
    taken = chosen.select(F.pmod(F.xxhash64("doc_id"), F.lit(slots)).alias("slot")).distinct()
    return docs.join(F.broadcast(taken), F.pmod(F.xxhash64(docs["doc_id"].cast("long")), F.lit(slots)) == taken["slot"], how)


def groups_of(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first one it is linked with through sets similar enough."""
    count = len(sets)
    group = np.arange(count)
    if count < 2:
        return group
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(count), sizes)
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    common = np.zeros((count, count), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        held = np.zeros((count, min(width, int(column[-1]) + 1 - low)), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        common += held @ held.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    free = np.ones(count, bool)
    for first in range(count):
        if free[first]:
            reach = np.zeros(count, bool)
            edge = np.array([first])
            free[first] = False
            while len(edge):
                reach[edge] = True
                edge = np.flatnonzero(linked[edge].any(axis=0) & free)
                free[edge] = False
            group[reach] = first
    return group


def verified_links(docs: DataFrame, members: DataFrame, how: Similarity) -> DataFrame:
    """Links (a, b) that connect the similar documents of each cluster, from their full sets.

    ``members`` has ``doc_id``, ``n_shingles``, ``set_key`` and ``cluster``. Small clusters share a task
    group; a cluster beyond the size of a block is split into blocks, and each pair of blocks is a
    group of its own, so no group exceeds two blocks.
    """
    size = members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s")).select(
        "cluster", F.ceil(F.greatest(F.col("n") / how.block_docs, F.col("s") / how.block_shingles)).cast("int").alias("blocks"), "s"
    )
    total = size.filter("blocks = 1").agg(F.sum("s")).first()[0] or 0
    packs = max(1, total // how.block_shingles * 2)
    block = F.pmod(F.xxhash64("doc_id", F.lit("block")), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (
        members.join(size, "cluster").withColumn("block", block).select("*", other.alias("other"))
        .select(
            "doc_id", "set_key", "cluster",
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(packs)))
            .otherwise(F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other"))).alias("pack"),
        )
        .groupBy("doc_id", "set_key").agg(F.collect_list(F.struct("pack", "cluster")).alias("packs"))
    )
    texts = possibly_in(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), members, "left_semi").join(placed, "doc_id")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for part in pieces(list(zip(*(column.to_pylist() for column in batch.columns)))):
                rows = []
                for doc_id, text, key, packs_of in part:
                    values = np.unique(shingles(known.of(lower_words(text)), how.words))
                    if set_key(values) == key:
                        rows += [(p["pack"], p["cluster"], doc_id, values.tobytes()) for p in packs_of]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((*[pa.int64()] * 3, pa.binary()))],
                    names=["pack", "cluster", "doc_id", "shingles"],
                )

    def compare(pack: pa.Table) -> pa.Table:
        ids, cluster = pack.column("doc_id").to_numpy(), pack.column("cluster").to_numpy()
        sets = pack.column("shingles")
        a, b = [], []
        order = np.lexsort((ids, cluster))
        for place in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            group = groups_of([np.frombuffer(sets[int(k)].as_py(), np.uint64) for k in place], how.percent)
            joined = group != np.arange(len(place))
            a.append(ids[place[joined]])
            b.append(ids[place[group[joined]]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    expanded = texts.select("doc_id", "text", "set_key", "packs").mapInArrow(expand, "pack long, cluster long, doc_id long, shingles binary")
    return expanded.groupBy("pack").applyInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """Group of every document (columns ``doc_id``, ``text``) among its near copies.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept``
    (true for that document). Texts are compared by their sets of word shingles without regard to A-Z
    case; one with fewer words than a shingle is a single shingle, and null, empty or blank texts
    are linked with nothing. Rows with the same id are one document; a row with a null id is its own
    group, with a null component, and is kept. Other columns are not read.
    """
    signed = stored(sign(docs, how), "signatures")
    classes = stored(
        signed.filter("set_key is not null and doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.min_by(F.struct("n_shingles", "bands"), "doc_id").alias("x"))
        .select("set_key", "first_id", "x.n_shingles", "x.bands"), "classes",
    )
    banded = classes.select("first_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("first_id").alias("hub"), F.max("first_id").alias("last")).filter("hub < last")
    near = banded.join(hubs, "band").filter("first_id > hub").select(F.col("first_id").alias("a"), F.col("hub").alias("b"))
    clusters = connected_components(near.distinct())
    members = stored(
        classes.select(F.col("first_id").alias("doc_id"), "n_shingles", "set_key")
        .join(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "doc_id"), "clusters",
    )
    linked = connected_components(verified_links(docs, members, how))
    groups = classes.select("set_key", "first_id").join(linked, F.col("first_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id")
    )
    return signed.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_copies(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """One row of each group of near copies, with all its columns.

    It is the row with the smallest id. If ids are repeated or null, every row counts as a document of its own,
    and the first row of each group stays. Texts without words all stay.
    """
    ids = docs.groupBy(F.col("doc_id").cast("long").alias("id")).count()
    if ids.filter("id is null or count > 1").count():
        numbered = stored(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("row")), "numbered")
        return drop_near_copies(numbered.select("doc_id", "row.text", "row"), how).select("row.*")
    copies = stored(near_copies(docs, how).filter("not kept").select("doc_id").distinct(), "copies")
    unsure = possibly_in(docs, copies, "left_semi")
    own = "_".join(["copy", *docs.columns])  # no column of the documents has this name
    return possibly_in(docs, copies, "left_anti").unionByName(
        unsure.join(copies.withColumnRenamed("doc_id", own), unsure["doc_id"] == F.col(own), "left_anti")
    )
