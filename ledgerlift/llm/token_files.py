"""Token ids of a corpus in seekable compressed files.

A file holds independent Zstandard frames, each with the ids of some whole documents as 32-bit
little-endian integers, then a frame with the documents' ids, marks of missing ids, and lengths, then the seek table of
the Zstandard seekable format: sizes and a checksum per frame, in a skippable frame at the end.
Any Zstandard reader can decompress the whole file; ``TokenFile`` decompresses only the frames
that hold the documents asked for.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tokenizers
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.llm.storage import stored
from ledgerlift.session import local_dir, work_dir

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
# Split pattern of word tokenizers that drop white space; no match ever holds any.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
MANIFEST = "path string, first_id long, n_docs long, n_tokens long"
RESULT = "doc_id long, start long, n_tokens long, ids_crc32 long"


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class PackedWords(dict):
    """Packed ids of each word of a tokenizer that never joins words across white space."""

    def __init__(self, tokenizer: tokenizers.Tokenizer, most: int = 400_000):
        super().__init__()
        self.tokenizer, self.model, self.most = tokenizer, tokenizer.model, most
        self.split, self.letters = regex.compile(WORD_PATTERN).findall, byte_letters()
        self.parts: dict[str, bytes] = {}

    def part(self, part: str) -> bytes:
        """Packed ids of one match of the split pattern."""
        ids = self.parts.get(part)
        if ids is None:
            letters = part if part.isalnum() and part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            tokens = self.model.tokenize(letters)
            if len(self.parts) >= self.most:
                self.parts.clear()
            ids = self.parts[part] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return ids

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.most:
            self.clear()
        text = word.decode("utf-8", "replace")
        if max(text) >= "ɐ" or "İ" in text:  # may need composing first or lower-case to two letters, which the tokenizer does
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            value = struct.pack(f"<{len(ids)}I", *ids)
        elif text.isalpha():
            value = self.part(text.lower())
        else:
            value = b"".join(map(self.part, self.split(text.lower())))
        self[word] = value
        return value


class DocumentEncoder:
    """Packed ids of whole texts, equal to the tokenizer's own ``encode`` without special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        config = json.loads(definition)
        steps = (config.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        by_word = steps[0].get("pattern") == {"Regex": WORD_PATTERN} and steps[0].get("invert") is True
        self.words = PackedWords(self.tokenizer) if by_word else None

    def packed(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.words is None:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.words.__getitem__, text.encode().split()))


def open_fs(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(local_dir(path))


def write_token_file(path: str, documents: Iterable[tuple[int | None, bytes]], frame_bytes: int = 1 << 20) -> tuple[int, int]:
    """Write packed documents in the order given; returns the numbers of documents and ids."""
    system, name = open_fs(path)
    press = zstandard.ZstdCompressor(level=3)
    entries, ids, missing, lengths, held, size = [], [], [], [], [], 0
    with system.open_output_stream(name, compression=None) as out:
        def put(data: bytes) -> None:
            frame = press.compress(data)
            out.write(frame)
            entries.append(struct.pack("<III", len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

        for doc_id, packed in documents:
            ids.append(doc_id or 0)
            missing.append(doc_id is None)
            lengths.append(len(packed) // 4)
            held.append(packed)
            size += len(packed)
            if size >= frame_bytes:
                put(b"".join(held))
                held, size = [], 0
        if size:
            put(b"".join(held))
        put(np.array([ids, missing, lengths], "<i8").tobytes())
        table = b"".join(entries) + struct.pack("<IBI", len(entries), CHECKSUMS, SEEKABLE)
        out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
    return len(ids), sum(lengths)


class TokenFile:
    """Reads single documents or all of them; a damaged frame raises ``ValueError``."""

    def __init__(self, path: str):
        system, name = open_fs(path)
        self.file = system.open_input_file(name)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = np.frombuffer(self.file.read_at(12 * count, end - 9 - 12 * count), "<u4").reshape(-1, 3)
        self.sizes, self.checksums = table[:, :2].astype(np.int64), table[:, 2]
        self.offsets = np.concatenate(([0], np.cumsum(self.sizes[:, 0])))
        self.doc_ids, missing, self.lengths = np.frombuffer(self.frame(count - 1), "<i8").reshape(3, -1)
        self.missing = missing > 0
        self.starts = np.concatenate(([0], np.cumsum(self.lengths)))
        self.frame_starts = np.concatenate(([0], np.cumsum(self.sizes[:-1, 1]) // 4))

    def frame(self, k: int) -> bytes:
        data = zstandard.ZstdDecompressor().decompress(
            self.file.read_at(int(self.sizes[k, 0]), int(self.offsets[k])), max_output_size=int(self.sizes[k, 1])
        )
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.checksums[k]:
            raise ValueError(f"frame {k} is damaged")
        return data

    def documents(self, places: Iterable[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """(place, ids) of the documents at ``places`` of the file's order, or of all."""
        now, data = -1, b""
        for place in range(len(self.doc_ids)) if places is None else places:
            start, length = int(self.starts[place]), int(self.lengths[place])
            if length:
                k = int(np.searchsorted(self.frame_starts, start, "right")) - 1
                if k != now:
                    now, data = k, self.frame(k)
                start -= int(self.frame_starts[k])
            yield place, np.frombuffer(data, "<u4", length, 4 * start if length else 0)


def write_corpus(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Encode every document (columns ``doc_id``, ``text``) and write files in ascending ``doc_id`` order.

    ``definition`` is the tokenizer's JSON; ``end_id`` closes each document, also one whose text is
    null or empty. Returns one row per file. A repeated task writes a file of its own, and only
    the file of the task that counts is listed. Null ids come first; rows with equal ids are ordered
    by text.
    """
    folder = work_dir(docs.sparkSession, "tokens")
    system, name = open_fs(folder)
    system.create_dir(name)
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = DocumentEncoder(definition)
        rows = (
            (doc_id, encoder.packed(text.as_py()) + end)
            for batch in batches for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
        )
        first = next(rows, None)
        if first is not None:
            path = f"{folder}/{uuid.uuid4().hex}.ids.zst"
            n_docs, n_tokens = write_token_file(path, chain([first], rows))
            columns = [pa.array([x], k) for x, k in zip((path, first[0], n_docs, n_tokens), (pa.string(), *[pa.int64()] * 3))]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in MANIFEST.split(", ")])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    return stored(ordered.mapInArrow(run, MANIFEST), "token-manifest")


def read_corpus(manifest: DataFrame, tokens_per_task: int = 8_000_000) -> DataFrame:
    """Place, length and checksum of every document, read from the files of a manifest.

    Spark sees only the short list of files, so the number of tasks is set from the ids they hold.
    """
    size = manifest.agg(F.count(F.lit(1)).alias("files"), F.sum("n_tokens").alias("tokens")).first()
    tasks = max(1, min(size["files"], -(-(size["tokens"] or 0) // tokens_per_task)))
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                sums = [zlib.crc32(ids.tobytes()) for _, ids in file.documents()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids, mask=file.missing), pa.array(file.starts[:-1] + base), pa.array(file.lengths),
                     pa.array(sums, pa.int64())], names=[c.split()[0] for c in RESULT.split(", ")],
                )

    return files.select("path", "base").repartition(tasks).mapInArrow(run, RESULT)


def tokenizer_definition(path: str) -> str:
    with open(path, encoding="utf-8") as lines:
        return lines.read()
