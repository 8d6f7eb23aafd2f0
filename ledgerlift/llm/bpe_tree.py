"""Byte-level BPE by tree reduction.

A text is halved until its parts are small, the parts are encoded on their own, and neighbours are
joined by encoding a window around their border again. The window grows until it ends, on both
sides, where white space follows something else: the split pattern never matches across such a
place, so the tokens beyond it are the same in any context. Joining is associative; the result
equals encoding the whole text at once. Decoding concatenates bytes up the same kind of tree.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.words import small_batches

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BORDER = re.compile(r"(?<=[^\s\x1c-\x1f\x85])(?=[ \n\t])")
RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks of a ``.tiktoken`` file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TreeEncoder:
    """Encodes and decodes texts of any length; ``leaf`` is the number of characters encoded at once."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, leaf: int = 16_384, window: int = 64):
        self.bpe = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.leaf, self.window = max(1, leaf), max(1, window)

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self.bpe.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        left, right = self._encode(text, start, middle), self._encode(text, middle, end)
        return self._join(text, start, middle, end, left, right)

    def _join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Replace the tokens near ``middle`` by those of a window that ends in stable places."""
        size = self.window
        while True:
            low, high = max(start, middle - size), min(end, middle + size)
            before = next(BORDER.finditer(text, low + (low > start), middle), None)
            after = next(BORDER.finditer(text, middle + 1, high), None) if middle + 1 < high else None
            first = before.start() if before else start if low == start else None
            last = after.start() if after else end if high == end else None
            if first is not None and last is not None:
                break
            size *= 2
        stale_left = len(self.bpe.encode_ordinary(text[first:middle]))
        stale_right = len(self.bpe.encode_ordinary(text[middle:last]))
        return left[: len(left) - stale_left] + self.bpe.encode_ordinary(text[first:last]) + right[stale_right:]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf:
            return self.bpe.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """Token ids of every document (columns ``doc_id``, ``text``) as an array column ``ids``.

    A null or empty text has no tokens. Repeated rows give repeated results; other columns are
    not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(ranks, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(text.as_py() or "") for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def token_digests(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """Per document the number of tokens, a digest of the ids, and one of the bytes they decode to.

    Ids are digested as decimals joined by commas. A null or empty text has no tokens and the
    digest of nothing. Repeated rows give repeated results; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(ranks, pattern)
        decimal = [str(k) for k in range(max(ranks.values(), default=0) + 1)]
        for batch in small_batches(batches):
            counts, sums, backs = [], [], []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py() or "")
                counts.append(len(ids))
                sums.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                backs.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(sums, pa.string()), pa.array(backs, pa.string())],
                names=[c.split()[0] for c in RESULT.split(", ")],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, RESULT)
