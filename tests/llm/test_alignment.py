"""Alignment of two tokenizers against a plain reading of every token, group and link."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from ledgerlift.llm import token_alignment as ta
from ledgerlift.llm.token_files import byte_letters

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizers")


@pytest.fixture(scope="module")
def files() -> tuple[str, bytes]:
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def plain_result(texts: dict, definition: str, model: bytes) -> dict:
    first = tokenizers.Tokenizer.from_str(definition)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    letters = {letter: byte for byte, letter in byte_letters().items()}

    def second_bytes(piece):
        return bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") and len(piece) == 6 else piece.replace("▁", " ").encode()

    rows, links = {}, defaultdict(list)
    for key, text in texts.items():
        rows[key] = (0, 0, 0, "")
        if not text:
            continue
        a = first.encode(" " + text, add_special_tokens=False)
        b = second.encode(text)
        sides = [(list(a.ids), [bytes(letters[c] for c in t) for t in a.tokens]), (b, [second_bytes(second.id_to_piece(k)) for k in b])]
        if any(b"".join(pieces) != (" " + text).encode() for _, pieces in sides):
            continue
        ends = [[], []]
        for side, (_, pieces) in enumerate(sides):
            total = 0
            for piece in pieces:
                total += len(piece)
                ends[side].append(total)
        both, groups, at = sorted(set(ends[0]) & set(ends[1])), [], [0, 0]
        for end in both:
            parts = []
            for side in (0, 1):
                stop = ends[side].index(end) + 1
                parts.append(",".join(map(str, sides[side][0][at[side] : stop])))
                at[side] = stop
            groups.append("|".join(parts))
            links[key].append((sides[1][0][at[1] - 1], sides[0][0][at[0] - 1]))
        rows[key] = (len(a.ids), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
    counts = Counter(pair for found in links.values() for pair in found)
    most = defaultdict(int)
    for (b, _), n in counts.items():
        most[b] = max(most[b], n)
    return {
        key: (*row[:3], row[2], sum(counts[p] == most[p[0]] for p in links[key]), sum(counts[p] for p in links[key]), row[3])
        for key, row in rows.items()
    }


def made_up_texts() -> dict:
    rng = random.Random(6)
    alphabets = ["abc de", "été ñß", "0123 .,", "日本語 ", "🙂👍 ́", "\n\t  x", "▁_", "абв ", "<s></s>", "İı", "  a", "\x00\x1c\x85b"]
    texts = {k: "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(1, 60))) for k in range(400)}
    texts |= {k + 1000: " ".join(rng.choice("the of and Running quickly tokens über Größe naïve".split()) for _ in range(80)) for k in range(60)}
    return texts | {2000: None, 2001: "", 2002: " ", 2003: "<|endoftext|> <s> </s>", 2004: "the " * 3000}


def test_figures_equal_a_plain_reading(spark, files):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, 5) for k, t in texts.items()], "doc_id long, text string, n_links int")
    for most_links in (300, 1_000_000):
        got = ta.align_tokenizers(docs, *files, most_links=most_links).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in got} == plain_result(texts, *files)


def test_merges_in_rounds_count_like_one_merge(spark, files):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(12)
    runs = docs.mapInArrow(lambda batches: ta.spill_runs(batches, *files, 50), ta.RUNS)
    runs = runs.withColumn("run", F.monotonically_increasing_id())
    results = [[x.tolist() for x in ta.pair_counts(runs, 32_000, 50_257, fan_in)] for fan_in in (3, 10_000)]
    assert results[0] == results[1] and results[0][0] == sorted(set(results[0][0]))


def test_repeated_rows_null_ids_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (None, "one text"), (2, None)], "doc_id long, text string")
    got = sorted(ta.align_tokenizers(docs, *files).collect(), key=str)
    same = [r for r in got if r["doc_id"] != 2]
    assert len(got) == 4 and {r["count_sum"] for r in same} == {3 * same[0]["n_links"]} and same[0]["n_best"] == same[0]["n_links"]
    assert ta.align_tokenizers(docs.limit(0), *files).count() == 0
    assert ta.align_tokenizers(docs.filter("doc_id = 2"), *files).first()["n_a"] == 0
