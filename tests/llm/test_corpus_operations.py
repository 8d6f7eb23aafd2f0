"""Corpus operations against brute force, exact round trips and held-out rows.

All texts are made up for the tests, among them rude words, licence lines and damaged markup.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from dataclasses import replace
from re import _parser as sre

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlift.llm import (
    bpe_tree, interpolated_lm, language_id, leak_search, license_rules, line_quality, near_copies, page_text, token_files, toxic_passages,
)
from ledgerlift.llm.components import connected_components
from ledgerlift.llm.words import small_batches

WORDS = [a + b for a in "bal cor den fil gos hur jim kel lon mur".split() for b in "a e i o u an er is ot um".split()]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def frame(spark, texts, **more):
    """Documents with odd rows: ids as given, a null text, an empty one, and columns with names of results."""
    rows = [(k, t, "x", 7) for k, t in enumerate(texts)] + [(900, None, None, None), (901, "", "x", 7), (902, " \n ", "x", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score int")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


@pytest.mark.parametrize("run", [
    line_quality.quality_report, near_copies.near_copies, license_rules.scan_licenses,
    lambda d: interpolated_lm.language_model_scores(d, F.lit(True)), lambda d: language_id.detect_language(d, {}),
])
def test_empty_tables_give_empty_results(spark, run):
    assert run(frame(spark, []).limit(0)).count() == 0


def test_quality_counts_and_verdicts(spark):
    shouting = "\n".join("BUY!! THIS!! NOW!! " + prose(k, 9).upper().replace(" ", "!! ") for k in range(6))
    texts = [prose(1, 60), "a b c d e " * 3, shouting, prose(2, 40) + "\nx | y | z | w | v", "same\nsame\nother " + prose(3, 20)]
    got = by_id(line_quality.quality_report(frame(spark, texts)))
    assert [got[k]["kept"] for k in range(5)] == [True, False, False, True, True]
    assert (got[1]["n_words"], got[1]["word_chars"], got[1]["n_repeat_words"]) == (15, 15, 15)
    assert got[4]["n_dup_lines"] == 1 and got[3]["n_symbols"] == 4
    assert got[900]["n_words"] == 0 and got[900]["base_failed"] and not got[901]["kept"]
    cleaned = by_id(line_quality.clean_lines(frame(spark, texts)))
    assert sorted(cleaned) == [0, 3, 4] and cleaned[3]["text"] == prose(2, 40) and cleaned[0]["score"] == 7


def test_suffix_automaton_counts_longest_phrases():
    automaton = language_id.SuffixAutomaton("abracadabra")

    def slow(text):
        count, at = 0, 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at : at + size + 1] in "abracadabra":
                size += 1
            at, count = at + size, count + 1
        return count

    rng = random.Random(5)
    for _ in range(200):
        text = "".join(rng.choice("abrcd") for _ in range(rng.randint(1, 12)))
        assert automaton.phrases(text) == slow(text)


def test_words_parsed_in_bulk_equal_words_parsed_alone():
    samples = {"aa": prose(1, 300), "bb": prose(2, 300)[::-1]}
    words = [*prose(3, 50).split(), "é", "qqq", "balcor" * 300, "", "\ud800"]
    for counter in language_id.WordParses(samples).counters:
        assert counter.phrases(words).tolist() == [counter.automaton.phrases(f" {w} ") for w in words]


def test_copies_do_not_fill_the_language_sample(spark):
    docs = spark.createDataFrame([("x same", "aa")] * 50 + [(f"y {w}", "aa") for w in WORDS[:5]], "text string, lang string")
    assert set(language_id.learn_languages(docs, F.lit(True), docs_per_language=6)["aa"].split()) == {"x", "same", "y", *WORDS[:5]}


def test_language_of_held_out_texts(spark):
    other = {lang: [w[::-1] + end for w in WORDS] for lang, end in (("aa", "zy"), ("bb", "qo"))}
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choice(other[lang]) for _ in range(30)), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    samples = language_id.learn_languages(docs, F.col("doc_id") % 4 != 2)
    got = by_id(language_id.detect_language(docs, samples))
    assert all(got[k]["lang_pred"] == lang and got[k]["score"] > 0.5 for k, _, lang in rows)
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und"


def test_maximal_segments_match_the_definition():
    def slow(scores, low, high):
        sums = [(sum(scores[a:b]), -(b - a), -a, a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
        best = max(sums, default=(0,))
        if best[0] <= 0:
            return []
        a, b = best[3:]
        return slow(scores, low, a) + [(a, b - 1, float(best[0]))] + slow(scores, b, high)

    rng = random.Random(2)
    for _ in range(200):
        scores = [rng.randint(-4, 4) + rng.random() / 8 for _ in range(rng.randint(0, 12))]
        found = toxic_passages.maximal_segments(np.array(scores, float))
        assert [x[:2] for x in found] == [x[:2] for x in slow(scores, 0, len(scores))]


def test_scores_of_a_text_do_not_depend_on_what_is_remembered():
    # Made-up counts and words, among them an empty one and repeats.
    rng = np.random.default_rng(4)
    toxic, clean = rng.integers(0, 9, (2, 64)).astype(np.float32)
    model = toxic_passages.ToxicityModel(toxic, clean, 20, 80)

    def alone(word):
        rate = overall = 21 / 102
        for slot in toxic_passages.slots_of(word, 64):
            rate = (toxic[slot] + 2.0 * rate) / (toxic[slot] + clean[slot] + 2.0)
        return math.log(rate / (1 - rate)) - math.log(overall / (1 - overall)) - model.drift

    words = [f"w{k % 37}" for k in range(90)] + ["", "\u00fc\u00df", "w1"]
    expected = [alone(w) for w in words]
    for most, at_once in ((1000, 1000), (5, 4), (40, 7)):
        known = toxic_passages.WordScores(model, most)
        assert known.of(words, at_once).tolist() == known.of(words, at_once).tolist() == expected
        assert len(known) <= most
    assert known.of([]).tolist() == []


def test_toxic_words_are_learned(spark):
    texts = [prose(k, 60) + (" you zorgish blarf" if k % 4 == 0 else "") for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)] + [(900, None)], "doc_id long, toxic int")
    docs = frame(spark, texts)
    got = by_id(toxic_passages.detect_toxicity(docs, toxic_passages.learn_toxicity(docs, labels, F.col("doc_id") % 5 != 1)))
    assert all((got[k]["score"] >= 0.5) == (k % 4 == 0) for k in range(200))
    assert 0 <= got[900]["score"] < 0.5 and got[901]["passages"] == []


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def test_near_copies_equal_an_exact_join(spark):
    rng = random.Random(9)
    texts = []
    for base in range(12):
        words = prose(base, 80).split()
        for _ in range(8):
            edited = list(words)
            for _ in range(rng.randint(0, 6)):
                edited[rng.randrange(80)] = rng.choice(WORDS)
            texts.append(" ".join(edited))
    sets = [shingle_set(t, 4) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    for how in (near_copies.Similarity(words=4), near_copies.Similarity(words=4, block_docs=3)):
        got = by_id(near_copies.near_copies(frame(spark, texts), how))
        assert [got[k]["component_id"] for k in range(len(texts))] == group
        assert [got[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]
        assert got[900]["component_id"] == 900 and got[902]["kept"]
    assert near_copies.drop_near_copies(frame(spark, [texts[0]] * 5 + [prose(77, 50)])).count() == 5


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    copied, other, third = (prose(k, 50) for k in (1, 2, 3))
    for rows, left in (
        ([(1, copied), (2, copied), (2, other)], [copied, other]),
        ([(1, copied), (1, copied), (3, ""), (3, "")], ["", "", copied]),
        ([(None, copied), (None, copied), (None, third), (7, copied)], [copied, third]),
    ):
        kept = near_copies.drop_near_copies(spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, row string"))
        assert kept.columns == ["doc_id", "text", "row"]
        assert sorted(row["text"] for row in kept.collect()) == sorted(left)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(0, 60)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {k: 0 for k in range(61)} | {100: 100, 101: 100}


def test_likelihood_counts_and_learning(spark):
    texts = [prose(k, 50) + " the end of it" for k in range(60)]
    got = by_id(interpolated_lm.language_model_scores(frame(spark, texts), F.col("doc_id") % 7 != 2, chunk_tokens=500))
    tokens = {k: (t or "").encode().split() + [b""] for k, t in [*enumerate(texts), (900, None), (901, ""), (902, " ")]}
    counts = Counter(w for k, t in tokens.items() if k % 7 != 2 for w in t)
    total = sum(counts.values())
    for k, words in tokens.items():
        assert (got[k]["n_tokens"], got[k]["n_known"], got[k]["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert got[k]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    held = [k for k in range(60) if k % 7 == 2]
    assert sum(got[k]["score"] for k in held) > sum(got[k]["base_score"] for k in held)


@pytest.mark.parametrize("level_bits", [1, 3])
def test_likelihood_counted_over_levels(spark, level_bits):
    docs, learn = frame(spark, [prose(k, 50) for k in range(60)]).repartition(4, "doc_id"), F.col("doc_id") % 7 != 2
    levels, one = (
        sorted(map(tuple, interpolated_lm.language_model_scores(docs, learn, size, bits).collect())) for size, bits in ((100, level_bits), (1_000_000, 7))
    )
    assert [row[:5] for row in levels] == [row[:5] for row in one]
    assert [row[5:] for row in levels] == [pytest.approx(row[5:]) for row in one]


def test_likelihood_messages_grow_with_the_corpus(spark):
    def messages_per_chunk(texts: int) -> float:
        rows = frame(spark, [prose(k, 50) for k in range(texts)]).coalesce(1).select("doc_id", "text", F.lit(True))
        chunks = rows.mapInArrow(lambda batches: interpolated_lm.chunk_rows(batches, 100), interpolated_lm.CHUNKS)
        chunks = chunks.withColumn("chunk", F.monotonically_increasing_id()).cache()
        answers, n_types = interpolated_lm.corpus_counts(chunks, (texts // 4).bit_length(), 2)
        assert n_types == len({w for k in range(texts) for w in prose(k, 50).split()}) + 1
        return answers.count() / chunks.count()

    assert messages_per_chunk(240) <= 8 and messages_per_chunk(60) <= 8


def test_likelihood_counts_equal_rows_of_separate_partitions(spark):
    half = frame(spark, [prose(k, 50) for k in range(60)]).coalesce(1)
    twice, learn = half.union(half), F.col("doc_id") % 7 != 2
    many, one = (
        sorted(map(tuple, interpolated_lm.language_model_scores(docs, learn, size).collect()))
        for docs, size in ((twice, 500), (twice.coalesce(1), 1_000_000))
    )
    assert len(many) == 2 * 63
    assert [row[:5] for row in many] == [row[:5] for row in one]
    assert [row[5:] for row in many] == [pytest.approx(row[5:]) for row in one]


def test_token_files_round_trip(spark, tmp_path):
    definition = token_files.tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain = tokenizers.Tokenizer.from_str(definition)
    texts = ["It's ÉCLAIR 12 times!", "x " * 5000, "ΑΣ é 한\x1c\x85!", prose(4, 300)]
    docs = frame(spark, texts)
    expected, start = {}, 0
    for k, text in [*enumerate(texts), (900, ""), (901, ""), (902, " \n ")]:
        expected[k] = [*plain.encode(text, add_special_tokens=False).ids, 1]
    manifest = token_files.write_corpus(docs, definition, end_id=1)
    got = by_id(token_files.read_corpus(manifest))
    for k in sorted(expected):
        assert (got[k]["start"], got[k]["n_tokens"]) == (start, len(expected[k]))
        start += len(expected[k])
    path = str(tmp_path / "some.ids.zst")
    packed = [(k, np.array(ids, "<u4").tobytes()) for k, ids in expected.items()]
    token_files.write_token_file(path, packed, frame_bytes=64)
    file = token_files.TokenFile(path)
    assert {int(file.doc_ids[p]): ids.tolist() for p, ids in file.documents([3, 1])} == {1: expected[1], 3: expected[3]}
    data = bytearray(open(path, "rb").read())
    data[int(file.offsets[1]) + 12] ^= 255
    open(path, "wb").write(bytes(data))
    with pytest.raises(Exception):
        list(token_files.TokenFile(path).documents())


def test_tokens_of_all_scripts_equal_the_library():
    definition = token_files.tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain, ours = tokenizers.Tokenizer.from_str(definition), token_files.DocumentEncoder(definition)
    plain.encode_special_tokens = True
    rng = random.Random(8)
    ranges = [(32, 127), (0xA0, 0x250), (0x250, 0x600), (0x900, 0xA00), (0x3040, 0x30FF), (0x1F600, 0x1F640), (1, 32)]
    texts = ["İstanbul", "<|endoftext|>"] + ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(rng.randint(1, 25))) for _ in range(4000)]
    for text in texts:
        assert np.frombuffer(ours.packed(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_token_files_are_read_in_many_tasks(spark):
    definition = token_files.tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.createDataFrame([(k - 20, prose(k, 50)) for k in range(40)] + [(None, "none"), (3, "again")], "doc_id long, text string").repartition(8)
    manifest = token_files.write_corpus(docs, definition, end_id=1)
    read = token_files.read_corpus(manifest, tokens_per_task=300)
    assert sorted(r["doc_id"] for r in read.collect() if r["doc_id"] is not None) == sorted([*range(-20, 20), 3])
    assert read.rdd.getNumPartitions() == min(manifest.count(), -(-sum(r["n_tokens"] for r in manifest.collect()) // 300))
    assert token_files.read_corpus(token_files.write_corpus(docs.limit(0), definition, end_id=1)).count() == 0


def test_tree_encoding_equals_encoding_at_once():
    ranks = bpe_tree.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=bpe_tree.PATTERN, mergeable_ranks=ranks, special_tokens={})
    tree = bpe_tree.TreeEncoder(ranks, leaf=3, window=1)
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice(["a", "é", "  ", " ", "\n", "'s", "12", "!!", "\x1c", "　", "😀", "abc"]) for _ in range(rng.randint(0, 30)))
        ids = tree.encode(text)
        assert ids == whole.encode_ordinary(text) and tree.decode(ids) == text.encode()


def test_leaks_are_found_at_any_length(spark):
    items = [prose(1000 + k, size) for k, size in enumerate([3, 12, 40, 41, 200])] + [None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [f"{prose(1, 3000)} {items[2].upper()} {prose(2, 500)}", prose(3, 400), f"{prose(4, 20)} {items[1]}", items[0]]
    got = {(r["doc_id"], r["item_id"]) for r in leak_search.find_leaks(frame(spark, texts), benchmark).collect()}
    slow = {
        (d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
        if shingle_set(item, 5) and 100 * len(shingle_set(item, 5) & shingle_set(text, 5)) >= 80 * len(shingle_set(item, 5))
    }
    assert got == slow == {(0, 2), (2, 1), (3, 0)}
    assert sorted(by_id(leak_search.drop_leaks(frame(spark, texts), benchmark))) == [1, 900, 901, 902]


def test_page_text_without_template(spark):
    menu = "<div class='m7'>Start <a href='/'>Home</a></div>"
    rows = [(k, "http://a.example/x", f"<body>{menu}<div><p>Story {k} &amp; more<br>text<p>{prose(k, 20)}</div></body>") for k in range(8)]
    rows += [(100, "http://b.example", "<nav>Go</nav><article><h1>T</h1><p>One\n  two</p><div class='comments'>Nice</div></article><footer>F</footer>"),
             (101, None, None), (102, "x", "<p title='a > b'>open <b>bold")]
    got = {r["page_id"]: r["text"] for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[k] == f"Story {k} & more text\n{prose(k, 20)}" for k in range(8))
    assert (got[100], got[101], got[102]) == ("T\nOne two", "", "open bold")


@pytest.mark.parametrize("page, text", [
    ("<article><div class='elementor-widget elementor-widget-text-editor'><p>Body</p></div></article>", "Body"),
    ("<div class='content has-sidebar'><p>Body</p><div class='sidebar'>Links</div></div>", "Body"),
    ("<div class='widget'>Body</div><div class='box site-footer'>F</div><div id='ad-slot'>A</div><div class='ad_300x250'>A</div>", "Body"),
    ("<div class='ad-free no-comments'>Body</div><div class='cookie-notice'>C</div><ul class='share-buttons'><li>S</ul>", "Body"),
])
def test_only_whole_class_names_mark_page_furniture(page, text):
    assert page_text.chosen_text(page_text.read_page(page)[0]) == [text]


STORY = "The body of the story is told in a few plain words."


@pytest.mark.parametrize("page, text", [
    (f"<form id='aspnetForm'><div>Menu<article><p>{STORY}</article></div></form>", [STORY]),
    (f"<form id='aspnetForm'><input name=a><div><p>{STORY}<p>And on.</div></form>", [STORY, "And on."]),
    (f"<div><p>{STORY}</div><form><label>Name</label><p>Write to us</form>", [STORY]),
    (f"<div><h1>Title</h1><p>{STORY}<p>{STORY}</div><article>More</article>", ["Title", STORY, STORY, "More"]),
    (f"<article><p>{STORY}</article><ol class='comment-list'><li><article class='comment-body'><p>{STORY}{STORY}</article></ol>", [STORY]),
    ("<article><pre>x = 1 <span class='token comment'># one</span></pre><p>so <math><mi>y</mi></math> is<span class='ad'>Buy</span> 2</article>", ["x = 1 # one", "so y is", "2"]),
])
def test_text_of_common_page_layouts(page, text):
    assert page_text.chosen_text(page_text.read_page(page)[0]) == text


def test_host_counts_alone_clean_a_site(spark):
    """No tag or class tells the parts of these pages apart."""
    top, side = "<div><div>Shop</div><div>Offers</div></div>", "<div><p>About this site and the people who write it</div>"
    rows = [(k, "http://c.example/x", f"<body>{top}<div><p>{prose(k, 12)}</div>{side}</body>") for k in range(6)]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {k: prose(k, 12) for k in range(6)}


def test_licences(spark):
    texts = ["Licensed UNDER the-MIT license. Later: under the mit license", "Apache License, Version 2.0", "see CC BY-NC 4.0", "mit der Zeit",
             "This program is distributed under the terms of the GNU General Public License, version 3.", "All rights reserved."]
    got = by_id(license_rules.scan_licenses(frame(spark, texts)))
    assert [got[k]["labels"] for k in range(6)] == ["mit", "apache-2", "cc-by-nc", "", "gpl-3", "all-rights-reserved"]
    assert (got[0]["n_words"], got[0]["n_base"], got[0]["first_word"], got[0]["last_word"]) == (10, 2, 1, 6)
    assert got[900]["n_words"] == 0 and got[900]["first_word"] is None and got[4]["n_base"] == 0


def test_a_match_gives_way_only_to_a_stronger_one_around_it(spark):
    texts = ["Copyright SPDX-License-Identifier: MIT see unlicense. All rights reserved", "No part of this ebook2 may be reproduced"]
    got = by_id(license_rules.scan_licenses(frame(spark, texts)))
    assert got[0]["labels"] == "all-rights-reserved,mit,unlicense" and got[1]["labels"] == got[1]["labels"].strip() != ""
    found = license_rules.signature_rules()
    rng = random.Random(2)
    phrases = [w for r in rng.sample(found, 60) for w in wordings(r.pattern)[:1]] + ["copyright", "all rights reserved", "see", "license", "mit"]
    many = [" ".join(rng.choice(phrases) for _ in range(8)) for _ in range(120)]
    docs = frame(spark, many)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), license_rules.NOT_WORD, " "))
    matches = by_id(docs.select("doc_id", license_rules.detections(words).alias("found")))
    kept = by_id(license_rules.scan_licenses(docs))
    for k in range(len(many)):
        all_found = [(m["first"], -m["minus_last"], -m["minus_priority"], m["label"], m["base"]) for m in matches[k]["found"]]
        stays = [
            (m[3], m[0], m[1]) for at, m in enumerate(all_found)
            if m[4] or not any(o[0] <= m[0] and o[1] >= m[1] and o[2] >= m[2] for o in all_found[:at])
        ]
        assert [tuple(span) for span in kept[k]["spans"]] == stays


def test_base_figures_equal_a_plain_count(spark):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    rng = random.Random(3)
    pieces = [*phrases, "CC-BY-NC", "Under the MIT", "license", "é", "#", "\n", "a b c d e", "|&", "x1", "apache", "\t", "the\nthe"]
    texts = ["".join(rng.choice(pieces) + rng.choice([" ", "\n", ", ", "-"]) for _ in range(rng.randint(0, 25))) for _ in range(150)]
    licences, quality = by_id(license_rules.scan_licenses(frame(spark, texts * 2))), by_id(line_quality.quality_report(frame(spark, texts)))
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        row = licences[k]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))
        )
        assert set(row["base_labels"].split(",")) <= set(row["labels"].split(","))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[at : at + 5]) for at in range(len(words) - 4)]
        repeated = {at + j for at, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = quality[k]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        )
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_near_copies_go_whatever_other_columns_are_called(spark):
    text = prose(5, 60)
    docs = spark.createDataFrame([(1, text, 7, 8), (2, text, 7, 8), (3, prose(6, 60), 7, 8)], "doc_id long, text string, copy_id int, component_id int")
    assert sorted(map(tuple, near_copies.drop_near_copies(docs).select("doc_id", "copy_id").collect())) == [(1, 7), (3, 7)]


def wordings(pattern: str) -> list[str]:
    """Texts that a pattern over words matches: the shortest, and one for each other alternative or optional part."""
    def vary(parts) -> list[str]:
        found = [""]
        for kind, value in parts:
            if kind in (sre.MAX_REPEAT, sre.MIN_REPEAT):
                least, most, inner = value
                texts = [vary(inner)[0] * least, *(t * max(least, 1) for t in vary(inner))]
            elif kind is sre.SUBPATTERN:
                texts = vary(value[3])
            elif kind is sre.BRANCH:
                texts = [t for branch in value[1] for t in vary(branch)]
            elif kind is sre.IN:
                texts = [chr(v if k is sre.LITERAL else v[0]) for k, v in value]
            else:
                texts = [{sre.LITERAL: chr, sre.NOT_LITERAL: lambda _: "x"}.get(kind, lambda _: "")(value)]
            found = [found[0] + t for t in texts] + [f + texts[0] for f in found[1:]]
        return list(dict.fromkeys(found))

    return vary(sre.parse(pattern))


def rule_wordings() -> list[str]:
    names = [text for _, _, name, spdx in license_rules.NAMES for text in wordings(name) + [f"spdx license identifier {t}" for t in wordings(spdx)]]
    others = [notice[2] for notice in license_rules.NOTICES] + list(license_rules.BASE) + [form.replace("NAME", "mit license") for form, *_ in license_rules.FORMS[:3]]
    return list(dict.fromkeys(" ".join(t.split()) for t in names + [t for pattern in others for t in wordings(pattern)]))


def test_licence_gates_let_every_wording_through(spark, monkeypatch):
    texts = [f"{text} end" for text in rule_wordings()]
    docs = frame(spark, texts).repartition(8)
    gated = by_id(license_rules.scan_licenses(docs))
    rules = [replace(rule, gate="end") for rule in license_rules.signature_rules()]
    monkeypatch.setattr(license_rules, "signature_rules", lambda: rules)
    free = by_id(license_rules.scan_licenses(docs))
    assert [(texts[k], free[k]["labels"]) for k in range(len(texts)) if gated[k] != free[k]] == []
    assert sum(free[k]["labels"] != "" for k in range(len(texts))) > 0.9 * len(texts)


def test_licence_cues_are_found_in_wrapped_notices(spark, monkeypatch):
    texts = ["(c) Acme. All rights\n * reserved.", "No part  of\n// this book may be reproduced.", *(t.replace(" ", "\n # ") for t in rule_wordings())]
    docs = frame(spark, texts).repartition(8)
    cued = by_id(license_rules.scan_licenses(docs))
    assert (cued[0]["labels"], cued[1]["labels"]) == ("all-rights-reserved", "proprietary")
    monkeypatch.setattr(license_rules, "has_cue", lambda lowered: F.lit(True))
    free = by_id(license_rules.scan_licenses(docs))
    assert [(texts[k], free[k]["labels"]) for k in range(len(texts)) if cued[k] != free[k]] == []


def test_pipeline_keeps_clean_documents(spark, sf_small):
    result = corpus_pipeline.run(spark, sf_small)
    assert result.count() > 50 and set(result.columns) == {"doc_id", "n_tokens", "ids_sha256", "decoded_sha256"}


def test_small_batches_hold_all_rows_in_order():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(start, end))}) for start, end in ((0, 7), (7, 7), (7, 10))]
    parts = list(small_batches(batches, rows=3))
    assert max(part.num_rows for part in parts) == 3
    assert [n for part in parts for n in part.column(0).to_pylist()] == list(range(10))
