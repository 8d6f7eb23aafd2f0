"""Personal data in texts, found by labelers that vote and a classifier that learns from them.

E-mail addresses, IP addresses, card and phone numbers in their usual form are always reported.
Looser patterns propose further spans: numbers with other separators, addresses written with
"(at)". For each proposal six labelers, built on patterns, check digits, word lists and the text around
it, vote for personal data, against it, or not at all. No row is labelled: expectation-maximisation
over the votes of the whole corpus estimates how reliable each labeler is and how likely each
pattern of votes means personal data. A logistic classifier over the span's shape and surroundings is
then trained on those likelihoods and decides about the proposals.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
# The usual forms. A match starts at the first place it can, so one look behind replaces the retries
# inside a run of letters or digits, which would take quadratic time.
EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_HERE = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Looser forms that only propose spans.
LOOSE = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,63}){1,5}"),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)| \. )[0-9]{1,3}){3}(?!\w)"),
    "card": re.compile(r"(?<![\w.+-])[0-9]{4}(?:[ ./_ -]{0,2}[0-9]{4}){2}[ ./_ -]{0,2}[0-9]{1,7}(?!\w)"),
    "phone": re.compile(r"(?<![\w.+-])(?:00|\()?[0-9]{2,5}\)?(?:[ ./ -]{1,2}\(?[0-9]{2,5}\)?){2,5}(?!\w)"),
}
# Words near a span that speak for its kind, in several languages, and words that speak against any.
CUES = {
    "email": frozenset("email mail e-mail contact write kontakt correo courriel adresse".split()),
    "ip": frozenset("ip host address server login client adresse dirección".split()),
    "card": frozenset("card visa mastercard amex credit debit karte carte tarjeta payment".split()),
    "phone": frozenset("phone tel telephone call mobile cell fax telefon téléphone teléfono whatsapp".split()),
}
OTHER_CUES = frozenset(
    "order invoice isbn issn version release chapter section page figure table total price serial part model date time no id sku".split()
)
TOP_DOMAINS = frozenset("com org net edu gov info biz io de fr es it uk eu nl ch at be pl se us ca au jp cn in br mx".split())
LABELERS = ("usual form", "check digits", "word list", "cue before", "stands alone", "typical groups")
DATE = re.compile(r"(?:19|20)[0-9]{2}[./ -][0-9]{1,2}[./ -][0-9]{1,2}|[0-9]{1,2}[./ -][0-9]{1,2}[./ -](?:19|20)[0-9]{2}")
WORD_BEFORE, WORD_AFTER = re.compile(r"([\w-]+)\W*$"), re.compile(r"^\W*([\w-]+)")
SLOTS = 1 << 14
SPAN = pa.struct([
    ("kind", pa.int32()), ("first", pa.int32()), ("end", pa.int32()), ("usual", pa.bool_()), ("votes", pa.int32()),
    ("features", pa.list_(pa.int32())),
])
FOUND = "doc_id long, found array<struct<kind:int,first:int,end:int,usual:boolean,votes:int,features:array<int>>>"
RESULT = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long"


class Span(NamedTuple):
    first: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Check digit of card numbers: every second digit from the right counts double, its digits added."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def usual_spans(text: str) -> list[Span]:
    """All spans in the usual form of their kind, from left to right."""
    found = []
    if "@" in text:
        match = EMAIL.search(text)
        while match:
            found.append(Span(match.start(), 0, match.end()))
            match = EMAIL_HERE.match(text, match.end()) or EMAIL.search(text, match.end())
    for match in CARD.finditer(text):
        digits = digits_of(match[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span(match.start(), 2, match.end()))
    found += [Span(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    if "+" in text:
        found += [Span(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def proposed_spans(text: str, usual: list[Span]) -> list[Span]:
    """Spans in a looser form that touch none in the usual form and none of an earlier kind."""
    taken, found = [(s.first, s.end) for s in usual], []
    for kind, name in enumerate(KINDS):
        if name == "email" and not ("@" in text or "at)" in text or "at]" in text):
            continue
        new = [
            Span(m.start(), kind, m.end()) for m in LOOSE[name].finditer(text)
            if name == "email" or name == "ip" or 7 <= len(digits_of(m[0])) <= 19
        ]
        if new and taken:
            edges = np.array(sorted(taken))
            firsts, ends = edges[:, 0], np.maximum.accumulate(edges[:, 1])
            before = [int(np.searchsorted(firsts, s.end)) for s in new]
            new = [s for s, k in zip(new, before) if not k or ends[k - 1] <= s.first]
        found += new
        taken += [(s.first, s.end) for s in new]
    return found


def votes_of(text: str, span: Span, usual: bool) -> list[int]:
    """One vote per labeler: 1 for personal data, -1 against, 0 for none."""
    name, body = KINDS[span.kind], text[span.first : span.end]
    digits, parts = digits_of(body), re.split(r"[^\w]+", body.lower())
    groups = [len(g) for g in re.findall(r"[0-9]+", body)]
    listed = typical = 0
    if name == "email":
        checks = 1 if parts[-1].isalpha() else -1
        listed = 1 if parts[-1] in TOP_DOMAINS else 0
    elif name == "ip":
        checks = 1 if all(len(p) < 4 and int(p) < 256 for p in parts if p) else -1
        listed = 0 if digits.strip("0") else -1
        typical = 1 if len(groups) == 4 else -1
    elif name == "card":
        checks = 1 if passes_luhn(digits) else -1
        listed = 1 if digits[:1] in ("3", "4", "5", "6") else -1
        typical = 1 if groups in ([16], [4, 4, 4, 4], [4, 6, 5]) else 0
    else:
        checks = 1 if 9 <= len(digits) <= 15 else -1
        listed = -1 if DATE.search(body) else 0
        typical = 1 if groups[-1] == 4 or body[:1] in "+(" or body[:2] == "00" else 0
    words = set(re.findall(r"[\w-]+", text[max(0, span.first - 40) : span.first].lower())[-3:])
    cue = 1 if CUES[name] & words else -1 if OTHER_CUES & words else 0
    glued = text[max(0, span.first - 1) : span.first].isalnum() or text[span.end : span.end + 1].isalnum()
    return [1 if usual else 0, checks, listed, cue, -1 if glued else 1, typical]


def features_of(text: str, span: Span, votes: list[int]) -> list[int]:
    """Slots of the span's shape, its surroundings and the votes, each together with its kind."""
    body = text[span.first : span.end]
    before, after = WORD_BEFORE.search(text[max(0, span.first - 40) : span.first]), WORD_AFTER.search(text[span.end : span.end + 40])
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", body))
    names = [
        "", f"shape {shape}", f"short {re.sub('9+', '9', shape)}", f"digits {len(digits_of(body))}",
        f"before {before[1].lower() if before else ''}", f"after {after[1].lower() if after else ''}",
        *(f"{labeler} {vote}" for labeler, vote in zip(LABELERS, votes)),
    ]
    return [zlib.crc32(f"{span.kind} {name}".encode("utf-8", "surrogatepass")) % SLOTS for name in names]


def coded(votes: list[int]) -> int:
    """Votes as one number, a base-3 digit each."""
    return sum((v + 1) * 3**k for k, v in enumerate(votes))


def find_spans(docs: DataFrame) -> DataFrame:
    """Usual and proposed spans of every text (columns ``doc_id``, ``text``) with votes and features."""
    def examine(text: str | None) -> list[dict]:
        if not text:
            return []
        usual = usual_spans(text)
        rows = []
        for span in [*usual, *proposed_spans(text, usual)]:
            is_usual = len(rows) < len(usual)
            votes = votes_of(text, span, is_usual)
            rows.append(dict(
                kind=span.kind, first=span.first, end=span.end, usual=is_usual, votes=coded(votes), features=features_of(text, span, votes)
            ))
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [examine(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(SPAN))], names=["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, FOUND)


def vote_likelihoods(codes: np.ndarray, times: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each pattern of votes means personal data, and each labeler's reliability.

    Given the truth, labelers are taken to vote independently. Reliabilities (vote by truth and labeler)
    start from, and are held near, the belief that votes are right three times out of four; the prior
    weighs a tenth of all spans, so labelers that always agree can't turn the meaning round.
    """
    votes = np.column_stack([codes // 3**k % 3 for k in range(len(LABELERS))])
    belief = np.array([[0.45, 0.4, 0.15], [0.15, 0.4, 0.45]])  # against, none, for; by truth no, yes
    prior = np.repeat(belief[:, None, :], len(LABELERS), axis=1)
    weight = 4 + times.sum() / 10
    reliability, share = prior.copy(), 0.5
    for _ in range(rounds):
        chance = np.log([1 - share, share]) + np.array([
            np.log(reliability[truth, np.arange(len(LABELERS)), votes]).sum(axis=1) for truth in (0, 1)
        ]).T
        likely = 1 / (1 + np.exp(np.clip(chance[:, 0] - chance[:, 1], -50, 50)))
        share = (likely @ times + weight / 2) / (times.sum() + weight)
        for truth, belonging in enumerate(((1 - likely) * times, likely * times)):
            for k in range(len(LABELERS)):
                counts = np.bincount(votes[:, k], belonging, 3) + weight * prior[truth, k]
                reliability[truth, k] = counts / counts.sum()
    return likely, reliability


@dataclass(frozen=True)
class SpanClassifier:
    """Weights of hashed features, and the labelers' reliabilities by kind, truth, labeler and vote."""

    weights: np.ndarray
    reliability: np.ndarray

    def accepts(self, features: list[int]) -> bool:
        return float(self.weights[features].sum()) >= 0


def train_classifier(features: np.ndarray, likely: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Logistic regression on likelihoods instead of labels, by gradient steps of adapting size."""
    weights, seen = np.zeros(SLOTS), np.full(SLOTS, 1e-6)
    for _ in range(rounds if len(features) else 0):
        error = 1 / (1 + np.exp(-weights[features].sum(axis=1))) - likely
        slope = np.bincount(features.ravel(), np.repeat(error, features.shape[1]), SLOTS) / len(features) + 1e-5 * weights
        seen += slope**2
        weights -= 0.3 * slope / np.sqrt(seen)
    return weights


def learn_spans(found: DataFrame, most_spans: int = 20_000) -> SpanClassifier:
    """Learn from the votes of all spans; the classifier is fitted on the ``most_spans`` first by hash.

    Patterns of votes are counted in Spark; there are at most 729 per kind.
    """
    spans = found.select("doc_id", F.inline("found"))
    counted = spans.groupBy("kind", "votes").count().toArrow()
    kinds, codes, times = (counted.column(c).to_numpy() for c in ("kind", "votes", "count"))
    likely, reliability = {}, np.zeros((len(KINDS), 2, len(LABELERS), 3))
    for kind in range(len(KINDS)):
        own = kinds == kind
        found_likely, reliability[kind] = vote_likelihoods(codes[own], times[own])
        likely |= zip(zip(kinds[own].tolist(), codes[own].tolist()), found_likely.tolist())
    sample = spans.orderBy(F.xxhash64("doc_id", "kind", "first"), "doc_id", "kind", "first").limit(most_spans).select("kind", "votes", "features").toArrow()
    targets = np.array([likely[k] for k in zip(sample.column("kind").to_pylist(), sample.column("votes").to_pylist())])
    return SpanClassifier(train_classifier(np.array(sample.column("features").to_pylist(), np.int64), targets), reliability)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.first}:{s.end}" for s in sorted(spans))


def detect_personal_data(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Personal data of every document (columns ``doc_id``, ``text``) as ``kind:first:end``, ends exclusive.

    ``n_email`` to ``n_phone`` and ``base_sha256`` cover the usual forms; ``spans`` also has the ``n_added``
    proposals that the classifier accepts. Without a classifier one is learned from the documents
    themselves. Null and empty texts hold nothing; repeated rows give repeated results; an empty table
    gives an empty result. Other columns are not read.
    """
    found = stored(find_spans(docs), "spans")
    model = classifier or learn_spans(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for spans in batch.column(1).to_pylist():
                usual = [Span(s["first"], s["kind"], s["end"]) for s in spans if s["usual"]]
                added = [Span(s["first"], s["kind"], s["end"]) for s in spans if not s["usual"] and model.accepts(s["features"])]
                rows.append((
                    *(sum(s.kind == k for s in usual) for k in range(len(KINDS))),
                    hashlib.sha256(written(usual).encode()).hexdigest(), written(usual + added), len(added),
                ))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))],
                names=[c.split()[0] for c in RESULT.split(", ")],
            )

    return found.mapInArrow(run, RESULT)
