"""Licence detection by ordered signature rules, in Spark expressions alone.

A text is reduced to its words. Each licence family has gates, phrases of which all its rules need one;
only rules of families of which a text holds a gate are tried on it. The words carry their numbers, so a
regular expression's match tells where it stands. A match that lies within an equal or longer one of
no lower priority is suppressed; base phrases always stay.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that stand for a licence wherever their words are consecutive.
BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LAW = "licen[sc]e"
# Names of licences as regular expressions over words: label, gates of the family, name, SPDX identifier.
NAMES: list[tuple[str, str, str, str]] = [
    ("mit", "mit license|mit licence|mit", f"mit( x11| expat)? {LAW}", "mit"),
    ("apache-1.1", "apache", f"apache( software)? {LAW}( version| v)? ?1 1", "apache 1 1"),
    ("apache-2", "apache", f"apache( software)? {LAW}( version)?( v)? ?2( 0)?", "apache 2 0"),
    ("gpl-1", "gnu general public|gpl", f"gnu general public {LAW}( as published by the free software foundation)?( either)?( version| v) ?1( 0)?", "gpl 1 0( only| or later)?"),
    ("gpl-2", "gnu general public|gpl|gplv2", f"(gnu general public {LAW}( as published by the free software foundation)?( either)?( version| v) ?2( 0)?|gnu gpl v ?2|gplv2)", "gpl 2 0( only| or later)?"),
    ("gpl-3", "gnu general public|gpl|gplv3", f"(gnu general public {LAW}( as published by the free software foundation)?( either)?( version| v) ?3( 0)?|gnu gpl v ?3|gplv3)", "gpl 3 0( only| or later)?"),
    ("lgpl-2.1", "lesser general public|library general public|lgpl", f"gnu (lesser|library) general public {LAW}( version| v) ?2( 0| 1)?", "lgpl 2 [01]( only| or later)?"),
    ("lgpl-3", "lesser general public|lgpl", f"gnu lesser general public {LAW}( version| v) ?3( 0)?", "lgpl 3 0( only| or later)?"),
    ("agpl-3", "affero|agpl", f"(gnu )?affero general public {LAW}( version| v)?( ?3( 0)?)?", "agpl 3 0( only| or later)?"),
    ("gfdl", "free documentation|gfdl", f"gnu free documentation {LAW}( version 1 [123])?", "gfdl 1 [123]( only| or later)?"),
    ("bsd-2-clause", "bsd", f"(2 clause|simplified|freebsd) bsd {LAW}", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", f"(3 clause|new|modified|revised) bsd {LAW}", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", f"(4 clause|original|old) bsd {LAW}", "bsd 4 clause"),
    ("0bsd", "0bsd|zero clause", f"(0bsd|zero clause bsd)( {LAW})?", "0bsd"),
    ("isc", "isc", f"isc {LAW}", "isc"),
    ("mpl-1.1", "mozilla public|mpl", f"mozilla public {LAW}( version| v)? ?1 [01]", "mpl 1 [01]"),
    ("mpl-2", "mozilla public|mpl", f"mozilla public {LAW}( version| v)? ?2( 0)?", "mpl 2 0"),
    ("epl-1", "eclipse public|epl", f"eclipse public {LAW}( version| v)? ?1( 0)?", "epl 1 0"),
    ("epl-2", "eclipse public|epl", f"eclipse public {LAW}( version| v)? ?2( 0)?", "epl 2 0"),
    ("edl-1", "eclipse distribution|edl", f"eclipse distribution {LAW}( version| v)?( ?1 0)?", "edl 1 0"),
    ("cddl", "common development and distribution|cddl", f"common development and distribution {LAW}( version)?( 1 [01])?", "cddl 1 [01]"),
    ("cpl-1", "common public|cpl", f"common public {LAW}( version)?( 1 0)?", "cpl 1 0"),
    ("eupl", "european union public|eupl", f"european union public {LAW}( version| v)?( 1 [012])?", "eupl 1 [012]"),
    ("artistic-2", "artistic", f"artistic {LAW}( version)? 2( 0)?", "artistic 2 0"),
    ("artistic-1", "artistic", f"(perl |clarified )?artistic {LAW}", "artistic 1 0"),
    ("boost", "boost software|bsl", f"boost software {LAW}( version)?( 1 0)?", "bsl 1 0"),
    ("zlib", "zlib", f"zlib( libpng)? {LAW}", "zlib"),
    ("libpng", "libpng|png reference library", f"(png reference library|libpng) {LAW}( version 2)?", "libpng 2 0"),
    ("openssl", "openssl", f"openssl {LAW}", "openssl"),
    ("php-3", "php", f"php {LAW}( version)?( 3 0?1?)?", "php 3 01"),
    ("python-2", "python software foundation|psf", f"python software foundation {LAW}( version)?( 2)?", "psf 2 0"),
    ("ruby", "ruby", f"ruby( s)? {LAW}", "ruby"),
    ("postgresql", "postgresql", f"postgresql {LAW}", "postgresql"),
    ("unlicense", "unlicense", "(the )?unlicense", "unlicense"),
    ("wtfpl", "wtfpl|do what the", f"(wtfpl|do what the [^ ]+ you want to public {LAW})", "wtfpl"),
    ("ofl", "open font|ofl", f"(sil )?open font {LAW}( version)?( 1 [01])?", "ofl 1 [01]"),
    ("ms-pl", "microsoft public|ms pl", f"microsoft public {LAW}", "ms pl"),
    ("ms-rl", "microsoft reciprocal|ms rl", f"microsoft reciprocal {LAW}", "ms rl"),
    ("afl-3", "academic free|afl", f"academic free {LAW}( version| v)?( 3 0)?", "afl 3 0"),
    ("osl-3", "open software|osl", f"open software {LAW}( version| v)?( 3 0)?", "osl 3 0"),
    ("ecl-2", "educational community|ecl", f"educational community {LAW}( version)?( 2 0)?", "ecl 2 0"),
    ("ncsa", "ncsa", f"(university of illinois )?ncsa( open source)? {LAW}", "ncsa"),
    ("upl", "universal permissive|upl", f"universal permissive {LAW}( version| v)?( 1 0)?", "upl 1 0"),
    ("sspl", "server side public|sspl", f"server side public {LAW}( version| v)?( 1)?", "sspl 1 0"),
    ("busl", "business source|busl", f"business source {LAW}( version)?( 1 1)?", "busl 1 1"),
    ("elastic-2", "elastic", f"elastic {LAW}( version| v)?( 2 0)?", "elastic 2 0"),
    ("cecill", "cecill", f"cecill( [abc])?( free software)?( {LAW})?( agreement)?( version)?( 2 [01])?", "cecill 2 [01]"),
    ("mulan-psl", "mulan|mulanpsl", f"mulan( permissive software| psl)( {LAW})?( v)?( ?2)?", "mulanpsl 2 0"),
    ("openrail", "openrail|responsible ai", f"(open )?(responsible ai {LAW}|openrail( m)?)", "openrail"),
    ("odbl", "open database|open data commons|odbl", f"open( data commons)?( open)? database {LAW}( odbl)?( v)?( ?1 0)?", "odbl 1 0"),
    ("odc-by", "open data commons|odc by", f"open data commons attribution {LAW}( v)?( ?1 0)?", "odc by 1 0"),
    ("pddl", "public domain dedication|pddl", f"open data commons public domain dedication and {LAW}", "pddl 1 0"),
    ("cdla-permissive", "community data|cdla", f"community data {LAW} agreement permissive( version)?( [12] 0)?", "cdla permissive [12] 0"),
    ("cc0", "cc0|creative commons zero", "(cc0|creative commons zero)( 1 0)?( universal)?", "cc0 1 0"),
    *(
        (label, f"{short}|creative commons", rf"({short}(?! (nc|nd|sa))|creative commons {long}(?! (noncommercial|non|noderiv|no|share)))( {LAW})?( [1234] [05])?( international| unported)?", f"{short} [1234] [05]")
        for label, short, long in (
            ("cc-by", "cc by", "attribution"),
            ("cc-by-sa", "cc by sa", "attribution share ?alike"),
            ("cc-by-nd", "cc by nd", "attribution no ?deriv(ative)?s"),
            ("cc-by-nc", "cc by nc", "attribution non ?commercial"),
            ("cc-by-nc-sa", "cc by nc sa", "attribution non ?commercial share ?alike"),
            ("cc-by-nc-nd", "cc by nc nd", "attribution non ?commercial no ?deriv(ative)?s"),
        )
    ),
]
# Wordings around a licence's name, with the priority of a match and how sure it makes the label.
FORMS: list[tuple[str, int, float]] = [
    ("(licensed|released|distributed|published|available|provided|offered|covered|shared|issued)( to you)? under( the terms( and conditions)? of)?( the| a| an)? NAME", 4, 1.0),
    ("(subject to|governed by|in accordance with|pursuant to|redistribute it and or modify it under)( the terms( and conditions)? of)?( the)? NAME", 4, 0.95),
    ("(copy of|see|read|refer to|text of)( the)? NAME", 3, 0.7),
    (f"spdx {LAW} identifier ID", 5, 1.0),
    ("NAME", 2, 0.8),
]
# Notices that name no licence of the list above: label, gate, regular expression, priority, certainty.
NOTICES: list[tuple[str, str, str, int, float]] = [
    ("all-rights-reserved", "rights reserved", "(copyright( c)?( [0-9]{4})?( by)?( [^ ]+){0,6} )?all rights reserved", 2, 0.6),
    ("public-domain", "public domain", "(released|dedicated|placed|is|are|entered)( in| into| to)? the public domain", 3, 0.8),
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software", 5, 1.0),
    ("isc", "permission to use copy", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 5, 1.0),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted", 5, 0.9),
    ("zlib", "provided as is", "this software is provided as is without any express or implied warranty", 3, 0.5),
    ("boost", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software", 5, 1.0),
    ("unlicense", "free and unencumbered", "this is free and unencumbered software released into the public domain", 5, 1.0),
    ("proprietary", "confidential", "(proprietary and confidential|confidential and proprietary)( information)?", 3, 0.7),
    ("proprietary", "no part of this|unauthorized|unauthorised", "(no part of this|unauthori[sz]ed) [^ ]+ ?(may be reproduced|reproduction)( or distribution)?( is)?( strictly)?( prohibited)?", 3, 0.6),
    ("non-commercial", "commercial use", "(for )?(non commercial use only|not for commercial use|no commercial use)", 3, 0.6),
]
# Every match of a rule holds one of these, or "cc" and "by" as neighbours. Each lies within one word, so it
# stands in the raw text too, whatever separates the words.
CUES = (
    "license", "licence", "reserved", "public", "creative", "permission", "provided", "redistribution",
    "commercial", "confidential", "reproduc", "gplv", "gnu", "cc0", "wtfpl", "0bsd", "zero", "openrail", "cecill", "affero", "mulan",
)


@dataclass(frozen=True)
class Rule:
    label: str
    gate: str
    pattern: str
    priority: int
    certainty: float
    base: bool = False


def signature_rules() -> list[Rule]:
    """All rules: base phrases, every licence name in every wording, then notices."""
    rules = [Rule(label, phrase, phrase, 9, 1.0, True) for phrase, label in BASE.items()]
    for label, gates, name, spdx in NAMES:
        for form, priority, certainty in FORMS:
            rules.append(Rule(label, gates, form.replace("NAME", f"({name})").replace("ID", spdx), priority, certainty))
    return rules + [Rule(*notice) for notice in NOTICES]


def numbered(pattern: str) -> str:
    """A pattern over words as one over numbered words (``7#the 8#mit``), matching whole words."""
    spaced = pattern.replace("[^ ]", r"\S").replace(" ?", "( )?")
    return rf"(?<= )\d+#(?:{spaced.replace('( )?', '(?: [0-9]+#)?').replace(' ', ' [0-9]+#').replace('[0-9]+#[0-9]+#', '[0-9]+#')})(?= )"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed a single time, however often it occurs in it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def detections(words: Column) -> Column:
    """All matches in a text's words as structs, sorted by place, the longest first."""
    families: dict[str, list[Rule]] = {}
    for rule in signature_rules():
        families.setdefault(rule.gate, []).append(rule)

    def family(gates: str, rules: list[Rule]) -> Column:
        return F.struct(
            F.array(*(F.lit(f" {g} ") for g in gates.split("|"))).alias("gates"),
            F.array(*(
                F.struct(F.lit(r.label).alias("label"), F.lit(numbered(r.pattern)).alias("pattern"), F.lit(r.priority).alias("priority"),
                         F.lit(r.certainty).alias("certainty"), F.lit(r.base).alias("base")) for r in rules
            )).alias("rules"),
        )

    def matches(marked: Column, rule: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(marked, rule["pattern"], F.lit(0)),
            lambda m: F.struct(
                F.substring_index(m, "#", 1).cast("long").alias("first"),
                (-F.regexp_extract(m, r"([0-9]+)#[^#]*$", 1).cast("long")).alias("minus_last"),
                (-rule["priority"]).alias("minus_priority"), rule["label"].alias("label"),
                rule["certainty"].alias("certainty"), rule["base"].alias("base"),
            ),
        )

    def try_rules(plain: Column) -> Column:
        tried = F.filter(F.array(*(family(g, r) for g, r in families.items())), lambda f: F.exists(f["gates"], lambda g: F.contains(plain, g)))
        counted = F.array_join(F.transform(F.split(F.trim(plain), " "), lambda w, i: F.concat(i.cast("string"), F.lit("#"), w)), " ")
        return once(F.concat(F.lit(" "), counted, F.lit(" ")), lambda marked: F.flatten(F.transform(
            F.flatten(F.transform(tried, lambda f: f["rules"])), lambda rule: matches(marked, rule)
        )))

    lowered = F.translate(words, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_sort(once(F.concat(F.lit(" "), lowered, F.lit(" ")), try_rules))


def has_cue(lowered: Column) -> Column:
    """Whether a text in lower case holds a cue, as every match of any rule does."""
    found = F.contains(lowered, F.lit("cc")) & lowered.rlike("cc[^a-z0-9]+by")
    for cue in CUES:
        found = found | F.contains(lowered, F.lit(cue))
    return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences named in every document (columns ``doc_id``, ``text``).

    ``n_base``, ``first_word`` and ``last_word`` (starts, counted from 0) and ``base_labels`` tell of the base
    phrases; ``labels`` adds what the other rules find, and ``score`` is how sure the surest match is, 0
    without any. ``spans`` lists the matches that stay. A null or empty text has no words. Repeated
    rows give repeated results; other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.trim(F.regexp_replace(text, NOT_WORD, " "))
    none = "array<struct<first:bigint,minus_last:bigint,minus_priority:int,label:string,certainty:double,base:boolean>>"
    found = F.when(has_cue(F.lower("text")), detections(F.col("words"))).otherwise(F.array().cast(none))
    # In order of place, a match lies within an earlier one of at least its priority exactly if one of those ends no sooner.
    start = F.struct(F.array().cast(none).alias("kept"), F.array_repeat(F.lit(-1).cast("long"), 10).alias("ends"))

    def resolve(seen: Column, m: Column) -> Column:
        priority, last = -m["minus_priority"], -m["minus_last"]
        covered = F.exists(F.slice(seen["ends"], priority + 1, F.lit(10)), lambda end: end >= last)
        ends = F.transform(seen["ends"], lambda end, k: F.when(k == priority, F.greatest(end, last)).otherwise(end))
        kept = F.struct(F.concat(seen["kept"], F.array(m)).alias("kept"), ends.alias("ends"))
        return F.when(m["base"] | ~covered, kept).otherwise(seen)

    resolved = F.aggregate(F.col("found"), start, resolve, lambda seen: seen["kept"])
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), words.alias("words"))
        .select("doc_id", "words", found.alias("found"))
        .select(
            "doc_id", F.when(F.col("words") == "", 0).otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1)
            .cast("long").alias("n_words"), F.when(F.size("found") > 0, resolved).otherwise(F.col("found")).alias("kept"),
        )
        .withColumn("base", F.filter("kept", lambda m: m["base"]))
        .select(
            "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
            F.array_min(F.transform("base", lambda m: m["first"])).alias("first_word"),
            F.array_max(F.transform("base", lambda m: m["first"])).alias("last_word"),
            F.array_join(F.array_sort(F.array_distinct(F.transform("base", lambda m: m["label"]))), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_distinct(F.transform("kept", lambda m: m["label"]))), ",").alias("labels"),
            F.coalesce(F.array_max(F.transform("kept", lambda m: m["certainty"])), F.lit(0.0)).alias("score"),
            F.transform("kept", lambda m: F.struct(m["label"].alias("label"), m["first"].alias("first_word"), (-m["minus_last"]).alias("last_word"))).alias("spans"),
        )
    )
