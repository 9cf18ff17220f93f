"""Find license statements in texts by ordered phrase rules.

A text is reduced to its words, parted by single spaces, so that rules are
plain expressions over words. A rule runs only where its keyword occurs. A
match that lies inside another one is dropped, the longer match first and then
the rule with the higher rank, so "gnu lesser general public license" is not
also a general public license of the method's own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words: all ASCII signs but digits and lower-case letters, after folding.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases whose places are always counted, with their labels.
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, keyword that every form holds, and the license's name as an expression over words.
FAMILIES = [
    ("0bsd", "0bsd", "(?:0bsd|bsd zero clause)"),
    ("afl", "academic", "academic free"),
    ("agpl", "affero", "(?:gnu )?affero(?: general public)?"),
    ("agpl", "agpl", "agpl(?:v?3)?"),
    ("apache", "apache", "apache(?: software)?"),
    ("apsl", "apple", "apple public source"),
    ("artistic", "artistic", "(?:clarified )?artistic"),
    ("bittorrent", "bittorrent", "bittorrent open source"),
    ("blueoak", "blue oak", "blue oak model"),
    ("boost", "boost", "boost software"),
    ("bsd", "bsd", "(?:(?:original|modified|new|revised|simplified|[234] clause) )?bsd(?: [234] clause)?"),
    ("bsl", "business source", "business source"),
    ("cc-by", "cc by", "cc by(?! (?:nc|nd|sa))"),
    ("cc-by-nc", "cc by nc", "cc by nc(?! (?:nd|sa))"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa"),
    ("cc-by-nd", "cc by nd", "cc by nd"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("cc0", "cc0", "cc0"),
    ("cddl", "cddl", "cddl"),
    ("cddl", "development and distribution", "common development and distribution"),
    ("cecill", "cecill", "cecill(?: [bc])?"),
    ("cpl", "common public", "common public"),
    ("creative-commons", "creative commons", "creative commons(?: (?:attribution|noncommercial|sharealike|noderivatives|share alike|non commercial|no derivatives)){0,6}"),
    ("ecl", "educational community", "educational community"),
    ("efl", "eiffel", "eiffel forum"),
    ("epl", "eclipse", "eclipse(?: public)?"),
    ("eupl", "european union", "european union public"),
    ("fdl", "free documentation", "(?:gnu )?free documentation"),
    ("gpl", "general public", "(?:gnu )?general public"),
    ("gpl", "gpl", "(?:gnu )?gpl(?:v?[123])?"),
    ("icu", "icu", "icu"),
    ("ijg", "jpeg", "independent jpeg group"),
    ("intel", "intel", "intel open source"),
    ("ipl", "ibm", "ibm public"),
    ("isc", "isc", "isc"),
    ("lgpl", "lesser general", "(?:gnu )?lesser general public"),
    ("lgpl", "library general", "(?:gnu )?library general public"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?:v?[23])?"),
    ("llama", "llama", "llama(?: [23])?(?: community)?"),
    ("lppl", "latex", "latex project public"),
    ("miros", "miros", "miros"),
    ("mit", "mit", "mit"),
    ("mit", "expat", "expat"),
    ("mpl", "mozilla", "mozilla(?: public)?"),
    ("mpl", "mpl", "mpl"),
    ("ms-pl", "microsoft public", "microsoft public"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal"),
    ("mulan", "mulan", "mulan(?: permissive software| public)?"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("npl", "netscape", "netscape public"),
    ("odbl", "open database", "(?:open data commons )?open database"),
    ("ofl", "open font", "(?:sil )?open font"),
    ("osl", "open software", "open software"),
    ("openssl", "openssl", "openssl"),
    ("php", "php", "php"),
    ("postgresql", "postgresql", "postgresql"),
    ("psf", "python software", "python software foundation"),
    ("qpl", "q public", "q public"),
    ("ruby", "ruby", "ruby"),
    ("sleepycat", "sleepycat", "sleepycat"),
    ("sspl", "server side public", "server side public"),
    ("unicode", "unicode", "unicode(?: data files and software)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("upl", "universal permissive", "universal permissive"),
    ("vim", "vim", "vim"),
    ("w3c", "w3c", "w3c(?: software)?"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", "x11"),
    ("zlib", "zlib", "(?:zlib|zlib libpng)"),
    ("zpl", "zope", "zope public"),
]

#: What puts a text under a license whose name follows, also without the word "license".
_GRANTS = ("licensed under", "released under", "distributed under", "published under", "available under", "provided under")
_VERSION = r"(?:(?: version| v)? ?v?\d+(?: \d+){0,2})?"
#: Rank, confidence and form of a statement; each is made for every family.
FORMS = [
    (3, 1.0, f"(?:{'|'.join(_GRANTS)})" + r" (?:the |a |an )?(?:terms of the )?{name}(?: public)?(?: licen[sc]e)?" + _VERSION),
    (2, 0.9, r"spdx licen[sc]e identifier {name}" + _VERSION),
    (1, 0.7, r"{name}(?: public)? licen[sc]e" + _VERSION),
]
#: Label, keyword and sentence of licenses whose text or notice can stand without their name.
SENTENCES = [
    ("apache", "unless required by applicable law", "unless required by applicable law or agreed to in writing software distributed under"),
    ("boost", "person or organization obtaining", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "redistribute the material", "(?:share )?copy and redistribute the material in any medium or format"),
    ("cc0", "neighboring rights", "waived all copyright and related or neighboring rights"),
    ("epl", "accompanying materials", "this program and the accompanying materials are made available under the terms of"),
    ("gpl", "redistribute it and or modify", "(?:is free software )?you can redistribute it and or modify it under the terms of"),
    ("isc", "with or without fee", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "any person obtaining", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mpl", "source code form", "this source code form is subject to the terms of"),
    ("ncsa", "deal with the software", "to deal with the software without restriction"),
    ("ofl", "reserved font name", "with reserved font name"),
    ("postgresql", "documentation for any purpose", "permission to use copy modify and distribute this software and its documentation for any purpose without fee"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "any express or implied warranty in no event", "without any express or implied warranty in no event will the authors be held liable"),
]
#: Rank and confidence of such a sentence.
_SENTENCE = (4, 0.95)
#: Every form, sentence and base phrase holds one of these.
_GATES = ("license", "licence", *_GRANTS, *(keyword for _, keyword, _ in SENTENCES))


def folded(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def rules() -> list[tuple[str, str, int, float, str]]:
    """Label, keyword, rank, confidence and expression of all rules."""
    named = [(label, keyword, rank, confidence, form.replace("{name}", name)) for label, keyword, name in FAMILIES for rank, confidence, form in FORMS]
    return named + [(label, keyword, *_SENTENCE, sentence) for label, keyword, sentence in SENTENCES]


def _places(text: Column, pattern: Column) -> Column:
    """Spans (start, end) in words of all matches of ``pattern`` in words parted by single spaces."""
    marked = F.regexp_replace(text, F.concat(F.lit("(?<![^ ])(?:"), pattern, F.lit(")(?![^ ])")), F.lit("\x01$0\x02"))
    place = lambda test: F.filter(F.transform(F.split(marked, " "), lambda w, i: F.when(test(w), i)), lambda i: i.isNotNull())
    starts, ends = place(lambda w: F.startswith(w, F.lit("\x01"))), place(lambda w: F.endswith(w, F.lit("\x02")))
    return F.arrays_zip(starts.alias("start"), ends.alias("end"))


def _found(text: Column) -> Column:
    """All matches of all rules whose keyword occurs, as an array of structs ordered so that containers come first."""
    table = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(k).alias("keyword"), F.lit(r).alias("rank"), F.lit(c).alias("confidence"), F.lit(p).alias("pattern")) for a, k, r, c, p in rules()])
    near = F.filter(table, lambda r: F.contains(text, r["keyword"]))
    span = lambda r: F.transform(_places(text, r["pattern"]), lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("minus_end"), (-r["rank"]).alias("minus_rank"), r["label"].alias("label"), r["confidence"].alias("confidence")))
    return F.array_sort(F.flatten(F.transform(near, span)))


def _outermost(found: Column) -> Column:
    """Labels and best confidence of the matches that lie in no other one."""
    start = F.struct(F.lit(-1).alias("reach"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def step(seen: Column, match: Column) -> Column:
        inside = -match["minus_end"] <= seen["reach"]
        kept = F.struct((-match["minus_end"]).alias("reach"), F.array_union(seen["labels"], F.array(match["label"])).alias("labels"), F.greatest(seen["score"], match["confidence"]).alias("score"))
        return F.when(inside, seen).otherwise(kept)

    return F.aggregate(found, start, step)


def license_statements(docs: DataFrame) -> DataFrame:
    """Return per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    Words are runs of digits, letters a-z after folding A-Z, and characters
    beyond ASCII. ``n_base`` counts the places of the base phrases; first_word
    and last_word are their smallest and largest start, null if there is none.
    ``labels`` holds the base labels and those of the outermost rule matches;
    ``score`` is the best confidence among them, 0 without any. A null text is
    an empty one. Every row is handled by itself: nothing is shuffled.
    """
    spaced = F.btrim(F.regexp_replace(folded(F.col("text")), BETWEEN, " "))
    rows = docs.select("doc_id", spaced.alias("spaced"))
    rows = rows.withColumn("n_words", F.when(F.col("spaced") == "", 0).otherwise(F.length("spaced") - F.length(F.translate("spaced", " ", "")) + 1).cast("long"))
    gate = reduce(Column.__or__, [F.contains(F.col("spaced"), F.lit(g)) for g in _GATES])
    base = {label: F.transform(_places(F.col("spaced"), F.lit(phrase)), lambda s: s["start"]) for phrase, label in BASE.items()}
    rows = rows.withColumn("base", F.when(gate, F.struct(*[places.alias(label) for label, places in base.items()])))
    rows = rows.withColumn("own", F.when(gate, _outermost(_found(F.col("spaced")))))
    none = F.array().cast("array<int>")
    starts = F.coalesce(F.concat(*[F.col(f"base.{label}") for label in base]), none)
    base_labels = F.filter(F.array(*[F.when(F.size(f"base.{label}") > 0, F.lit(label)) for label in base]), lambda x: x.isNotNull())
    rows = rows.select("doc_id", "n_words", starts.alias("starts"), base_labels.alias("base_labels"), "own")
    labels = F.array_union("base_labels", F.coalesce("own.labels", F.array().cast("array<string>")))
    return rows.select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"),
        F.array_max("starts").cast("long").alias("last_word"),
        F.array_join(F.array_sort("base_labels"), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.greatest(F.coalesce("own.score", F.lit(0.0)), F.when(F.size("base_labels") > 0, 0.7).otherwise(0.0)).alias("score"),
    )
