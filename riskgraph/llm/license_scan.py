"""Licence notices in texts, by ordered signature rules.

A text becomes its words in lower case with single spaces between them, so rules
need not care for line breaks or punctuation.  A rule is a regular expression
with a keyword; only texts that contain the keyword are matched against it.
Detections are places in the text.  One that lies within a detection of higher
priority is dropped: "MIT license" says nothing new inside "released under the
MIT license".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licences: label, keyword, and how texts name them once lower-cased and split into words.
LICENCES = [
    ("mit", "mit", "mit"),
    ("mit", "expat", "expat"),
    ("mit-0", "mit no attribution", "mit no attribution"),
    ("apache-1.0", "apache", "apache(?: software)?(?: license)?(?: version)?(?: v)? ?1 0"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)?(?: v)? ?1 1"),
    ("apache-2.0", "apache", "apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("bsd-2-clause", "freebsd", "freebsd"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause)"),
    ("0bsd", "0bsd", "0bsd"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("gpl-1.0", "general public", "gnu general public license(?: version| v)? ?1(?: 0)?"),
    ("gpl-2.0", "general public", "gnu general public license(?: version| v)? ?2(?: 0)?"),
    ("gpl-3.0", "general public", "gnu general public license(?: version| v)? ?3(?: 0)?"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl ?(?:version |v)?2(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl ?(?:version |v)?3(?: 0)?"),
    ("lgpl-2.0", "library general", "gnu library general public license(?: version| v)? ?2(?: 0)?"),
    ("lgpl-2.1", "lesser general", "gnu lesser general public license(?: version| v)? ?2 1"),
    ("lgpl-3.0", "lesser general", "gnu lesser general public license(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?(?:version |v)?2 1"),
    ("lgpl-3.0", "lgpl", "(?:gnu )?lgpl ?(?:version |v)?3(?: 0)?"),
    ("agpl-3.0", "affero", "gnu affero general public license(?: version| v)? ?3(?: 0)?"),
    ("agpl-3.0", "agpl", "(?:gnu )?agpl ?(?:version |v)?3(?: 0)?"),
    ("gfdl", "free documentation", "gnu free documentation license(?: version)?(?: 1 [123])?"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version| v)? ?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("epl-1.0", "eclipse", "eclipse public license(?: version| v)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse", "eclipse public license(?: version| v)? ?2(?: 0)?"),
    ("cddl-1.0", "common development", "common development and distribution license"),
    ("artistic-2.0", "artistic", "artistic license(?: version)?(?: 2 0)?"),
    ("bsl-1.0", "boost", "boost software license(?: version)?(?: 1 0)?"),
    ("eupl-1.2", "european union public", "european union public licen[cs]e(?: version| v)?(?: 1 [12])?"),
    ("ofl-1.1", "open font", "(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("odbl-1.0", "open database", "open (?:data commons )?open database license|open database license"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0-1.0", "cc0", "(?:creative commons )?cc0(?: 1 0)?"),
    ("public-domain", "public domain", "(?<!not in the |never in the |no longer in the |not be in the )public domain"),
]
# Names that are also other things: they count only in a tag or before the word "license".
AMBIGUOUS = {"mit", "isc", "expat", "zlib(?: libpng)?"}
_FSF = "general public license as published by the free software foundation(?: either)? version"
_BSD = ("redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met")
_MIT = ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
        "permit persons to whom the software is furnished to do so")
_ISC = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
# Standard headers of source files and the licences' own words: label, keyword, priority, pattern.
WORDINGS = [
    ("gpl-1.0", "free software foundation", 3, f"gnu {_FSF} 1"),
    ("gpl-2.0", "free software foundation", 3, f"gnu {_FSF} 2"),
    ("gpl-3.0", "free software foundation", 3, f"gnu {_FSF} 3"),
    ("lgpl-2.0", "free software foundation", 3, f"gnu library {_FSF} 2"),
    ("lgpl-2.1", "free software foundation", 3, f"gnu lesser {_FSF} 2 1"),
    ("lgpl-3.0", "free software foundation", 3, f"gnu lesser {_FSF} 3"),
    ("agpl-3.0", "free software foundation", 3, f"gnu affero {_FSF} 3"),
    # The clauses tell which one it is: on advertising, on names, or neither before the disclaimer.
    ("bsd-4-clause", "redistribution and use", 3, f"{_BSD} .{{0,1500}}?all advertising materials mentioning"),
    ("bsd-3-clause", "redistribution and use", 3,
     f"{_BSD} (?:(?!all advertising materials).){{0,1500}}?(?:neither the names? of|the names? of .{{0,200}}?may not be used to endorse)"),
    ("bsd-2-clause", "redistribution and use", 3,
     f"{_BSD} (?:(?!all advertising materials|the names? of).){{0,1500}}?this software is provided"),
    ("mit", "permission is hereby", 2, f"{_MIT} subject to the following conditions"),
    ("mit-0", "permission is hereby", 2, f"{_MIT} the software is provided"),
    ("isc", "permission to use", 3, f"{_ISC} provided that the above copyright notice"),
    ("0bsd", "permission to use", 3, f"{_ISC} the software is provided"),
    ("zlib", "permission is granted to anyone", 3, "permission is granted to anyone to use this software for any purpose "
     "including commercial applications and to alter it and redistribute it freely"),
    ("bsl-1.0", "permission is hereby", 2, "permission is hereby granted free of charge to any person or organization "
     "obtaining a copy of the software and accompanying documentation covered by this license"),
    ("unlicense", "free and unencumbered", 3, "free and unencumbered software released into the public domain"),
]
CC_TERMS = {"by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(?:ative)?s?",
            "by-nc": "attribution non ?commercial", "by-nc-sa": "attribution non ?commercial share ?alike",
            "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?"}
CC_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]
# How a licence is stated, with the priority of a detection: a machine-readable tag, a
# grant, a reference, and its mere name.
FORMS = [
    (4, "spdx license identifier {}"),
    (3, "(?:licen[cs]ed|released|distributed|published|available|provided|made available) "
        "under (?:the )?(?:terms of )?(?:the )?{}(?: licen[cs]e)?"),
    (2, "(?:subject to|see|under|governed by) (?:the )?(?:terms of )?(?:the )?{}(?: licen[cs]e)?"),
    (1, "{} licen[cs]e"),
]
ADDED = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
HIGHEST = max(priority for priority, _ in FORMS)


def rules() -> list[tuple[str, str, int, str]]:
    """``(label, keyword, priority, pattern)``: every licence in every form, its own words, then general notices."""
    named = list(LICENCES)
    for terms, words in CC_TERMS.items():
        for version in CC_VERSIONS:
            number = version.replace(".", " ")
            named.append((f"cc-{terms}-{version}", "cc by", f"cc {terms.replace('-', ' ')} {number}"))
            named.append((f"cc-{terms}-{version}", "creative commons",
                          f"creative commons {words}(?: licen[cs]e)?(?: version)? {number}(?: international| generic| unported)?"))
    sure = lambda form, name: form.removesuffix("(?: licen[cs]e)?") + " licen[cs]e" if name in AMBIGUOUS and form.endswith(")?") else form
    made = [(label, keyword, priority, sure(form, name).format(f"(?:{name})"))
            for label, keyword, name in named for priority, form in FORMS]
    # A name that is no common word counts by itself.
    made += [(label, keyword, 1, name) for label, keyword, name in named if " " in keyword or keyword in ("apache", "agpl", "lgpl", "cc0")]
    return made + WORDINGS + [
        ("copyright", "copyright", 1, "copyright (?:c )?(?:19|20)[0-9]{2}"),
        ("reserved", "rights reserved", 1, "(?:all|some|no) rights reserved"),
        ("permissive", "permission is hereby", 2, "permission is hereby granted free of charge"),
        ("no-warranty", "without warranty", 1, "(?:provided )?as is without warranty of any kind"),
    ]


def normal_words(text: str) -> Column:
    """The words of a text, A-Z in lower case, with one space before, between and after them."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, NOT_WORD, " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _places(words: Column, rule: Column) -> Column:
    """``(start, rank, end, label)`` of each match of a rule; rank is its priority, the highest first."""
    pattern = F.concat(F.lit(" (?:"), rule["pattern"], F.lit(")(?= )"))
    gaps = F.transform(F.split(words, pattern, -1), F.length)
    found = F.transform(F.regexp_extract_all(words, pattern, F.lit(0)), F.length)
    before = lambda k: (F.aggregate(F.slice(gaps, 1, k + 1), F.lit(0), lambda a, b: a + b)
                        + F.aggregate(F.slice(found, 1, k), F.lit(0), lambda a, b: a + b))
    return F.transform(found, lambda length, k: F.struct(
        before(k).alias("start"), (HIGHEST - rule["priority"]).alias("rank"),
        (before(k) + length).alias("end"), rule["label"].alias("label")))


def _not_contained(places: Column) -> Column:
    """Labels and ranks of the places that lie in none of higher priority.

    The places come sorted by start, so it is enough to remember how far those of
    each priority have reached.
    """
    start = F.struct(F.array_repeat(F.lit(0), HIGHEST).alias("reach"),
                     F.array().cast("array<struct<rank:int,label:string>>").alias("kept"))

    def step(state: Column, place: Column) -> Column:
        higher = F.exists(F.slice(state["reach"], 1, place["rank"]), lambda end: end >= place["end"])
        reach = F.transform(state["reach"], lambda end, k: F.when(
            k == place["rank"], F.greatest(end, place["end"])).otherwise(end))
        one = F.array(F.struct(place["rank"].alias("rank"), place["label"].alias("label")))
        return F.struct(reach.alias("reach"), F.when(higher, state["kept"]).otherwise(
            F.array_union(state["kept"], one)).alias("kept"))

    return F.aggregate(F.array_sort(places), start, step, lambda state: state["kept"])


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add what a text says about its licence.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the number of places of
    the phrases in ``BASE_PHRASES`` and the first and last word where one starts (null
    without any); ``base_labels`` and ``labels``, distinct, sorted and joined by
    commas; ``score``, the priority of the strongest detection as a share of the
    highest.  Null and empty texts have no words and no labels; repeated rows stay, and
    columns named like an added one give way to it.
    """
    marked = docs.withColumn("__words", normal_words(text))
    words = F.col("__words")
    phrase = f" (?:{'|'.join(BASE_PHRASES)})(?= )"
    has = F.coalesce(words.rlike(phrase), F.lit(False))
    base = F.array_sort(F.array_compact(F.array(*[
        F.when(F.contains(words, F.lit(f" {p} ")), F.lit(label)) for p, label in BASE_PHRASES.items()])))
    # The rules are a fixed table; each text meets those whose keyword it contains.
    table = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(f" {k}").alias("keyword"), F.lit(p).alias("priority"),
                               F.lit(r).alias("pattern")) for a, k, p, r in rules()])
    keywords = sorted({k for _, k, _, _ in rules()})
    likely = F.filter(table, lambda rule: F.contains(words, rule["keyword"]))
    found = F.when(words.rlike(f" (?:{'|'.join(keywords)})"), _not_contained(
        F.flatten(F.transform(likely, lambda rule: _places(words, rule)))))
    marked = marked.withColumns({"__has": has, "__base": base}).withColumn("__found", found)
    labels = F.array_sort(F.array_union("__base", F.coalesce(F.col("__found.label"), F.array().cast("array<string>"))))
    return marked.select(
        *[docs[c] for c in docs.columns if c not in ADDED], F.when(words != "  ", _spaces(words) - 1).otherwise(0).alias("n_words"),
        F.when(F.col("__has"), F.regexp_count(words, F.lit(phrase))).otherwise(0).cast("long").alias("n_base"),
        F.when(F.col("__has"), _spaces(F.regexp_extract(words, f"(?s)^(.*?){phrase}", 1))).alias("first_word"),
        F.when(F.col("__has"), _spaces(F.regexp_extract(words, f"(?s)^(.*){phrase}", 1))).alias("last_word"),
        F.array_join("__base", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.greatest(F.when(F.col("__has"), 1 / HIGHEST).otherwise(0.0), F.coalesce(
            (HIGHEST - F.array_min(F.col("__found.rank"))) / HIGHEST, F.lit(0.0))).cast("double").alias("score"))
