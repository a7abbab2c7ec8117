"""Licence notices in documents, by ordered signature rules in DataFrame functions.

Each licence has a few names; each name gives one rule per wording in which
licences are usually stated.  A rule runs only on texts that hold its keyword,
and all rules only on texts that hold any sign of a licence.  Where detections
overlap, one that lies inside another of the same or a higher rank goes.

Words are runs of ASCII letters and digits and of any characters beyond ASCII,
with A to Z in lower case; places are counted in words from 0.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licences: label and patterns of their names in lower-case words.
LICENCES = [
    ("apache-2.0", "apache( software)?( foundation)? 2( 0)?", "apache( software)? licen[cs]e( version)? 2( 0)?"),
    ("apache-1.1", "apache( software)? 1 1", "apache( software)? licen[cs]e( version)? 1 1"),
    ("mit", "mit", "(mit )?expat"),
    ("bsd-2-clause", "bsd 2 clause", "(simplified|freebsd|2 clause) bsd"),
    ("bsd-3-clause", "bsd 3 clause", "(new|revised|modified|3 clause) bsd"),
    ("bsd-4-clause", "bsd 4 clause", "(original|4 clause) bsd"),
    ("bsd-0-clause", "0bsd", "zero clause bsd"),
    ("isc", "isc", "internet systems consortium"),
    ("gpl-2.0", "gpl( version)? v?2( 0)?( only| or later)?", "gnu general public licen[cs]e( version)? v?2"),
    ("gpl-3.0", "gpl( version)? v?3( 0)?( only| or later)?", "gnu general public licen[cs]e( version)? v?3"),
    ("lgpl-2.1", "lgpl( version)? v?2( 1)?( only| or later)?", "gnu lesser general public licen[cs]e( version)? v?2( 1)?"),
    ("lgpl-3.0", "lgpl( version)? v?3( 0)?( only| or later)?", "gnu lesser general public licen[cs]e( version)? v?3"),
    ("agpl-3.0", "agpl( version)? v?3( 0)?( only| or later)?", "gnu affero general public licen[cs]e( version)? v?3"),
    ("gfdl-1.3", "gfdl( version)? v?1 3", "gnu free documentation licen[cs]e( version)? 1 3"),
    ("mpl-1.1", "mpl( version)? v?1 1", "mozilla public licen[cs]e( version)? 1 1"),
    ("mpl-2.0", "mpl( version)? v?2( 0)?", "mozilla public licen[cs]e( version)? 2( 0)?"),
    ("epl-1.0", "epl( version)? v?1( 0)?", "eclipse public licen[cs]e( version)? 1( 0)?"),
    ("epl-2.0", "epl( version)? v?2( 0)?", "eclipse public licen[cs]e( version)? 2( 0)?"),
    ("cddl-1.0", "cddl( version)?( 1 0)?", "common development and distribution licen[cs]e"),
    ("cpl-1.0", "cpl( version)?( 1 0)?", "common public licen[cs]e"),
    ("eupl-1.2", "eupl( version)?( 1 2)?", "european union public licen[cs]e"),
    ("osl-3.0", "osl( version)?( 3 0)?", "open software licen[cs]e"),
    ("afl-3.0", "afl( version)?( 3 0)?", "academic free licen[cs]e"),
    ("artistic-2.0", "artistic( licen[cs]e)?( version)? 2( 0)?", "perl artistic"),
    ("zlib", "zlib", "zlib libpng"),
    ("bsl-1.0", "boost( software)?", "boost software licen[cs]e( version)? 1 0"),
    ("busl-1.1", "business source", "business source licen[cs]e( version)? 1 1"),
    ("sspl-1.0", "sspl( version)?( 1)?", "server side public licen[cs]e"),
    ("elastic-2.0", "elastic", "elastic licen[cs]e( version)? 2( 0)?"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl( version)? 2"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("python-2.0", "python( software foundation)?( 2( 0)?)?", "psf( version)? 2"),
    ("php-3.01", "php( version)?( 3 01)?", "php licen[cs]e( version)? 3 01"),
    ("ofl-1.1", "ofl( version)?( 1 1)?", "sil open font licen[cs]e( version)?( 1 1)?"),
    ("odbl-1.0", "odbl( version)?( 1 0)?", "open database licen[cs]e"),
    ("odc-by-1.0", "odc by( 1 0)?", "open data commons attribution licen[cs]e"),
    ("pddl-1.0", "pddl( 1 0)?", "public domain dedication and licen[cs]e"),
    ("cc0-1.0", "cc0( 1 0)?( universal)?", "creative commons zero( 1 0)?"),
    ("cc-by", "cc by( [1-4] [05])?", "creative commons attribution( [1-4] [05])?( international)?"),
    ("cc-by-sa", "cc by sa( [1-4] [05])?", "creative commons attribution share ?alike( [1-4] [05])?( international)?"),
    ("cc-by-nd", "cc by nd( [1-4] [05])?", "creative commons attribution no ?deriv(ative)?s( [1-4] [05])?( international)?"),
    ("cc-by-nc", "cc by nc( [1-4] [05])?", "creative commons attribution non ?commercial( [1-4] [05])?( international)?"),
    ("cc-by-nc-sa", "cc by nc sa( [1-4] [05])?", "creative commons attribution non ?commercial share ?alike( [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by nc nd( [1-4] [05])?", "creative commons attribution non ?commercial no ?deriv(ative)?s( [1-4] [05])?"),
    ("proprietary", "proprietary( and confidential)?", "(a )?proprietary software"),
]
#: Wordings around a name, with their rank: 0 states the licence formally, 1 in a sentence, 2 only names it.
WORDINGS = [
    (0, "spdx license identifier {}"),
    (1, "(licen[cs]ed|released|distributed|available|published) under( the)?( terms of)?( the)? {}( licen[cs]e)?"),
    (1, "(subject to|governed by|covered by)( the)?( terms of)?( the)? {}( licen[cs]e)?"),
    (2, "{} licen[cs]ed?"),
]
#: Phrases that count as they stand, with their labels.
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]
#: How sure a detection of each rank is, and a phrase alone.
CERTAINTY, PHRASE_CERTAINTY = [1.0, 0.9, 0.7], 0.5
_WORD, _GAP = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_SIGNS = (
    "(?i)licen[cs]|spdx|rights|cc" + _GAP + "by"
    "|(?:released|distributed|available|published|subject|governed|covered)" + _GAP + "(?:under|to|by)"
)


def _keyword(name: str) -> str:
    """The longest word that every text with the name holds: what stands outside groups and isn't optional."""
    while name != (name := re.sub(r"\([^()]*\)\??", " ", name)):
        pass
    return max(re.findall("[a-z0-9]+", re.sub(r".\?|\[[^]]*\]", " ", name)), key=len)


def rules() -> list[tuple[str, str, str, int]]:
    """(keyword, pattern, label, rank) of every rule, formal wordings first."""
    return [
        (_keyword(name), f" {wording.format(f'({name})')}(?= )", label, rank)
        for rank, wording in WORDINGS
        for label, *names in LICENCES
        for name in names
    ]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column, fields: list[Column]) -> Column:
    """begin and finish, in words, of each match of a pattern that starts with the space before a word."""
    hits = F.regexp_extract_all(words, pattern, F.lit(0))
    parts = F.slice(F.split(words, pattern, -1), 1, F.size(hits))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,finish:int>>").alias("found"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + _spaces(pair["part"])
        finish = begin + _spaces(pair["hit"])
        span = F.struct(begin.alias("begin"), finish.alias("finish"))
        return F.struct(finish.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    pairs = F.arrays_zip(parts.alias("part"), hits.alias("hit"))
    found = F.aggregate(pairs, start, add, lambda done: done["found"])
    return F.transform(found, lambda s: F.struct(s["begin"].alias("begin"), s["finish"].alias("finish"), *fields))


def _outermost(found: Column) -> Column:
    """Detections that lie in no other of the same or a higher rank: one pass in the order of their begin."""
    order = F.array_sort(
        F.transform(found, lambda d: F.struct(d["begin"].alias("begin"), (-d["finish"]).alias("back"), d["rank"].alias("rank"), d["label"].alias("label")))
    )
    kept = F.array().cast("array<struct<begin:int,finish:int,rank:int,label:string>>")
    reach = [F.lit(-1).alias(f"r{r}") for r in range(len(CERTAINTY))]

    def add(done: Column, d: Column) -> Column:
        finish = -d["back"]
        ends = [done[f"r{r}"] for r in range(len(CERTAINTY))]
        covered = F.lit(False)
        for r, end in enumerate(ends):
            covered = covered | ((d["rank"] >= r) & (end >= finish))
        one = F.struct(d["begin"].alias("begin"), finish.alias("finish"), d["rank"].alias("rank"), d["label"].alias("label"))
        return F.struct(
            F.when(covered, done["kept"]).otherwise(F.concat(done["kept"], F.array(one))).alias("kept"),
            *[F.when(d["rank"] == r, F.greatest(end, finish)).otherwise(end).alias(f"r{r}") for r, end in enumerate(ends)],
        )

    return F.aggregate(order, F.struct(kept.alias("kept"), *reach), add, lambda done: done["kept"])


def licence_notices(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, phrases and notices.

    ``phrases`` are the places of ``PHRASES``, ``notices`` what the rules detect,
    each with begin, finish (excluded), rank and label.  Null texts are empty.
    """
    text = F.coalesce(documents["text"], F.lit(""))
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, _GAP, " ")), F.lit(" "))
    lowered = F.translate(spaced, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    read = documents.select(
        documents["doc_id"].alias("doc_id"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"),
        F.when(text.rlike(_SIGNS), lowered).alias("words"),
    )
    none = F.array().cast("array<struct<begin:int,finish:int,rank:int,label:string>>")
    words = F.col("words")
    fields = lambda rank, label: [rank.cast("int").alias("rank"), label.alias("label")]
    phrases = F.concat(
        *[
            F.when(words.contains(f" {p} "), _places(words, F.lit(f" {p}(?= )"), fields(F.lit(3), F.lit(label)))).otherwise(none)
            for p, label in PHRASES
        ]
    )
    signatures = F.array(
        *[F.struct(F.lit(k).alias("keyword"), F.lit(p).alias("pattern"), F.lit(x).alias("label"), F.lit(r).alias("rank")) for k, p, x, r in rules()]
    )
    usable = F.filter(signatures, lambda r: words.contains(r["keyword"]) & F.rlike(words, r["pattern"]))
    found = F.flatten(F.transform(usable, lambda r: _places(words, r["pattern"], fields(r["rank"], r["label"]))))
    return read.select(
        "doc_id",
        "n_words",
        F.when(words.isNull(), none).otherwise(phrases).alias("phrases"),
        F.when(words.isNull(), none).otherwise(_outermost(found)).alias("notices"),
    )


def licence_labels(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    The ``base`` columns are over the places of ``PHRASES``; first_word and
    last_word are null without any.  labels adds those of all notices.  score is
    the certainty of the surest find, 0 without any.
    """
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    begins, labels = F.col("phrases.begin"), F.col("phrases.label")
    rank = F.array_min("notices.rank")
    sure = F.element_at(F.array(*map(F.lit, CERTAINTY)), rank + 1)
    return licence_notices(documents).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(begins).cast("long").alias("first_word"),
        F.array_max(begins).cast("long").alias("last_word"),
        joined(labels).alias("base_labels"),
        joined(F.concat(labels, F.col("notices.label"))).alias("labels"),
        F.when(rank.isNotNull(), sure).when(F.size("phrases") > 0, PHRASE_CERTAINTY).otherwise(0.0).alias("score"),
    )
