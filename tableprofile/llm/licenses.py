"""Finding licence texts by a positional index of rare words.

Every licence template is a list of words. The index holds, for each template,
its rarest word by document frequency in the corpus (highest IDF) and where it
stands in the template. A file is searched for those words only; each hit gives
the place where the template would begin, and the template's words are compared
there. Templates longer than a phrase may differ in some words, as long as all
of their key phrases are present.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprofile.llm.common import ascii_lower, text_of
from tableprofile.session import computed_once

#: Letters a to z, digits and every character outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence text; ``keys`` are phrases that a match must hold, the whole text if empty."""

    label: str
    text: str
    keys: tuple[str, ...] = ()
    base: bool = False


#: Names of licences, each found wherever its words stand one after the other.
PHRASES = (
    Template("gpl", "gnu general public license", base=True),
    Template("apache", "apache license", base=True),
    Template("cc-by", "cc by", base=True),
    Template("mit", "mit license", base=True),
)
#: Sentences from the licences' own texts; small changes between the key phrases are allowed.
SENTENCES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             ("permission is hereby granted", "free of charge")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             ("redistribution and use", "source and binary forms")),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
             ("permission to use copy", "with or without fee")),
    Template("apache", "licensed under the apache license version 2 0", ("apache license", "version 2 0")),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0",
             ("mozilla public license",)),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             ("free and unencumbered software",)),
)


def rarest_words(words: DataFrame, templates: Sequence[Template]) -> dict[Template, str]:
    """The word of each template that fewest rows of ``words`` hold (by name if tied), over all rows.

    A word is taken from the key phrases, which every match must hold.
    """
    choices = {t: sorted({w for k in t.keys or (t.text,) for w in k.split()}) for t in templates}
    known = sorted({w for c in choices.values() for w in c})
    held = words.select(F.explode(F.array_intersect("words", F.array(*[F.lit(w) for w in known]))).alias("word"))
    rows = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}  # one row a template word
    return {t: min(c, key=lambda w: (rows.get(w, 0), w)) for t, c in choices.items()}


def _array(words: Sequence[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def _places(template: Template, anchor: str, likeness: float) -> Column:
    """Where the template begins: an array of (start, share of its words found there)."""
    text = template.text.split()
    found = []
    for offset in [i for i, w in enumerate(text) if w == anchor]:
        starts = F.transform(F.filter("hits", lambda h: h.word == anchor), lambda h: h.at - offset)
        if not template.keys:
            here = F.filter(starts, lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(text)) == _array(text)))
            found.append(F.transform(here, lambda s: F.struct(s.alias("start"), F.lit(1.0).alias("share"))))
            continue
        keys = [k.split() for k in template.keys]
        at = [next(i for i in range(len(text)) if text[i:i + len(k)] == k) for k in keys]

        def complete(s: Column) -> Column:
            ok = s >= 0
            for k, o in zip(keys, at, strict=True):
                ok = ok & (F.slice("words", F.greatest(s, F.lit(0)) + o + 1, len(k)) == _array(k))
            return ok

        def share(s: Column) -> Column:
            same = F.zip_with(F.slice("words", F.greatest(s, F.lit(0)) + 1, len(text)), _array(text),
                              lambda a, b: F.when(a == b, 1).otherwise(0))
            return F.aggregate(same, F.lit(0), lambda x, y: x + y) / float(len(text))

        scored = F.transform(F.filter(starts, complete), lambda s: F.struct(s.alias("start"), share(s).alias("share")))
        found.append(F.filter(scored, lambda x: x.share >= likeness))
    return F.array_distinct(F.concat(*found)) if len(found) > 1 else found[0]


def find_licenses(documents: DataFrame, templates: Sequence[Template] = PHRASES + SENTENCES,
                  likeness: float = 0.8, text: str = "text") -> DataFrame:
    """Adds the licences that each whole text names or quotes.

    Words are runs of :data:`WORD` after lower-casing A to Z; null counts as
    empty. Adds ``n_words``; ``n_base`` (places of all base phrases),
    ``first_word`` and ``last_word`` (smallest and largest word position at which
    one begins, from 0; else null) and ``base_labels``; ``labels`` (of all
    templates; both sorted, distinct, joined by commas); and ``score``, the
    largest share of a template's words found in place (0 without a match). They
    replace columns of those names.
    ``likeness`` is the least share for templates with key phrases.
    """
    added = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    others = [c for c in documents.columns if c not in (text, *added)]
    rows = computed_once(documents.select(
        F.struct(*[documents[c] for c in others]).alias("doc"),
        F.regexp_extract_all(ascii_lower(text_of(documents, text)), F.lit(WORD), F.lit(0)).alias("words")))
    anchors = rarest_words(rows, templates)
    rare = _array(sorted(set(anchors.values())))
    # Most texts hold none of the rare words; only the others have their words numbered.
    numbered = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    none = F.expr("cast(array() as array<struct<word:string,at:int>>)")
    hits = F.when(F.arrays_overlap("words", rare), F.filter(
        numbered, lambda h: h.word.isin(*sorted(set(anchors.values()))))).otherwise(none)
    rows = computed_once(rows.withColumn("hits", hits))
    rows = computed_once(rows.select(
        "doc", F.size("words").cast("long").alias("n_words"),
        *[_places(t, anchors[t], likeness).alias(f"t{i}") for i, t in enumerate(templates)]))
    columns = dict(enumerate(templates))
    base = F.flatten(F.array(*[F.col(f"t{i}.start") for i, t in columns.items() if t.base]))

    def labels(which: Sequence[int]) -> Column:
        named = F.array(*[F.when(F.size(f"t{i}") > 0, F.lit(columns[i].label)) for i in which])
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(named))), ",")

    return rows.select(
        "doc.*", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base).cast("long").alias("first_word"), F.array_max(base).cast("long").alias("last_word"),
        labels([i for i, t in columns.items() if t.base]).alias("base_labels"), labels(list(columns)).alias("labels"),
        F.coalesce(F.array_max(F.flatten(F.array(*[F.col(f"t{i}.share") for i in columns]))), F.lit(0.0)).alias("score"))
