"""Find licence notices in texts with a positional index of their rare words.

A template is the wording of a notice. Its words are indexed by their place in
it, and of these only the rarest in the corpus are looked up in a text: the
place of such a word, less its place in the template, says where the notice
would start. There the template is laid over the text, and it counts if enough
of its words, weighted by rarity, stand where they should and its key phrase
does so completely. Short phrases are their own key phrase, so every place
where one stands is found.

Everything is a DataFrame expression over one row, so texts are never shuffled.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.common import LOWER, documents

#: Runs of letters and digits, with everything beyond ASCII. Listing what belongs is several times faster than a complement.
LETTER = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
WORD = f"{LETTER}+"


class Template(NamedTuple):
    label: str
    words: str
    #: Must stand in the text word by word; without one, the whole wording must.
    key: str | None = None


PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)
NOTICES = (
    Template("mit-notice", "released under the mit license", "mit license"),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
)
COVERAGE, LOOKUPS = 0.75, 2


def words_of(text: str) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), *LOWER), F.lit(WORD), F.lit(0))


def word_rarity(docs: DataFrame, words: list[str]) -> dict[str, float]:
    """Inverse document frequency of the templates' words over all documents."""
    found = docs.select(F.array_intersect(words_of("text"), F.lit(words)).alias("found"))
    counts = found.agg(F.count(F.lit(1)).alias("docs"), *[F.count_if(F.array_contains("found", w)).alias(f"n{i}") for i, w in enumerate(words)]).first()
    return {w: math.log((counts.docs + 1) / (counts[f"n{i}"] + 1)) + 1e-3 for i, w in enumerate(words)}


def scan_licenses(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Licence phrases and notices in every whole text.

    Columns: doc_id, n_words, n_base (places where a phrase stands), first_word
    and last_word (the first and last such place, counting words from 0; null
    without any), base_labels (of the phrases), labels (of the notices too; both
    distinct, sorted and joined by commas) and score (the best share of a
    template that was found, 0 to 1). One row for each input row; a null text
    counts as empty, and an id may be null or repeat.
    """
    templates = [t._replace(key=t.key or t.words) for t in phrases + notices]
    split = [t.words.split() for t in templates]
    rarity = word_rarity(docs, sorted({w for words in split for w in words}))

    # The index: for each rare word the templates that hold it, and where.
    index: dict[str, list[tuple[int, int]]] = {}
    for n, words in enumerate(split):
        places = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))
        for i in places[: 1 if n < len(phrases) else LOOKUPS]:
            index.setdefault(words[i], []).append((n, i))

    def struct_of(n: int, i: int) -> Column:
        words, key = split[n], templates[n].key.split()
        at = next(j for j in range(len(words)) if words[j : j + len(key)] == key)
        total = sum(rarity[w] for w in words)
        return F.struct(
            F.lit(templates[n].label).alias("label"),
            F.lit(n < len(phrases)).alias("base"),
            F.lit(i).alias("place"),
            F.lit(words).alias("words"),
            F.lit([rarity[w] / total for w in words]).alias("weights"),
            F.lit(at).alias("key_at"),
            F.lit(key).alias("key"),
        )

    postings = F.create_map(*[x for word, held in index.items() for x in (F.lit(word), F.array(*[struct_of(n, i) for n, i in held]))])

    def laid_over(start: Column, posting: Column) -> Column:
        """The template over the text from ``start``: how much agrees, and whether the key phrase does."""
        # What lies beyond either end of the text agrees with nothing.
        agree = F.transform(posting["words"], lambda w, j: F.when(F.get("words", start + j) == w, F.get(posting["weights"], j)).otherwise(0.0))
        share = F.aggregate(agree, F.lit(0.0), lambda s, x: s + x)
        first = start + posting["key_at"]
        key = (first >= 0) & (F.slice("words", F.greatest(first, F.lit(0)) + 1, F.size(posting["key"])) == posting["key"])
        return F.struct(posting["label"].alias("label"), posting["base"].alias("base"), start.alias("start"), F.least(share, F.lit(1.0)).alias("share"), key.alias("key"))

    marked = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda x: x["word"].isin(list(index)))
    starts = F.flatten(F.transform(marked, lambda x: F.transform(postings[x["word"]], lambda p: laid_over(x["at"] - p["place"], p))))
    hits = F.array_distinct(F.filter(starts, lambda h: h["key"] & (h["share"] >= COVERAGE)))

    # Most texts hold none of the indexed words, and need only be counted.
    count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    holds = rf"(?i)(?<!{LETTER})(?:{'|'.join(index)})(?!{LETTER})"
    some = F.when(F.col("text").rlike(holds), words_of("text")).otherwise(F.array().cast("array<string>"))
    found = docs.select("doc_id", count.alias("n_words"), some.alias("words")).select("doc_id", "n_words", hits.alias("hits"))
    found = found.withColumn("places", F.transform(F.filter("hits", lambda h: h["base"]), lambda h: h["start"]))

    def joined(hits: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda h: h["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        joined(F.filter("hits", lambda h: h["base"])).alias("base_labels"),
        joined(F.col("hits")).alias("labels"),
        F.coalesce(F.array_max(F.transform("hits", lambda h: h["share"])), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return scan_licenses(documents(spark, source_dir))
