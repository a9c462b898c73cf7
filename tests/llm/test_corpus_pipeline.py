"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


SCHEMA = "doc_id long, text string, source string, lang string, score string, rest string, row string, n_removed string"


def table(spark, rows: list):
    """Documents of which each names its source and language; the other columns clash with the operators' own."""
    return spark.createDataFrame([(*r, "mine", "mine", "mine", "mine") for r in rows], SCHEMA).repartition(3)


def whole(kept, docs) -> list:
    """The ids and texts kept, after a look at the other columns."""
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert all(set(r[4:]) == {"mine"} for r in rows)
    return sorted([(r.doc_id, r.text) for r in rows], key=repr)


def test_texts_without_letters_go(spark):
    # Made-up languages: each has its own syllables.
    syllables = {"aa": ["lo", "mi", "tar"], "bb": ["schu", "zen", "ik"]}
    text = lambda i, parts: "".join(random.Random(i).choices([*parts, " "], k=90))
    rows = [(i, text(i, syllables[lang]), "s", lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    odd = [(500, None, "s", "aa"), (501, "", "s", None), (502, "12 !", "s", "bb"), (7, text(900, syllables["aa"]), "s", None)]
    docs = table(spark, rows + odd + rows[:1])
    kept = whole(corpus_pipeline.keep_known_languages(spark, docs, ""), docs)
    assert kept == sorted([(r[0], r[1]) for r in rows + odd[3:] + rows[:1]], key=repr)
