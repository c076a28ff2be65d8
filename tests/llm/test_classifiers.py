"""Held-out accuracy of the classifiers on texts made up for the tests: random syllables, with made-up insults."""

import random

from tests.llm.rows import ODD, SCHEMA, documents
from wardlake.llm.language_id import fit_languages, predict_languages
from wardlake.llm.toxicity import fit_toxicity, score_toxicity

SYLLABLES = {"aa": ["ka", "mo", "ti", "ru"], "bb": ["sch", "ei", "ung", "ö"], "cc": ["que", "os", "ció", "mi"]}


def text(rng, lang, extra=()):
    words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 300))]
    for word in extra:
        words.insert(rng.randint(0, len(words)), word)
    return " ".join(words)


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    truth = [rng.choice("abc") * 2 for _ in range(400)]
    rows = [(i, text(rng, lang), lang if i % 10 else None, None, None) for i, lang in enumerate(truth)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = fit_languages(docs.filter("doc_id < 300"))
    found = {r.doc_id: r for r in predict_languages(docs, model).collect()}
    assert sum(found[i].lang_pred == truth[i] for i in range(300, 400)) >= 98
    assert all(0 <= r.score <= 1 for r in found.values())
    odd = {r.doc_id: r.lang_pred for r in predict_languages(documents(spark, ODD), model).collect()}
    assert len(odd) == len(ODD) and odd[1] == odd[2] == odd[7] == odd[9] == "und" and odd[4] in ("aa", "bb", "cc")
    none = fit_languages(docs.limit(0))
    assert {r.lang_pred for r in predict_languages(docs, none).collect()} == {"und"}


def test_toxic_texts_are_found(spark):
    rng = random.Random(6)
    toxic = [rng.random() < 0.3 for _ in range(500)]
    rows = [(i, text(rng, "aa", ["vlurk" if i % 2 else "Zonkhead"] if bad else []), None, None, None) for i, bad in enumerate(toxic)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([*((i, 1, int(bad)) for i, bad in enumerate(toxic[:400])), (3, None, None), (9999, 1, 1)], "doc_id long, quality int, toxic int")
    model = fit_toxicity(docs, labels)
    found = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert sum((found[i] >= 0.5) == toxic[i] for i in range(400, 500)) >= 98
    odd = score_toxicity(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score < 0.5 for r in odd)
    one_class = fit_toxicity(docs, labels.filter("toxic = 0"))
    assert all(r.score < 0.5 for r in score_toxicity(docs, one_class).collect())
