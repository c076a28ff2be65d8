import math
import os
import re
from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, prose
from wardlake.llm.lm_scores import PRIOR, Speller, score_texts, vocabulary_weights
from wardlake.llm.pieces import SPACE, load

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_spelling_counts_every_segmentation():
    weights, model = vocabulary_weights(MODEL), load(MODEL)
    speller = Speller(MODEL, weights)
    assert math.isclose(sum(map(math.exp, weights)), 1)
    words = ["thing", "a", "wéxqz", "🙂b"]
    for word, found in zip(words, speller.log_probabilities(words)):
        total, text = 0.0, SPACE + word
        for cuts in product([False, True], repeat=len(text) - 1):
            at = [0, *(i for i, cut in enumerate(cuts, 1) if cut), len(text)]
            parts = [text[a:b] for a, b in zip(at, at[1:])]
            if all(p in model.pieces or len(p) == 1 for p in parts):
                total += math.exp(sum(weights[model.pieces[p][0]] if p in model.pieces else sum(weights[model.byte_ids[b]] for b in p.encode()) for p in parts))
        assert math.isclose(found, math.log(total), rel_tol=1e-9)


def test_scores(spark):
    texts = [*ODD, *(prose(i, 30 + 20 * i) for i in range(60))]
    rows = score_texts(documents(spark, texts), F.col("doc_id") % 5 != 0, MODEL).collect()
    words = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for t in texts]
    counts = Counter(w for i, own in enumerate(words, 1) if i % 5 for w in own)
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        own = words[r.doc_id - 1]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0
    none = score_texts(documents(spark, texts[-3:]), F.lit(False), MODEL).collect()
    assert all(r.n_known == 0 and r.score < 0 and math.isfinite(r.score) for r in none)
    assert score_texts(documents(spark, ["a"]).limit(0), F.lit(True), MODEL).count() == 0


def test_words_of_copied_texts_teach_spelling(spark):
    text = prose(3, 300).lower()
    words = sorted(set(text.split()))
    found = score_texts(documents(spark, [text, text, "w1w2w3"]), F.col("doc_id") < 3, MODEL).filter("doc_id = 3").first()
    start = vocabulary_weights(MODEL)
    expected = np.exp(start) * PRIOR
    Speller(MODEL, start).expect(words, expected)
    spelled = Speller(MODEL, np.log(expected / expected.sum())).log_probabilities(["w1w2w3"])[0] / math.log(10)
    train = 2 * len(text.split()) + 2
    share = math.log10(0.5 * (len(words) + 1) / (train + 1))  # no word is seen once, so half a count is kept for spelling
    assert math.isclose(found.score, share + spelled + math.log10(2.5 / (train + 1)), rel_tol=1e-5)
