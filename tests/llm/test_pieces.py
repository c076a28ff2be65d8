import os
from itertools import product

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD, documents, prose
from wardlake.llm.pieces import SPACE, decode_pieces, encode_pieces, load

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def every_way(model, text):
    """Scores of all segmentations, by trying each set of cuts."""
    text = SPACE + text.replace(" ", SPACE)
    for cuts in product([False, True], repeat=len(text) - 1):
        at = [0, *(i for i, cut in enumerate(cuts, 1) if cut), len(text)]
        parts = [text[a:b] for a, b in zip(at, at[1:])]
        if all(p in model.pieces or len(p) == 1 for p in parts):
            yield sum(model.pieces[p][1] if p in model.pieces else model.fallback for p in parts)


def test_n_best_equal_brute_force(spark):
    texts = ["the cat", "a\nb", " x  y ", "éß🙂a", "o", "thing ing", "10 10 10"]
    model = load(MODEL)
    for row in encode_pieces(documents(spark, texts), MODEL, n_best=5).collect():
        best = sorted(every_way(model, row.text), reverse=True)[:5]
        assert [round(s.score, 3) for s in row.segmentations] == [round(x, 3) for x in best]
        assert len({tuple(s.ids) for s in row.segmentations}) == len(best)


def test_many_units_at_once_equal_the_search_of_each():
    model = load(MODEL)
    units = [*{w for i in range(30) for w in prose(i, 60).split(" ")}, " the", " " * 40, "\n", " 你好é🙂", "x", "aaaa" * 300]
    ids, count, figures = model._best_two(units)
    for unit, own, (score, gap) in zip(units, np.split(ids, np.cumsum(count)[:-1]), figures):
        ways = model.n_best(unit, 2)
        assert (score, own.tolist()) == ways[0]
        assert gap == (ways[0][0] - ways[1][0] if len(ways) > 1 else np.inf)


def test_round_trip(spark):
    docs = documents(spark, [*ODD, *(prose(i, 40 * i) + "\n\n  x\t" for i in range(12))])
    encoded = encode_pieces(docs, MODEL, n_best=2)
    assert encoded.filter("decodes").count() == docs.count()
    encoded = encoded.select("doc_id", "text", F.explode("segmentations").alias("s")).select("doc_id", "text", "s.ids")
    rows = decode_pieces(encoded, MODEL).collect()
    assert len(rows) > 2 * len(ODD) and all(r.decoded == (r.text or "") for r in rows)
    assert encode_pieces(docs.limit(0), MODEL).count() == 0


def test_corpus_encoding_keeps_the_two_best_segmentations(spark):
    docs = documents(spark, ["the cat sat", "10 10 10", "o", None])
    expected = {r.doc_id: r.segmentations for r in encode_pieces(docs, MODEL, n_best=2).collect()}
    got = corpus_pipeline.encode(spark, docs, "").collect()
    assert {r.doc_id: [(r.score, r.ids), *map(tuple, r.alternatives)] for r in got} == {k: [*map(tuple, v)] for k, v in expected.items()}
    assert sum(len(r.alternatives) for r in got) >= 2
