import re

from tests.llm.rows import ODD, documents, prose
from wardlake.llm.decontamination import find_benchmark


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def by_hand(texts, items):
    windows = []
    for item, text in items:
        w = words(text)
        windows += [(item, w[i : i + 13]) for i in range(max(1, len(w) - 12)) if w]
    for doc_id, text in enumerate(texts, 1):
        w, hit, found = words(text), set(), set()
        for item, x in windows:
            for i in range(len(w) - len(x) + 1):
                if w[i : i + len(x)] == x:
                    hit |= set(range(i, i + len(x)))
                    found.add(str(item))
        yield doc_id, len(w), len(hit), sorted(found)


def test_hits_equal_brute_force(spark):
    items = [(1, prose(1, 30)), (2, prose(2, 13)), (3, "w1 w2 W3"), (4, "w9999"), (5, None), (6, " .. "), (2, prose(2, 13)), (10, "w5 " * 14)]
    cut = prose(1, 30).split()
    texts = [*ODD, prose(1, 30).upper().replace("É", "é"), " ".join(cut[5:20]), " ".join(cut[5:17]), "w5 " * 40, prose(3, 3000), "x, w9999!"]
    texts += [prose(s, 80) + "\n" + prose(1 + s % 2, 13 + s) + ". " + prose(s + 50, 40) for s in range(30)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for table_bytes in (1 << 20, 60):  # one search table, and several passes
        found = find_benchmark(documents(spark, texts), benchmark, table_bytes=table_bytes)
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()) == list(by_hand(texts, items))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    assert [r.n_hit for r in find_benchmark(documents(spark, ["a b"]), none).collect()] == [0]
    assert find_benchmark(documents(spark, ["a"]).limit(0), none).count() == 0
