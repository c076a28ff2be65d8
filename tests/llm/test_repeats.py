import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, prose
from wardlake.llm import blocks, repeated_passages
from wardlake.llm.line_dedup import remove_repeated_lines
from wardlake.llm.repeated_passages import remove_repeated_passages


def test_passages_equal_brute_force(spark):
    shared, size = prose(77, 90), 12
    cut = shared.split()
    texts = [*ODD, "same " * 200, "same " * 11, " ".join(["one two three"] * 30)]
    for s in range(60):
        a = s % 40
        texts.append(prose(s, 5 + s) + "\n" + " ".join(cut[a : a + 8 + s % 9]) + " " + prose(s + 200, 30))
    texts += [shared, shared + " more", *texts[-3:]]
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    expected = []
    for doc_id, w in enumerate(words, 1):
        gone = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for k in range(size)}
        expected.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    docs = documents(spark, texts)
    assert sorted(map(tuple, remove_repeated_passages(docs, size).collect())) == expected
    assert remove_repeated_passages(docs.limit(0), size).count() == 0


def test_long_texts_without_repeats_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "STREAMED", 50)
    texts = [" ".join(f"{d}-{i}" for i in range(300)) for d in range(6)] + ["a b c d e"] * 2
    found = remove_repeated_passages(documents(spark, texts, parts=1), 5).collect()
    assert {r.doc_id: r.n_removed for r in found} == dict.fromkeys(range(1, 7), 0) | {7: 5, 8: 5}


@pytest.mark.parametrize("size", [1, 3, 6, 11])
def test_lines_equal_brute_force(spark, size):
    line = lambda i: f"line {i}" + " and on" * (i % 4)
    texts = [*ODD, "x\n" * 6, "a\n\nb\nc", "c\na\nb\nc\n", "b\nc\na", "a", "b\nc", "b\n\nc", "c"]
    texts += ["\n".join(line((s * 7 + i * (1 + s % 2)) % 60) for i in range(s % 12)) for s in range(80)]
    texts += [f"{s}\n{prose(5, 12)}\nend {s}" for s in range(9)]  # a long line between others that differ
    lines = [[x for x in (t or "").split("\n") if x] for t in texts]
    words = [[max(1, len(re.findall(r"[^\x20\x09-\x0D]+", x))) for x in own] for own in lines]
    runs = {}
    for d, own in enumerate(lines):
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                if sum(words[d][i:j]) >= size or sum(words[d]) < size and j - i == len(own):
                    runs.setdefault((sum(words[d]) < size, *own[i:j]), []).append((d, i, j))
    gone = defaultdict(set)
    for places in runs.values():
        for d, i, j in places[1:]:
            gone[d] |= set(range(i, j))
    docs = documents(spark, texts)
    found = sorted(map(tuple, remove_repeated_lines(docs, size).collect()))
    for d, (doc_id, n, removed, kept) in enumerate(found):
        assert (doc_id, n, removed) == (d + 1, len(lines[d]), len(gone[d]))
        assert [x for x in (kept or "").split("\n") if x] == [x for i, x in enumerate(lines[d]) if i not in gone[d]]
    assert len(found) == len(texts) and remove_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_lines_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 200)
    monkeypatch.setattr(blocks, "SHARD_BYTES", 500)
    notice = "this notice stands alone in every text"
    docs = documents(spark, [f"{prose(i, 9)}\n{notice}\n{prose(i + 50, 9)}" for i in range(40)] + ["so short"] * 2)
    named = docs.withColumn("doc_id", F.format_string("id %03d", "doc_id"))
    for rows in (docs, named, named.union(named)):
        found = remove_repeated_lines(rows).orderBy("doc_id").collect()
        copies = len(found) // 42
        assert [r.n_removed for r in found] == [0] * copies + [1] * 39 * copies + [0] * copies + [1] * copies
        assert sum(notice in r.kept for r in found) == copies
