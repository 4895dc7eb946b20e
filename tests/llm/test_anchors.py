"""Repeated word runs against brute force, on small rows made up for the tests."""

import hashlib
import random

from silverline.llm import anchors
from tests.llm.test_operators import prose


def brute(rows, size):
    first = {}
    for doc, text in sorted(r for r in rows if r[0] is not None):
        words = (text or "").encode().split()
        for at in range(len(words) - size + 1):
            first.setdefault(tuple(words[at : at + size]), doc)
    out = []
    for doc, text in rows:
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - size + 1 if doc is not None else 0):
            if first[tuple(words[at : at + size])] < doc:
                gone.update(range(at, at + size))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept).hexdigest(), sum(i - 1 not in gone for i in gone)))
    return out


def test_repeated_runs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(anchors, "PART_BYTES", 2000)
    rng = random.Random(5)
    passage = prose(31, 60)
    rows = [(i, None if i % 11 == 0 else " ".join([prose(i, rng.randrange(40)), *passage.split()[rng.randrange(40) :][: rng.randrange(30)], prose(i + 100, 20)])) for i in range(60)]
    rows += [(100, passage), (101, passage), (102, ""), (103, " x\x85y \x1c z " * 9), (104, " x\x85y \x1c z " * 9), (105, "a " * 500), (106, "a " * 90), (None, passage)]
    rows += [(200 + i, " ".join("ab"[rng.random() < 0.2] for _ in range(60))) for i in range(20)]
    for size in (13, 4):
        found = anchors.without_repeated_words(spark.createDataFrame(rows, "doc_id long, text string"), size).collect()
        assert sorted(((r.doc_id or -1, r.n_words, r.n_removed, r.kept_sha256, len(r.spans)) for r in found)) == sorted((r[0] or -1, *r[1:]) for r in brute(rows, size))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "x", "y", 3)], "doc_id int, text string, bucket string, docs long")
    assert [r.n_words for r in anchors.without_repeated_words(docs, keep_text=True).collect()] == [1]
    assert anchors.without_repeated_words(docs.limit(0)).count() == 0
    text = prose(32, 20)
    twice = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    found = anchors.without_repeated_words(twice, keep_text=True).collect()
    assert sorted((r.doc_id, r.kept_text, [tuple(s) for s in r.spans]) for r in found) == [(1, text, []), (1, text, []), (2, "", [(0, 20)])]
