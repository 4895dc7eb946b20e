"""Spelling variants against brute force, on words made up for the tests."""

import random
import re
from collections import Counter

from silverline.llm import variants


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def brute(texts, shortest, least):
    found = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in found.items() if len(w) >= shortest and c >= least}
    near = {a: [b for b in n if one_edit(a, b)] for a in n}
    form = {}
    for a, others in near.items():
        best = min(others, key=lambda b: (-n[b], b), default=None)
        form[a] = best if best and n[best] >= 2 * n[a] else None
    out = set()
    for a in n:
        root = a
        while form[root]:
            root = form[root]
        out.add((a, form[a], root, n[a], len(near[a]), n.get(form[a])))
    return out


def test_variants_match_brute_force(spark):
    rng = random.Random(4)
    base = ["".join(rng.choices("abcéÉxyz"[: 3 + i % 6], k=rng.randint(4, 9))) for i in range(70)] + ["aaaaa", "aaaaaa", "ababab", "Überall"]
    texts = []
    for _ in range(400):
        words = []
        for _ in range(12):
            word = list(base[min(int(rng.expovariate(0.05)), len(base) - 1)])
            for _ in range(rng.random() < 0.5):
                at = rng.randrange(len(word))
                word[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "é"])
            words.append("".join(word))
        texts.append(rng.choice([" ", ", ", "1", "ł"]).join(words))
    texts += [None, "", "12", "x" * 5000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for shortest, least in ((5, 3), (4, 1)):
        found = {tuple(r) for r in variants.spelling_variants(docs, shortest, least).collect()}
        assert found == brute(texts, shortest, least)
    assert variants.spelling_variants(docs.limit(0)).count() == 0


def test_long_chains_of_forms_end_at_one_root(spark):
    chain = ["abcdefghij"[:i] + "z" * (10 - i) for i in range(11)]
    docs = spark.createDataFrame([(f"{word} " * 2**i,) for i, word in enumerate(chain)], "text string")
    found = variants.spelling_variants(docs, least=1).collect()
    assert {r.root for r in found} == {chain[-1]}


def test_no_join_gathers_words_on_the_driver(spark, capsys):
    words = spark.createDataFrame([("amber", 9), ("ambor", 3)], "word string, n long")
    variants.near_words(words).explain()
    variants.spelling_variants(words.selectExpr("repeat(word || ' ', int(n)) as text")).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "Broadcast" not in plans


def test_pivots_are_the_rarest_that_do_not_overlap():
    for seed in range(200):
        rng = random.Random(seed)
        ranks = [rng.randrange(9) for _ in range(rng.randint(3, 9))]
        a, b = variants.pivots(ranks)
        assert b - a > 1
        assert ranks[a] + ranks[b] == min(ranks[i] + ranks[j] for j in range(len(ranks)) for i in range(j - 1))
