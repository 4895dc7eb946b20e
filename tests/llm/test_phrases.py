"""Phrase counts and collocations against brute force, on small rows made up for the tests."""

import random
import re
from collections import Counter

from silverline.llm import phrases
from tests.llm.test_operators import WORDS


def brute(rows, longest, least, top):
    counts, totals = {}, Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = [p for p in f if len(p) > 1 and f[p] >= least]
        found = []
        for p in candidates:
            around = [q for q in candidates if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if all(100 * f[q] < 80 * f[p] for q in around):
                score, _, left, right = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_collocations_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(phrases, "INDEX_BYTES", 4000)
    rng = random.Random(8)
    marks = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\r", "? "]
    rows = []
    for i in range(300):
        text = "".join(rng.choice([*WORDS, "Maple North", "ocean pine ember", "Élan É", "\x1c"]) + rng.choice(marks) for _ in range(rng.randrange(60)))
        rows.append((i, text, ["aa", "bb", None][i % 3]))
    rows += [(900, None, "aa"), (901, "", None), (902, "amber " * 400, "aa"), (903, " ,. ", "cc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for longest, least, top in ((4, 5, 2000), (4, 12, 20), (3, 3, 50)):
        found = phrases.collocations(docs, longest, least, top).collect()
        assert sorted(map(tuple, found)) == brute(rows, longest, least, top)


def test_words_that_are_also_names_of_languages(spark):
    rows = [(1, "en la en la, " * 9, "es"), (2, "es la es, " * 7, "en"), (3, "de und de, " * 8, None), (4, "und de, " * 6, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = phrases.collocations(docs, least=5).collect()
    assert sorted(map(tuple, found)) == brute(rows, 4, 5, 2000)


def test_no_texts(spark):
    docs = spark.createDataFrame([(None, None, 1)], "text string, lang string, n long")
    assert phrases.collocations(docs).count() == phrases.collocations(docs.limit(0)).count() == 0
