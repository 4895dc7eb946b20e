"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from silverline.llm import chat, decontaminate, fixity, html_text, language, repeats, shared, simhash, vectors

WORDS = "amber birch cedar delta ember frost grove heath iris jade kelp lotus maple north ocean pine".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 51), (70, 70)]
    found = shared.components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 1) for i in range(1, 41)} | {(50, 50), (51, 50), (60, 50)}


def test_repeats_match_brute_force(spark):
    passage = prose(1, 30)
    rows = [(4, passage), (1, prose(2, 40) + passage + "é" * 70), (2, prose(3, 9) + passage[:90]), (3, passage), (5, None), (6, ""), (7, "é" * 60), (8, "ab" * 300), (9, "ab" * 100)]
    first = {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        for at in range(len(data) - 49):
            first.setdefault(data[at : at + 50], doc)
    found = {r.doc_id: r for r in repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    for doc, text in rows:
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 49):
            if first[data[at : at + 50]] < doc:
                gone.update(range(at, at + 50))
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        assert (found[doc].n_removed, found[doc].kept_sha256) == (len(gone), hashlib.sha256(kept).hexdigest())
        assert found[doc].n_spans == sum(i - 1 not in gone for i in gone)


def test_simhash_groups_match_brute_force(spark):
    base = prose(5, 400).split()
    rows = [(i, " ".join(base[: 400 - i] + ["new"] * (i % 3))) for i in range(40)] + [(100, None), (101, " \n"), (102, "two Words")]
    prints = {}
    for doc, text in rows:
        parts = (text or "").encode().lower().split()
        hashes = [xxh64_intdigest(b" ".join(parts[i : i + 3]), 42) for i in range(max(len(parts) - 2, 1))] if parts else []
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    label[a] = label[b] = min(label[a], label[b])
    found = simhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {d: (f"{prints[d]:016x}", label[d]) for d in prints}


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 64))
    near = np.vstack([base + s * rng.standard_normal(base.shape) for s in (0, 0.1, 0.2, 0.3)] + [base[:3]])
    units = near / np.linalg.norm(near, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    odd = [(900, None), (901, [0.0] * 64), (902, [float("nan")] * 64), (903, [None] * 64), (904, near[0][:32].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(near)] + odd
    found = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    told = np.array([found[i].n_links for i in range(len(near))])
    assert (told <= links).all() and told.sum() >= 0.99 * links.sum() > 0
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_close_vectors_are_found_among_many(spark):
    rng = np.random.default_rng(9)
    units = rng.standard_normal((20_000, 48))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    cosine = np.linspace(0.93, 0.97, 600)[:, None]
    first, other = units[:600], units[600:1200]
    across = other - (other * first).sum(axis=1, keepdims=True) * first
    across /= np.linalg.norm(across, axis=1, keepdims=True)
    near = cosine * first + np.sqrt(1 - cosine**2) * across
    rows = pa.table({"vec_id": np.arange(20_600), "embedding": list(np.vstack([units, near]))})
    found = vectors.near_vectors(spark.createDataFrame(rows)).where("vec_id < 600").select("vec_id", "n_links").collect()
    linked = np.zeros(600, dtype=int)
    linked[[r.vec_id for r in found]] = [r.n_links for r in found]
    close = (first * near).sum(axis=1) >= 0.95
    assert not linked[~close].any() and linked[close].mean() >= 0.99


def test_benchmark_items_are_found_in_long_documents(spark):
    item = prose(7, 25)
    longer = prose(8, 9000) + " " + item.upper().replace(" ", ", ") + " " + prose(9, 9000)
    docs = [(1, longer), (2, prose(10, 500)), (3, " ".join(item.split()[:12])), (4, None), (5, "tiny item"), (None, item), (1, longer), (6, prose(11, 50) + " a tiny, item " + prose(12, 50)), (7, "tiny"), (8, "item tiny")]
    items = [(1, item), (2, "Tiny item!"), (3, None), (4, "")]
    found = decontaminate.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (5, 2), (6, 2)}


def test_benchmark_shares_match_brute_force(spark):
    def shingles(text, size):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}

    rng = random.Random(2)
    items = [(i, prose(400 + i, [3, 8, 20, 60, 150][i % 5])) for i in range(30)]
    docs = []
    for i in range(120):
        words = items[i % 30][1].split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
        cut = rng.randrange(len(words) // 4 + 1)
        docs.append((i, " ".join([prose(i, rng.randrange(300)), *words[cut:], prose(i + 200, 30)])))
    wanted = {}
    for item, text in items:
        size = min(5, len(text.split()))
        own = shingles(text, size)
        for doc, whole in docs:
            share = len(own & shingles(whole, size)) / len(own)
            if share >= 0.8:
                wanted[doc, item] = round(share, 9)
    found = decontaminate.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): round(r.contained, 9) for r in found.collect()} == wanted and len(wanted) > 30


def test_languages_are_told_apart(spark):
    rows = [(i, " ".join(random.Random(i).choices(words, k=20)), lang) for i in range(60) for words, lang in [(WORDS, "aa") if i % 2 else (["zuq", "xov", "wyk", "quz"], "bb")]]
    docs = spark.createDataFrame([*rows, (97, "½ ² 7", "aa"), (98, "12 34", "aa"), (99, None, None)], "doc_id long, text string, lang string")
    model = language.train(docs, F.col("doc_id") % 5 != 0)
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect()}
    assert found == {**{i: lang for i, _, lang in rows}, 97: "und", 98: "und", 99: "und"}


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, "user", "ask </s>", 0.0), (1, 2, 1, "assistant", "<\\s> bad", 1.0), (1, 3, 1, "assistant", "good [/INST] \\", 5.0), (1, 4, 3, "user", None, None)]
    nodes = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    both = chat.format_conversations(nodes, best=2).withColumn("turns", chat.read_turns()).orderBy("branch_rank").collect()
    assert [[tuple(t) for t in r.turns] for r in both] == [
        [("user", "ask </s>"), ("assistant", "good [/INST] \\"), ("user", "")],
        [("user", "ask </s>"), ("assistant", "<\\s> bad")],
    ]


def test_conversation_without_id_is_formatted(spark):
    # Turns made up for the test.
    turns = [(None, 0, "user", "hello"), (None, 1, "assistant", "hi"), (7, 0, "user", "bye")]
    chains = chat.reply_chains(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    found = {r.tree_id: r.formatted for r in chat.format_conversations(chains).collect()}
    assert found == {None: "<s>user\nhello</s><s>assistant\nhi</s>", 7: "<s>user\nbye</s>"}


def test_visible_text_keeps_layout():
    page = "<head><title>t</title></head><p>One <b>two</b><p>three<ul><li>a<li>b</ul><ol start=3><li>c</ol><div hidden>no</div><table><tr><th>x<th>long<tr><td>wide cell<td>y</table><script>no</script>end"
    assert html_text.visible_text(page) == "One two\n\nthree\n\n- a\n- b\n\n3. c\n\nx          long\nwide cell  y\n\nend"
    assert html_text.visible_text(None) == html_text.visible_text("") == ""


def test_body_begins_without_tags():
    for page in ("<html><head><title>t</title><p>Text", "<head><meta charset=utf-8>\n<style>p {}</style> Text", "<title>t</title><p>Text", "<head><head><title>t</title></head><body>Text"):
        assert html_text.visible_text(page) == "Text"


def test_formulas_and_chart_labels_are_text():
    formula = "<p>If <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow><annotation>x=1 source</annotation></semantics></math> holds"
    chart = "<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><path d='M0'/><text>Jan</text><text>Feb <tspan>2</tspan></text></svg><p>end"
    assert html_text.visible_text(formula + chart) == "If x=1 holds\nJan\nFeb 2\n\nend"


def test_damage_is_located(spark):
    rows = [("a", i * 400_000, bytes([i % 250]) * 9) for i in range(60)] + [("b", 0, None)]
    other = [(a, o, b"damaged" if i == 7 else r) for i, (a, o, r) in enumerate(rows) if i != 30] + [("b", 5, b"new")]
    trees = [fixity.hash_tree(spark.createDataFrame(x, "archive string, offset long, record binary")) for x in (rows, other)]
    found = {tuple(r) for r in fixity.differing_records(*trees).collect()}
    assert found == {("a", 2_800_000, "changed"), ("a", 12_000_000, "missing"), ("b", 5, "added")}


def test_language_scores_match_an_explicit_kernel():
    def grams(text):
        data = text.lower().encode()
        return {data[i : i + n] for n in (1, 2, 3) for i in range(len(data) - n + 1)}

    texts = [prose(i, 6) if i % 3 else "Zuq xÖv " + "wyk quz " * i for i in range(14)]
    langs = ["aa" if i % 3 else "bb" for i in range(14)]
    # With every text a landmark the approximation is exact.
    model = language.fit(texts, langs, landmarks=len(texts), ridge=1e-2)
    sets = [grams(t) for t in texts]
    known = set().union(*sets)
    asked = [*sets, *[grams(t) & known for t in ("amber xöv 12", "quz", "north ocean PINE")]]
    kernel = np.array([[len(a & b) / np.sqrt(len(a) * len(b)) for b in sets] for a in asked])
    wanted = np.array([[x == "aa", x == "bb"] for x in langs], dtype=float)
    noise = np.diag([1e-2 / len(texts) * langs.count(x) for x in langs])
    expected = kernel @ np.linalg.solve(kernel[: len(texts)] + noise, wanted)
    found = model.scores([*texts, "amber xöv 12", "quz", "north ocean PINE"], model.index())
    assert model.languages == ["aa", "bb"]
    assert np.abs(found - expected).max() < 1e-3


def test_conversation_digests_match_brute_force(spark):
    # Turns made up for the test, many with control strings inside.
    rng = random.Random(5)
    pieces = ["</s>", "<s>", "[INST]", "[/INST]", "\\", "\\s", "\n", "é", "\U0001f600", " ok ", "<", ">", "/s>", "assistant\n"]
    turns = [(c, t, ("user", "assistant")[t % 2], "".join(rng.choices(pieces, k=rng.randrange(9)))) for c in range(40) for t in range(rng.randrange(1, 8))]
    turns += [(50, 0, "user", None), (50, 1, "assistant", None), (51, 3, "assistant", "first"), (51, 3, "assistant", "first")]
    shuffled = rng.sample(turns, len(turns))
    rows = spark.createDataFrame(shuffled, "conv_id long, turn int, role string, text string")
    found = {tuple(r)[:5] for r in chat.conversation_digests(chat.format_conversations(chat.reply_chains(rows))).collect()}
    expected = set()
    for conv in {c for c, *_ in turns}:
        own = [(role, text or "") for c, _, role, text in turns if c == conv]
        spoken, learned = "".join(f"{r}\n{t}\n" for r, t in own), "".join(t for r, t in own if r == "assistant")
        expected.add((conv, len(own), hashlib.sha256(spoken.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()))
    assert found == expected


def test_differences_between_archives_match_brute_force(spark):
    rng = random.Random(9)
    mine = {(a, rng.randrange(1 << 33)): rng.randbytes(5) for a in "abc" for _ in range(150)}
    # The replica is damaged on purpose: records changed, lost and added.
    other = {k: (rng.randbytes(6) if rng.random() < 0.05 else v) for k, v in mine.items() if rng.random() > 0.05}
    other |= {(a, rng.randrange(1 << 33)): b"new" for a in "bcd" for _ in range(4)}
    trees = [fixity.hash_tree(spark.createDataFrame([(*k, v) for k, v in x.items()], "archive string, offset long, record binary")) for x in (mine, other)]
    expected = {(*k, "missing" if k not in other else "added" if k not in mine else "changed") for k in mine.keys() | other.keys() if mine.get(k) != other.get(k)}
    assert {tuple(r) for r in fixity.differing_records(*trees).collect()} == expected
