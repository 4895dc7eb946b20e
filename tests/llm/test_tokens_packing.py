"""Token files, word-cached encoding and packing on small made-up texts."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from silverline.llm import packing, tokens

TEXTS = [
    "Plain words, and more words.",
    "  two  spaces \n\n and\tlines \n x's don't 'tis",
    "Élan ünd 12 3½ naïve—dash 日本 語 a_b <|endoftext|> </s>",
    "",
    " ",
    " leading space",
    None,
    "long " * 5000,
]


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in TEXTS]


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_cached_words_give_the_ids_of_whole_texts(whole):
    found = [np.frombuffer(x, dtype="<u4").tolist() for x in tokens.encoded(TEXTS, tokens.tokenizer_path())]
    assert found == whole


def test_token_files_round_trip(spark, tmp_path, whole):
    rows = [(10 - i, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    tokens.write_token_files(docs, str(tmp_path / "files"))
    read = tokens.read_token_files(spark, str(tmp_path / "files"))
    assert {r.doc_id: r.tokens for r in read.collect()} == {10 - i: ids for i, ids in enumerate(whole)}
    assert {r["meta"]["tokens"] for r in read.collect()} == {"clash"}
    start = 0
    for row in tokens.token_checksums(read).orderBy("doc_id").collect():
        ids = whole[10 - row.doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)


def test_packing_keeps_every_token_once(spark, whole):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)] * 2, "doc_id long, text string")
    rows = packing.pack_documents(docs, capacity=64).collect()
    for r in rows:
        assert r.length <= 64 and r.ids_crc32 == crc(whole[r.doc_id][r.start : r.start + r.length])
    assert sum(r.length for r in rows) == 2 * sum(map(len, whole))
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_exchange_empties_a_bin_that_best_fit_leaves():
    lengths = [6, 4, 5, 5, 7, 3]
    bins = [[0, 5], [1, 2], [3], [4]]
    packed = packing.exchange([list(b) for b in bins], lengths, 10)
    assert len(packed) == 3
    assert sorted(i for b in packed for i in b) == list(range(6))


def test_words_encode_like_whole_texts():
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    tokenizer.encode_special_tokens = True
    parts = ["\n", "\n\n", " ", "  ", "\t", "\r", "\0", "\x1c", "\x85", "\xa0", "a", "the", "É", "漢", "²", ".", ",", "'s", "1", "!!", "_", "$'", "½", "<|endoftext|>"]
    pick = random.Random(7)
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 9))) for _ in range(5000)] + ["line\n" * 5000 + "end"]
    encoder = tokens.encoder(tokens.tokenizer_path())
    for text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == ids, repr(text[:50])
