"""Token ids of whole texts, cached per word, and Parquet files that hold them."""

from __future__ import annotations

import os
import re
import struct
import zlib
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.llm.shared import with_short_batches

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Words kept per Python worker.  Most words beyond the frequent ones occur once, so later
#: ones are not kept; after this many times as many misses the cache starts anew.
CACHED_WORDS = 330_000
MISSES = 20

#: A space before a visible character always starts a new pre-token, so texts can be
#: cut there and the parts encoded on their own.
_WORD_START = re.compile(r" (?=[!-~À-ɏ])")

#: Texts without such a space can be cut at every space.
_LOOSE_SPACE = re.compile(r" (?![!-~À-ɏ])")


#: Where a comma or full stop was cut from something that is no letter, and belongs to it.
_CUT_MARKS = re.compile("\0(?=[,.]\0)(?<![A-Za-zÀ-ÖØ-öø-ɏ]\0)")


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or the default one in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


#: Byte-level vocabularies write printable bytes as themselves and the others as the
#: characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_BYTE_NAMES = "".join(chr(_OTHERS.get(b, b)) for b in range(256))

#: Packs a word's ids as little-endian unsigned 32-bit integers, by their number.
_PACK = [struct.Struct(f"<{n}I").pack for n in range(32)]


def _packed(ids: list[int]) -> bytes:
    return _PACK[len(ids)](*ids) if len(ids) < len(_PACK) else struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict):
    """Encodes texts with a byte-level BPE tokenizer, remembering each word's ids.

    Ids are little-endian unsigned 32-bit integers in ``bytes``.  Strings that look like
    special tokens are encoded as ordinary text.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        # Only words unknown here reach the model.  They rarely come twice, and keeping them there
        # takes longer than encoding them.
        self._model._resize_cache(0)
        self._missed = 0

    def __missing__(self, word: str) -> bytes:
        if word[word[:1] == " " :].isalpha():
            # One pre-token, so the model can have it without further splitting.
            ids = _packed([t.id for t in self._model.tokenize(charmap_decode(word.encode(), "strict", _BYTE_NAMES)[0])])
        elif (stem := word.rstrip(punctuation)) != word and stem[stem[:1] == " " :].isalpha():
            # So is the run of marks behind a word.
            ids = self[stem] + self[word[len(stem) :]]
        elif len(word) < 100 and (parts := word.partition("\n"))[2][:1].isalpha() and not parts[0][-1:].isspace():
            # A single line break between visible characters is a pre-token of its own.
            ids = b"".join(map(self.__getitem__, parts))
        else:
            ids = _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)
        self._missed += 1
        if self._missed > MISSES * CACHED_WORDS:
            self.clear()
            self._missed = 0
        if len(word) < 100 and len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if "\0" in text:
            return self[text]
        marked = _WORD_START.sub("\0 ", text) if _LOOSE_SPACE.search(text) else text.replace(" ", "\0 ")
        # A mark between a letter and a space is a pre-token of its own, so the word before it stays as it is.
        marked = _CUT_MARKS.sub("", marked.replace(",\0", "\0,\0").replace(".\0", "\0.\0"))
        return b"".join(map(self.__getitem__, marked.split("\0")))


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept for its later tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def encoded(texts: Iterable[str | None], path: str, end_id: int = 0) -> Iterator[bytes]:
    """Ids of each text followed by ``end_id``; a null text is empty."""
    encode, end = encoder(path).encode, np.array([end_id], dtype="<u4").tobytes()
    for text in texts:
        yield encode(text or "") + end


def list_array(ids: list[bytes]) -> pa.ListArray:
    """An Arrow list<int32> column from packed ids."""
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, row_group_mb: int = 32) -> None:
    """Encode ``docs`` (``doc_id``, ``text``, any others) into Parquet files in ``doc_id`` order.

    Each row holds ``part`` and ``part_start`` (its range of ids and the number of ids
    before it there), ``doc_id``, ``n_tokens``, ``tokens`` and ``meta``, a struct of all
    other columns, so that none can clash.  Token lists are dictionary-encoded, which
    packs an id into at most 16 bits; the ascending columns are delta-encoded.  Row
    groups are small and carry page indexes, so readers fetch only the columns and
    ranges of ``doc_id`` they ask for.  Null texts are empty; null ids come first;
    repeated rows are kept; an empty table gives files without rows.
    """
    spark = docs.sparkSession
    with_short_batches(spark)
    file = tokenizer_path(tokenizer)
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    meta = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.struct(F.lit(None).cast("string").alias("none"))
    rows = docs.select("doc_id", "text", meta.alias("meta")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("part_start", T.LongType()),
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("tokens", T.ArrayType(T.IntegerType())),
            T.StructField("meta", rows.schema["meta"].dataType),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = list(encoded(batch.column("text").to_pylist(), file))
            counts = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(ids), part, dtype=np.int32)),
                    pa.array(starts),
                    batch.column("doc_id"),
                    pa.array(counts),
                    list_array(ids),
                    batch.column("meta"),
                ],
                names=schema.names,
            )

    (
        rows.mapInArrow(encode, schema)
        .write.option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#tokens.list.element", "true")
        .option("parquet.block.size", row_group_mb << 20)
        .option("parquet.page.row.count.limit", 2000)
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of token files with ``start``, the number of ids of all rows before them."""
    rows = spark.read.parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per written partition, so this window and the broadcast stay small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "part").withColumn("start", F.col("offset") + F.col("part_start")).drop("offset")


def token_checksums(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as 32-bit integers."""
    schema = T.StructType([rows.schema[c] for c in ("doc_id", "start", "n_tokens")] + [T.StructField("ids_crc32", T.LongType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            ends = np.cumsum(batch.column("n_tokens").to_numpy())
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], names=schema.names)

    return rows.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(digest, schema)
