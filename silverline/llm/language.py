"""Language identification with string kernels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.llm.shared import with_short_batches

UNKNOWN = "und"

def has_letter(text: str) -> bool:
    """Whether any character is a letter; superscripts and fractions such as ``²`` and ``½`` are not."""
    return text.isalpha() or any(map(str.isalpha, text))


#: One number per byte n-gram of length 3, 2 and 1.
_CODES = (1 << 24) + (1 << 16) + (1 << 8)


def gram_codes(text: str) -> np.ndarray:
    """Codes of all byte n-grams of lengths 1 to 3 of the lower-cased text."""
    one = np.frombuffer(text.lower().encode(), dtype=np.uint8).astype(np.int32)
    two = (one[:-1] << 8) | one[1:]
    three = (two[:-1] << 8) | one[2:]
    return np.concatenate([three, two + (1 << 24), one + (1 << 24) + (1 << 16)])


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the n-grams that count, and each n-gram's weight for each language."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def index(self) -> np.ndarray:
        """Place of each n-gram code in ``grams``; the place after the last is for others."""
        places = np.full(_CODES, len(self.grams), dtype=np.int32)
        places[self.grams] = np.arange(len(self.grams))
        return places

    def scores(self, texts: list[str], index: np.ndarray) -> np.ndarray:
        """One-versus-rest scores of a batch of texts, as one matrix product."""
        present = presence(texts, index, len(self.grams))
        return present @ self.weights


def presence(texts: list[str], index: np.ndarray, size: int) -> np.ndarray:
    """Rows of unit length that mark which n-grams each text has, however often."""
    out = np.zeros((len(texts), size + 1), dtype=np.float32)
    for row, text in enumerate(texts):
        out[row, index[gram_codes(text)]] = 1
    out = out[:, :size]
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


def fit(texts: list[str], languages: list[str], landmarks: int = 200, ridge: float = 1e-2) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on a Nyström approximation.

    The kernel of two texts is the normalised number of n-grams of lengths 1 to 3 that
    both have (the blended-spectrum presence kernel).  ``landmarks`` texts, spread over
    the languages, span the approximation.  As the kernel is a dot product of presence
    vectors, the fitted combination of landmarks folds into one weight per n-gram.
    """
    names = sorted(set(languages))
    order = sorted(range(len(texts)), key=lambda i: (languages[:i].count(languages[i]), languages[i]))[:landmarks]
    grams = np.unique(np.concatenate([gram_codes(texts[i]) for i in order]))
    model = LanguageModel(names, grams, np.zeros((len(grams), len(names)), dtype=np.float32))
    rows = presence(texts, model.index(), len(grams)).astype(np.float64)
    marks = rows[order]
    values, vectors = np.linalg.eigh(marks @ marks.T)
    strong = values > 1e-8 * values.max()
    whiten = vectors[:, strong] / np.sqrt(values[strong])
    features = rows @ marks.T @ whiten
    wanted = np.array([[x == n for n in names] for x in languages], dtype=np.float64)
    # Each language weighs the same, however many texts it has.
    weight = (1 / wanted.sum(axis=0))[np.argmax(wanted, axis=1)][:, None]
    solved = np.linalg.solve(features.T @ (weight * features) + ridge * np.eye(features.shape[1]) / len(marks), features.T @ (weight * wanted))
    return LanguageModel(names, grams, (marks.T @ (whiten @ solved)).astype(np.float32))


def train(docs: DataFrame, usable: Column, per_language: int = 400) -> LanguageModel | None:
    """Fit a model on labelled rows of ``docs`` for which ``usable`` holds.

    About ``per_language`` texts of each ``lang`` are drawn by a hash of their ``doc_id`` and text, never
    more than twice as many in all; these reach Spark's driver.  None if no row is labelled.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in docs.where(usable & F.col("lang").isNotNull()).groupBy("lang").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1_000_000, 1_000_000 * per_language // n + 1))])
    rows = labelled.where(draw < share[F.col("lang")]).select("doc_id", "text", "lang").limit(2 * per_language * len(counts)).collect()
    rows.sort(key=lambda r: (str(r["doc_id"]), r["text"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def identify(docs: DataFrame, model: LanguageModel | None, whole_rows: bool = False) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every row, from its whole text alone.

    A null text or one without a letter is ``und`` with score 0, and so is every text if
    there is no model.  Of languages with equal scores the first in the alphabet counts.  ``doc_id`` is returned beside the two columns, or with ``whole_rows`` the
    struct ``doc`` of all columns of ``docs``.
    """
    with_short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = F.struct("*").alias("doc") if whole_rows else F.col("doc_id")
    rows = docs.select(kept, F.col("text").alias("read"))
    schema = T.StructType([rows.schema[0], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        index = model.index() if model else None
        for batch in batches:
            texts = batch.column("read").to_pylist()
            rows = [i for i, t in enumerate(texts) if model and t and has_letter(t)]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if rows:
                found = model.scores([texts[i] for i in rows], index)
                for row, best in zip(rows, found.argmax(axis=1), strict=True):
                    names[row] = model.languages[best]
                scores[rows] = np.clip(found.max(axis=1), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], names=schema.names)

    return rows.mapInArrow(predict, schema)
