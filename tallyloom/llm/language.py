"""Language of a text: the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed byte n-grams over lower-cased letters.
Each language has several centroids, found by clustering the vectors of a
bounded sample, so that different kinds of text in one language each have one
nearby. A text far from every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType, StructField

from tallyloom.llm.arrow import add_columns
from tallyloom.llm.wordhash import byte_slices

DIMENSIONS = 2048
NGRAMS = (1, 2, 3)
UNDETERMINED = "und"
_TEXTS_AT_ONCE = 256

# Letters keep their (lower-cased) byte, everything else becomes a space.
# Bytes from 0x80 on are parts of letters in most scripts.
_FOLD = np.full(256, 0x20, dtype=np.uint32)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _vectors(texts: pa.Array) -> Iterator[np.ndarray]:
    """n-gram counts, a row per text, for up to 256 texts at a time."""
    for _, data, text_start in byte_slices(texts):
        for first in range(0, len(text_start) - 1, _TEXTS_AT_ONCE):
            edges = text_start[first : first + _TEXTS_AT_ONCE + 1]
            part = _FOLD[data[edges[0] : edges[-1]]]
            row = np.repeat(np.arange(len(edges) - 1, dtype=np.int64), np.diff(edges)) * DIMENSIONS
            counts = np.zeros((len(edges) - 1) * DIMENSIONS, dtype=np.int64)
            gram = np.zeros(len(part), dtype=np.uint32)
            for n in range(1, max(NGRAMS) + 1):
                if len(part) < n:
                    break
                gram = gram[: len(part) - n + 1] * np.uint32(257) + part[n - 1 :]
                # Grams of spaces only say nothing; grams over the edge of a text belong to no text.
                inside = (row[: len(gram)] == row[n - 1 :]) & (part[: len(gram)] + part[n - 1 :] != 0x40)
                cell = (gram * np.uint32(2654435761)) >> np.uint32(21)
                counts += np.bincount((row[: len(gram)] + cell)[inside], minlength=len(counts))
            yield counts.reshape(-1, DIMENSIONS).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """``centroids``: unit vectors; ``language``: the language index of each;
    ``floor``: the cosine below which a text is too far from a centroid."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    language: np.ndarray
    floor: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(language index, cosine, rejected) of each text."""
        best, cosine = [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
        for counts in _vectors(texts):
            near = _unit(np.log1p(counts) * self.idf) @ self.centroids.T
            best.append(np.argmax(near, axis=1))
            cosine.append(near.max(axis=1).astype(float))
        k, c = np.concatenate(best), np.clip(np.concatenate(cosine), 0, 1)
        return self.language[k], c, c < self.floor[k]


def _cluster(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors; starts from rows far apart."""
    chosen = [0]
    for _ in range(min(k, len(x)) - 1):
        chosen.append(int(np.argmin((x @ x[chosen].T).max(axis=1))))
    centers = x[chosen]
    for _ in range(rounds):
        nearest = np.argmax(x @ centers.T, axis=1)
        centers = _unit(np.stack([x[nearest == i].sum(axis=0) if (nearest == i).any() else centers[i] for i in range(len(centers))]))
    return centers


def fit_language_model(labelled: DataFrame, per_language: int = 1000, clusters: int = 4, most_languages: int = 200, most_texts: int = 20_000) -> LanguageModel | None:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``; None if there are none.

    Uses at most ``per_language`` documents of each language, those with the
    smallest hash of their id, and fewer where all languages together would pass
    ``most_texts``. Only the ``most_languages`` most frequent languages are learnt,
    so stray language names cannot fill the driver. Rows with a null id, text or language are left
    out; rows that repeat an id and a language count as one.
    """
    known = labelled.where("doc_id is not null and text is not null and lang is not null").select("doc_id", "lang").distinct()
    # Where in the range of all hashes an id lies, from 0 to 1. The smallest
    # per_language hashes of a language lie in a stretch that holds about twice
    # as many and 100 more, so only these are ranked, however large the language.
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n"), "lang").limit(most_languages)
    per_language = min(per_language, most_texts // max(1, counts.count()))
    near = known.join(counts, "lang").where(place * F.col("_n") <= 2 * per_language + 100)
    ranked = near.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
    sample = ranked.where(F.col("_rank") <= per_language).select("doc_id", F.col("lang").alias("_lang"))
    # At most per_language ids for each language.
    texts = labelled.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def pack(batch: pa.Array) -> list[pa.Array]:
        return [pa.array([row.astype(np.float16).tobytes() for x in _vectors(batch) for row in np.log1p(x)], pa.binary())]

    vectors = add_columns(texts, "text", [StructField("_vector", BinaryType())], pack).groupBy("doc_id", "_lang").agg(F.min("_vector").alias("_vector"))
    rows = vectors.orderBy("doc_id", "_lang").toPandas()
    if rows.empty:
        return None
    x = np.stack([np.frombuffer(v, dtype=np.float16) for v in rows["_vector"]]).astype(np.float32)
    idf = (np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))) + 1).astype(np.float32)
    x = _unit(x * idf)
    languages = sorted(set(rows["_lang"]))
    centroids, owner, floor = [], [], []
    for i, name in enumerate(languages):
        own = x[(rows["_lang"] == name).to_numpy()]
        centers = _cluster(own, clusters)
        centroids.append(centers)
        owner += [i] * len(centers)
        # Seven tenths of the closeness of the 1% of known texts that are furthest
        # out. Texts in other languages seldom come so near, shorter known ones do.
        floor += [0.7 * float(np.quantile((own @ centers.T).max(axis=1), 0.01))] * len(centers)
    return LanguageModel(languages, idf, np.concatenate(centroids), np.array(owner), np.array(floor))


def identify_language(documents: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A null text or one without any letter is ``und`` with score 0 and is
    rejected, and so is every text when there is no model. Others get the
    language of the nearest centroid, even if they are rejected as too far.
    """
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())]
    # Only a flag goes along with each text, not a second copy of it.
    readable = documents.withColumn("_letters", F.col(text).rlike(r"\p{L}"))

    def classify(batch: pa.Array) -> list[pa.Array]:
        if model is None:
            return [pa.nulls(len(batch), pa.string()), pa.nulls(len(batch), pa.float64()), pa.nulls(len(batch), pa.bool_())]
        k, cosine, far = model.classify(batch)
        return [pa.array(np.array(model.languages, dtype=object)[k], pa.string()), pa.array(cosine), pa.array(far)]

    found = add_columns(readable, text, fields, classify)
    known = F.col("_letters") if model else F.lit(False)
    return found.withColumns({
        "lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(known, F.col("score")).otherwise(0.0),
        "rejected": F.when(known, F.col("rejected")).otherwise(True)}).drop("_letters")
