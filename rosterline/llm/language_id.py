"""Name the language of a text by its nearest centroid.

A text is a TF-IDF vector of hashed character n-grams, scaled to length one.
Each language has several centroids, clustered from a bounded sample of its
labelled texts; the text goes to the language whose centroid has the greatest
cosine. A text too far from every centroid is rejected; long texts must be nearer
than short ones.

Document frequencies are counted over all labelled texts. The clustering sample
holds at most ``sample_per_language`` texts of each language, those with the
least hash of their ``doc_id``.

Cases: null text and text without a letter are ``und`` with score zero and
rejected. Rows with null ``lang`` are not learned from. Without any labelled
text, every text is ``und``. Rows that repeat a ``doc_id`` count separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.corpus import unused_name
from rosterline.llm.features import char_gram_counts, letters_only

BUCKETS = 1 << 14
GRAM_SIZES = (1, 2, 3)
UNKNOWN = "und"
# Greatest distance (1 - cosine) of an accepted text. From LONG characters on, texts in a learned language keep
# a cosine of 0.2 and more, while other languages and letter salad stay below 0.1. A few words may be far from any centroid.
MAX_DISTANCE, MAX_DISTANCE_OF_LONG = 0.97, 0.87
LONG = 300


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray  # one weight per bucket
    centroids: np.ndarray  # rows of length one
    owner: np.ndarray  # language number per centroid

    def cosines(self, text: str) -> np.ndarray:
        filled, weights = vector(text, self.idf)
        return self.centroids[:, filled] @ weights

    def is_foreign(self, text: str, cosine: float) -> bool:
        """Whether a text is too far from every centroid, also when each of its words counts once.

        The second look keeps texts that repeat a few words of a learned language over and over.
        """
        too_far = lambda t, c: 1 - c > (MAX_DISTANCE_OF_LONG if len(t) >= LONG else MAX_DISTANCE)
        if not too_far(text, cosine):
            return False
        once = " ".join(dict.fromkeys(text.split()))
        return too_far(once, self.cosines(once).max())

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine to its nearest centroid, and whether the text is rejected."""
        readable = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        if not self.languages:
            readable[:] = False
        names, scores, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), ~readable
        where = np.flatnonzero(readable)
        if len(where):
            cosines = np.stack([self.cosines(texts[i]) for i in where])
            best = cosines.argmax(axis=1)
            scores[where] = np.clip(cosines.max(axis=1), 0, 1)
            rejected[where] = [self.is_foreign(texts[i], score) for i, score in zip(where, scores[where])]
            for i, centroid in zip(where, best):
                names[i] = self.languages[self.owner[centroid]]
        return names, scores, rejected


def gram_counts(text: str) -> np.ndarray:
    return char_gram_counts(text.lower(), GRAM_SIZES, BUCKETS, letters_only)


def vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filled buckets and their weights: damped counts times ``idf``, scaled to length one."""
    counts = gram_counts(text)
    filled = np.flatnonzero(counts)
    weights = np.log1p(counts[filled]) * idf[filled]
    return filled, (weights / max(np.linalg.norm(weights), 1e-12)).astype(np.float32)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs; the last entry counts the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                seen[:-1] += gram_counts(text) > 0
                seen[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(seen)], names=["bucket", "n"])

    totals = np.zeros(BUCKETS + 1, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Up to ``k`` centroids of length one by cosine; clusters with few members are left out as odd texts."""
    starts = np.random.default_rng(0).permutation(len(vectors))[:k]
    centres, sizes = vectors[starts], np.ones(len(starts))
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([vectors[nearest == c].sum(axis=0) if sizes[c] else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres[sizes >= 0.25 * sizes.mean()]


def least_hashed(known: DataFrame, per_language: int) -> DataFrame:
    """``lang`` and ``doc_id`` of the ``per_language`` texts of each language with the least hash of their id.

    Only ids below a hash that some four times as many texts of the language stay
    under are ranked, so that the ranking does not grow with the corpus.
    """
    share = F.least(F.lit(1.0), F.lit(4.0 * per_language + 100) / F.count("*"))
    limits = known.groupBy("lang").agg((share * 2.0**64 - 2.0**63).alias("limit"))
    hashed = known.select("lang", "doc_id", F.xxhash64("doc_id").alias("hash"))
    # One row a language, far less than the centroids that the model holds; a shuffle by language would put all its ids in one task.
    low = hashed.join(F.broadcast(limits), "lang").where(F.col("hash") <= F.col("limit"))
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    return low.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language).select("lang", "doc_id")


def fit(labelled: DataFrame, clusters: int = 4, sample_per_language: int = 600) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``."""
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    frequencies = document_frequencies(known)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 0.05

    chosen = least_hashed(known, sample_per_language)
    sample = known.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id")

    def centroids(texts: pd.DataFrame) -> pd.DataFrame:
        vectors = np.zeros((len(texts), BUCKETS), np.float32)
        for row, text in zip(vectors, texts["text"]):
            filled, weights = vector(text, idf)
            row[filled] = weights
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centre": [c.tolist() for c in cluster(vectors, clusters)]})

    rows = sample.groupBy("lang").applyInPandas(centroids, "lang string, centre array<float>").collect()
    languages = sorted({r["lang"] for r in rows})
    return LanguageModel(
        languages,
        idf,
        np.array([r["centre"] for r in rows], np.float32).reshape(-1, BUCKETS),
        np.array([languages.index(r["lang"]) for r in rows], int),
    )


def identify(docs: DataFrame, model: LanguageModel, column: str = "language") -> DataFrame:
    """``docs`` with a struct ``column``: ``lang_pred``, ``score`` (0 to 1) and ``rejected``."""

    @F.arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def predict(text: pa.Array) -> pa.Array:
        names, scores, rejected = model.predict(text.to_pylist())
        columns = [pa.array(names, pa.string()), pa.array(scores), pa.array(rejected)]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score", "rejected"])

    return docs.withColumn(column, predict("text"))


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the texts that are in none of the learned languages."""
    found = unused_name(docs, "language")
    return identify(docs, model, found).where(~F.col(f"{found}.rejected")).drop(found)
