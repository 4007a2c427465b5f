"""Score the quality of texts with supervised subword embeddings.

Words and character n-grams are hashed into buckets, each with a learned
vector. A text is the average of its vectors, a softmax layer turns that into
the chance of each label, and both are trained by stochastic gradient descent
in numpy. A word that repeats the one before it counts as a token of its own,
so that stuttering text can be told from prose.

Training takes at most ``max_examples`` labels, those with the least hash of
their ``doc_id``, and whole texts always.

Cases: null text is scored as empty text, whose average is zero, so it gets the
score of the bias. Null labels are not learned from. Without labelled texts
every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.features import char_gram_counts

CHAR_BUCKETS = 4096
WORD_BUCKETS = 4096
GRAM_SIZES = (2, 3, 4)
REPEATED = b"\0repeated"


def bag(text: str) -> np.ndarray:
    """Share of each bucket among the text's tokens; words and character n-grams weigh the same."""
    chars = char_gram_counts(text, GRAM_SIZES, CHAR_BUCKETS).astype(np.float32)
    words = np.zeros(WORD_BUCKETS, np.float32)
    split = text.encode("utf-8", "replace").split()
    if split:
        tokens = [REPEATED if a == b else b for a, b in zip([None, *split], split)]
        words += np.bincount([word_bucket(t) for t in tokens], minlength=WORD_BUCKETS)
    return np.r_[chars / max(chars.sum(), 1), words / max(words.sum(), 1)] / 2


def word_bucket(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) % WORD_BUCKETS


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray  # one per bucket
    output: np.ndarray  # vector size by labels
    bias: np.ndarray

    def score(self, bags: np.ndarray) -> np.ndarray:
        """Chance of label 1 per row."""
        return softmax(bags @ self.vectors @ self.output + self.bias)[:, 1]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(bags: np.ndarray, labels: np.ndarray, size: int = 16, epochs: int = 40, rate: float = 20.0, seed: int = 1) -> QualityModel:
    """Minimise the cross-entropy of ``labels`` (0 or 1), the rate falling to zero over the epochs."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.5, (bags.shape[1], size)).astype(np.float32)
    output = rng.normal(0, 0.5, (size, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    batch, done, steps = 32, 0, max(1, epochs * -(-len(bags) // 32))
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            x = bags[rows]
            hidden = x @ vectors
            error = softmax(hidden @ output + bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error *= rate * (1 - done / steps) / len(rows)
            back = error @ output.T
            output -= hidden.T @ error * 0.1
            bias -= error.sum(axis=0) * 0.02
            vectors -= x.T @ back
            done += 1
    return QualityModel(vectors, output, bias)


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 6000) -> QualityModel:
    """Learn from the texts of ``docs`` and their ``quality`` (0 or 1) in ``labels``, matched by ``doc_id``.

    The examples are chosen by id alone, so only their texts leave the scan.
    """
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    known = marked.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_examples)
    examples = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")

    @F.arrow_udf("struct<bucket: array<smallint>, share: array<float>>")
    def sparse(text: pa.Array) -> pa.Array:
        bags = [bag(t) for t in text.to_pylist()]
        filled = [np.flatnonzero(b) for b in bags]
        buckets = pa.array([f.astype(np.int16) for f in filled], pa.list_(pa.int16()))
        shares = pa.array([b[f] for b, f in zip(bags, filled)], pa.list_(pa.float32()))
        return pa.StructArray.from_arrays([buckets, shares], names=["bucket", "share"])

    rows = examples.select("quality", "doc_id", sparse("text").alias("bag")).toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    bags = np.zeros((rows.num_rows, CHAR_BUCKETS + WORD_BUCKETS), np.float32)
    column = rows["bag"].combine_chunks()
    buckets, shares = column.field("bucket"), column.field("share")
    for i in range(rows.num_rows):
        bags[i, buckets[i].values.to_numpy()] = shares[i].values.to_numpy()
    return train(bags, rows["quality"].to_numpy().astype(int))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score``, the chance (0 to 1) that a text is of label 1."""

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        texts = text.to_pylist()
        parts = [np.stack([bag(t or "") for t in texts[i : i + 256]]) for i in range(0, len(texts), 256)]
        return pa.array(np.concatenate([model.score(p) for p in parts]).astype(float) if parts else [], pa.float64())

    return docs.withColumn("quality_score", score("text"))
