"""Show how quality filters overlap, for every order in which they could run.

Each document gets a word with one bit per subset of the filters, set if the
document survives that subset. Counting how often each bit is set, for all
documents of a part and for its labelled ones, answers every question about
orders: what a filter removes after some others is the difference between two
subsets. The bits of many words are counted at once with carry-save adders.

Cases: null text is empty, a null part is named ''. A document is a copy if a
smaller ``doc_id`` has the same text; rows without ``doc_id`` and rows that repeat
both id and text are no copies of each other. A document with several labels has
each label that any of them gives. Empty tables give no rows. Extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.corpus import UPPER, map_batches, stored, utf8

FILTERS = ("short", "repetitive", "shouting", "markup", "copied")
COPIED = 1 << FILTERS.index("copied")
SUBSETS = 1 << len(FILTERS)
LABELS = ("all", "good", "toxic")
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
REPORT = "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"


def failed_filters(text: bytes) -> int:
    """Bits of the filters that a text fails by itself."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, UPPER.encode()))
    failed = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * capitals > 10 * len(text.translate(None, CONTINUATION_BYTES)),
        len(text.translate(None, b"#$%&*|")) < len(text),
    )
    return sum(1 << i for i, fails in enumerate(failed) if fails)


def judged(docs: DataFrame, part: str) -> DataFrame:
    """``doc_id``, ``part`` and ``failed``, the bits of all filters that a document fails."""

    def step(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, texts)), np.int64).reshape(-1, 2)
        failed = pa.array([failed_filters(t) for t in texts], pa.int32())
        return {"doc_id": batch["doc_id"], "part": batch["part"], "k1": halves[:, 0], "k2": halves[:, 1], "failed": failed}

    texts = utf8(docs.select("doc_id", "text", F.coalesce(F.col(part), F.lit("")).alias("part")), "part")
    read = stored(map_batches(texts, "doc_id bigint, part string, k1 bigint, k2 bigint, failed int", step), "filter_audit")
    originals = read.groupBy("k1", "k2").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True))
    copied = F.col("doc_id").isNotNull() & F.col("original").isNull()
    known = read.join(originals, ["doc_id", "k1", "k2"], "left")
    return known.select("doc_id", "part", (F.col("failed") + F.when(copied, COPIED).otherwise(0)).alias("failed"))


def survival_words() -> np.ndarray:
    """For each set of failed filters: a bit for every subset of filters that lets the document pass."""
    return np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the words have each bit set.

    Three words of equal weight are added, bit by bit, to one of the same weight
    and one of twice the weight, until at most two of each weight are left.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carried = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n : 2 * n], words[2 * n : 3 * n]
            carried.append(a & b | c & (a ^ b))
            words = np.concatenate([a ^ b ^ c, words[3 * n :]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carried), 2 * weight
    return counts


def survivors(labelled: DataFrame) -> DataFrame:
    """``part``, ``label``, ``subset`` and ``n``, the documents that pass all filters of the subset."""
    lookup = survival_words()

    def step(batch: pa.RecordBatch) -> dict:
        names, place = np.unique(np.array(batch["part"].to_pylist(), object), return_inverse=True)
        words = lookup[batch["failed"].to_numpy()]
        marks = [np.ones(len(words), bool), *(batch[c].to_numpy(zero_copy_only=False) for c in LABELS[1:])]
        counts = [bit_counts(words[(place == i) & mark]) for i in range(len(names)) for mark in marks]
        return {
            "part": np.repeat(names, len(marks) * SUBSETS).tolist(),
            "label": np.tile(np.repeat(LABELS, SUBSETS), len(names)).tolist(),
            "subset": pa.array(np.tile(np.arange(SUBSETS), len(marks) * len(names)), pa.int32()),
            "n": np.concatenate(counts),
        }

    return map_batches(labelled, "part string, label string, subset int, n bigint", step).groupBy("part", "label", "subset").agg(F.sum("n").alias("n"))


def order_report(passed: dict[str, list[int]], names: str) -> Iterator[tuple]:
    """What each filter does at each step of every order, from the survivors of all subsets by label."""
    everyone, full = passed["all"], SUBSETS - 1
    credit = []
    for bit in (1 << i for i in range(len(names))):
        others = [s for s in range(SUBSETS) if not s & bit]
        orders = [factorial(s.bit_count()) * factorial(len(names) - 1 - s.bit_count()) for s in others]
        credit.append(sum(n * (everyone[s] - everyone[s | bit]) for s, n in zip(others, orders)))
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed, good, toxic = (passed[label][before] - passed[label][after] for label in LABELS)
            redundant = everyone[0] - everyone[1 << i] - removed
            unique = everyone[full ^ 1 << i] - everyone[full]
            yield "".join(names[j] for j in order), step, everyone[after], removed, redundant, unique, good, toxic, credit[i]
            before = after


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang", names: str = "ABCDE") -> DataFrame:
    """One row per value of the column ``part``, order of the filters and step.

    ``names`` has a letter for each of ``FILTERS``. ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``. ``shapley`` is what the filter of the step removes,
    summed over all orders.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = judged(docs, part).join(marks, "doc_id", "left").select("part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in LABELS[1:]])
    per_part = survivors(marked).groupBy("part").agg(F.sort_array(F.collect_list(F.struct("label", "subset", "n"))).alias("counts"))

    def step(batch: pa.RecordBatch) -> dict:
        rows = []
        for name, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
            passed = {label: [c["n"] for c in counts if c["label"] == label] for label in LABELS}
            rows += [(name, *row) for row in order_report(passed, names)]
        columns = dict(zip([field.split()[0] for field in REPORT.split(", ")], zip(*rows)))
        return columns | {"step": pa.array(columns["step"], pa.int32())}

    return map_batches(per_part, REPORT, step)
