"""Remove every byte that lies in a long string seen earlier in the corpus.

A byte goes if some string of ``LENGTH`` bytes around it also starts earlier: in
a document of smaller ``doc_id``, or further up in the same one.

Suffixes are sampled: of the hashes of all ``GRAM`` consecutive bytes, each
window keeps its least, so equal strings of ``LENGTH`` bytes contain the same
anchor at the same place. All suffixes that start with one anchor form an
interval. An interval whose surroundings are equal throughout needs no more
work: all but the first are repeats. The others are extended backward from the
anchor, one byte at a time and all of them together, and at each step split by
the ``LENGTH`` bytes that start there; whoever is not first in its part repeats
an earlier string.

Cases: null text is empty. Texts shorter than ``LENGTH`` lose nothing. Rows that
repeat a ``doc_id`` are one document. Rows without ``doc_id`` stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.corpus import map_batches, stored, unused_name, utf8

LENGTH, GRAM = 100, 32
BEFORE = LENGTH - GRAM  # how far before its anchor a string may start
FACTOR = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
PIECE = 1 << 20
ROWS_TOGETHER = 1 << 14

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of FACTOR and of its inverse modulo 2^64, ``n`` of each at least."""
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", FACTOR), ("down", pow(FACTOR, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``between`` gives the hash of any part; works along the last axis."""
    up, _ = powers(data.shape[-1] + 1)
    added = np.cumsum(BYTE_VALUES[data] * up[: data.shape[-1]], axis=-1, dtype=np.uint64)
    return np.concatenate([np.zeros((*data.shape[:-1], 1), np.uint64), added], axis=-1)


def between(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    mixed = (total[end] - total[start]) * powers(len(total))[1][start]
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(FACTOR)


def sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, hash, and hash of the surroundings of each anchor."""
    none = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    if len(text) < LENGTH:
        return none
    total = sums(np.frombuffer(text, np.uint8))
    at = np.arange(len(text) - GRAM + 1)
    grams = between(total, at, at + GRAM)
    least = sliding(np.minimum, grams, BEFORE + 1)
    edge = np.zeros(BEFORE, np.uint64)
    kept = np.flatnonzero(grams == sliding(np.maximum, np.r_[edge, least, edge], BEFORE + 1))
    start, end = np.maximum(kept - BEFORE, 0), np.minimum(kept + LENGTH, len(text))
    shape = ((kept - start) * 256 + end - kept).astype(np.uint64)
    return kept, grams[kept], between(total, start, end) ^ (shape * np.uint64(FACTOR))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns differs from the row before; the first row counts as different."""
    if not len(columns[0]):
        return np.zeros(0, bool)
    return np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)]


def anchor_rows(docs: DataFrame) -> DataFrame:
    """One row per anchor; those that repeat one of the same batch are marked ``repeat`` at once."""

    def step(batch: pa.RecordBatch) -> dict:
        found = [anchors(t) for t in batch["text"].to_pylist()]
        at, gram, around = (np.concatenate([f[i] for f in found]) for i in range(3))
        doc = np.repeat(batch["doc_id"].to_numpy(), [len(f[0]) for f in found])
        order = np.lexsort((at, doc, around, gram))
        at, gram, around, doc = at[order], gram[order], around[order], doc[order]
        fresh = changes(gram, around, doc, at)
        at, gram, around, doc = at[fresh], gram[fresh], around[fresh], doc[fresh]
        repeat = ~changes(gram, around)
        return {"gram": gram.view(np.int64), "around": around.view(np.int64), "doc_id": doc, "at": at.astype(np.int32), "repeat": repeat}

    known = utf8(docs.where(F.col("doc_id").isNotNull()))
    return map_batches(known, "gram bigint, around bigint, doc_id bigint, at int, repeat boolean", step)


def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass over anchors sorted by gram, surroundings, document and position.

    Gives those that repeat earlier surroundings (``gram`` null), and the first
    of each of several surroundings of a gram. Anchors that occur once are dropped.
    """
    held = None  # the first anchor of the latest surroundings; known to be one of several or not
    last = None
    for batch in batches:
        rows = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("gram", "around", "doc_id", "at", "repeat")], axis=1)
        if not len(rows):
            continue
        marked = rows[:, 4] == 1
        yield spans(rows[marked], True)
        rows = rows[~marked]
        if not len(rows):
            continue
        joined = np.vstack([last, rows]) if last is not None else rows
        fresh, first = changes(*joined.T[:4]), changes(*joined.T[:2])
        if last is not None:
            fresh, first = fresh[1:], first[1:]
        last = rows[-1:]
        yield spans(rows[fresh & ~first], True)
        firsts = rows[first]
        if held is not None:
            firsts = np.vstack([held, firsts])
        if len(firsts):
            same = firsts[1:, 0] == firsts[:-1, 0]
            several = np.r_[firsts[0, 4] == 2, same] | np.r_[same, False]
            yield spans(firsts[:-1][several[:-1]], False)
            held = firsts[-1:].copy()
            held[0, 4] = 2 if several[-1] else 0
    if held is not None and held[0, 4] == 2:
        yield spans(held, False)


def spans(rows: np.ndarray, repeats: bool) -> pa.RecordBatch:
    gram = pa.nulls(len(rows), pa.int64()) if repeats else pa.array(rows[:, 0])
    return pa.RecordBatch.from_arrays([gram, pa.array(rows[:, 2]), pa.array(rows[:, 3].astype(np.int32))], names=["gram", "doc_id", "at"])


def surroundings(docs: DataFrame, open_anchors: DataFrame) -> DataFrame:
    """The bytes around each open anchor, those before it and after it apart."""
    wanted = open_anchors.groupBy("doc_id").agg(F.collect_list(F.struct("at", "gram")).alias("anchors"))

    def step(batch: pa.RecordBatch) -> dict:
        doc, at, gram, before, after = [], [], [], [], []
        for doc_id, text, found in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["anchors"].to_pylist()):
            for a in found or ():
                p = a["at"]
                doc.append(doc_id)
                at.append(p)
                gram.append(a["gram"])
                before.append(text[max(p - BEFORE, 0) : p])
                after.append(text[p : p + LENGTH])
        kinds = {"gram": pa.int64(), "doc_id": pa.int64(), "at": pa.int32(), "before": pa.binary(), "after": pa.binary()}
        return {n: pa.array(v, kinds[n]) for n, v in zip(kinds, (gram, doc, at, before, after))}

    return map_batches(utf8(docs).join(wanted, "doc_id"), "gram bigint, doc_id bigint, at int, before binary, after binary", step)


def extend_backward(rows: pa.Table) -> dict[str, np.ndarray]:
    """``doc_id``, ``start`` and ``end`` of what repeats an earlier string; rows are sorted by gram, document and position."""
    rows = rows.filter(pa.array(changes(*(rows[c].to_numpy() for c in ("gram", "doc_id", "at")))))
    before, after = rows["before"].to_pylist(), rows["after"].to_pylist()
    left, right = np.fromiter(map(len, before), int), np.fromiter(map(len, after), int)
    padded = b"".join(b.rjust(BEFORE, b"\0") + a.ljust(LENGTH, b"\0") for b, a in zip(before, after))
    total = sums(np.frombuffer(padded, np.uint8).reshape(-1, BEFORE + LENGTH))
    down = powers(BEFORE + LENGTH + 1)[1]
    gram = rows["gram"].to_numpy().view(np.uint64) * np.uint64(FACTOR)
    repeated = np.zeros((len(before), BEFORE + 3), bool)  # column: bytes before the anchor, plus one
    for back in range(BEFORE + 1):
        there = np.flatnonzero((left >= back) & (right >= LENGTH - back))
        start = BEFORE - back
        string = (total[there, start + LENGTH] - total[there, start]) * down[start] + gram[there]
        repeated[there, back + 1] = True
        repeated[there[np.unique(string, return_index=True)[1]], back + 1] = False
    turns = np.diff(repeated.astype(np.int8), axis=1)
    (row, least), (_, most) = np.nonzero(turns == 1), np.nonzero(turns == -1)
    at, doc = rows["at"].to_numpy()[row].astype(np.int64), rows["doc_id"].to_numpy()[row]
    return {"doc_id": doc, "start": at - most + 1, "end": at - least + LENGTH}


def split_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend whole intervals backward, many small ones at a time."""
    waiting: list[pa.RecordBatch] = []

    def extended(rows: pa.Table) -> pa.RecordBatch:
        found = extend_backward(rows)
        return pa.RecordBatch.from_arrays([pa.array(v) for v in found.values()], names=list(found))

    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) < ROWS_TOGETHER:
            continue
        rows = pa.Table.from_batches(waiting)
        gram = rows["gram"].to_numpy()
        whole = int(np.searchsorted(gram, gram[-1]))  # the last interval may go on
        if whole:
            yield extended(rows.slice(0, whole))
        waiting = rows.slice(whole).to_batches()
    if waiting:
        yield extended(pa.Table.from_batches(waiting))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (bytes, may overlap) of all repeats of earlier strings."""
    rows = anchor_rows(docs)
    key = F.when(F.col("repeat"), F.xxhash64("doc_id", "at")).otherwise(F.col("gram"))
    sorted_rows = rows.repartition(key).sortWithinPartitions("gram", "around", "doc_id", "at")
    found = stored(sorted_rows.mapInArrow(sort_out, "gram bigint, doc_id bigint, at int"), "repeated_substrings")
    whole = found.where("gram is null").select(
        "doc_id", F.greatest(F.col("at") - BEFORE, F.lit(0)).cast("bigint").alias("start"), (F.col("at") + LENGTH).cast("bigint").alias("end")
    )
    parts = surroundings(docs, found.where("gram is not null")).repartition("gram").sortWithinPartitions("gram", "doc_id", "at")
    return whole.union(parts.mapInArrow(split_intervals, "doc_id bigint, start bigint, end bigint"))


def cut_out(text: bytes, spans: list[dict]) -> tuple[bytes, int, int]:
    """The text without the spans, how many bytes went, and in how many runs."""
    left, removed, runs, done = [], 0, 0, 0
    for start, end in sorted((s["start"], min(s["end"], len(text))) for s in spans):
        if start > done or not runs:
            left.append(text[done:start])
            runs += 1
            done = start
        if end > done:
            removed += end - done
            done = end
    left.append(text[done:])
    return b"".join(left), removed, runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the struct column ``repeats_cut``: the bytes left, bytes before, bytes removed, and runs removed."""
    spans = unused_name(docs, "spans")
    found = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias(spans))

    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        texts = text.to_pylist()
        done = [cut_out(t, s or []) for t, s in zip(texts, spans.to_pylist())]
        numbers = [pa.array(v, pa.int64()) for v in ([len(t) for t in texts], [d[1] for d in done], [d[2] for d in done])]
        return pa.StructArray.from_arrays([pa.array([d[0] for d in done], pa.binary()), *numbers], names=["kept", "n_bytes", "n_removed", "n_spans"])

    apply = F.arrow_udf(cut, "struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>")
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.join(found, "doc_id", "left").withColumn("repeats_cut", apply(text, spans)).drop(spans)
