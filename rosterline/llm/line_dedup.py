"""Drop lines that many documents share.

Every line gets a 128-bit key. The (key, document) rows are dealt out by range
and sorted by key, document and position; one pass over each sorted partition
counts the documents of a key and notes where it occurs first. A key held by a
third of all documents spans several partitions, each of which adds its part
of the count. The outcome is one compressed bitmap per document that loses
lines, not text.

Cases: null or empty text is one empty line. Lines whose key is empty are never
shared. Rows that repeat a ``doc_id`` count once, and each of their texts loses
its own shared lines; rows without a ``doc_id`` keep all their lines. Extra columns pass through.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.corpus import map_batches, stored, unused_name, utf8

RUNS = "k1 bigint, k2 bigint, documents bigint, first_doc bigint, first_line int"


def line_keys(text: bytes) -> list[bytes]:
    """Each line without white space at its ends, A to Z lower-cased."""
    return [line.strip() for line in text.lower().split(b"\n")]


def document_lines(docs: DataFrame) -> DataFrame:
    """One row per document and distinct non-empty line key, with the positions it has there."""

    def step(batch: pa.RecordBatch) -> dict:
        ids, hashes, keys, places, counts = [], [], [], [], []
        for doc_id, text_hash, text in zip(*[batch[c].to_pylist() for c in ("doc_id", "text_hash", "text")]):
            at: dict[bytes, list[int]] = {}
            lines = line_keys(text)
            for i, key in enumerate(lines):
                if key:
                    at.setdefault(key, []).append(i)
            keys += [xxhash.xxh3_128_digest(key) for key in at]
            places += at.values()
            ids += [doc_id] * len(at)
            hashes += [text_hash] * len(at)
            counts += [len(lines)] * len(at)
        halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
        return {
            "k1": halves[:, 0],
            "k2": halves[:, 1],
            "doc_id": pa.array(ids, pa.int64()),
            "text_hash": pa.array(hashes, pa.int64()),
            "n_lines": pa.array(counts, pa.int32()),
            "lines": pa.array(places, pa.list_(pa.int32())),
        }

    known = utf8(docs.where(F.col("doc_id").isNotNull())).withColumn("text_hash", F.xxhash64("text"))
    return map_batches(known, "k1 bigint, k2 bigint, doc_id bigint, text_hash bigint, n_lines int, lines array<int>", step)


def count_runs(min_documents: int):
    """Pass over sorted (k1, k2, doc_id, line) rows: the keys that reach ``min_documents``.

    The first and last key of a partition may go on in the neighbouring ones, so
    their counts are always given.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 5), np.int64)  # the run still open: k1, k2, documents, first_doc, first_line
        last_doc, first = None, True
        for batch in batches:
            rows = np.stack([batch[c].to_numpy() for c in ("k1", "k2", "doc_id", "line")], axis=1).astype(np.int64)
            if not len(rows):
                continue
            new_key = np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]
            new_doc = new_key | np.r_[True, rows[1:, 2] != rows[:-1, 2]]
            goes_on = len(held) and (rows[0, :2] == held[0, :2]).all()
            if goes_on and rows[0, 2] == last_doc:
                new_doc[0] = False
            starts = np.flatnonzero(new_key)
            n = np.add.reduceat(new_doc.astype(np.int64), starts)
            runs = np.column_stack([rows[starts, :2], n, rows[starts, 2:]])
            if goes_on:
                runs[0, 2:] = held[0, 2] + runs[0, 2], held[0, 3], held[0, 4]
            elif len(held):
                runs = np.vstack([held, runs])
            last_doc = rows[-1, 2]
            done, held = runs[:-1], runs[-1:]
            wanted = done[:, 2] >= min_documents
            if first and len(done):
                wanted[0], first = True, False
            yield as_batch(done[wanted])
        if len(held):
            yield as_batch(held)

    def as_batch(runs: np.ndarray) -> pa.RecordBatch:
        names = [field.split()[0] for field in RUNS.split(", ")]
        kinds = [pa.int64()] * 4 + [pa.int32()]
        return pa.RecordBatch.from_arrays([pa.array(runs[:, i]).cast(kind) for i, kind in enumerate(kinds)], names=names)

    return run


def shared_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Keys found in at least ``min_documents`` documents, with their first document and line."""
    ordered = (
        lines.select("k1", "k2", "doc_id", F.col("lines")[0].alias("line"))
        .repartitionByRange("k1", "k2", "doc_id")
        .sortWithinPartitions("k1", "k2", "doc_id", "line")
    )
    first = F.min(F.struct("first_doc", "first_line"))
    return (
        ordered.mapInArrow(count_runs(min_documents), RUNS)
        .groupBy("k1", "k2")
        .agg(F.sum("documents").alias("documents"), first.alias("first"))
        .where(F.col("documents") >= min_documents)
        .select("k1", "k2", "documents", "first.*")
    )


def pack_bitmap(n_lines: int, dropped: list[int]) -> bytes:
    keep = np.ones(n_lines, np.uint8)
    keep[dropped] = 0
    return zlib.compress(np.packbits(keep).tobytes(), 1)


def kept_lines(bitmap: bytes | None, lines: list[bytes]) -> list[bytes]:
    if bitmap is None:
        return lines
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(lines))
    return [line for line, stays in zip(lines, keep) if stays]


def keep_bitmaps(docs: DataFrame, min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``keep``, a compressed bitmap over its lines, of each text that loses lines.

    ``keep_first`` spares the first occurrence of each shared line.
    """
    lines = stored(document_lines(docs), "line_dedup")
    hits = lines.join(shared_lines(lines, min_documents), ["k1", "k2"])
    if keep_first:
        spared = F.when(F.col("doc_id") == F.col("first_doc"), F.col("first_line")).otherwise(-1)
        hits = hits.withColumn("lines", F.array_remove("lines", spared))
    per_text = hits.groupBy("doc_id", "text_hash").agg(F.max("n_lines").alias("n"), F.flatten(F.collect_list("lines")).alias("dropped"))

    def step(batch: pa.RecordBatch) -> dict:
        packed = [pack_bitmap(n, d) for n, d in zip(batch["n"].to_pylist(), batch["dropped"].to_pylist())]
        return {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "keep": pa.array(packed, pa.binary())}

    return map_batches(per_text, "doc_id bigint, text_hash bigint, keep binary", step)


def apply_bitmaps(text: pa.Array, keep: pa.Array) -> pa.Array:
    """The text without its dropped lines, and how many lines it had and lost."""
    texts, before, dropped = [], [], []
    for whole, bitmap in zip(text.to_pylist(), keep.to_pylist()):
        lines = whole.split(b"\n")
        left = kept_lines(bitmap, lines)
        texts.append(b"\n".join(left))
        before.append(len(lines))
        dropped.append(len(lines) - len(left))
    columns = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]
    return pa.StructArray.from_arrays(columns, names=["text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, keep_first: bool = False, column: str = "lines_left") -> DataFrame:
    """``docs`` with a struct ``column``: the ``text`` left, its lines before (``n_lines``), and those dropped (``n_dropped``)."""
    keep, text_hash = unused_name(docs, "keep"), unused_name(docs, "text_hash")
    bitmaps = keep_bitmaps(docs, min_documents, keep_first).withColumnsRenamed({"keep": keep, "text_hash": text_hash})
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    joined = docs.withColumn(text_hash, F.xxhash64(text)).join(bitmaps, ["doc_id", text_hash], "left")
    apply = F.arrow_udf(apply_bitmaps, "struct<text: string, n_lines: bigint, n_dropped: bigint>")
    return joined.withColumn(column, apply(text, keep)).drop(keep, text_hash)
