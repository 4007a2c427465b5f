"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Links are found with a hierarchical index over fingerprints in Gray order.
The topmost nodes are masked bit patterns: 64 bits are cut into
``max_distance + 2`` blocks, and as ``max_distance`` changed bits leave two
blocks alone, linked fingerprints share a node for some pair of blocks. These
nodes are dealt out over the cluster. Below each, fingerprints are sorted by
Gray rank, which puts similar patterns side by side, and cut into groups whose
common bits are factored into upper nodes. A search adds up the differences on
its way down and leaves out a whole group once they exceed the limit. One index
holds all nodes of a task's batch. Each node returns links that span its members,
not all pairs.

Cases: null, empty or wordless text has fingerprint zero, linked like any
other. Equal fingerprints are one entry of the index. Rows without a
``doc_id`` get a component of their own number (null) unless linked to others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.components import connected_components
from rosterline.llm.corpus import map_batches, stored, utf8

SEED = 42
FANOUT = 16
QUERIES_AT_ONCE = 4096
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """A bit is set if it is set in over half of the XXH64 hashes of the word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in spans], np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[at : at + SHINGLES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(hashes))
    return int.from_bytes(bits.tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint as a signed 64-bit number."""

    def step(batch: pa.RecordBatch) -> dict:
        codes = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
        return {"doc_id": batch["doc_id"], "code": codes.view(np.int64)}

    return map_batches(utf8(docs), "doc_id bigint, code bigint", step)


def block_pair_masks(max_distance: int) -> list[int]:
    """Masks of every pair of the ``max_distance + 2`` blocks that 64 bits are cut into."""
    edges = np.linspace(0, 64, max_distance + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the binary reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def index_levels(codes: np.ndarray, node: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """(mask, pattern, first, last) of each level from the top, for codes sorted by topmost node and Gray rank.

    A mask has the bits common to a group but not to its parent; ``first`` and
    ``last`` are the numbers of the topmost nodes that the group reaches over.
    """
    ones = ~np.uint64(0)
    levels, all_and, all_or, first, last = [(np.full(len(codes), ones), codes, node, node)], codes, codes, node, node
    while len(all_and) > 1:
        starts = np.arange(0, len(all_and), FANOUT)
        all_and = np.bitwise_and.reduceat(all_and, starts)
        all_or = np.bitwise_or.reduceat(all_or, starts)
        first, last = first[starts], np.maximum.reduceat(last, starts)
        levels.append((~(all_and ^ all_or), all_and, first, last))
    levels.reverse()
    factored = [levels[0]]
    for (above, *_), (mask, *rest) in zip(levels, levels[1:]):
        factored.append((mask & ~above[np.arange(len(mask)) // FANOUT], *rest))
    return factored


def search(levels: list[tuple[np.ndarray, ...]], queries: np.ndarray, at: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, entry) numbers of all pairs at most ``limit`` bits apart within one topmost node; ``at`` has those of the queries."""
    query = np.arange(len(queries))
    group = np.zeros(len(queries), np.int64)
    apart = np.zeros(len(queries), np.int64)
    for depth, (mask, pattern, first, last) in enumerate(levels):
        if depth:
            children = group[:, None] * FANOUT + np.arange(FANOUT)
            there = children < len(mask)
            query, apart = np.repeat(query, FANOUT)[there.ravel()], np.repeat(apart, FANOUT)[there.ravel()]
            group = children[there]
            inside = (first[group] <= at[query]) & (at[query] <= last[group])
            query, group, apart = query[inside], group[inside], apart[inside]
        apart = apart + np.bitwise_count((queries[query] ^ pattern[group]) & mask[group])
        near = apart <= limit
        query, group, apart = query[near], group[near], apart[near]
    return query, group


def unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of each pair (a, b); every member's root is the least of its group."""
    while True:
        x, y = roots[a], roots[b]
        differ = x != y
        if not differ.any():
            return roots
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def link_nodes(node: np.ndarray, codes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links inside each topmost node; rows are sorted by node and Gray rank."""
    same = node[1:] == node[:-1]
    shared = np.r_[same, False] | np.r_[False, same]  # what is alone in its node has no link there
    node, codes = node[shared], codes[shared]
    levels, roots = index_levels(codes, node), np.arange(len(codes))
    for at in range(0, len(codes), QUERIES_AT_ONCE):
        asked = slice(at, at + QUERIES_AT_ONCE)
        query, entry = search(levels, codes[asked], node[asked], limit)
        roots = unite(roots, query + at, entry)
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    return codes[linked], codes[roots[linked]]


def fingerprint_links(codes: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``code`` values at most ``max_distance`` bits apart."""
    masks = [m - (1 << 64) if m >> 63 else m for m in block_pair_masks(max_distance)]
    filed = codes.select("code", F.posexplode(F.array(*[F.lit(m) for m in masks]))).select(
        "code", F.col("pos").alias("level"), F.col("code").bitwiseAND(F.col("col")).alias("pattern")
    )
    ordered = filed.repartition("level", "pattern").sortWithinPartitions("level", "pattern")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows = np.zeros((3, 0), np.int64)  # rows of the last node seen, which may go on
        for batch in batches:
            rows = np.hstack([open_rows, np.stack([batch[c].to_numpy().astype(np.int64) for c in ("level", "pattern", "code")])])
            if not rows.shape[1]:
                continue
            ends = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
            cut = ends[-1] + 1 if len(ends) else 0
            if cut:
                yield links(rows[:, :cut])
            open_rows = rows[:, cut:]
        if open_rows.shape[1]:
            yield links(open_rows)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        node = np.cumsum(np.r_[0, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])
        codes = rows[2].view(np.uint64)
        order = np.lexsort((gray_rank(codes), node))
        a, b = link_nodes(node[order], codes[order], max_distance)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return ordered.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the least ``doc_id`` reachable over links of at most
    ``max_distance`` differing bits.
    """
    codes = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = stored(codes.groupBy("code").agg(F.min("doc_id").alias("least_id")), "simhash")
    roots = connected_components(fingerprint_links(distinct, max_distance)).select(F.col("node").alias("code"), "root")
    members = distinct.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    least = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = members.join(least, "root").select("code", "component_id")
    digits = F.lower(F.lpad(F.hex("code"), 16, "0"))
    return codes.join(named, "code").select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` without documents that have a near duplicate of smaller ``doc_id`` in their group."""
    found = near_duplicates(docs, shingle_words, max_distance)
    return docs.join(found.where("doc_id > component_id").select("doc_id"), "doc_id", "left_anti")
