"""Find paragraphs that repeat, word for word or nearly so, across the corpus.

A paragraph is a line of at least ``MIN_WORDS`` words, seen as its set of
five-word shingles. MinHash signatures are cut into bands, as many as it takes
to bring paragraphs of the wanted similarity together with ``RECALL``
probability. Paragraphs with equal shingles are one node. In each band, nodes
that collide are compared, by exact Jaccard similarity, with the one of them
that collides most often, as the original of many edited copies does; only
bands that fall into several components after that are compared further, across
components. Clusters are the connected components, and
all but the first paragraph of a cluster are marked for removal.

Text copied into a longer line, or broken into other lines, repeats no whole
line. It is found by passages of ``PASSAGE_WORDS`` words, which run across
lines: of the passages that start at ``PASSAGE_STARTS`` words in a row, the one
with the least hash is taken. Any 50 words in a row thus hold a passage that is
taken wherever these words occur, and neighbouring passages leave no gap. Near
the ends of copied text, a passage may be taken in some of the copies only.
Passages repeat word for word only.

Counts and first places are stored per node before they are joined back to
the places, so that a join can split a paragraph or passage that very many
documents hold.

Cases: null and empty texts have no paragraphs. Rows that repeat a ``doc_id``
repeat its paragraphs. Rows without ``doc_id`` are left out. Ties in place go to
the smaller ``doc_id``, then the earlier line or passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.components import connected_components
from rosterline.llm.corpus import map_batches, stored, utf8
from rosterline.llm.repeated_substrings import between, powers, sliding, sums

MIN_WORDS = 16
SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
BAND_ROWS = 4
BANDS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY**BAND_ROWS))
FACTORS = np.random.default_rng(11).integers(0, 1 << 63, (BANDS * BAND_ROWS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = np.arange(1, BAND_ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
COMPARED_AT_ONCE = 16
PASSAGE_WORDS = 26
PASSAGE_STARTS = 25
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def shingles(words: list[bytes]) -> np.ndarray:
    """Distinct hashes of five words in a row."""
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    grams = np.zeros(len(words) - SHINGLE_WORDS + 1, np.uint64)
    for i in range(SHINGLE_WORDS):
        grams = (grams ^ hashed[i : i + len(grams)]) * FACTORS[0]
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def band_hashes(grams: np.ndarray) -> np.ndarray:
    """One hash per band of the MinHash signature."""
    signature = ((grams * FACTORS) ^ (grams >> np.uint64(31))).min(axis=1).reshape(BANDS, BAND_ROWS)
    mixed = ((signature >> np.uint64(7)) * PLACES).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    return (mixed ^ (mixed >> np.uint64(32))) * FACTORS[0]


def paragraph_words(text: bytes) -> Iterator[tuple[int, list[bytes]]]:
    for line, paragraph in enumerate(text.lower().split(b"\n")):
        words = paragraph.split()
        if len(words) >= MIN_WORDS:
            yield line, words


def paragraphs(docs: DataFrame) -> DataFrame:
    """``node`` (hash of the shingles), ``doc_id`` and ``line`` of each paragraph; ``bands`` once per node and batch."""

    def step(batch: pa.RecordBatch) -> dict:
        nodes, ids, lines, bands, seen = [], [], [], [], set()
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            for line, words in paragraph_words(text):
                grams = shingles(words)
                node = xxhash.xxh3_64_intdigest(grams.tobytes())
                bands.append(None if node in seen else band_hashes(grams).view(np.int64))
                seen.add(node)
                nodes.append(node)
                ids.append(doc_id)
                lines.append(line)
        return {
            "node": np.array(nodes, np.uint64).view(np.int64),
            "doc_id": pa.array(ids, pa.int64()),
            "line": pa.array(lines, pa.int32()),
            "bands": pa.array(bands, pa.list_(pa.int64())),
        }

    known = utf8(docs.where(F.col("doc_id").isNotNull()))
    return map_batches(known, "node bigint, doc_id bigint, line int, bands array<bigint>", step)


def colliding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass over sorted (band, node) rows: each further node of a band, with the band's least node."""
    band = centre = latest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        bands, nodes = batch["band"].to_numpy(), batch["node"].to_numpy()
        starts = np.r_[bands[0] != band, bands[1:] != bands[:-1]]
        run = np.cumsum(starts)
        centres = np.r_[centre if centre is not None else 0, nodes[starts]][run]
        before = np.r_[latest if latest is not None else 0, nodes[:-1]]
        more = ~starts & (nodes != before)
        band, centre, latest = bands[-1], centres[-1], nodes[-1]
        yield pa.RecordBatch.from_arrays([pa.array(x[more]) for x in (bands, nodes, centres)], names=["band", "node", "centre"])


def shingles_of(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``node`` and ``grams`` for the paragraphs at ``places`` (``node``, ``doc_id``, ``line``)."""
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("line", "node")).alias("places"))

    def step(batch: pa.RecordBatch) -> dict:
        nodes, grams = [], []
        for text, found in zip(batch["text"].to_pylist(), batch["places"].to_pylist()):
            nodes_at = {p["line"]: p["node"] for p in found}
            for line, words in paragraph_words(text):
                if line in nodes_at:
                    nodes.append(nodes_at[line])
                    grams.append(shingles(words).view(np.int64))
        return {"node": pa.array(nodes, pa.int64()), "grams": pa.array(grams, pa.list_(pa.int64()))}

    found = map_batches(utf8(docs).join(wanted, "doc_id"), "node bigint, grams array<bigint>", step)
    return found.dropDuplicates(["node"])


def links_between_components(band: pd.DataFrame) -> pd.DataFrame:
    """Links of enough similarity between nodes of one band that are still apart."""
    labels = band["root"].to_numpy()
    sizes = band["grams"].map(len).to_numpy()
    _, token = np.unique(np.concatenate(band["grams"].to_list()), return_inverse=True)
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    kinds, counts = np.unique(labels, return_counts=True)
    outside = np.flatnonzero(labels != kinds[counts.argmax()])  # every link across components has an end here
    found = []
    for at in range(0, len(outside), COMPARED_AT_ONCE):
        some = outside[at : at + COMPARED_AT_ONCE]
        has = np.zeros((len(some), token.max() + 1), np.int32)
        for i, node in enumerate(some):
            has[i, token[starts[node] : starts[node] + sizes[node]]] = 1
        shared = np.add.reduceat(has[:, token], starts, axis=1)
        alike = shared >= SIMILARITY * (sizes[some, None] + sizes - shared)
        a, b = np.nonzero(alike & (labels[some, None] != labels))
        found.append(pd.DataFrame({"a": labels[some][a], "b": labels[b]}).drop_duplicates())
    return pd.concat(found).drop_duplicates()


def similar_nodes(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``node`` and ``root`` of all nodes that are linked to others."""
    rows = found.select(F.explode("bands").alias("band"), "node")
    ordered = rows.repartition("band").sortWithinPartitions("band", "node")
    collisions = stored(ordered.mapInArrow(colliding, "band bigint, node bigint, centre bigint"), "paragraphs")

    members = collisions.select("band", "node").union(collisions.select("band", F.col("centre").alias("node"))).distinct()
    places = found.join(members.select("node").distinct(), "node").groupBy("node").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    grams = stored(shingles_of(docs, places.select("node", "first.*")), "paragraphs")

    sizes = members.groupBy("band").agg(F.count("*").alias("size"))
    degrees = members.join(sizes, "band").groupBy("node").agg(F.sum("size").alias("degree"))
    centres = members.join(degrees, "node").groupBy("band").agg(F.max(F.struct("degree", "node"))["node"].alias("b"))
    pairs = members.join(centres, "band").where("node != b").select(F.col("node").alias("a"), "b").distinct()
    sets = pairs.join(grams.toDF("a", "grams_a"), "a").join(grams.toDF("b", "grams_b"), "b")
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    links = sets.where(shared >= SIMILARITY * (F.size("grams_a") + F.size("grams_b") - shared)).select("a", "b")
    roots = connected_components(links)

    labelled = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    together = F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("together")
    apart = labelled.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), together).where("low < high")
    apart = apart.groupBy("together").agg(F.min("band").alias("band"))  # bands with the same nodes need one look
    unsettled = labelled.join(apart.select("band"), "band").join(grams, "node")
    more = stored(unsettled.groupBy("band").applyInPandas(links_between_components, "a bigint, b bigint").distinct(), "paragraphs")
    if more.isEmpty():
        return roots
    return connected_components(roots.toDF("a", "b").union(more))


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """Every paragraph in a cluster of two or more.

    Columns: ``doc_id``, ``line``, the place of the cluster's first paragraph
    (``first_doc_id``, ``first_line``), ``n_paragraphs`` of the cluster, and
    ``removed``, true for all but the first.
    """
    found = stored(paragraphs(docs), "paragraphs")
    nodes = found.groupBy("node").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line")).alias("first"))
    nodes = nodes.join(similar_nodes(docs, found), "node", "left").withColumn("root", F.coalesce("root", "node"))
    clusters = nodes.groupBy("root").agg(F.sum("n").alias("n_paragraphs"), F.min("first").alias("first")).where("n_paragraphs > 1")
    clustered = stored(nodes.select("node", "root").join(clusters, "root").drop("root"), "paragraphs")
    return (
        found.join(clustered, "node")
        .withColumn("removed", F.struct("doc_id", "line") > F.col("first"))
        .select("doc_id", "line", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line").alias("first_line"), "n_paragraphs", "removed")
    )


def text_passages(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each passage taken from a text."""
    data = np.frombuffer(text.lower(), np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[True, IS_SPACE[data], True]))
    starts, ends = edges[::2], edges[1::2]
    if len(starts) < PASSAGE_WORDS:
        return np.zeros(0, np.uint64), starts[:0], ends[:0]
    words = between(sums(data), starts, ends)
    total = np.r_[np.zeros(1, np.uint64), np.cumsum(words * powers(len(words) + 1)[0][: len(words)], dtype=np.uint64)]
    at = np.arange(len(words) - PASSAGE_WORDS + 1)
    hashes = between(total, at, at + PASSAGE_WORDS)
    width = min(PASSAGE_STARTS, len(hashes))
    edge = np.zeros(width - 1, np.uint64)
    taken = np.flatnonzero(hashes == sliding(np.maximum, np.r_[edge, sliding(np.minimum, hashes, width), edge], width))
    return hashes[taken], starts[taken], ends[taken + PASSAGE_WORDS - 1]


def passages(docs: DataFrame) -> DataFrame:
    """``node`` (hash of the words), ``doc_id``, ``start`` and ``end`` (bytes) of each passage."""

    def step(batch: pa.RecordBatch) -> dict:
        found = [text_passages(t) for t in batch["text"].to_pylist()]
        node, start, end = (np.concatenate([f[i] for f in found]) for i in range(3))
        return {
            "node": node.view(np.int64),
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(f[0]) for f in found]),
            "start": start.astype(np.int32),
            "end": end.astype(np.int32),
        }

    known = utf8(docs.where(F.col("doc_id").isNotNull()))
    return map_batches(known, "node bigint, doc_id bigint, start int, end int", step)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every passage that occurs twice or more, wherever lines break.

    Columns: ``doc_id``, ``start`` and ``end`` (bytes of the text; passages may
    overlap), the place of the first such passage (``first_doc_id``,
    ``first_start``), ``n_passages`` with these words, and ``removed``, true for
    all but the first.
    """
    found = stored(passages(docs), "passages")
    same = found.groupBy("node").agg(F.count("*").alias("n_passages"), F.min(F.struct("doc_id", "start")).alias("first"))
    repeated = stored(same.where("n_passages > 1"), "passages")
    return (
        found.join(repeated, "node")
        .withColumn("removed", F.struct("doc_id", "start") > F.col("first"))
        .select("doc_id", "start", "end", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"), "n_passages", "removed")
    )
