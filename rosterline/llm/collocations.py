"""Mine phrases whose words occur together more often than chance would have it.

The phrases are counted on a weighted de Bruijn graph. From every word on, the
next ``longest`` words are an edge; only these edges are counted over the whole
corpus. A shorter phrase is a node on their way, and its count is the flow
through it: the weights of all edges that begin with it, plus those of the
shorter ends of pieces that do. A node whose whole flow goes on into a single
longer phrase is compacted into that one.

A phrase can't be more frequent than the word pairs in it. Pairs that occur too
seldom are found first, and edges end inside them as they do at the end of a
piece. The frequent ones are remembered as a bit table of fixed size, in which a
wrong bit costs time but changes no count.

Cases: null text is empty; a null part is named ``und``. Rows that repeat a
document count again, whatever their ids. Empty tables give no phrases. Extra
columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.corpus import map_batches, stored, utf8

# Marks of piece ends become a byte that UTF-8 never uses.
PIECE_END = b"\xff"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SPELLING = bytes.maketrans(PIECE_ENDS + b"\t", PIECE_END * len(PIECE_ENDS) + b" ")
BYTES_AT_ONCE = 1 << 22
SLOT_BITS = 26
BUCKET_BITS = 15  # bits of one bitmap row in Spark
PAIR = np.uint64(0x9E3779B97F4A7C15)


def word_numbers(texts: list[bytes], numbers: dict[bytes, int]) -> np.ndarray:
    """All words in order, by their number in ``numbers``; 0 stands between pieces."""
    data = PIECE_END.join(texts).lower().translate(SPELLING).replace(PIECE_END, b" " + PIECE_END + b" ")
    found, at = [np.zeros(0, np.int64)], 0
    while at < len(data):
        end = data.find(b" ", at + BYTES_AT_ONCE)
        end = len(data) if end < 0 else end
        words = data[at:end].split()
        found.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        at = end
    return np.concatenate(found)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with a bounded size of texts, so that little is held at once."""
    number = np.cumsum(pc.binary_length(batch["text"]).to_numpy().astype(np.int64)) // BYTES_AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]))


def read_parts(batch: pa.RecordBatch) -> tuple[dict[str, np.ndarray], list[bytes], np.ndarray]:
    """Word numbers by part, the words by number, and their hashes."""
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    numbers[PIECE_END]
    texts = defaultdict(list)
    for part, text in zip(batch["part"].to_pylist(), batch["text"].to_pylist()):
        texts[part].append(text)
    parts = {part: word_numbers(members, numbers) for part, members in texts.items()}
    return parts, list(numbers), np.array([xxhash.xxh3_64_intdigest(w) for w in numbers], np.uint64)


def pair_keys(part: str, words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for every two words in a row, within their part, and whether they are in one piece."""
    known = words > 0
    first = hashes[words[:-1]] + np.uint64(xxhash.xxh3_64_intdigest(part))
    return first * PAIR + hashes[words[1:]], known[:-1] & known[1:]


def count_pairs(batch: pa.RecordBatch) -> dict:
    keys, counts = [], []
    for parts, _, hashes in map(read_parts, slices(batch)):
        for part, words in parts.items():
            pairs, joined = pair_keys(part, words, hashes)
            key, n = np.unique(pairs[joined], return_counts=True)
            keys.append(key)
            counts.append(n)
    return {"key": np.concatenate(keys).view(np.int64), "n": np.concatenate(counts)}


def frequent_bits(texts: DataFrame, min_count: int) -> np.ndarray:
    """One bit per slot: whether a pair that falls into it occurs ``min_count`` times. Always 8 MB."""
    counted = map_batches(texts, "key bigint, n bigint", count_pairs).groupBy("key").agg(F.sum("n").alias("n"))
    slot = F.col("key").bitwiseAND((1 << SLOT_BITS) - 1)
    slots = counted.where(F.col("n") >= min_count).select(
        F.shiftright(slot, BUCKET_BITS).alias("bucket"), slot.bitwiseAND((1 << BUCKET_BITS) - 1).alias("bit")
    )
    bits = np.zeros((1 << SLOT_BITS - BUCKET_BITS, 1 << BUCKET_BITS - 3), np.uint8)
    for row in slots.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        bits[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def has_bit(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64((1 << SLOT_BITS) - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def edges_of(words: np.ndarray, goes_on: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct edges, one row of ``longest`` word numbers each (0: ended before), and their weights."""
    at = np.flatnonzero(words)
    padded, onward = np.r_[words, np.zeros(longest, np.int64)], np.r_[goes_on, np.zeros(longest, bool)]
    columns, reaches = [words[at]], np.ones(len(at), bool)
    for k in range(1, longest):
        reaches = reaches & onward[at + k - 1]
        columns.append(np.where(reaches, padded[at + k], 0))
    edges = np.stack(columns, axis=1)
    packed = [edges[:, k] << 32 | (edges[:, k + 1] if k + 1 < longest else 0) for k in range(0, longest, 2)]
    order = np.lexsort(packed)
    new = np.zeros(len(at), bool)
    new[:1] = True
    for column in packed:
        new[1:] |= column[order][1:] != column[order][:-1]
    first = np.flatnonzero(new)
    return edges[order[first]], np.diff(np.r_[first, len(at)])


def graph_edges(texts: DataFrame, bits: np.ndarray, longest: int) -> DataFrame:
    """``part``, ``phrase``, ``size`` and ``n`` of all edges; the one of size 0 counts all words."""
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def step(batch: pa.RecordBatch) -> dict:
        rows = {"part": [], "phrase": [], "size": [], "n": []}
        for parts, vocabulary, hashes in map(read_parts, slices(batch)):
            for part, words in parts.items():
                pairs, joined = pair_keys(part, words, hashes)
                edges, weights = edges_of(words, joined & has_bit(shared.value, pairs), longest)
                rows["phrase"] += ["", *(b" ".join([vocabulary[w] for w in edge if w]).decode() for edge in edges.tolist())]
                rows["size"] += [0, *(edges > 0).sum(axis=1).tolist()]
                rows["n"] += [int((words > 0).sum()), *weights.tolist()]
                rows["part"] += [part] * (len(edges) + 1)
        return rows | {"size": pa.array(rows["size"], pa.int32())}

    found = map_batches(texts, "part string, phrase string, size int, n bigint", step)
    return found.groupBy("part", "phrase", "size").agg(F.sum("n").alias("n"))


def some_words(phrase: str, n: Column) -> Column:
    """The first ``n`` words of a phrase; the last ones if ``n`` is negative."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), n)


def node_flows(edges: DataFrame, min_count: int) -> DataFrame:
    """Count of every phrase that occurs ``min_count`` times: an edge flows through all phrases it begins with."""
    sizes = F.sequence(F.lit(1), F.col("size"))
    begun = F.transform(sizes, lambda k: F.struct(some_words("phrase", k).alias("phrase"), k.alias("size")))
    passed = edges.where("size > 0").select("part", F.explode(begun).alias("node"), "n")
    flows = passed.groupBy("part", "node.phrase", "node.size").agg(F.sum("n").alias("n"))
    return flows.where(F.col("n") >= min_count)


def compacted(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those that only ever occur inside one longer phrase.

    If a longer phrase is as frequent as a part of it, so is every phrase between
    the two. It is enough to look one word to the left and to the right.
    """
    inner = F.array(some_words("phrase", F.col("size") - 1), some_words("phrase", 1 - F.col("size")))
    longer = phrases.where("size > 2").select("part", F.explode(inner).alias("phrase"), F.col("n").alias("onward"))
    onward = longer.groupBy("part", "phrase").agg(F.max("onward").alias("onward"))
    return phrases.join(onward, ["part", "phrase"], "left").where("onward IS NULL OR onward < n").drop("onward")


def scored(phrases: DataFrame, flows: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` with the counts ``l`` and ``r`` of the two sides of the cut that scores lowest.

    The score is 1000 times the count against what chance gives, in exact decimals.
    """
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    cuts = phrases.select("part", "phrase", "size", F.col("n").alias("a"), cut).select(
        "*", some_words("phrase", F.col("cut")).alias("left"), some_words("phrase", F.col("cut") - F.col("size")).alias("right")
    )
    side = lambda name, count: flows.select("part", F.col("phrase").alias(name), F.col("n").alias(count))
    counted = cuts.join(side("left", "l"), ["part", "left"]).join(side("right", "r"), ["part", "right"]).join(totals, "part")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    above, below = F.lit(1000).cast("decimal(4,0)") * (exact("a") * exact("n")), exact("l") * exact("r")
    each = counted.withColumns({"above": above, "below": below}).withColumn("score", F.expr("above div below"))
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("lowest")
    return each.groupBy("part", "phrase", "a", "n").agg(lowest).select("part", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def mine_phrases(docs: DataFrame, part: str = "lang", min_count: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words for every value of the column ``part``.

    Returns part, rank, phrase, a (its count), l and r (those of its two sides), n (all words) and score.
    """
    texts = utf8(docs.select(F.lit(0).alias("doc_id"), "text", F.coalesce(F.col(part), F.lit("und")).alias("part")), "part").drop("doc_id")
    edges = stored(graph_edges(texts, frequent_bits(texts, min_count), longest), "collocations")
    flows = stored(node_flows(edges, min_count), "collocations")
    totals = stored(edges.where("size = 0").select("part", "n"), "collocations")
    found = scored(compacted(flows.where("size > 1")), flows, totals)
    order = Window.partitionBy("part").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("part", "rank", "phrase", "a", "l", "r", "n", "score")
