"""Find benchmark passages inside training documents by winnowing.

Of the hashes of all ``GRAM`` consecutive words, each window of
``span - GRAM + 1`` neighbouring hashes keeps its least one. Two texts that
share ``span`` words share such a window, so they share a kept hash: joining
the kept hashes of documents and benchmark items misses no shared span. Hits
are then extended: every span whose kept hash is also an item's is compared, word
for word, with those of the items. Items shorter than ``span`` are one span
each and are looked up by the hash of all their words. The work on a text grows
in proportion to its length, however much of it matches.

Only DataFrame functions run here. Cases: null text has no words; items without
words match nothing; rows that repeat an ``item_id`` are further texts of that
item, and an item without id counts as hit words only. Documents that repeat a
``doc_id`` share their hits; rows without ``doc_id`` are never contaminated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.corpus import ascii_lower, stored

GRAM = 5
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and all characters beyond ASCII, A to Z lower-cased."""
    return F.array_remove(F.split(F.coalesce(ascii_lower(text), F.lit("")), BETWEEN_WORDS), "")


def gram_at(hashed: Column, i: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(hashed, i + j) for j in range(length)])


def over(last: Column, value) -> Column:
    """``value(i)`` for i from 0 to ``last``; nothing if ``last`` is negative."""
    return F.transform(F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>")), value)


def with_grams(df: DataFrame) -> DataFrame:
    """Adds ``n`` (number of words), ``hashed`` (their hashes) and ``grams`` (hashes of GRAM words)."""
    hashed = df.withColumn("hashed", F.transform("words", lambda w: F.xxhash64(w))).withColumn("n", F.size("hashed"))
    return hashed.withColumn("grams", over(F.col("n") - GRAM, lambda i: gram_at(F.col("hashed"), i, GRAM)))


def window_grams(span: int) -> Column:
    """The least hash of every window of neighbouring ``grams``, one for each span of words."""
    window = span - GRAM + 1
    least = lambda i: F.least(*[F.get("grams", i + j) for j in range(window)])
    return over(F.size("grams") - window, least)


def item_spans(benchmark: DataFrame, span: int) -> DataFrame:
    """``item_id``, ``length`` and ``span_text`` of every distinct span of each item."""
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(span))
    texts = over(F.size("words") - length, lambda i: F.array_join(F.slice("words", i + 1, length), " "))
    return items.select("item_id", length.alias("length"), F.explode(F.array_distinct(texts)).alias("span_text")).distinct()


def item_keys(benchmark: DataFrame, span: int, short: list[int]) -> DataFrame:
    """Distinct ``key`` hashes to look items up by: kept ones, or that of all words of a short item."""
    items = with_grams(benchmark.select(words(F.col("text")).alias("words")))
    whole = F.lit(None)
    for length in short:
        whole = F.when(F.col("n") == length, gram_at(F.col("hashed"), F.lit(0), length)).otherwise(whole)
    keys = F.when(F.col("n") >= span, F.array_distinct(window_grams(span))).otherwise(F.array(whole.cast("bigint")))
    return items.select(F.explode(keys).alias("key")).where(F.col("key").isNotNull()).distinct()


def with_probes(df: DataFrame, span: int, short: list[int]) -> DataFrame:
    """Adds ``probes``: each ``key`` to look up, with the spans it stands for.

    They are ``times`` spans of ``length`` words, the first one from word ``start`` on.
    """
    probe = lambda key, start, times, length: F.struct(
        key.alias("key"), start.alias("start"), times.alias("times"), F.lit(length).alias("length")
    )
    kept = with_grams(df).withColumn("least", window_grams(span))
    changes = lambda i: (i == 0) | (F.get("least", i) != F.get("least", i - 1))
    kept = kept.withColumn("turns", F.filter(over(F.size("least") - 1, lambda i: i), changes))
    next_turn = lambda k: F.coalesce(F.get("turns", k + 1), F.size("least"))
    probes = [F.transform("turns", lambda i, k: probe(F.get("least", i), i, next_turn(k) - i, span))]
    whole = lambda m: lambda i: probe(gram_at(F.col("hashed"), i, m), i, F.lit(1), m)
    probes += [over(F.col("n") - m, whole(m)) for m in short]
    return kept.withColumn("probes", F.concat(*probes))


def spans_at(places: str) -> Column:
    """(start, length, text) of the spans of ``words`` that ``places`` stand for."""
    text = lambda start, length: F.array_join(F.slice("words", start + 1, length), " ")
    span = lambda p: lambda s: F.struct(s.alias("start"), p["length"].alias("length"), text(s, p["length"]).alias("span_text"))
    return F.flatten(F.transform(places, lambda p: F.transform(F.sequence(p["start"], p["start"] + p["times"] - 1), span(p))))


def covered(spans: Column) -> Column:
    """How many words the (start, length) spans cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))

    def add(seen: Column, s: Column) -> Column:
        end = s["start"] + s["length"]
        fresh = F.greatest(end - F.greatest(seen["end"], s["start"]), F.lit(0))
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["n"] + fresh).alias("n"))

    return F.aggregate(F.sort_array(spans), start, add, lambda seen: seen["n"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside a benchmark span) and ``item_ids``."""
    spans = stored(item_spans(benchmark, span), "decontamination")
    short = sorted(r["length"] for r in spans.where(F.col("length") < span).select("length").distinct().collect())
    keys = stored(item_keys(benchmark, span, short), "decontamination")
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))

    probed = with_probes(texts, span, short).select("doc_id", F.col("n").alias("n_words"), "probes")
    probed = stored(probed, "decontamination")
    hits = probed.select("doc_id", F.explode("probes").alias("p")).select("doc_id", "p.*").join(keys, "key")
    hits = hits.groupBy("doc_id").agg(F.collect_list(F.struct("start", "times", "length")).alias("places"))
    hits = stored(hits, "decontamination")

    near = texts.join(hits, "doc_id").select("doc_id", F.explode(spans_at("places")).alias("s"))
    matched = near.select("doc_id", "s.*").join(spans, ["length", "span_text"])
    found = matched.groupBy("doc_id").agg(
        covered(F.collect_set(F.struct("start", "length"))).alias("n_hit"), F.collect_set("item_id").alias("item_ids")
    )
    return probed.join(found, "doc_id", "left").select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast(found.schema["item_ids"].dataType)).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """``docs`` without those that hold a benchmark span."""
    hit = find_benchmark_passages(docs, benchmark, span).where("n_hit > 0")
    return docs.join(hit.select("doc_id").distinct(), "doc_id", "left_anti")
