"""The corpus operators applied to the tables of a folder, one function per query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm import collocations, decontamination, filter_audit, language_id, line_dedup, mixing, paragraph_dedup, quality, repeated_substrings, simhash, warc
from rosterline.llm.corpus import table
from rosterline.session import new_run_folder

# Registers by length, then language, then source.
MIX_LEVELS = {
    "domain": "CASE WHEN length(text) < 1000 THEN 'note' WHEN length(text) < 8000 THEN 'article' ELSE 'book' END",
    "lang": "lang",
    "source": "source",
}
MIX_WEIGHTS = {"domain": {"note": 1.0, "article": 3.0, "book": 2.0}, "lang": {"en": 2.0}}


def fold(parts: int) -> Column:
    """Fold of a document by its id, to hold some out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it is in."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_distance=3)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents picked to fill half the corpus tokens by register, language and source weights."""
    picked = mixing.mix(table(spark, folder, "documents"), MIX_LEVELS, MIX_WEIGHTS)
    return picked.select("doc_id", F.expr(MIX_LEVELS["domain"]).alias("domain"), "lang", "source", "epoch", mixing.token_count(F.col("text")).alias("tokens"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = decontamination.find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"), span=10)
    items = F.array_join(F.sort_array(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        sha256_hex(items).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(fold(5) != 0)
    scored = quality.score_quality(docs, quality.fit(docs, labels))
    return scored.select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        F.when(F.col("quality_score") >= 0.3, 1).otherwise(0).alias("predicted"),
    )


def language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Learned from two thirds of the documents with a known language."""
    return language_id.fit(docs.where(fold(3) != 1))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document's text."""
    docs = table(spark, folder, "documents")
    found = language_id.identify(docs, language_model(docs))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "language.*")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    left = line_dedup.drop_shared_lines(table(spark, folder, "documents"), min_documents=10)
    return left.select("doc_id", "lines_left.n_lines", "lines_left.n_dropped", sha256_hex(F.col("lines_left.text")).alias("kept_sha256"))


def repeated_substring_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier in the corpus."""
    cut = repeated_substrings.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    numbers = [f"repeats_cut.{n}" for n in ("n_bytes", "n_removed", "n_spans")]
    return cut.select("doc_id", *numbers, F.sha2("repeats_cut.kept", 256).alias("kept_sha256"))


def paragraph_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph that repeats another one at least nearly, and every passage that repeats one word for word.

    Paragraphs are named by their ``line``, passages by ``start`` and ``end``;
    each comes with the first of its cluster.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    passages = paragraph_dedup.repeated_passages(docs).withColumnRenamed("n_passages", "n_paragraphs")
    return paragraph_dedup.repeated_paragraphs(docs).unionByName(passages, allowMissingColumns=True)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """For each language, the 2000 phrases whose words occur together most above chance."""
    found = collocations.mine_phrases(table(spark, folder, "documents"), min_count=100, longest=5, top=2000)
    return found.withColumnRenamed("part", "lang")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as WARC and return what the archives say about it."""
    path = new_run_folder(spark, "archives")
    pages = table(spark, folder, "pages")
    warc.write_archives(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload")), path)
    page = lambda c: F.expr(f"nullif({c}, '')").cast("bigint")
    return warc.read_archives(spark, path, payloads=False).where("last").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes in every order that they could run in, by language."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))
