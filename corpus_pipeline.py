"""From raw documents to a training mix, stage by stage.

Every stage takes (spark, docs, folder), works on all that the one before it
kept, and returns documents; ``run`` writes each result to shared storage and
hands the files to the next stage. ``folder`` holds the benchmark table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm import decontamination, jobs, language_id, line_dedup, mixing, simhash
from rosterline.llm.corpus import stored, table, unused_name


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts in none of the corpus languages go."""
    return language_id.drop_unidentified(docs, jobs.language_model(docs))


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that ten or more documents share stay only where they occur first, so that one copy of each text is left."""
    lines = unused_name(docs, "lines")
    left = line_dedup.drop_shared_lines(docs, min_documents=10, keep_first=True, column=lines)
    text = F.when(F.col("text").isNotNull(), F.col(f"{lines}.text"))
    changed = left.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint"))
    return changed.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_distance=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"), span=10)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents picked to reach the target weights of registers, languages and sources."""
    return mixing.mix(docs, jobs.MIX_LEVELS, jobs.MIX_WEIGHTS)


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", without_shared_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("source_mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
