"""Student enrollment feed kept current while registrations arrive as a stream.

Registrations are read as an append-only file stream; identities and
status codes are static tables joined to every micro-batch. The stream keeps
no state: it emits (section, user, active-flag) rows into an exactly-once
Parquet file sink, and the current feed is one aggregation over that sink: a
pair is 'active' when any of its rows was. Restarting from the checkpoint neither
loses nor repeats rows: the file source remembers which files it read, and
the file sink commits each micro-batch once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterline.functions import codes, ids
from rosterline.operators import filters
from rosterline.sources import schemas


@dataclass
class StreamPaths:
    """Where the stream keeps its output and its checkpoint."""

    output: str
    checkpoint: str


def registration_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Registrations from a folder of Parquet files, or from a table that is one file."""
    reader = spark.readStream.schema(schemas.REGISTRATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    source = source.rstrip("/")
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")  # a pattern may match a file, a plain path must be a folder


def student_pairs(registrations: DataFrame, identities: DataFrame, statuses: DataFrame) -> DataFrame:
    """(section_id, user_id, active) of counted registrations."""
    counted_codes = filters.counting_status_codes(statuses)
    regs = registrations.where(F.col("rsts_code").isNotNull())
    counted = regs.join(counted_codes, regs["rsts_code"] == counted_codes["code"], "left_semi")
    current = filters.current_identities(identities).select("pidm", "id")
    return counted.join(current, "pidm", "inner").select(
        ids.section_id(F.col("term_code"), F.col("crn")).alias("section_id"),
        F.col("id").alias("user_id"),
        (codes.registration_status(F.col("rsts_code")) == "active").alias("active"),
    )


def start(
    spark: SparkSession,
    source: str,
    identities: DataFrame,
    statuses: DataFrame,
    paths: StreamPaths,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream. With ``available_now`` it processes what has landed and stops."""
    pairs = student_pairs(
        registration_stream(spark, source, max_files_per_trigger), identities, statuses
    )
    writer = (
        pairs.writeStream.format("parquet")
        .outputMode("append")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_feed(spark: SparkSession, output: str) -> DataFrame:
    """The feed as of the last committed micro-batch: one row per (section, user)."""
    emitted = spark.read.parquet(output)
    return emitted.groupBy("section_id", "user_id").agg(F.max("active").alias("active")).select(
        "section_id", "user_id",
        F.when(F.col("active"), F.lit("active")).otherwise(F.lit("deleted")).alias("status"),
    )


def run_to_completion(
    spark: SparkSession, source: str, identities: DataFrame, statuses: DataFrame, paths: StreamPaths,
    *, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every landed file (resuming from the checkpoint) and return the feed."""
    q = start(spark, source, identities, statuses, paths,
              max_files_per_trigger=max_files_per_trigger, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return current_feed(spark, paths.output)
