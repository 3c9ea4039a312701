"""A text corpus made ready for training, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps.
What a stage returns is written as Parquet and read again as the input of the
next. All stages but the last return the columns they were given; the last
returns the training mix, in which a document can occur more than once, with
the position of each copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm import mixing
from lineworks.llm.decontaminate import find_items
from lineworks.llm.near_duplicates import near_duplicate_groups
from lineworks.llm.quality import train_quality_model
from lineworks.llm.queries import CURRICULUM, KEEP_SCORE, MAX_REPEATS, MIX_SHARE, held_out
from lineworks.llm.secrets import mask_secrets
from lineworks.llm.tables import free_name, stored, table
from lineworks.operators.joins import join_small

def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return docs.where(train_quality_model(docs, labels).score(F.col("text")) >= KEEP_SCORE)


def with_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key in a new column, and its name.

    Ids can be missing, or repeated with the same or another text. The key is a
    hash of id and text, so equal rows share it, and nothing has to be stored.
    """
    name = free_name(docs, "row_key")
    return docs.withColumn(name, F.xxhash64("doc_id", "text")), name


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, one with the smallest id.

    Of rows with the same id and text, one stays, with or without a text.
    """
    keyed, key = with_keys(docs)
    groups = near_duplicate_groups(keyed.select(F.col(key).alias("doc_id"), "text")).select(
        F.col("doc_id").alias("key"), "component_id").distinct()
    ids = keyed.select(F.col(key).alias("key"), "doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "key"))
    kept = groups.join(ids, "key").groupBy("component_id").agg(first.alias("first"))
    return keyed.join(kept.select(F.col("first.key").alias(key)), key, "left_semi").dropDuplicates(
        [key, "doc_id", "text"]).select(docs.columns)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    keyed, key = with_keys(docs)
    found = find_items(keyed.select(F.col(key).alias("doc_id"), "text"),
                       table(spark, folder, "benchmark")).select(F.col("doc_id").alias(key))
    # Few documents hold an item, so the others can mostly stay where they are.
    return join_small(keyed, stored(found.distinct(), "leaks"), key, "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; documents without any stay as they are."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(
        docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix of the sources, in training order."""
    return mixing.mix_documents(docs, mixing.word_count(F.col("text")),
                                mixing.cyclic_schedules(docs, CURRICULUM), MIX_SHARE, MAX_REPEATS)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmarks),
    ("secret scan", hide_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of a dataset folder through all stages."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
