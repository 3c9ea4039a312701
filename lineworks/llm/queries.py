"""Corpus preparation reports over the tables of a dataset folder.

Every function takes a session and the folder, works on whole tables and
returns one row for each document, page or query, small enough to compare
from run to run: counts, digests and ids instead of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm import mixing, secrets, warc
from lineworks.llm.decontaminate import find_items
from lineworks.llm.exact_copies import exact_copies
from lineworks.llm.near_duplicates import near_duplicate_groups
from lineworks.llm.neighbors import top_inner_products
from lineworks.llm.page_text import main_text, train_page_model
from lineworks.llm.quality import train_quality_model
from lineworks.llm.repeats import remove_repeats
from lineworks.llm.tables import stored, table
from lineworks.session import scratch_path

# Weights at the start and at the end of training, dealt to the sources in
# turn. On average they weigh 3, 1 and 2: the first fade, the second grow.
CURRICULUM = [(4.5, 1.5), (0.5, 1.5), (2.0, 2.0)]
MIX_SHARE = 1.5
MAX_REPEATS = 2
KEEP_SCORE = 0.7
NEIGHBORS = 20


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are for testing only."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def mix_by_weight(spark: SparkSession, folder: str) -> DataFrame:
    """What each document contributes to a training mix of weighted sources, and when."""
    docs = table(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    plan = mixing.plan_mix(docs, F.col("words"), mixing.cyclic_schedules(docs, CURRICULUM),
                           MIX_SHARE, MAX_REPEATS)
    return plan.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"),
        F.get("mix.positions", F.lit(0)).alias("training_position")).orderBy(
        "training_position", "doc_id")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    model = train_quality_model(docs, labels)
    scored = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias(
        "held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors with the largest inner products, for every twentieth vector.

    Components are rounded down to 64ths, so scores are whole numbers.
    """
    given = table(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"),
        F.transform("embedding", lambda x: x.cast("double")).alias("embedding"))
    finite = given.where(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (
        F.abs(x) == float("inf"))))
    vectors = finite.select("id", F.transform("embedding", lambda x: F.floor(64 * x)).alias(
        "vector"), (F.col("id") % 20 == 0).alias("asking"))
    found = top_inner_products(vectors, NEIGHBORS)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without the passages that occur elsewhere too."""
    return remove_repeats(table(spark, folder, "documents")).drop("kept")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents by groups of near-duplicates."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    archives = stored(warc.write_archives(
        table(spark, folder, "pages"), scratch_path(spark, "archives")), "archive-list")
    return warc.read_archives(archives).drop("payload")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document: how many of each kind, and where."""
    found = secrets.find_secrets(table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        rank = secrets.KINDS.index(kind)
        return F.size(F.filter("plain", lambda s: s["rank"] == rank)).cast("long")

    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secrets.span_list(F.col("plain")), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article on each page, without what surrounds it."""
    pages = table(spark, folder, "pages")
    texts = pages.select("page_id", "url", main_text(
        train_page_model(pages), F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with the number of edits between them."""
    return find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents by groups of identical texts; the newest, that with the largest id, stays."""
    return exact_copies(table(spark, folder, "documents"), keep_largest=True)
