"""The text jobs: each applies one operator to whole tables of a folder.

Every job takes the session and the folder of the tables, and returns one row
per document (or page, query, piece) with what the operator found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import (
    alignment, decontaminate, extract, langid, lm, nearest, packing, secrets, sharding, simhash, toxicity,
    vector_graphs, whitening,
)
from shopfloor.llm.common import bucket, read_raw


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which."""
    hits = decontaminate.benchmark_hits(read_raw(spark, tables_dir, "documents"),
                                        read_raw(spark, tables_dir, "benchmark"), window=10)
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near copies."""
    groups = simhash.near_duplicates(read_raw(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled documents."""
    docs = read_raw(spark, tables_dir, "documents").withColumn("held_out", bucket("doc_id", 5) == 0)
    model = langid.train(docs.where(~F.coalesce("held_out", F.lit(True))))
    return langid.predict(docs, model, ["doc_id", "held_out"])


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learned from three quarters of the labelled documents."""
    docs = read_raw(spark, tables_dir, "documents").withColumn("held_out", bucket("doc_id", 4) == 2)
    model = toxicity.train(docs.where(~F.coalesce("held_out", F.lit(True))), read_raw(spark, tables_dir, "labels"))
    return (toxicity.score(docs, model, ["doc_id", "held_out"])
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, by fixed patterns and by a trained tagger."""
    docs = read_raw(spark, tables_dir, "documents")
    return secrets.scan(docs, secrets.train(docs))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract.extract(read_raw(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which training sequence each piece of each document goes to, and where in it."""
    return packing.pack(read_raw(spark, tables_dir, "documents"), capacity=packing.CAPACITY)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size, numbered within each."""
    placed = sharding.with_slots(sharding.assign_shards(read_raw(spark, tables_dir, "documents"), shards=24))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability, learned from four fifths of the documents."""
    return lm.score(read_raw(spark, tables_dir, "documents"), training=bucket("doc_id", 5) != 1)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return nearest.nearest(read_raw(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in each document, and how usual its pairs are."""
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = alignment.align(read_raw(spark, tables_dir, "documents"))
    counted = alignment.with_pair_counts(aligned.withColumn("groups_sha256", groups).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's coordinates along the sixteen strongest components, scaled to variance one."""
    return whitening.whiten(read_raw(spark, tables_dir, "embeddings"), components=16)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near-duplicates each vector has, and the smallest id of its group."""
    return vector_graphs.near_duplicate_vectors(read_raw(spark, tables_dir, "embeddings"), least=0.95)
