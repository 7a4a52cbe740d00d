"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes the session, the documents its predecessor kept, and the folder
of the tables, and returns what it keeps.  Stages are written and read again.  A
run that is given a folder finds there what an earlier one has finished, and goes
on from the first stage that is missing.

Missing texts count as empty, repeated rows are kept until near-duplicate removal
leaves one of them, and further columns are passed on as they are.  An empty table
gives no sequences.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import decontaminate, langid, packing, secrets, simhash
from shopfloor.llm.common import read_raw, text_key, without
from shopfloor.sources.sinks import materialize, read_current, replace_table, shared_dir

LEAST_CERTAIN = 0.5  # share of the likelihood a document's language needs


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no text, no letters, or no clear winner."""
    model = langid.train(docs)
    keyed = docs.select("doc_id", "text", text_key().alias("text_key"))
    found = langid.predict(keyed, model, ["doc_id", "text_key"])
    rejected = found.where((F.col("lang_pred") == "und") | (F.col("score") < LEAST_CERTAIN))
    return without(docs, materialize(rejected.select("doc_id", "text_key").distinct()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_per_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.remove_contaminated(docs, read_raw(spark, sf_dir, "benchmark"), window=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return secrets.mask_secrets(docs, secrets.train(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the texts into pieces and pack them into training sequences."""
    return packing.pack(docs, capacity=packing.CAPACITY, with_text=True)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the result is the packed sequences.

    Stages are written to ``folder``, by default a new one in the shared folder.
    """
    folder = folder or f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_raw(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        try:
            docs = read_current(spark, path)
        except AnalysisException:  # not finished yet
            docs = replace_table(stage(spark, docs, sf_dir), path)
    return docs
