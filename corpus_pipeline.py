"""The corpus pipeline: from raw documents to token ids, stage by stage.

Every stage takes ``(spark, docs, root)``, where ``root`` is the folder with the
side tables, and returns a DataFrame.  Each result is written as Parquet in the
shared folder and read again by the next stage, so a lost executor costs one
stage at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, decontamination, repeats, simhash, toxicity
from starmart.session import store


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the sentence model, trained on ``labels``, does not call toxic."""
    return toxicity.clean_documents(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that an earlier one holds already; ``n_chars`` follows."""
    # Without the column that is not read, all uses of the texts need the same columns and share one shuffle.
    left = repeats.remove_repeats(docs.drop("n_chars"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not give away the ``benchmark``."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of what is left, by the tokenizer in ``TOKENIZER_DIR``."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The result of all stages, applied to the ``documents`` below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name)
    return docs
