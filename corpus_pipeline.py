"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept and returns a DataFrame; all but
the last return the columns of ``documents``.  :func:`run` writes every stage's result to the
session's shared folder and reads it back, so no stage is computed twice and a lost executor
costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesledger.llm.documents import read_table
from salesledger.llm.mixing import mix_documents
from salesledger.llm.near_duplicates import drop_near_duplicates
from salesledger.llm.pieces import read_model
from salesledger.llm.pii import mask_personal_data
from salesledger.llm.quality import keep_good_documents
from salesledger.llm.segmentation import encode_documents
from salesledger.workspace import new_run_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return mask_personal_data(docs)


def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the target weights of their sources ask for, shuffled."""
    return mix_documents(docs)


def encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the next best segmentations."""
    return encode_documents(docs, read_model())


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mixture", mixture),
    ("token encoding", encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents", *COLUMNS)
    folder = new_run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
