"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on all documents that the one before it kept, and what it
returns is stored before the next one starts.  All stages but the last return
the columns they were given, whatever their names, and change nothing but
``text`` and ``n_chars``.

Documents without text are rejected by the quality rules; those without a
language are compared with each other.  Of repeated rows one stays, and
documents without an id are all kept.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regloom.llm.packing import pack_documents, word_tokenizer
from regloom.llm.privacy import mask_personal_data
from regloom.llm.quality import judge_quality
from regloom.llm.simhash import drop_near_duplicates
from regloom.session import materialize


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with column names that no operator uses itself, and the new name of each column."""
    names = {name: f"document_column_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    numbered, names = _numbered(docs)
    judged = judge_quality(numbered, names["text"], names["lang"])
    return judged.where("kept").select(*names.values()).toDF(*names)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    numbered, names = _numbered(docs)
    return drop_near_duplicates(numbered, names["doc_id"], names["text"]).toDF(*names)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts and count their characters anew."""
    return mask_personal_data(docs).selectExpr(
        *(f"bigint(length(text)) as {c}" if c == "n_chars" else c for c in docs.columns)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their ids into sequences."""
    return pack_documents(docs, word_tokenizer(), with_ids=True)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", mask_private_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
