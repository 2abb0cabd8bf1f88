"""The corpus preparation pipeline: from a table of documents to packed training sequences.

Each stage takes (spark, docs, tables) and returns a DataFrame, which is
written to the shared folder and read back as the next stage's ``docs``.  All
but the last keep the columns of ``documents``.  Stages can also be run and
inspected one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listpanel.llm.decontaminate import remove_benchmark_text
from listpanel.llm.line_dedup import remove_repeated_passages
from listpanel.llm.packing import pack_documents
from listpanel.llm.quality import keep_good, with_quality
from listpanel.llm.similarity import keep_one_of_each
from listpanel.llm.tokens import tokenizer_path
from listpanel.session import work_path
from listpanel.sources.tables import table_path

MOST_REMOVED = 0.5


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that break no quality rule.

    One of the rules asks for frequent words of English, French, German or
    Spanish, so texts in other languages go.
    """
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that earlier documents hold.

    A document that consists mostly of such passages would leave scraps, so it
    goes whole if it loses more than ``MOST_REMOVED`` of its bytes.  What is left
    of the others must still meet the quality rules.
    """
    cut = with_quality(remove_repeated_passages(docs, removed="removed bytes"), out="quality left")
    removed, left = F.col("removed bytes"), F.octet_length("text")
    good = (removed == 0) | ((removed <= MOST_REMOVED * (removed + left)) & F.col("quality left.kept"))
    return cut.where(good).drop("removed bytes", "quality left")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 on five-word shingles."""
    return keep_one_of_each(docs, shingle=5, percent=80)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that hold benchmark text."""
    return remove_benchmark_text(docs, spark.read.parquet(table_path(tables, "benchmark")))


def packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Run all stages over ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    folder = work_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
