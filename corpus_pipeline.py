"""From raw documents to packed training sequences, in five written stages.

Each stage takes what the one before it kept. Run it from the command line:

    spark-submit corpus_pipeline.py <folder with documents.parquet and labels.parquet>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import queries
from ratecraft.llm.exact_copies import without_exact_copies
from ratecraft.llm.packing import pack
from ratecraft.llm.passages import without_repeated_passages
from ratecraft.llm.simhash import without_near_copies
from ratecraft.llm.tables import written
from ratecraft.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return without_toxic(docs, labels, docs.where(queries.fold(5) != 0))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of all with the same text."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds out of the texts."""
    cut = without_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences of 4096 tokens."""
    return pack(docs, queries.tokenizer_file("word_bpe_49k.json", None), end_id=2, capacity=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the packed pieces."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus_pipeline").getOrCreate(), sys.argv[1]).groupBy("length").count().orderBy("length").show()
