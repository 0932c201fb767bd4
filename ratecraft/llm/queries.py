"""Named jobs over a folder of tables: each applies one text operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import byte_bpe, context_tree, embeddings, exact_copies, licenses, packing, passages, periodic_runs, quality, simhash, spelling, toxicity, url_rules


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(n: int) -> Column:
    """Which of ``n`` folds a document belongs to; fold 0 is held out from learning."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % n


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality; predicted good from 0.3."""
    docs = _table(spark, folder, "documents")
    return _judged(quality.score_quality(docs, _table(spark, folder, "labels"), docs.where(fold(5) != 0)), 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic; predicted toxic from 0.5."""
    docs = _table(spark, folder, "documents")
    return _judged(toxicity.score_toxicity(docs, _table(spark, folder, "labels"), docs.where(fold(5) != 0)), 0.5)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and its group of near copies."""
    return simhash.near_copies(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)


def byte_bpe_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of each document's byte-level tokens, and the digest of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    ids = byte_bpe.encoded(_table(spark, folder, "documents"), ranks)
    return ids.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoded("ids", ranks), 256).alias("decoded_sha256"),
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    return exact_copies.exact_copies(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers), end_id=2, capacity=4096)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each document under a context-tree model, next to a word-frequency baseline."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (fold(10) != 0).alias("train"))
    scores = context_tree.text_scores(docs)
    return scores.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of the same label with a cosine of at least 0.98."""
    return embeddings.vector_links(_table(spark, folder, "embeddings"), min_cosine=0.98)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the address rules allow or block."""
    return url_rules.url_verdicts(_table(spark, folder, "pages"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that a document shares with an earlier one."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


#: Notices that are counted and placed, and the licences they name.
COUNTED_NOTICES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences each document names, where the three commonest notices stand, and how far use is restricted."""
    found = licenses.scan_licenses(_table(spark, folder, "documents"))
    counted = F.filter("notices", lambda notice: notice["phrase"].isin(*COUNTED_NOTICES))
    names = F.create_map(*[F.lit(x) for pair in COUNTED_NOTICES.items() for x in pair])
    return found.withColumn("counted", counted).select(
        "doc_id", "n_words", F.size("counted").cast("bigint").alias("n_base"),
        F.array_min("counted.word").alias("first_word"), F.array_max("counted.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("counted.phrase", lambda phrase: names[phrase]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), F.col("restriction").alias("score"),
    )


def spelling_variant_groups(docs: DataFrame) -> DataFrame:
    """Words of the documents with the more common word each is a variant of."""
    return spelling.spelling_variants(docs)


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each document, its longest one, and digests of all runs and of what is left without them."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length"), (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
