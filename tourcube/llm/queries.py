"""Queries that run each operator with default settings on the tables in an input directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcube.llm import frames
from tourcube.llm.decontamination import find_leaks, split_question_answer
from tourcube.llm.language_model import score_texts, train_language_model
from tourcube.llm.licences import scan_licences
from tourcube.llm.near_duplicates import cluster_near_duplicates
from tourcube.llm.pieces import encode_texts
from tourcube.llm.quality import score_quality
from tourcube.llm.sharding import assign_shards
from tourcube.llm.token_counts import count_tokens
from tourcube.llm.toxicity import score_toxicity, train_toxicity_model
from tourcube.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table and split its items into questions and answers."""
    return split_question_answer(read_table(spark, data_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and its overlap."""
    leaks = find_leaks(
        _read_documents(spark, data_dir), read_benchmark_items(spark, data_dir)
    )
    return leaks.drop("text_hash")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return cluster_near_duplicates(_read_documents(spark, data_dir)).drop("text_hash")


def token_counts(
    spark: SparkSession, data_dir: str, limit: int = 1024, cache: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, flagging those over `limit` tokens."""
    counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER), cache
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cached")


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's size, checksum and shard assignment, balanced by row count."""
    text = frames.sanitise_text().cast("binary")
    entries = _read_documents(spark, data_dir).select(
        frames.doc_id(),
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    # With bounded loads, the key alone does not determine a row's shard after a shard is added.
    return assign_shards(entries, shards).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's spam probability, then its toxicity conditioned on that."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").withColumn(
        "spam", F.col("quality") == 0
    )
    scores = score_toxicity(docs, train_toxicity_model(docs, labels, ["spam", "toxic"]))
    return scores.select("doc_id", "toxic", "toxic_score", "spam_score")


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return encode_texts(
        _read_documents(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the known licences that each document reproduces or declares."""
    return scan_licences(_read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and its base rule and outlier check results."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = score_quality(_read_documents(spark, data_dir))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on a 6/7 split."""
    docs = _read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(
        2
    )
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
