"""Each operator over the whole tables of a folder, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import (
    bitplanes, bpe_counts, context_mixing, kneser_ney, line_runs, order_minhash, packing, sign_hashing, spaced_seeds,
    turn_repair, whitening, window_tiers,
)
from wardbook.llm.frames import read_table
from wardbook.session import scratch_folder


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What line de-duplication leaves of every document."""
    return line_runs.line_digests(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token id files and read back."""
    return bitplanes.token_file_digests(read_table(spark, folder, "documents"), scratch_folder(spark, "token-files"),
                                        tokenizer_file("word_bpe_49k.json"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 1,024."""
    return bpe_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model that learns from nine tenths of them."""
    return context_mixing.score_documents(read_table(spark, folder, "documents"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document and whether the quality filter keeps it."""
    return kneser_ney.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return order_minhash.near_duplicates(read_table(spark, folder, "documents"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with the benchmark."""
    return spaced_seeds.find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return sign_hashing.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 32 strongest components, scaled to unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def tiered_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in training windows of 256 to 2,048 tokens."""
    packed = window_tiers.pack_in_tiers(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Faults of every stored conversation and its cheapest repair."""
    return turn_repair.repair_reports(turn_repair.repair_turns(read_table(spark, folder, "conversations")))
