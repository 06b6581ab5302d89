"""From raw documents to packed training sequences, as stages that each read what the one before has written.

``run`` applies all stages to the documents of a folder. Every stage is a
function of (spark, docs, folder) and returns a DataFrame: the documents that
stay, with their columns, and in the end the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import kneser_ney, line_runs, order_minhash, packing, spaced_seeds
from wardbook.llm.frames import read_table, stage
from wardbook.llm.queries import tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out documents that the quality filter rejects."""
    return kneser_ney.good_documents(docs, read_table(spark, folder, "labels"))


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that occur in several documents out of all but the first."""
    kept = line_runs.drop_repeated_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return order_minhash.first_of_groups(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out documents that share passages with the benchmark."""
    return spaced_seeds.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut what is left into token pieces, ids included, and place them in sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality filter", keep_good),
    ("line de-duplication", drop_lines),
    ("near-duplicate documents", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
