"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before kept and decides on its own input; only
the last one changes what a row is. ``run`` writes every stage's result below the session's
shared checkpoint folder before the next one reads it.

Every stage lets Spark hand at most ``TEXTS_PER_BATCH`` documents to Python at a time, by the
session's Arrow setting, so that executors with little memory hold few long texts at once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import packing, repeated_text, similar_texts, text_quality, toxicity
from tidemark.llm.common import read_table, stored, tokenizer_file


TEXTS_PER_BATCH = 1000


def in_small_batches(stage: Callable) -> Callable:
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
        if not 0 < int(spark.conf.get(setting)) <= TEXTS_PER_BATCH:
            spark.conf.set(setting, TEXTS_PER_BATCH)
        return stage(spark, docs, folder)

    return run_stage


@in_small_batches
def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < toxicity.THRESHOLD)


@in_small_batches
def of_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model_path = tokenizer_file("piece_bpe_32k.model")
    # Storing the measures beside the texts would save time, but keep a second copy of all texts on disk.
    bands = text_quality.learn_bands(docs, read_table(spark, folder, "labels"), model_path)
    return text_quality.measured(docs, model_path).where(text_quality.accepted(bands)).select(*docs.columns)


@in_small_batches
def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and all without an id."""
    kept = similar_texts.similar_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    with_id = docs.join(stored(kept, "kept-documents"), "doc_id", "left_semi")
    return with_id.unionByName(docs.where("doc_id is null"))


@in_small_batches
def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur earlier; one that has nothing else goes."""
    cut = repeated_text.remove_repeats(docs).where("_kept.text != ''")
    lengths = {"n_chars": F.length("_kept.text").cast("long")} if "n_chars" in docs.columns else {}
    return cut.withColumns({"text": F.col("_kept.text"), **lengths}).select(*docs.columns)


@in_small_batches
def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents and their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", of_good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
