"""Turns raw documents into a training corpus.

``STAGES`` lists the stages in order; each takes (spark, docs, folder), where
``folder`` holds the tables that a stage looks things up in, and returns the
documents it keeps.  ``run`` applies them to the folder's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resinbook.llm import decontaminate, personal_data, quality_model, simhash, source_mix
from resinbook.llm.queries import QUALITY_THRESHOLD, table
from resinbook.session import ensure_checkpoint_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that the quality model does not reject."""
    model = quality_model.train(docs, table(spark, folder, "labels"))
    scored = quality_model.score(docs, model, {"row": F.struct(*docs.columns)})
    return scored.filter(F.col("score") >= QUALITY_THRESHOLD).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that repeat no passage of a benchmark item."""
    searched = decontaminate.contamination(docs, table(spark, folder, "benchmark"), window=10,
                                           columns={"row": F.struct(*docs.columns)})
    return searched.filter(F.size("hits") == 0).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind; ``n_chars``, where present, follows the new text."""
    clean = personal_data.redact(docs, personal_data.train(docs))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(kind))
    return clean


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and thins out documents until every source has its target size."""
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"))
    return source_mix.emit_copies(source_mix.mix_sources(rows)).select("row.*")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_targets),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written to the shared checkpoint folder and read again."""
    docs = table(spark, folder, "documents")
    target = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
