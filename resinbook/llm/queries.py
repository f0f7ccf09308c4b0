"""The operators applied to a folder of tables, with their production parameters."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resinbook.llm import (
    decontaminate,
    hard_negatives,
    personal_data,
    quality_model,
    quality_rules,
    ranked_search,
    repeated_passages,
    setsketch,
    simhash,
    source_mix,
    suffix_tree,
    token_counts,
    web_archive,
)
from resinbook.session import ensure_checkpoint_dir, materialize


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near copies."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = table(spark, folder, "documents")
    # Written once: the sizes are needed for sums, places and the result.
    sized = materialize(docs.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size")))
    mixed = source_mix.sample_sized(sized)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


#: Documents that score below this are of low quality.
QUALITY_THRESHOLD = 0.3


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, by a model trained outside the held-out fold."""
    docs = table(spark, folder, "documents")
    model = quality_model.train(docs, table(spark, folder, "labels"))
    scored = quality_model.score(docs, model, {"doc_id": F.col("doc_id"),
                                               "held_out": quality_model.held_out(F.col("doc_id"))})
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = table(spark, folder, "documents")
    found = personal_data.personal_spans(docs, personal_data.train(docs))
    kinds = F.array(*[F.lit(k) for k in personal_data.KINDS])

    def digest(spans):
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("order"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in personal_data.KINDS], F.sha2(digest(F.col("base_spans")), 256).alias("base_sha256"),
                        digest(F.concat("base_spans", "added_spans")).alias("spans"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return quality_rules.judge(table(spark, folder, "documents"), table(spark, folder, "labels"))


def sentence_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its sentences, in the vocabulary that TOKENIZER_DIR holds."""
    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_counts.section_tokens(table(spark, folder, "documents"), ranks)


def converted_pages(archives: DataFrame) -> DataFrame:
    """Converts ARC archives of pages, whose addresses end in ``#`` and the page's
    id, to WARC and reports every page's record.  Of equal pages the one with
    the largest id holds the content."""

    def page(url: str):
        return F.regexp_extract(url, "#(-?[0-9]+)$", 1).try_cast("long")

    path = f"{ensure_checkpoint_dir(archives.sparkSession).rstrip('/')}/warc-{uuid.uuid4().hex}"
    found = web_archive.convert(archives, path, rank=page("url"))
    return found.select(page("url").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
                        "record_type", page("original_url").alias("refers_to"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, by a model of four fifths of the documents."""
    outside = quality_model.held_out(F.col("doc_id"), folds=5, fold=1)
    scored = suffix_tree.score(table(spark, folder, "documents"), training=~outside)
    return scored.select("doc_id", (~F.col("in_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages of 200 bytes that occur twice."""
    found = repeated_passages.remove_repeats(table(spark, folder, "documents"), window=200)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, for each of its nearest vectors of the same label."""
    number, label = F.col("vec_id"), F.col("label")
    rows = table(spark, folder, "embeddings").select(
        number.alias("id"), F.when(number % 7 == 0, (label + 1) % 10).otherwise(label).alias("label"), "embedding")
    return hard_negatives.mine(rows, F.col("id") % 100 == 0, vector="embedding", positives=5, negatives=10,
                               least=30, most=90, scale=256.0)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit every benchmark item best."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/index-{uuid.uuid4().hex}"
    index = ranked_search.build_index(table(spark, folder, "documents"), path)
    return ranked_search.search(index, table(spark, folder, "benchmark"), k=10)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of documents that share 85% of their shingles, and whether it is the one to keep."""
    found = setsketch.near_duplicates(table(spark, folder, "documents"), shingle_words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
