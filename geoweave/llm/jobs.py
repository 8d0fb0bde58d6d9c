"""One job per operator over the landed tables.

Each takes the session and the folder that holds the tables, and covers all of
their rows and whole texts. Models learn from some folds of the documents, and
``held_out`` marks the others, so that results can be judged on texts the model
has not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import (
    clustering,
    decontaminate,
    language,
    language_model,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    token_counts,
    topk,
)
from geoweave.llm.samples import fold
from geoweave.sources.tables import read_table

SHARDS = tuple(f"shard-{i:03d}" for i in range(256))
#: Lowest quality score of a document that is kept.
GOOD = 0.3
#: Most tokens that a document may have for a short context.
SHORT_CONTEXT = 512


def train_quality_model(docs: DataFrame, labels: DataFrame) -> quality.AdditiveModel:
    """The quality model, learned without the labels of fold 0 of 5."""
    return quality.train(docs, labels.where(fold("doc_id", 5) != 0))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """(doc_id, held_out, score, predicted): quality of every document."""
    docs = read_table(spark, tables, "documents")
    scores = quality.with_scores(docs, train_quality_model(docs, read_table(spark, tables, "labels")))
    good = (F.col("score") >= GOOD).cast("int")
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", good.alias("predicted"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """(doc_id, text, removed): every document without the passages that an earlier one has."""
    return repeats.remove_repeats(read_table(spark, tables, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 to 16,384 bytes."""
    return packing.pack(read_table(spark, tables, "documents"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """(doc_id, fingerprint, component_id): the group of near-duplicates of every document."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats passages of ten benchmark words, and of which items."""
    found = decontaminate.benchmark_matches(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    )
    items = F.array_sort(F.array_distinct(F.array_compact("matches.item_id")))
    return found.select(
        "doc_id",
        "n_words",
        decontaminate.hit_words().alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        "matches",
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = read_table(spark, tables, "embeddings")
    return topk.top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the shard of the training set that it belongs to."""
    return sharding.place_on_shards(read_table(spark, tables, "documents"), "doc_id", SHARDS)


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Probability of every document by a language model that has not seen fold 1 of 5."""
    docs = read_table(spark, tables, "documents")
    scores = language_model.score_texts(docs, docs.where(fold("doc_id", 5) != 1))
    return scores.withColumn("held_out", fold("doc_id", 5) == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_language(spark: SparkSession, tables: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, rejected): language of every document."""
    docs = read_table(spark, tables, "documents")
    model = language.train(docs.where(fold("doc_id", 4) != 2))
    return language.with_language(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit): size of every document, and whether a short context is too small for it.

    ``tokenizers`` is the folder with the tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.with_token_counts(read_table(spark, tables, "documents"), file)
    return counts.withColumn("over_limit", F.col("n_tokens") > SHORT_CONTEXT)


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's cluster of 40, with how far it is from the centre and how tight its cluster is."""
    return clustering.with_inertia(*clustering.cluster_vectors(read_table(spark, tables, "embeddings")))
