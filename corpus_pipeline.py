"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept. Between stages the documents are
stored as a Parquet table in the shared scratch folder, so a lost executor costs
no more than the stage that was running.

    spark-submit --py-files geoweave.zip corpus_pipeline.py --tables /data --output /data/sequences
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import decontaminate, packing, quality, repeats, simhash
from geoweave.llm.jobs import GOOD, train_quality_model
from geoweave.sources.tables import read_table
from geoweave.storage import store


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality model rejects.

    Null and empty texts are scored like any others, and repeated rows alike.
    """
    return quality.keep_good(docs, train_quality_model(docs, read_table(spark, tables, "labels")), GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    All texts without words, null ones too, are one group. A repeated row stays once;
    documents without an id all stay.
    """
    return simhash.keep_one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave every passage only in the first document that has it.

    A document may become empty, but none goes. Null texts stay null.
    """
    kept = repeats.remove_repeats(docs, spans_column=None)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark. Null and empty texts hold none."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Give every document its place in a training sequence, with the bytes that stand there.

    A null or empty text takes one token, its end.
    """
    return packing.pack(docs, with_bytes=True)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Take the documents in the folder ``tables`` through all stages."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder with documents, labels and benchmark")
    parser.add_argument("--output", required=True, help="new folder for the packed sequences")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, arguments.tables).write.parquet(arguments.output)
