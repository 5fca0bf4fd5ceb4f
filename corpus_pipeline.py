"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), where ``folder`` holds the labels and the benchmark, and
works on all documents that the stage before it kept.  ``run`` stores every stage's result as
Parquet in the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.llm import decontamination, near_dedup, packing, pii, quality
from lodestar.llm.jobs import load_tokenizer, surrogate_key
from lodestar.session import materialize
from lodestar.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good_documents(docs, quality.train_quality_model(docs, read_table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.keep_one_of_each(docs, width=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by surrogates."""
    return pii.replace_personal_data(docs, surrogate_key())


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into token sequences of equal length."""
    return packing.join_pieces(packing.cut_pieces(packing.tokenize(docs, load_tokenizer())))


STAGES = [
    ("quality", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
