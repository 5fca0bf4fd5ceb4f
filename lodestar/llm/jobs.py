"""Each operator over the tables of one folder, with the settings used in production."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import (
    decontamination,
    html_text,
    near_dedup,
    packing,
    pii,
    quality,
    sharding,
    token_alignment,
    toxicity,
    url_filter,
    vector_search,
)
from lodestar.sources.tables import read_table

# Host, path and action of the crawl's rules.
URL_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS rules(host, path, action)
"""


def load_tokenizer() -> dict[bytes, int]:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return packing.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def load_piece_model() -> bytes:
    """The sentencepiece model in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        return model.read()


def surrogate_key() -> str:
    """The secret that surrogates depend on: ``SURROGATE_KEY``, or a random one for this run alone."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by the rules, and by its redirect and canonical-link aliases."""
    pages = read_table(spark, folder, "pages")
    return url_filter.judge_urls(pages, spark.sql(URL_RULES), url_filter.page_links(pages))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; one row per piece of a document."""
    tokens = packing.tokenize(read_table(spark, folder, "documents"), load_tokenizer())
    pieces = packing.cut_pieces(tokens)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of near equal bytes."""
    rows = sharding.assign_shards(read_table(spark, folder, "documents"), shards=8)
    return rows.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of three-word shingles overlap by 85 percent or more."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)


def replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by consistent surrogates."""
    return pii.replace_personal_data(read_table(spark, folder, "documents"), surrogate_key())


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that the document holds, reordered or not."""
    return decontamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, read_table(spark, folder, "labels")))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return quality.score_quality(docs, quality.train_quality_model(docs, read_table(spark, folder, "labels")))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokenizer cut every document, and how well their tokens match."""
    docs = read_table(spark, folder, "documents")
    return token_alignment.align_tokenizers(docs, load_tokenizer(), load_piece_model())
