"""Quality and toxicity: held-out accuracy, and texts that hold nothing."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm import quality, toxicity
from lodestar.sources.tables import read_table


def _auc(score, label):
    values, where = np.unique(score, return_inverse=True)
    counts = np.bincount(where)
    rank = (np.cumsum(counts) - (counts - 1) / 2)[where]
    good = label == 1
    return (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    return read_table(spark, folder, "documents"), read_table(spark, folder, "labels")


def _held_out(rows, labels, column):
    found = rows.where("held_out").join(labels, "doc_id").select("score", column).toPandas()
    return _auc(found["score"].to_numpy(), found[column].to_numpy())


def test_quality_separates_held_out_documents(tables):
    docs, labels = tables
    rows = quality.score_quality(docs, quality.train_quality_model(docs, labels))
    assert rows.count() == docs.count()
    assert _held_out(rows, labels, "quality") > 0.97


def test_toxicity_separates_held_out_documents(tables):
    docs, labels = tables
    rows = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels))
    assert _held_out(rows, labels, "toxic") > 0.9


def test_models_without_labels_score_everything(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "some words"), (None, "x" * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for train, score in ((quality.train_quality_model, quality.score_quality), (toxicity.train_toxicity_model, toxicity.score_toxicity)):
        rows = score(docs, train(docs, labels)).collect()
        assert len(rows) == 4
        assert all(0 <= r.score <= 1 for r in rows)


def test_quality_filter_keeps_all_columns(spark, tables):
    docs, labels = tables
    model = quality.train_quality_model(docs, labels)
    kept = quality.keep_good_documents(docs.withColumn("score", F.lit("own")), model)
    assert kept.columns == [*docs.columns, "score"]
    good = quality.score_quality(docs, model).where("predicted = 1").count()
    assert kept.count() == good < docs.count()


# Disguised words made up for the test.
@pytest.mark.parametrize("written", ["1d10t", "i d i o t", "i  d  i  o  t", "i d 1 0 t", "i.d.i.o.t", "idiooooot", "1DI0T"])
def test_decoder_restores_disguised_words(written):
    decoder = _decoder()
    assert decoder.restore(f"you {written} said").lower() == "you idiot said"
    assert decoder.restore("the other lot, said it") == "the other lot, said it"


def test_decoder_finds_words_in_spaced_sentences():
    decoder = _decoder()
    assert decoder.restore("a i d i o t") == "a idiot"
    sentence = "the other idiot said it to them " * 20
    assert decoder.restore(" ".join(sentence.replace(" ", ""))).split() == sentence.split()
    assert decoder.restore("1d10t" * 100) == "idiot" * 100


def _decoder():
    counts = np.zeros(toxicity.BUCKETS)
    for text in ["you idiot said the other idiot to them", "the old lot is ill and dull", "it is a riot", "a idiot"] * 20:
        for buckets in toxicity.ngram_buckets(toxicity._codes(text)):
            np.add.at(counts, buckets, 1)
    return toxicity.Decoder(counts)
