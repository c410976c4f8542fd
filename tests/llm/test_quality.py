"""Tests for training the quality classifier and evaluating it on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, max_by, when

from roadledger.llm import convnet, queries
from roadledger.llm.defaults import train_default_quality_model
from roadledger.llm.quality import (
    MIN_QUALITY_SCORE,
    drop_low_quality_documents,
    fit_quality_model,
    is_held_out,
    score_quality,
)
from roadledger.llm.tables import read_documents, read_labels
from roadledger.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    with_conflicting_columns,
)
from tests.support.results import collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark, city):
    return train_default_quality_model(spark, city)


@pytest.fixture(scope="module")
def good_and_bad(spark, city):
    labelled_df = read_documents(spark, city).join(read_labels(spark, city), "doc_id")
    longest_df = labelled_df.groupBy("quality").agg(max_by("text", "n_chars"))
    return [text for _, text in reversed(collect_sorted_rows(longest_df))]


def test_predicts_held_out_labels(spark, city):
    scored_df = queries.document_quality(spark, city)
    assert (
        scored_df.filter("score BETWEEN 0 AND 1").count()
        == read_documents(spark, city).count()
    )
    held_out_df = scored_df.filter("held_out").join(read_labels(spark, city), "doc_id")
    positive_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.15


def test_held_out_labels_do_not_leak_into_training(spark, city, model, tmp_path):
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_labels(spark, city).withColumn("quality", flipped_label)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_documents(spark, city).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert all(
        map(np.array_equal, train_default_quality_model(spark, str(tmp_path)), model)
    )


def test_long_text_is_scored_without_truncation(model, good_and_bad):
    good, bad = good_and_bad
    mostly_bad_score, mostly_good_score = model.probabilities(
        pa.array([good + bad * 40, bad + good * 40])
    )
    assert mostly_bad_score < 0.1 and mostly_good_score > 0.9


def test_rejects_repetition_regardless_of_word(model, good_and_bad):
    words = sorted(set(good_and_bad[0].split()))[::7][:200]
    scores = model.probabilities(pa.array([f"{word} " * 300 for word in words]))
    assert scores.max() < MIN_QUALITY_SCORE


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), *((None, text) for text in EDGE_CASE_TEXTS)]
    scored_rows = score_quality(
        with_conflicting_columns(create_corpus_df(spark, rows * 2), "score"), model
    ).collect()
    expected_scores = {
        text: model.probabilities(pa.array([text or ""]))[0] for text in EDGE_CASE_TEXTS
    }
    assert len(scored_rows) == 2 * len(rows)
    assert all(
        row.score == pytest.approx(expected_scores[row.text], abs=1e-9)
        for row in scored_rows
    )


def test_filter_preserves_columns_with_conflicting_names(spark, model, good_and_bad):
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, enumerate(good_and_bad)), "score"
    )
    assert (
        drop_low_quality_documents(docs_df, model).collect()
        == docs_df.filter("doc_id = 0").collect()
    )


@pytest.mark.parametrize(
    ("labels", "bounds", "score"),
    [
        ([], {}, 1 / 2),
        ([(0, 1), (0, 1), (1, None), (None, 0), (9, 0)], {}, 2 / 3),
        ([(0, 1), (1, 1), (2, 1)], {"most_rows": 2}, 3 / 4),
        ([(0, 1), (1, 1), (2, 1)], {"most_bytes": 5}, 2 / 3),
    ],
)
def test_falls_back_to_smoothed_prior_without_both_classes(
    spark, labels, bounds, score
):
    docs_df = create_corpus_df(spark, enumerate(["abcd"] * 3))
    labels = create_small_dataframe(spark, labels, "doc_id bigint, quality int")
    model = fit_quality_model(docs_df, labels, **bounds)
    assert model.probabilities(pa.array(["text"])) == pytest.approx(score)
    assert score_quality(docs_df.limit(0), model).count() == 0


def test_gradients_match_finite_differences():
    texts = pa.array(["first made-up text", "SECOND!! ONE!!"])
    labels = np.array([1.0, 0.0])
    network = convnet.Network(
        *(param.astype(float) for param in convnet.train(texts, labels, 3))
    )
    chunks = convnet.Chunks(texts)
    gradients = network.gradients(chunks.data, chunks.fills[:, None], labels)

    def compute_loss(**weights):
        probabilities = network._replace(**weights).probabilities(texts)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, weights, gradient in zip(network._fields, network, gradients):
        perturbation = np.random.default_rng(0).normal(0, 1e-8, weights.shape)
        loss_delta = compute_loss(**{name: weights + perturbation}) - compute_loss()
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)
