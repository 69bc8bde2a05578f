"""Tests for co-training, evaluated on held-out labels. All texts are synthetic."""

import os
from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.llm import cotraining, logistic, queries
from ebbtide.llm.corpus import read_corpus
from ebbtide.llm.cotraining import CoTrainingSettings
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import rows, table

LABELS = "doc_id bigint, quality int"
ONE_EXCHANGE = CoTrainingSettings(exchanges=1)


def test_text_view_pseudo_labels_improve_metadata_view_on_unlabelled_sources(spark):
    quality_labels = [n % 2 for n in range(600)]
    texts = [
        generate_text(n, 40).replace(" ", " " if quality_labels[n] else " ## ")
        for n in range(600)
    ]
    sources = [f"site{n // 200}-{quality_labels[n]}" for n in range(600)]
    views = cotraining.extract_views(
        make_corpus(spark, texts, sources=sources), ["source"]
    )
    labels_df = table(spark, list(enumerate(quality_labels[:200])), LABELS)

    def evaluate_metadata_view(settings):
        model = cotraining.co_train(views, labels_df, settings=settings)
        held_out_scores = rows(
            cotraining.score_views(views, model), "doc_id", "metadata_score"
        )[200:]
        return (
            fmean(
                (score > 0.5) == quality_labels[doc_id]
                for doc_id, score in held_out_scores
            ),
            model.taught_by,
        )

    assert evaluate_metadata_view(CoTrainingSettings(exchanges=0))[0] <= 0.75
    accuracy, pseudo_label_counts = evaluate_metadata_view(
        CoTrainingSettings(exchanges=2, pseudo_labels=150)
    )
    assert accuracy == 1 and pseudo_label_counts["text"] == 300


def test_selects_rare_keyword_regardless_of_case_and_punctuation(spark):
    # "zorp" is a made-up insult.
    spellings = ["zorp", "Zorp,", "(ZORP!)"]
    rude_labels = [int(n % 4 == 0) for n in range(400)]
    texts = [
        f"{generate_text(n, 150)} {spellings[n % 3] * rude_labels[n]}"
        for n in range(400)
    ]
    docs_df = make_corpus(spark, texts)
    labels_df = table(
        spark, list(enumerate(rude_labels[:200])), "doc_id bigint, rude int"
    )
    keywords = cotraining.select_keywords(docs_df, labels_df, "rude")
    assert len(keywords) == 1
    assert (
        cotraining.select_keywords(docs_df.union(docs_df.limit(30)), labels_df, "rude")
        == keywords
    )

    views = cotraining.extract_views(docs_df, cues=keywords)
    model = cotraining.co_train(views, labels_df, "rude", ONE_EXCHANGE)
    predictions = rows(
        cotraining.score_views(views, model, rude=model), "doc_id", "is_rude"
    )
    assert (
        fmean(is_rude == rude_labels[doc_id] for doc_id, is_rude in predictions[200:])
        > 0.97
    )


def test_selects_all_predictive_terms_as_keywords(spark):
    # The words that begin with "z" are made-up insults.
    insults = [
        f"zor{first}{second}" for first in "abcdefghijklmno" for second in "abcdefghij"
    ]
    rude_labels = [int(n % 4 == 0) for n in range(7200)]
    texts = [
        f"{generate_text(n, 60 - rude_labels[n])} {insults[n // 4 % 150] * rude_labels[n]}"
        for n in range(7200)
    ]
    docs_df = make_corpus(spark, texts)
    labels_df = table(
        spark, list(enumerate(rude_labels[:6000])), "doc_id bigint, rude int"
    )
    keywords = cotraining.select_keywords(docs_df, labels_df, "rude")
    assert len(keywords) >= len(insults)

    views = cotraining.extract_views(docs_df, cues=keywords)
    model = cotraining.co_train(views, labels_df, "rude", ONE_EXCHANGE)
    predictions = rows(
        cotraining.score_views(views, model, rude=model), "doc_id", "is_rude"
    )[6000:]
    assert (
        fmean(is_rude for doc_id, is_rude in predictions if rude_labels[doc_id]) > 0.97
    )
    assert (
        fmean(is_rude for doc_id, is_rude in predictions if not rude_labels[doc_id])
        < 0.02
    )


@pytest.mark.parametrize(
    "given", [[], [(n, n % 2) for n in range(len(EDGE_CASE_TEXTS) + 1)]]
)
def test_edge_case_rows_and_missing_labels_yield_no_keywords(spark, given):
    docs_df = with_clashing_columns(make_corpus(spark, [*EDGE_CASE_TEXTS, LONG_TEXT]))
    assert (
        cotraining.select_keywords(docs_df, table(spark, given, LABELS), "quality")
        == []
    )


def test_calibration_reduces_held_out_loss_of_overfitted_model():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(4400, 60))
    probabilities = 1 / (1 + np.exp(-1 - features[:, 0]))
    labels = (rng.random(4400) < probabilities).astype(int)
    train_data = features[:400], labels[:400], np.ones(400)

    def compute_held_out_loss(model):
        margins = model.log_odds(features[400:])
        return np.mean(np.logaddexp(0, margins) - labels[400:] * margins)

    calibrated = logistic.fit_calibrated(*train_data, n_known=400, ridge=0.01)
    assert (
        compute_held_out_loss(calibrated)
        < compute_held_out_loss(logistic.fit(*train_data, ridge=0.01)) - 0.03
    )


def test_scores_for_edge_case_rows_and_labels_are_independent_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT] * 2
    ids = [None, *range(1, len(texts) // 2)] * 2
    docs_df = with_clashing_columns(
        make_corpus(spark, texts, ids, [None, "web"] * (len(texts) // 2))
    )
    label_rows = [
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (9, 1),
        (10, 1),
        (99, 0),
    ]
    settings = replace(ONE_EXCHANGE, max_labelled=2, confidence=0.5)

    def train_and_score(df):
        views = cotraining.extract_views(df)
        model = cotraining.co_train(
            views, table(spark, label_rows, LABELS), settings=settings
        )
        return rows(cotraining.score_views(views, model), "doc_id", "score")

    scores = train_and_score(docs_df)
    assert len(scores) == len(texts) and all(0 < score < 1 for _, score in scores)
    assert train_and_score(docs_df.repartition(3)) == scores


@pytest.mark.parametrize("texts", [[], ["some words", None]])
def test_keeps_all_documents_when_there_are_no_labels(spark, texts):
    views = cotraining.extract_views(make_corpus(spark, texts))
    model = cotraining.co_train(views, table(spark, [], LABELS), settings=ONE_EXCHANGE)
    assert rows(cotraining.score_views(views, model), "score", "kept") == [
        (0.5, True)
    ] * len(texts)


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    views = cotraining.extract_views(read_corpus(spark, data_dir))
    labels_df = read_corpus(spark, data_dir, "labels")
    scores_df = cotraining.score_views(
        views, cotraining.co_train(views, labels_df.filter("doc_id < 500"))
    )
    predictions = rows(
        scores_df.join(labels_df.filter("doc_id >= 500"), "doc_id"), "quality", "kept"
    )
    assert fmean(kept for quality, kept in predictions if quality) > 0.97
    assert fmean(kept for quality, kept in predictions if not quality) < 0.15


def test_held_out_accuracy_on_quality_and_toxicity(spark):
    # Smaller samples have only two or three toxic examples in some languages.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs_df = read_corpus(spark, data_dir)
    labels_df = read_corpus(spark, data_dir, "labels")
    train_labels_df = labels_df.filter("doc_id < 5000")
    views = cotraining.extract_views(
        docs_df, cues=cotraining.select_keywords(docs_df, train_labels_df, "toxic")
    )
    quality_model, toxicity_model = (
        cotraining.co_train(views, train_labels_df, label)
        for label in ("quality", "toxic")
    )
    scores_df = cotraining.score_views(views, quality_model, toxic=toxicity_model)
    held_out_df = scores_df.join(labels_df.filter("doc_id >= 5000"), "doc_id")
    quality_predictions = rows(held_out_df, "quality", "kept")
    assert fmean(kept for quality, kept in quality_predictions if quality) > 0.97
    assert fmean(kept for quality, kept in quality_predictions if not quality) < 0.15
    toxicity_predictions = rows(held_out_df, "toxic", "is_toxic")
    assert fmean(is_toxic for toxic, is_toxic in toxicity_predictions if toxic) > 0.85
    assert (
        fmean(is_toxic for toxic, is_toxic in toxicity_predictions if not toxic) < 0.02
    )


@pytest.mark.parametrize("exact", [True, False])
def test_toxicity_detection_is_robust_to_many_labelled_duplicates(spark, exact):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs_df = read_corpus(spark, data_dir)
    labels_df = read_corpus(spark, data_dir, "labels")
    train_labels_df = labels_df.filter("doc_id < 5000")
    clean_df = docs_df.join(
        train_labels_df.filter("quality = 1 AND toxic = 0"), "doc_id"
    )
    by_length = rows(clean_df, "n_chars", "doc_id")
    median_doc_df = clean_df.filter(
        F.col("doc_id") == by_length[len(by_length) // 2][1]
    )
    duplicates_df = median_doc_df.withColumn(
        "doc_id", F.explode(F.sequence(F.lit(-1000), F.lit(-1)))
    )
    if not exact:
        duplicates_df = duplicates_df.withColumn(
            "text", F.concat_ws(" ", "text", "doc_id")
        )
    all_docs_df, all_train_labels_df = (
        df.union(duplicates_df.select(df.columns)) for df in (docs_df, train_labels_df)
    )

    keywords = cotraining.select_keywords(all_docs_df, all_train_labels_df, "toxic")
    views = cotraining.extract_views(all_docs_df, cues=keywords)
    model = cotraining.co_train(views, all_train_labels_df, "toxic")
    scores_df = cotraining.score_views(views, model, toxic=model)
    predictions = rows(
        scores_df.join(labels_df.filter("doc_id >= 5000"), "doc_id"),
        "toxic",
        "is_toxic",
    )
    assert fmean(is_toxic for toxic, is_toxic in predictions if toxic) > 0.85
    assert fmean(is_toxic for toxic, is_toxic in predictions if not toxic) < 0.02
    if exact:
        assert keywords == cotraining.select_keywords(docs_df, train_labels_df, "toxic")


def test_every_sample_document_gets_a_score(spark, sample_dir):
    scores_df = queries.cotrained_quality(spark, sample_dir).filter(
        "score BETWEEN 0 AND 1"
    )
    assert rows(scores_df, "doc_id") == rows(read_corpus(spark, sample_dir), "doc_id")
