"""The low-quality texts and toxic words in this file are synthetic test data."""

from __future__ import annotations

import numpy as np
import pytest

from daytrail.llm.frames import read_table
from daytrail.llm.quality import (
    assess_quality,
    drop_low_quality,
    learn_abusive_stems,
    train_quality_model,
)
from daytrail.llm.weak_labels import fit_label_model
from tests.builders import create_df, values
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text


def junk(seed):
    words = generate_text(seed, 60).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:3] * 40),
        "$$$ ".join(words),
    ][seed % 4]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *(generate_text(n, 20 + n) for n in range(200)),
        *map(junk, range(40)),
        *[junk(0)] * 300,
        None,
        "",
        " ",
    ]
    return train_quality_model(
        documents(spark, enumerate(texts)),
        max_training_texts=200,
        abusive_stems=["grumf"],
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random(40_000) < 0.7, 1, -1)[:, None]
    votes = np.where(
        rng.random((40_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((40_000, 5)) < 0.8)
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert label_model.accuracy_on_junk == pytest.approx(accuracies, abs=0.02)
    model_preds = label_model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (model_preds == (true_labels[:, 0] > 0)).mean() > (
        majority_preds == (true_labels[:, 0] > 0)
    ).mean()


def test_drops_unseen_low_quality_and_toxic_text_and_keeps_prose(spark, model):
    cjk_text = "\n".join(
        generate_text(n, 30, "水火木金土日月").replace(" ", "，").replace(".", "。")
        for n in range(30)
    )
    good_rows = [
        (None, generate_text(900, 80)),
        *[(1, generate_text(901, 200_000))] * 2,
        (2, "Fine."),
        (3, f"{generate_text(902, 50)} grumfel"),
    ]
    good_rows.append((4, cjk_text))
    bad_texts = [
        *map(junk, range(500, 508)),
        f"{generate_text(903, 50)} Grumfel, «grumfy»",
        None,
        "",
        " \n",
    ]
    filtered_df = drop_low_quality(
        corpus.with_clashing_columns(
            documents(spark, [*good_rows, *enumerate(bad_texts, 10)])
        ),
        model,
    ).cache()
    assert values(filtered_df, "doc_id") == [row[:1] for row in good_rows]
    assert corpus.preserves_clashing_columns(filtered_df)


def test_detects_low_quality_content_at_end_of_long_text(spark, model):
    text = (
        f"{generate_text(904, 3_000)} {'$$$ '.join(generate_text(905, 30_000).split())}"
    )
    assert not assess_quality(documents(spark, [(1, text)]), model).first().quality.kept


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        learn_abusive_stems(empty_df, create_df(spark, [], "doc_id long, toxic int"))
        == []
    )
    untrained_model = train_quality_model(empty_df)
    assert assess_quality(empty_df, untrained_model).collect() == []
    assert values(
        assess_quality(documents(spark, [(1, "Words.")]), untrained_model), "quality.*"
    ) == [(0.5, False, True)]


def test_predictions_match_held_out_labels(spark, large_data_dir):
    docs_df, labels_df = (
        read_table(spark, large_data_dir, name) for name in ("documents", "labels")
    )
    trained_model = train_quality_model(
        docs_df,
        abusive_stems=learn_abusive_stems(docs_df, labels_df.filter("doc_id % 4 > 0")),
    )
    scored_df = (
        assess_quality(docs_df, trained_model)
        .select("doc_id", "quality.*")
        .join(labels_df, "doc_id")
    )
    rates = scored_df.selectExpr(
        "avg(int(kept)) filter (where quality = 1 and toxic = 0 and doc_id % 4 = 0) as clean_kept",
        "avg(int(not kept)) filter (where quality = 0) as junk_dropped",
        "avg(int(not kept)) filter (where toxic = 1 and doc_id % 4 = 0) as abuse_dropped",
    ).first()
    assert (
        rates.clean_kept > 0.99
        and rates.junk_dropped > 0.97
        and rates.abuse_dropped > 0.9
    ), rates
