from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from daytrail.llm.frames import read_table
from daytrail.llm.language import (
    document_languages,
    identify_languages,
    train_language_model,
    viterbi,
)
from tests.builders import create_df, values
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text

# Alphabets for three synthetic languages. Two share a script and some letters.
ALPHABETS = {"aa": "aeiklmnst", "bb": "aeourvzgd", "cc": "абвгдеклм"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(n, 300, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for n in range(5)
    ]
    rows += [(None, "unlabelled words"), ("dd", None), ("ee", "12 34")]
    return train_language_model(create_df(spark, rows, "lang string, text string"))


def test_viterbi_matches_brute_force_search():
    bounds = np.array([0, 4, 4, 11, 12, 17, 17])
    priors = np.log([0.5, 0.3, 0.2])
    for seed in range(10):
        scores = np.random.default_rng(seed).normal(size=(3, 17))
        labels = viterbi(scores, bounds, priors, 1.2)
        for start, end in pairwise(np.unique(bounds)):

            def score_path(path):
                return (
                    priors[path[0]]
                    + scores[path, range(start, end)].sum()
                    - 1.2 * np.count_nonzero(np.diff(path))
                )

            assert tuple(labels[start:end]) == max(
                product(range(3), repeat=end - start), key=score_path
            )


def test_multilingual_text_is_segmented_into_spans(spark, model):
    parts = [
        generate_text(50, 60, ALPHABETS["aa"]),
        generate_text(51, 20, ALPHABETS["bb"]),
        "Где",
        generate_text(52, 30, ALPHABETS["aa"]),
    ]
    text = " 1999 ".join(parts)
    prediction = (
        identify_languages(documents(spark, [(1, text)]), model).first().language
    )
    assert [span.lang for span in prediction.spans] == ["aa", "bb", "cc", "aa"]
    assert [text[span.start : span.end] for span in prediction.spans] == [
        part.rstrip(".") for part in parts
    ]
    assert prediction.lang == "aa" and 0.7 < prediction.score < 0.9


def test_switch_penalty_prevents_split_on_single_loanword(spark, model):
    docs_df = documents(
        spark,
        [
            (
                1,
                f"{generate_text(53, 20, ALPHABETS['aa'])} zorvug {generate_text(54, 20, ALPHABETS['aa'])}",
            )
        ],
    )
    assert len(identify_languages(docs_df, model).first().language.spans) == 1
    assert (
        len(identify_languages(docs_df, model, switch_penalty=1).first().language.spans)
        == 3
    )


def test_handles_edge_case_rows(spark, model):
    long_text = f"{generate_text(55, 200, ALPHABETS['aa'])} {generate_text(56, 60_000, ALPHABETS['bb'])}"
    rows = [
        (None, "где"),
        (1, None),
        (2, ""),
        (3, "12 — ½ 🌿"),
        (4, long_text),
        (4, long_text),
        (5, "水"),
    ]
    result_df = identify_languages(
        corpus.with_clashing_columns(documents(spark, rows)), model
    ).cache()
    *other_rows, (_, unknown_script_lang, score) = values(
        result_df, "doc_id", "language.lang", "language.score"
    )
    assert [row[1] for row in other_rows] == ["cc", "und", "und", "und", "bb", "bb"]
    assert (
        unknown_script_lang in ALPHABETS
        and 0 < score < 1
        and model.languages == list(ALPHABETS)
    )
    assert corpus.preserves_clashing_columns(result_df)


def test_handles_empty_training_data_or_documents(spark, model):
    empty_model = train_language_model(create_df(spark, [], "lang string, text string"))
    assert values(
        identify_languages(documents(spark, [(1, "words")]), empty_model),
        "language.lang",
    ) == [("und",)]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    predictions_df = document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    rows = values(predictions_df.filter("held_out"), "lang", "lang_pred", "score")
    assert len(rows) > 150 and all(0 <= score <= 1 for *_, score in rows)
    assert sum(lang == predicted for lang, predicted, _ in rows) >= 0.98 * len(rows)
