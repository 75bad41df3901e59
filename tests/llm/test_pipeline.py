"""The low-quality texts, toxic words and benchmark in this file are synthetic test data."""

from __future__ import annotations

import pytest

import corpus_pipeline
from daytrail.llm.frames import read_table, stored
from tests.builders import create_df, values
from tests.llm import corpus
from tests.llm.corpus import replace_words, generate_text

SCHEMA = "doc_id long, text string, source string"
QUESTION = generate_text(999, 20)
CLEAN_DOCS = [
    (n, generate_text(n, 150), "hot" if n < 60 else "plain" if n < 72 else None)
    for n in range(80)
]
CLEAN_DOCS += [(None, generate_text(80, 100_000), "plain")]
LOW_QUALITY_DOCS = [
    (100 + n, " | ".join(generate_text(100 + n, 50).split()), "hot") for n in range(8)
]
LOW_QUALITY_DOCS += [(110, None, "hot"), (111, "", None)]
TOXIC_DOCS = [
    (120 + n, f"{generate_text(120 + n, 60)} Grumfel{'aeiou'[n]} grumfy.", "hot")
    for n in range(5)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (130, CLEAN_DOCS[1][1], "plain"),
    (131, replace_words(CLEAN_DOCS[2][1], 1, 0), "hot"),
]
CONTAMINATED_DOCS = [(140, f"{generate_text(140, 100)} {QUESTION}", "hot")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        *((row[0], 1) for row in TOXIC_DOCS),
        *((n, 0) for n in range(40)),
        (41, None),
        (None, 1),
    ]
    for name, df in {
        "documents": corpus.with_clashing_columns(
            create_df(
                spark,
                CLEAN_DOCS
                + LOW_QUALITY_DOCS
                + TOXIC_DOCS
                + DUPLICATE_DOCS
                + CONTAMINATED_DOCS,
                SCHEMA,
            )
        ),
        "labels": create_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_df(spark, [(1, QUESTION)], "item_id long, text string"),
    }.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_outputs_expected_documents(spark, tables):
    docs_df = read_table(spark, tables, "documents")
    (*_, mix, encode), input_dtypes = (
        stage for _, stage in corpus_pipeline.STAGES
    ), docs_df.dtypes
    for (_, stage), expected_rows in zip(
        corpus_pipeline.STAGES,
        [
            CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS,
        ],
    ):
        docs_df = stored(stage(spark, docs_df, tables))
        assert docs_df.dtypes == input_dtypes
        assert values(docs_df, "doc_id") == values(
            create_df(spark, expected_rows, SCHEMA), "doc_id"
        )

    mixed_df = mix(spark, docs_df, tables)
    mixed_rows = [(row.doc_id, row.source) for row in mixed_df.collect()]
    sources = [source for _, source in mixed_rows]
    assert mixed_df.dtypes == input_dtypes and corpus.preserves_clashing_columns(
        mixed_df
    )
    assert sources.count("plain") == 13 and len(set(sources[:8])) == 3
    # The mix is truncated between the last "plain" document and the position where the next one would be.
    hot_per_plain = (27 * 60) ** 0.5 / 13
    assert 13 * hot_per_plain - 1 < sources.count("hot") < 14 * hot_per_plain + 1
    encoded_rows = values(encode(spark, stored(mixed_df), tables), "start", "doc_id")
    assert [doc_id for _, doc_id in encoded_rows] == [
        doc_id for doc_id, _ in mixed_rows
    ]


def test_all_stages_handle_empty_input(spark, tables):
    empty_df = stored(create_df(spark, [], SCHEMA))
    assert [
        stage(spark, empty_df, tables).collect() for _, stage in corpus_pipeline.STAGES
    ] == [[]] * 5


def test_pipeline_writes_token_files_with_contiguous_offsets(
    spark, small_data_dir, tmp_path
):
    token_spans = values(
        corpus_pipeline.run(spark, small_data_dir, str(tmp_path)), "start", "n_tokens"
    )
    assert 100 < len(token_spans) < 200 and (tmp_path / "manifest").exists()
    assert [start for start, _ in token_spans] == [
        0,
        *(start + count for start, count in token_spans[:-1]),
    ]
