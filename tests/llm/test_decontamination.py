from __future__ import annotations

import random
import re

import pytest

from daytrail.expected import build_expected_sql
from daytrail.llm import decontamination
from daytrail.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.builders import get_executed_plan, create_df, values
from tests.comparison import assert_same_rows, run_sql
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text

QUESTION = "Which of the 7 rivers, known as Éé, runs north past the old mill in spring?"


def benchmark(spark, items):
    return create_df(spark, items, "item_id long, text string")


def brute_force_contamination(text, items, ngram_size):
    def tokenize(content):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(content)
        )

    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        for ngram in corpus.shingle_set(tokenize(item_text), ngram_size):
            for start in range(len(words)):
                if tuple(words[start : start + len(ngram)]) == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize(
    "broadcast_bytes",
    [decontamination.BROADCAST_BYTES, 100],
    ids=["at once", "in portions"],
)
def test_contamination_matches_brute_force_search(spark, broadcast_bytes):
    rng = random.Random(1)

    def sample_text(num_words):
        vocabulary = ["a", "B", "é", "É", "7x"]
        separators = [" ", "_", ", ", "\n"]
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(num_words)
        )

    items = [
        *((n, sample_text(2 + n % 6)) for n in range(12)),
        (3, sample_text(5)),
        (None, sample_text(3)),
        (20, None),
        (21, "?!"),
    ]
    texts = [*(sample_text(n) for n in range(60)), None, "..."]
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items), 4, broadcast_bytes
    )
    assert values(result_df.drop("spans")) == [
        (n, *brute_force_contamination(text, items, 4)) for n, text in enumerate(texts)
    ]


def test_removes_contaminated_spans_or_drops_documents(spark):
    filler = generate_text(1, 200_000)
    nine_words = "which of the 7 rivers known as Éé runs"
    quoted = f"{filler} «{' ' + QUESTION.replace('rivers,', 'RIVERS -')} » end"
    rows = [(None, QUESTION), *[(1, quoted)] * 2, (2, nine_words), (3, None), (4, "")]
    docs_df = corpus.with_clashing_columns(documents(spark, rows))
    benchmark_df = benchmark(spark, [(1, QUESTION)])
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df)
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert values(cleaned_df, "doc_id", "text") == [
        (None, "?"),
        *[(1, f"{filler} « ? » end")] * 2,
        *rows[3:],
    ]
    assert values(filtered_df, "doc_id", "text") == rows[3:]
    assert corpus.preserves_clashing_columns(
        cleaned_df
    ) and corpus.preserves_clashing_columns(filtered_df)
    (span,) = (
        find_contamination(docs_df, benchmark_df).filter("doc_id = 1").first().spans
    )
    assert (
        quoted[span.start : span.end].startswith("Which")
        and quoted[span.end :] == "? » end"
    )


def test_handles_empty_benchmark_or_documents(spark):
    docs_df = documents(spark, [(1, QUESTION)])
    benchmark_df = benchmark(spark, [(1, QUESTION)])
    assert values(find_contamination(docs_df, benchmark(spark, []))) == [
        (1, 16, 0, [], [])
    ]
    assert find_contamination(documents(spark, []), benchmark_df).count() == 0


def test_benchmark_overlap_matches_reference_sql_without_shuffle(spark, data_dir):
    overlap_df = decontamination.benchmark_overlap(spark, data_dir)
    assert_same_rows(
        overlap_df, run_sql(build_expected_sql("benchmark_overlap"), data_dir)
    )
    assert (
        "Exchange" not in get_executed_plan(overlap_df)
        and overlap_df.filter("contaminated").count() > 0
    )
