from __future__ import annotations

import random

import numpy as np

from daytrail.llm.substring_dedup import (
    GEAR_TABLE,
    GEAR_WINDOW_BYTES,
    ChunkingConfig,
    drop_repeated_passages,
    gear_hashes,
)
from tests.builders import values
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text

CHUNKING = ChunkingConfig()


def test_gear_hashes_match_rolling_hash_reference():
    data = generate_text(1, 50).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        expected.append(
            rolling_hash := ((rolling_hash << 2) + int(GEAR_TABLE[byte])) % 2**32
        )
    assert gear_hashes(data).tolist() == expected


def test_insertion_preserves_distant_chunk_boundaries():
    text = generate_text(2, 600).encode()
    margin = CHUNKING.window + GEAR_WINDOW_BYTES
    before, after = CHUNKING.cuts([text, text[:1000] + b"inserted" + text[1000:]])
    assert np.diff(before).max() <= CHUNKING.window
    assert (
        before[before < 1000 - margin].tolist() == after[after < 1000 - margin].tolist()
    )
    assert (
        before[before > 1000 + margin].tolist()
        == (after[after > 1008 + margin] - 8).tolist()
    )


def test_chunk_boundaries_are_independent_of_adjacent_texts():
    text = generate_text(3, 80).encode()
    assert (
        list(CHUNKING.cuts([b"x" * 77, b"", text, b"y"]))[2].tolist()
        == next(CHUNKING.cuts([text])).tolist()
    )


def test_removes_only_long_duplicate_passages_from_later_documents(spark):
    passages = [
        generate_text(n, 90)
        .encode()[: CHUNKING.always_found_bytes + 1]
        .decode(errors="ignore")
        for n in range(40)
    ]
    short_footer = generate_text(99, 15)
    texts = [
        f"{generate_text(100 + n, n)} {passages[n % 40]} {generate_text(300 + n, 40)}\n{short_footer}"
        for n in range(120)
    ]
    for doc_id, text, spans, shares_passage in values(
        drop_repeated_passages(documents(spark, enumerate(texts)))
    ):
        original = texts[doc_id]
        assert shares_passage
        if doc_id < 40:
            assert (text, spans) == (original, [])
        else:
            (span,) = spans
            assert original[span["start"] : span["end"]] in "".join(
                texts[doc_id % 40 : doc_id : 40]
            )
            assert text == original[: span["start"]] + original[span["end"] :]
            assert set(text.split()) <= set(original.split())


def test_detects_51_word_passages_regardless_of_word_length(spark):
    rng = random.Random(0)
    passages = [
        " ".join(str(rng.randrange(10 ** (1 + n % 4))) for _ in range(51))
        for n in range(98)
    ]
    passages += [" ".join("0" * 51), " ".join("xyz" * 17)]
    texts = [
        *passages,
        *(
            f"{generate_text(n, n % 30)}({text}){generate_text(200 + n, 20)}"
            for n, text in enumerate(passages)
        ),
    ]
    for doc_id, text, spans, shares_passage in values(
        drop_repeated_passages(documents(spark, enumerate(texts)))
    ):
        assert shares_passage
        if doc_id < 100:
            assert (text, spans) == (texts[doc_id], [])
        else:
            (span,) = spans
            removed = texts[doc_id][span["start"] : span["end"]]
            assert removed in passages[doc_id - 100] and len(removed.split()) >= 38


def test_repetitive_text_yields_few_chunks_and_still_matches_across_documents(spark):
    assert len(next(CHUNKING.cuts([b"a" * 3200]))) < 110
    rows = [
        (1, "ha " * 90),
        (2, f"{generate_text(8, 30)} {'ha ' * 70}{generate_text(9, 30)}"),
        (3, "ho " * 90),
    ]
    result_df = drop_repeated_passages(documents(spark, rows)).selectExpr(
        "doc_id", "shares_passage", "size(removed_spans)"
    )
    assert values(result_df) == [(1, True, 0), (2, True, 1), (3, False, 0)]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(4, 200_000)
    doubled_text = generate_text(5, 80) * 2
    cjk_text = generate_text(6, 90, "水火木金土日月").replace(" ", "")
    rows = [
        (None, long_text),
        *[(1, long_text)] * 2,
        (2, long_text),
        (2, generate_text(7, 100)),
        *[
            (3, doubled_text),
            (4, None),
            (5, ""),
            (6, "a" * 5000),
            (7, cjk_text),
            (8, f"甲{cjk_text}乙"),
        ],
    ]
    deduped_df = drop_repeated_passages(
        corpus.with_clashing_columns(documents(spark, rows))
    ).cache()
    *other_rows, (_, remaining_text) = values(deduped_df, "doc_id", "text")
    assert other_rows == [*rows[:3], (2, ""), *rows[4:-1]]
    assert len(remaining_text) < 60 and remaining_text[0] + remaining_text[-1] == "甲乙"
    assert corpus.preserves_clashing_columns(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(documents(spark, [])).count() == 0
