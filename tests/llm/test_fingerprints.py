from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from daytrail.llm.fingerprints import compare_with_version, fingerprint_documents
from tests.builders import get_executed_plan, create_df, values
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text

PARAGRAPHS = [generate_text(n, 12) for n in range(40)]


def reference_root_hash(text):
    def sha256_hex(content):
        return sha256(content.encode()).hexdigest()

    section_hashes = []
    leaf_hashes = ""
    paragraphs = (text or "").split("\n")
    for position, paragraph in enumerate(paragraphs, 1):
        leaf_hashes += (leaf_hash := sha256_hex(f"P{paragraph}"))
        if not paragraph or leaf_hash[0] in "0123" or position == len(paragraphs):
            section_hashes.append(sha256_hex(f"S{leaf_hashes}"))
            leaf_hashes = ""
    return sha256_hex("D" + "".join(section_hashes))


def compare_versions(spark, pairs):
    df = create_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id int, text string, version string",
    )
    return compare_with_version(
        fingerprint_documents(df.repartition(1)), "new", F.col("version")
    )


def test_merkle_roots_match_reference_and_differ_for_distinct_texts(spark):
    texts = [
        "",
        "\n",
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\nb\n",
        "ab",
        "é🌿\r\n",
        "\n".join(map(str, range(50_000))),
    ]
    rows = [*enumerate(texts), (None, None), (2, "a\nb")]
    result_df = (
        fingerprint_documents(corpus.with_clashing_columns(documents(spark, rows)))
        .drop("tree")
        .cache()
    )
    assert all(
        fingerprint == reference_root_hash(text)
        for text, fingerprint in values(result_df, "text", "fingerprint")
    )
    assert (result_df.count(), result_df.select("fingerprint").distinct().count()) == (
        len(rows),
        len(texts),
    )
    assert corpus.preserves_clashing_columns(result_df)


def test_insertion_changes_only_enclosing_section_hash(spark):
    texts = [
        "\n".join(PARAGRAPHS),
        "\n".join([*PARAGRAPHS[:5], "inserted", *PARAGRAPHS[5:]]),
    ]
    trees_df = fingerprint_documents(documents(spark, enumerate(texts)))
    (_, before), (_, after) = values(trees_df, "doc_id", "tree.sections.hash")
    assert len(before) > 5 and len(set(before) - set(after)) <= 1


def test_version_comparison_reports_changed_paragraphs_and_similarity(spark):
    text = "\n".join(PARAGRAPHS)
    revised = "\n".join(
        [
            "new start",
            *PARAGRAPHS[:20],
            "rewritten",
            *PARAGRAPHS[21:30],
            *PARAGRAPHS[31:],
        ]
    )
    pairs = [
        (text, revised),
        (text, text),
        ("abc\nde", "abc\nxyzw\nxyzw"),
        ("a", "b"),
        (None, ""),
        ("a\nb", "b\na"),
    ]
    rows = values(compare_versions(spark, pairs), "doc_id", "near_new", "new_changes")
    assert [changes for _, _, changes in rows] == [[0, 21], [], [1], [0], [], []]
    assert [similarity for _, similarity, _ in rows] == [
        pytest.approx(0.95, abs=0.02),
        1.0,
        4 / 12,
        0.0,
        1.0,
        1.0,
    ]


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(spark):
    assert "Python" not in get_executed_plan(compare_versions(spark, [("a", "b")]))
    assert compare_versions(spark, []).count() == 0
