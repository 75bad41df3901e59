"""Document Merkle trees using built-in Spark functions. Root hashes test equality; differing subtrees locate edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytrail.llm.frames import let

# A paragraph ends its section if the first hex digit of its hash is below this value (one in four on average).
_SECTION_BREAK = "4"
_HASH_DIGITS = 64


def build_merkle_tree(text: Column) -> Column:
    """Build a Merkle tree with a ``root`` hash over ``sections``, each with a ``hash`` over its ``paragraphs``.

    Paragraphs (``hash``, ``position``, ``length``) are split on line feeds. A section ends at an empty line or at a
    boundary determined by the paragraph hash (content-defined chunking), so inserting a paragraph changes only the
    surrounding section, not all later ones. Hashes are SHA-256, tagged by tree level, so roots are equal if and only if
    the texts are. A null text is treated as an empty string, which has one empty paragraph.
    """

    def build_leaf(paragraph: Column, position: Column) -> Column:
        return F.struct(
            _hash_node("P", paragraph),
            position.alias("position"),
            F.length(paragraph).alias("length"),
        )

    def build_root(sections: Column) -> Column:
        return F.struct(
            _hash_node("D", F.array_join(sections["hash"], "")).alias("root"),
            sections.alias("sections"),
        )

    return let(
        let(
            F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), build_leaf),
            _build_sections,
        ),
        build_root,
    )


def weighted_jaccard_similarity(tree: Column, other: Column) -> Column:
    """Compute the Jaccard similarity of two trees' distinct paragraphs, weighted by length including the line feed."""

    def sum_weights(leaves: Column) -> Column:
        lengths = F.transform(
            leaves,
            lambda leaf: F.substr(leaf, F.lit(_HASH_DIGITS + 1)).cast("long") + 1,
        )
        return F.aggregate(
            lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
        )

    def encode_leaves(merkle_tree: Column) -> Column:
        # Encode leaves as strings: Spark intersects string arrays by hashing but compares struct arrays pairwise.
        return F.transform(
            _flatten_paragraphs(merkle_tree["sections"]),
            lambda leaf: F.concat(leaf["hash"], leaf["length"]),
        )

    def compute_jaccard(pair: Column) -> Column:
        return sum_weights(F.array_intersect(pair[0], pair[1])) / sum_weights(
            F.array_union(pair[0], pair[1])
        )

    return F.when(tree["root"] == other["root"], 1.0).otherwise(
        let(F.array(encode_leaves(tree), encode_leaves(other)), compute_jaccard)
    )


def changed_paragraphs(tree: Column, other: Column) -> Column:
    """Return the zero-based positions of paragraphs that are in ``tree`` but not in ``other``.

    Duplicates are reported at their first position. Only sections whose hashes are missing from ``other`` are searched.
    """
    candidates = _flatten_paragraphs(
        _find_missing_nodes(tree["sections"], other["sections"])
    )
    return let(
        candidates,
        lambda leaves: _find_missing_nodes(
            leaves, _flatten_paragraphs(other["sections"])
        )["position"],
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the Merkle ``tree`` of each row's text and its root hash as ``fingerprint``.

    Rows are processed independently. Existing columns with these names are replaced; all other data is preserved.
    """
    return docs.withColumn("tree", build_merkle_tree(F.col("text"))).withColumn(
        "fingerprint", F.col("tree.root")
    )


def compare_with_version(
    fingerprinted: DataFrame, name: str, version: Column
) -> DataFrame:
    """Compare each fingerprinted document with another version of its text.

    Adds ``<name>_fingerprint``, the similarity score ``near_<name>``, and ``<name>_changes``, the positions of the
    version's new paragraphs.
    """
    df = fingerprinted.select(
        F.struct("*").alias("row"), build_merkle_tree(version).alias("other")
    )
    base_tree = F.col("row.tree")
    version_tree = F.col("other")
    row = (
        F.col("row")
        .withField(f"{name}_fingerprint", version_tree["root"])
        .withField(f"near_{name}", weighted_jaccard_similarity(base_tree, version_tree))
        .withField(f"{name}_changes", changed_paragraphs(version_tree, base_tree))
    )
    return df.select(row.alias("row")).select("row.*")


def _hash_node(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(level), content), 256).alias("hash")


def _build_sections(leaves: Column) -> Column:
    def is_section_end(leaf: Column) -> Column:
        return (
            (leaf["length"] == 0)
            | (leaf["hash"] < _SECTION_BREAK)
            | (leaf["position"] == F.size(leaves) - 1)
        )

    def build_section_node(paragraphs: Column) -> Column:
        return F.struct(
            _hash_node("S", F.array_join(paragraphs["hash"], "")),
            paragraphs.alias("paragraphs"),
        )

    def split_into_sections(end_positions: Column) -> Column:
        def slice_section(end: Column, section_idx: Column) -> Column:
            previous_end = F.coalesce(F.get(end_positions, section_idx - 1), F.lit(-1))
            return F.slice(leaves, previous_end + 2, end - previous_end)

        return F.transform(
            F.transform(end_positions, slice_section), build_section_node
        )

    return let(F.filter(leaves, is_section_end)["position"], split_into_sections)


def _flatten_paragraphs(sections: Column) -> Column:
    return F.flatten(sections["paragraphs"])


def _find_missing_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the first node for each hash missing from ``other_nodes``, in order. Sorting avoids a search per node."""
    entries = F.transform(
        nodes,
        lambda node, idx: F.struct(node["hash"].alias("hash"), idx.alias("place")),
    )
    other_entries = F.transform(
        other_nodes,
        lambda node: F.struct(node["hash"].alias("hash"), F.lit(-1).alias("place")),
    )

    def select_unmatched(sorted_entries: Column) -> Column:
        def is_first_unmatched(entry: Column, idx: Column) -> Column:
            return (entry["place"] >= 0) & ~entry["hash"].eqNullSafe(
                F.get(sorted_entries, idx - 1)["hash"]
            )

        return F.transform(
            F.sort_array(F.filter(sorted_entries, is_first_unmatched)["place"]),
            lambda idx: F.get(nodes, idx),
        )

    return let(F.sort_array(F.concat(other_entries, entries)), select_unmatched)
