from __future__ import annotations

import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daytrail.llm import tokenizing
from daytrail.llm.token_files import (
    MappedSequences,
    read_token_documents,
    write_token_files,
)
from daytrail.llm.tokenizing import Encoder, Encoding
from tests.builders import values
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text

TEXT_FRAGMENTS = [
    *"aΣİé́'sS 1\t\n\r\x0b\x1c\x85\xa0 🌿.^",
    "<|endoftext|>",
    "ll",
    "x" * 40,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoding(request):
    return Encoding.from_file(request.param, end_id=1)


@pytest.fixture(scope="module")
def plain_ids(encoding):
    tokenizer = Tokenizer.from_str(encoding.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def encoder(encoding):
    return Encoder(encoding)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), max_size=3
    )
)
def test_encoder_matches_reference_tokenizer(encoder, plain_ids, texts):
    encoded = encoder.encode([text.encode() for text in texts])
    assert [np.frombuffer(ids, encoder.typecode).tolist() for ids in encoded] == list(
        map(plain_ids, texts)
    )


def encode_token_ids(encoder, texts):
    return [
        np.frombuffer(ids, encoder.typecode).tolist()
        for ids in encoder.encode([text.encode() for text in texts])
    ]


def test_uncached_alphabetic_words_skip_per_word_normalization_and_splitting(
    monkeypatch,
):
    encoder = Encoder(Encoding.from_file("word_bpe_49k.json", end_id=1))
    captured_texts = []
    original_encode_each = encoder._encode_each
    monkeypatch.setattr(
        encoder,
        "_encode_each",
        lambda texts: captured_texts.extend(texts) or original_encode_each(texts),
    )
    encoder.encode(["Wandering herons, Größe, café. Привет, κόσμε".encode()])
    assert set(b" ".join(captured_texts).split()) <= {b",", b".", b"^"}


def test_encoder_matches_reference_tokenizer_for_each_code_point(encoder, plain_ids):
    template = "_ __, a_ _a. A_._b I_ J_ it's_!? _'ll a_'s a=\u0338_ <|Endoftext|>_<|endoftext|>_"
    texts = [template.replace("_", chr(code_point)) for code_point in range(0x600)]
    assert (
        encode_token_ids(encoder, texts)
        == encode_token_ids(encoder, texts)
        == list(map(plain_ids, texts))
    )


def test_word_cache_handles_slot_collisions_and_shared_prefixes(
    monkeypatch, encoding, plain_ids
):
    known_words_cls = tokenizing.KnownWords
    monkeypatch.setattr(
        tokenizing,
        "KnownWords",
        lambda *args, width, slot_bits: known_words_cls(*args, width, 1),
    )
    encoder = Encoder(encoding)
    words = [
        stem[:n] + suffix
        for stem in ("the" * 12, "7" * 36)
        for n in range(36)
        for suffix in ("", "\0", "s", "\xa0")
    ]
    for text in [*words, *reversed(words), *[" ".join(words)] * 2]:
        assert (
            encode_token_ids(encoder, [text])
            == encode_token_ids(encoder, [text])
            == [plain_ids(text)]
        )


@pytest.mark.parametrize("added", [[], ["heron", "e.g"]])
def test_falls_back_to_tokenizer_for_custom_pipeline_or_added_tokens(added):
    definition = json.loads(
        Encoding.from_file("word_bpe_49k.json", end_id=1).definition
    )
    tokenizer = Tokenizer.from_str(
        json.dumps(definition if added else definition | {"normalizer": None})
    )
    tokenizer.add_tokens(added)
    text = "Wandering herons, e.g. Grey ones."
    expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 70_000]
    assert encode_token_ids(Encoder(Encoding(tokenizer.to_str(), 70_000)), [text]) == [
        expected
    ]


def test_token_files_round_trip_all_ids_in_order(
    spark, settings, tmp_path, encoding, plain_ids
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "No id."),
        (-5, None),
        (0, ""),
        (2, generate_text(1, 30_000)),
        (3, "Twice."),
        (3, "Twice."),
    ]
    rows += [(n * 2**40, generate_text(n, n)) for n in range(1, 40)]
    output_dir = tmp_path / "token files"
    write_token_files(
        corpus.with_clashing_columns(documents(spark, rows)),
        str(output_dir),
        encoding,
        sequence_length=16,
    )

    ids_per_doc = [plain_ids(text) for _, text in rows]
    expected = [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4").tobytes()),
        )
        for (doc_id, _), token_ids, start in zip(
            rows, ids_per_doc, accumulate(map(len, ids_per_doc), initial=0)
        )
    ]
    # Simulate an orphaned partial file left by a lost executor.
    (output_dir / "sequences" / "part-00000-lost.arrows").write_bytes(b"half a file")
    assert values(read_token_documents(spark, str(output_dir))) == expected

    manifest = values(
        spark.read.parquet(str(output_dir / "manifest")),
        "first_token",
        "file",
        "n_sequences",
    )
    mapped_ids = []
    for _, file_name, num_sequences in manifest:
        allocated_bytes = pa.total_allocated_bytes()
        sequences = MappedSequences(str(output_dir / "sequences" / file_name))
        assert len(sequences) == num_sequences and not sequences[-1][0].flags.owndata
        assert pa.total_allocated_bytes() == allocated_bytes
        for sequence, mask in sequences:
            assert len(sequence) == len(mask) == 16
            mapped_ids += sequence[mask.to_pylist()].tolist()
    assert len(manifest) > 1 and mapped_ids == sum(ids_per_doc, [])


def test_write_supports_custom_order_and_32_bit_ids_and_rejects_overwrite(
    spark, tmp_path
):
    encoding = Encoding.from_file("word_bpe_49k.json", end_id=70_000)
    docs_df = documents(spark, [(1, None), (2, "")])
    write_token_files(docs_df, str(tmp_path), encoding, order=[-F.col("doc_id")])
    checksum = zlib.crc32((70_000).to_bytes(4, "little"))
    assert values(read_token_documents(spark, str(tmp_path))) == [
        (1, 1, 1, checksum),
        (2, 0, 1, checksum),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), encoding)


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        Encoding.from_file("word_bpe_49k.json", end_id=1),
    )
    assert read_token_documents(spark, str(tmp_path)).collect() == []
