"""Tests that token IDs read from the token store match the tokenizer's output."""

import json
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hailfare.llm import perfect_hash
from hailfare.llm.token_store import TokenStore, write_token_store
from hailfare.llm.tokenizing import Vocabulary, encode_batches
from hailfare.operators.frames import create_local_df
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\x01\x1c!'.1aZéΣ́  　東",
    "  ",
    ".\n",
    "İß",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json", end_id=2)


def reference_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def encode_to_lists(vocabulary, texts):
    batches = pa.table({"text": texts}).to_batches(500)
    encoded_batches = encode_batches(batches, vocabulary)
    return [
        tokens.tolist()
        for _, ids, offsets in encoded_batches
        for tokens in np.split(ids, offsets[1:-1])
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = np.random.default_rng(0)
    vocabulary = Vocabulary.load(name, end_id=0)
    texts = ["".join(rng.choice(FRAGMENTS, rng.integers(12))) for _ in range(6000)]
    texts += [*EDGE_CASE_TEXTS[1:], "a\x01 !b \x01 ", generate_text(1, 500)]
    assert encode_to_lists(vocabulary, texts) == reference_token_ids(vocabulary, texts)
    assert encode_to_lists(vocabulary, ["", ""]) == [[0], [0]]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=0)
    tokenizer_config = json.loads(vocabulary.definition)
    tokenizer_config["normalizer"] = {"type": "Prepend", "prepend": "_"}
    vocabulary = replace(vocabulary, definition=json.dumps(tokenizer_config))
    assert encode_to_lists(vocabulary, EDGE_CASE_TEXTS[1:]) == reference_token_ids(
        vocabulary, EDGE_CASE_TEXTS[1:]
    )


@settings(deadline=None, database=None)
@given(st.sets(st.integers(-(2**63), 2**63 - 1)) | st.integers(0, 20_000).map(range))
def test_hash_is_perfect_and_minimal(values):
    keys = np.array(list(values), np.int64)
    size = len(values)
    pilots = perfect_hash.find_pilots(keys)[perfect_hash.compute_buckets(keys, size)]
    assert sorted(perfect_hash.compute_slots(keys, pilots, size)) == list(range(size))


def test_round_trip_via_read_lookup_and_get(spark, vocabulary, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        *(generate_text(seed % 50, 30) for seed in range(200)),
    ]
    doc_ids = [-(2**63), *range(-700, 7 * len(texts) - 714, 7), 2**63 - 1]
    docs_df = make_documents_df(
        spark, [(*row, None, None) for row in zip(doc_ids, texts, strict=True)][::-1]
    )
    store_dir = tmp_path / "token store"
    write_token_store(
        docs_df, str(store_dir), vocabulary, shard_text_bytes=40_000, keys_per_part=10
    )
    store = TokenStore.open(str(store_dir))
    expected = reference_token_ids(vocabulary, texts)

    payload = b"".join(
        path.read_bytes() for path in sorted(store_dir.glob("shard-*.bin"))
    )
    assert np.frombuffer(payload, "<u2").tolist() == [
        token_id for doc in expected for token_id in doc
    ]

    rows = sorted(store.read(spark).collect())
    assert [row.doc_id for row in rows] == doc_ids
    assert [np.frombuffer(row.ids, store.dtype).tolist() for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        [*map(len, expected)]
    ).tolist()

    assert [store.get(doc_id).tolist() for doc_id in doc_ids] == expected
    assert all(store.get(doc_id) is None for doc_id in range(1, 2000, 7))
    keys_df = create_local_df(spark, [(7,), (7,), (8,), (None,), (14,)], "doc_id int")
    assert sorted(row.doc_id for row in store.lookup(keys_df).collect()) == [7, 7, 14]


def test_handles_duplicate_ids_null_ids_and_empty_input(spark, vocabulary, tmp_path):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(*row, None, None) for row in rows]), "shard", "ids"
    )
    store = write_token_store(docs_df, str(tmp_path / "odd"), vocabulary)
    assert [store.get(1).tolist(), store.get(2).tolist()] == reference_token_ids(
        vocabulary, "ac"
    )
    assert store.read(spark).count() == 2

    empty_store = write_token_store(
        documents(spark, []), str(tmp_path / "empty"), vocabulary
    )
    assert empty_store.get(1) is None and empty_store.lookup(docs_df).collect() == []


def test_does_not_overwrite_existing_store(spark, vocabulary, tmp_path):
    store = write_token_store(documents(spark, ["old"]), str(tmp_path), vocabulary)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_store(documents(spark, ["new"]), str(tmp_path), vocabulary)
    assert [store.get(0).tolist()] == reference_token_ids(vocabulary, ["old"])
