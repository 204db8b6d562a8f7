"""Tests for the built-in corpus queries on sample data, using reference results or invariants."""

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from hailfare.llm import queries
from hailfare.llm.tokenizing import Vocabulary
from hailfare.plain_sql import get_query_sql
from tests.compare import assert_same_rows
from tests.llm.test_packing import sequence_sizes
from tests.llm.test_quality import plain_counts
from tests.llm.test_simhash import (
    near_pairs,
    plain_fingerprint,
    reference_component_roots,
)
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.llm.test_token_store import reference_token_ids


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def read_texts(folder):
    """Read the texts of a sample dataset, ordered by ``doc_id`` (sequential from 0)."""
    return (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def texts(folder):
    return read_texts(folder)


def test_quality_verdicts_match_labels(spark, folder, texts):
    rows = sorted(queries.quality_verdicts(spark, folder).collect())
    assert [row[1:6] for row in rows] == [*map(plain_counts, texts)]
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    labelled_rows = [(rows[label["doc_id"]], label["quality"]) for label in labels]
    assert (
        np.mean(
            [
                row.kept == quality
                for row, quality in labelled_rows
                if not row.base_failed
            ]
        )
        > 0.98
    )


def test_simhash_groups(spark, folder, texts):
    fingerprints = [*map(plain_fingerprint, texts)]
    roots = reference_component_roots(len(texts), near_pairs(fingerprints, 4))
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", roots[doc_id])
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    assert sorted(queries.simhash_groups(spark, folder).collect()) == expected


def test_repeated_substrings(spark, folder, texts):
    assert sorted(queries.repeated_substrings(spark, folder).collect()) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_substring_dedup(texts, 200)
    ]


def test_domain_mixture_matches_target_weights(spark, folder, texts):
    rows = queries.domain_mixture(spark, folder).collect()
    weights = queries.RAW_CORPUS_TARGETS.weights
    token_counts = [
        sum(row.rate * row.n_tokens * row[f"p_{domain}"] for row in rows)
        for domain in weights
    ]
    assert len(rows) == len(texts)
    assert np.divide(token_counts, sum(token_counts)) == pytest.approx(
        list(weights.values()), abs=1e-3
    )


def test_packed_pieces(spark, folder, texts):
    token_ids = reference_token_ids(
        Vocabulary.load("byte_bpe_50k.json", end_id=0), texts
    )
    pieces = queries.packed_pieces(spark, folder).collect()
    for piece in pieces:
        expected_ids = token_ids[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
    sizes = sequence_sizes(pieces)
    assert (
        sum(sizes) == sum(map(len, token_ids))
        and 1020 <= min(sizes[:-1]) <= max(sizes) <= 1024
    )


def test_token_store_round_trip(spark, folder, texts):
    token_ids = reference_token_ids(
        Vocabulary.load("word_bpe_49k.json", end_id=2), texts
    )
    offsets = np.cumsum([0, *map(len, token_ids)])
    assert sorted(queries.token_store_round_trip(spark, folder).collect()) == [
        (doc_id, offsets[doc_id], len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        for doc_id, tokens in enumerate(token_ids)
    ]


def test_stratified_shards(spark, folder, texts):
    rows = sorted(queries.stratified_shards(spark, folder).collect())
    encoded = [text.encode() for text in texts]
    assert [row[1:4] for row in rows] == [
        (len(data) + 1, zlib.crc32(data), "rows") for data in encoded
    ]
    sizes = Counter(row.shard for row in rows)
    assert (
        sorted(sizes) == list(range(16))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_nearest_embeddings_match_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(
            get_query_sql(queries.nearest_embeddings)
        ).to_arrow_table()
    assert_same_rows(queries.nearest_embeddings(spark, folder), expected)
