"""Tests that stratified interleaving balances shards and preserves the source distribution."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from hailfare.llm.sharding import assign_shards, write_shards
from tests.llm.build import (
    documents,
    make_documents_df,
    find_python_plan_nodes,
    with_conflicting_columns,
)

SIZES = {"hot": 700, "wiki": 203, None: 97, "rare": 3}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return make_documents_df(
        spark, [(3 * n - 50, "t", None, source) for n, source in enumerate(sources)]
    )


def test_shards_are_balanced_and_windows_preserve_source_distribution(docs):
    assignments_df = assign_shards(docs, 7)
    rows = sorted(assignments_df.collect(), key=lambda row: (row.shard, row.slot))
    shard_sizes = Counter(row.shard for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows) == 1003
    assert sorted(shard_sizes) == list(range(7)) and set(shard_sizes.values()) == {
        143,
        144,
    }
    assert [row.slot for row in rows] == [
        slot for shard in range(7) for slot in range(shard_sizes[shard])
    ]

    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in shard_sizes
    ]
    for window in rows_by_shard + [
        rows[start : start + 40] for start in range(0, 960, 13)
    ]:
        source_counts = Counter(row.source for row in window)
        for source, size in SIZES.items():
            assert abs(source_counts[source] - size * len(window) / 1003) < 2.5
    assert not find_python_plan_nodes(assignments_df)


def test_order_depends_only_on_seed(docs, configure):
    baseline = sorted(assign_shards(docs, 7).collect())
    assert sorted(assign_shards(docs, 7, seed=1).collect()) != baseline
    configure({"spark.hailfare.maxBroadcastBytes": "0"})
    assert sorted(assign_shards(docs.repartition(5), 7).collect()) == baseline


def test_handles_edge_cases(spark):
    rows = [
        (1, None, None, None),
        (1, None, None, None),
        (2, "a", "en", "x"),
        (2, "b", "en", "y"),
    ]
    docs = make_documents_df(
        spark, [*rows, (None, "", "en", "x"), (3, "x" * 10**6, "en", "x")]
    )
    assignments = assign_shards(
        with_conflicting_columns(docs, "shard", "rank", "block"), 16
    ).collect()
    assert sorted(row[:2] for row in assignments) == [(1, None), (2, "y"), (3, "x")]
    assert len({row.shard for row in assignments}) == 3 and {
        row.slot for row in assignments
    } == {0}
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_writes_rows_in_slot_order(docs, tmp_path):
    write_shards(with_conflicting_columns(docs, "slot"), str(tmp_path / "shards"), 2)
    for shard, size in enumerate((502, 501)):
        paths = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for path in paths for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(size))
