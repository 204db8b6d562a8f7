"""Token ids in raw binary shards, with a minimal perfect hash index for lookup by document id.

A store is a single folder, at a URI that both Spark and PyArrow can open::

    shard-000000.bin   raw token ids; documents are sorted by doc_id across shards in name order
    index-000000.bin   key count, pilots (see ``perfect_hash``), one SLOT_DTYPE record per key
    documents/         Parquet manifest of the stored documents, for scans
    store.json         token id dtype and number of index partitions; written last

A key's fingerprint selects its index partition, and that partition's perfect hash selects its slot.
The slot stores the fingerprint so that unknown keys can be detected. XXH64 is a bijection on 64-bit
ids, so there are no false positives.
"""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailfare.llm.arrays import SMALL_BATCH_CONF, split_batches_by_key, run_bounds
from hailfare.llm.corpus import deduplicate_by_id
from hailfare.llm.expressions import text_or_empty
from hailfare.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from hailfare.llm.ranking import compute_block_offsets
from hailfare.llm.tokenizing import Vocabulary, encode_batches
from hailfare.operators.joins import broadcast_if_small
from hailfare.session import changed_settings
from hailfare.storage import files

# ``offset`` is the token offset within the shard; ``start`` is the token offset within the store.
SLOT_DTYPE = np.dtype(
    [(name, "<i8") for name in ("fingerprint", "shard", "offset", "start", "n_tokens")]
)
_KEY_COUNT_DTYPE = np.dtype("<i8")
_SPARK_HASH_SEED = 42
_IDS_PER_BATCH = 2**21


@dataclass(frozen=True)
class TokenStore:
    """A handle to an existing store. It holds no data, so each task or data loader can have one."""

    folder: str
    dtype: str
    index_parts: int

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open the store at a URI or an absolute path."""
        with _open_input(folder, "store.json") as file:
            return cls(folder, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` if not found, in at most four small reads."""
        digest = xxhash.xxh64_intdigest(
            np.array(doc_id, "<i8").tobytes(), _SPARK_HASH_SEED
        )
        key = np.array([digest], np.uint64).view(np.int64)
        with _open_input(self.folder, _index_name(key[0] % self.index_parts)) as index:
            n_keys = int(_read_array(index, 0, _KEY_COUNT_DTYPE, 0, 1)[0])
            if not n_keys:
                return None
            pilot = _read_array(
                index,
                _KEY_COUNT_DTYPE.itemsize,
                PILOT_DTYPE,
                compute_buckets(key, n_keys)[0],
                1,
            )
            (slot,) = _read_array(
                index,
                _slot_table_offset(n_keys),
                SLOT_DTYPE,
                compute_slots(key, pilot, n_keys)[0],
                1,
            )
        if slot["fingerprint"] != key[0]:
            return None
        with _open_input(self.folder, _shard_name(slot["shard"])) as shard:
            return _read_array(
                shard, 0, np.dtype(self.dtype), slot["offset"], slot["n_tokens"]
            )

    def lookup(self, keys: DataFrame, dtype: str | None = None) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and binary ``ids`` for each row of ``keys``.

        Each ``doc_id`` is resolved through the index. Null and unknown keys are dropped, and
        duplicate keys produce duplicate rows. Token ids use ``dtype``, or the stored one by default.
        """
        requested = self._with_part(keys.select(F.col("doc_id").cast("long")).dropna())
        key_counts = requested.groupBy("part", "fingerprint", "doc_id").count()
        slot_schema = "doc_id long, count long, " + ", ".join(
            f"{name} long" for name in SLOT_DTYPE.names
        )
        matched = _repartition_and_sort(key_counts, "part").mapInArrow(
            self._resolve, slot_schema
        )
        fetch = partial(self._fetch, dtype or self.dtype)
        fetched = _repartition_and_sort(matched, "shard", "offset").mapInArrow(
            fetch, f"{slot_schema}, ids binary"
        )
        exploded = fetched.withColumn(
            "repeat", F.explode(F.sequence(F.lit(1), "count"))
        )
        return exploded.select("doc_id", "start", "n_tokens", "ids")

    def read(self, spark: SparkSession, dtype: str | None = None) -> DataFrame:
        """Read all stored documents, with the same schema as ``lookup``."""
        return self.lookup(spark.read.parquet(f"{self.folder}/documents"), dtype)

    def _with_part(self, df: DataFrame) -> DataFrame:
        fingerprinted = df.withColumn("fingerprint", F.xxhash64("doc_id"))
        return fingerprinted.withColumn(
            "part", F.pmod("fingerprint", F.lit(self.index_parts))
        )

    def _resolve(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_id, batch in split_batches_by_key(batches, "part"):
            with _open_input(self.folder, _index_name(part_id)) as index:
                n_keys = int(_read_array(index, 0, _KEY_COUNT_DTYPE, 0, 1)[0])
                pilots = _read_array(
                    index,
                    _KEY_COUNT_DTYPE.itemsize,
                    PILOT_DTYPE,
                    0,
                    bucket_count(n_keys),
                )
                slot_table = _read_array(
                    index, _slot_table_offset(n_keys), SLOT_DTYPE, 0, n_keys
                )
            if n_keys:
                keys = batch["fingerprint"].to_numpy()
                slots = slot_table[
                    compute_slots(keys, pilots[compute_buckets(keys, n_keys)], n_keys)
                ]
                columns = {"doc_id": batch["doc_id"], "count": batch["count"]}
                columns |= {name: slots[name] for name in SLOT_DTYPE.names}
                yield pa.record_batch(columns).filter(slots["fingerprint"] == keys)

    def _fetch(
        self, output_dtype: str, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        dtype = np.dtype(self.dtype)
        for shard_id, batch in split_batches_by_key(batches, "shard"):
            extents = np.column_stack(
                [batch["offset"].to_numpy(), batch["n_tokens"].to_numpy()]
            )
            with _open_input(self.folder, _shard_name(shard_id)) as shard:
                for start, end in pairwise(
                    run_bounds(np.cumsum(extents[:, 1]) // _IDS_PER_BATCH)
                ):
                    token_arrays = (
                        _read_array(shard, 0, dtype, *extent)
                        for extent in extents[start:end]
                    )
                    ids = pa.array(
                        [
                            tokens.astype(output_dtype).tobytes()
                            for tokens in token_arrays
                        ]
                    )
                    yield batch.slice(start, end - start).append_column("ids", ids)


def write_token_store(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shard_text_bytes: int = 48 * 2**20,
    keys_per_part: int = 2**16,
) -> TokenStore:
    """Tokenize each document's ``text`` and write a store to a folder with no existing store.

    Each shard covers about ``shard_text_bytes`` of text, with at least one shard per core. Null and
    empty texts are stored as just the end id, long texts are not truncated, and empty input
    produces an empty store. Null and duplicate ``doc_id`` values are handled by
    ``deduplicate_by_id``; other columns are ignored. Files are written atomically, and task retries
    are idempotent.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    n_docs, total_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_shards = max(
        ceil((total_bytes or 0) / shard_text_bytes),
        spark.sparkContext.defaultParallelism,
    )
    store = TokenStore(
        folder, vocabulary.dtype, max(n_shards, ceil(n_docs / keys_per_part))
    )

    sorted_texts = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    manifest_schema = "doc_id long, shard long, offset long, n_tokens long"
    extents = sorted_texts.mapInArrow(
        partial(_write_shard, folder, vocabulary), manifest_schema
    )
    with changed_settings(spark, SMALL_BATCH_CONF):
        extents.write.parquet(f"{folder}/documents")

    manifest = spark.read.schema(manifest_schema).parquet(f"{folder}/documents")
    shard_offsets = broadcast_if_small(
        compute_block_offsets(manifest, [], "shard", F.col("n_tokens"))
    )
    locations = manifest.join(shard_offsets, "shard").withColumn(
        "start", F.expr("before + offset")
    )
    slots = store._with_part(locations).select("part", *SLOT_DTYPE.names)
    parts = spark.range(store.index_parts).toDF("part").groupBy("part")
    parts.cogroup(slots.groupBy("part")).applyInArrow(
        lambda part, entries: _write_index(folder, part, entries), "part long"
    ).write.format("noop").mode("append").save()

    with _open_atomic_output(folder, "store.json") as file:
        file.write(
            json.dumps(
                {"dtype": store.dtype, "index_parts": store.index_parts}
            ).encode()
        )
    return store


def _write_shard(
    folder: str, vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    offset = 0
    with _open_atomic_output(folder, _shard_name(shard_id)) as file:
        for batch, ids, doc_offsets in encode_batches(batches, vocabulary):
            file.write(ids)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard_id),
                    "offset": offset + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                }
            )
            offset += len(ids)


def _write_index(folder: str, part: pa.Table, entries: pa.Table) -> pa.Table:
    keys = entries["fingerprint"].to_numpy()
    n_keys = len(entries)
    pilots = find_pilots(keys)
    slot_table = np.empty(n_keys, SLOT_DTYPE)
    slots = compute_slots(keys, pilots[compute_buckets(keys, n_keys)], n_keys)
    for name in SLOT_DTYPE.names:
        slot_table[name][slots] = entries[name].to_numpy()
    with _open_atomic_output(folder, _index_name(part["part"][0].as_py())) as file:
        file.write(
            np.array(n_keys, _KEY_COUNT_DTYPE).tobytes()
            + pilots.tobytes()
            + slot_table.tobytes()
        )
    return part


def _repartition_and_sort(
    df: DataFrame, partition_col: str, *sort_cols: str
) -> DataFrame:
    return df.repartition(partition_col).sortWithinPartitions(partition_col, *sort_cols)


def _shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:06}.bin"


def _index_name(part_id: int) -> str:
    return f"index-{part_id:06}.bin"


def _slot_table_offset(n_keys: int) -> int:
    return _KEY_COUNT_DTYPE.itemsize + PILOT_DTYPE.itemsize * bucket_count(n_keys)


def _read_array(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, start: int, count: int
) -> np.ndarray:
    """Read a slice of the array stored at byte ``base_offset``. Raise if the file is truncated."""
    data = file.read_at(
        int(count) * dtype.itemsize, base_offset + int(start) * dtype.itemsize
    )
    return np.frombuffer(data, dtype, count)


def _resolve_path(folder: str, name: str) -> tuple[FileSystem, str]:
    path = f"{folder}/{name}"
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _open_input(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _resolve_path(folder, name)
    return file_system.open_input_file(path)


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    file_system, temp_path = _resolve_path(folder, f".{name}.{uuid4().hex}")
    with file_system.open_output_stream(temp_path) as file:
        yield file
    file_system.move(temp_path, _resolve_path(folder, name)[1])
