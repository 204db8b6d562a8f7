"""Queries that run the corpus operators on a data directory, reducing large outputs to digests.

The directory contains ``documents``, ``labels`` and ``embeddings`` as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hailfare.llm import recipe
from hailfare.llm.corpus import deduplicate_by_id, read_table
from hailfare.llm.expressions import text_or_empty
from hailfare.llm.mixing import MixTargets, plan_mixture
from hailfare.llm.quality import evaluate_quality
from hailfare.llm.sharding import assign_shards
from hailfare.llm.simhash import find_near_duplicate_groups
from hailfare.llm.substring_dedup import remove_repeated_substrings
from hailfare.llm.token_store import write_token_store
from hailfare.llm.tokenizing import Vocabulary
from hailfare.llm.top_k import top_inner_products
from hailfare.storage.scratch import create_scratch_folder

RAW_CORPUS_TARGETS = MixTargets({"clean": 0.95, "toxic": 0.03, "junk": 0.02})


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    quality_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and group (Hamming distance up to 4)."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte repeats and summarize each document's removed and remaining bytes."""
    deduplicated_df = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=200
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors and sampling rate for a 95% clean mixture."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    mixture = plan_mixture(
        docs, recipe.map_labels_to_domains(labels), RAW_CORPUS_TARGETS
    )
    posteriors = (
        f"posterior[{index}] AS p_{name}" for index, name in enumerate(mixture.targets)
    )
    return mixture.documents.selectExpr(
        "doc_id", "n_tokens", *posteriors, "rate", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token sequences."""
    return recipe.pack_training_pieces(read_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, and read each back through its index."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=2)
    store = write_token_store(docs, create_scratch_folder(spark, "tokens"), vocabulary)
    tokens_df = store.read(spark, dtype="<u4")
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 evenly sized shards, stratified by source."""
    text = text_or_empty().cast("binary")
    docs = deduplicate_by_id(read_table(spark, data_dir, "documents"))
    digests = docs.select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded_df = digests.join(assign_shards(docs, shards=16), "doc_id")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(*digests.columns, "shard", "slot", grown_shard, "source")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top five others by quantized inner product."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < 2.0**54, F.floor(256 * value))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)
