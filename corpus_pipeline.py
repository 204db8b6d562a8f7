"""Pipeline that converts a raw corpus into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All stages except the last preserve the document columns. See the underlying operators for how
nulls, duplicates and empty input are handled.
"""

from argparse import ArgumentParser
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hailfare.llm import recipe
from hailfare.llm.corpus import read_table
from hailfare.llm.mixing import MixTargets, mix_documents
from hailfare.llm.quality import drop_low_quality
from hailfare.llm.secret_scan import learn_formats, redact_secrets
from hailfare.llm.simhash import drop_near_duplicates
from hailfare.session import build_session
from hailfare.storage import files
from hailfare.storage.scratch import IterationCheckpointer, short_lived

# Cap the sampling rate at 1.0, since upsampling would reintroduce duplicates.
MIX_TARGETS = MixTargets({"clean": 0.99, "toxic": 0.01, "junk": 0.0}, max_rate=1.0)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, too repetitive, or outliers in their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials from each document."""
    return redact_secrets(docs, learn_formats(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample toxic and remaining junk documents to their target weights."""
    domain_labels = recipe.map_labels_to_domains(read_table(spark, sf_dir, "labels"))
    return mix_documents(docs, domain_labels, MIX_TARGETS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into training sequences."""
    return recipe.pack_training_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("domain_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to shared storage.

    After each checkpoint, the previous one and the stage's intermediate files are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with short_lived() as outer_scope:
            result = stage(spark, docs, sf_dir)
            with outer_scope():
                docs, _ = checkpointer.store(result)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but keep each result in ``output`` and resume after the last completed stage.

    Each stage attempt writes to a new ``<stage>-<random id>`` directory, so nothing is overwritten
    and partial output from a failed attempt is never read. Use a separate ``output`` per corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    pending_stages = STAGES
    for stage_num, (name, _) in enumerate(STAGES, 1):
        if markers := files.list_newest_first(spark, f"{output}/{name}-*/_SUCCESS"):
            docs = spark.read.parquet(files.parent_path(markers[0]))
            pending_stages = STAGES[stage_num:]
    for name, stage in pending_stages:
        stage_dir = f"{output}/{name}-{uuid4().hex}"
        with short_lived():
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn a raw corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' results; name it again to resume"
    )
    args = parser.parse_args(argv)
    run_with_checkpoints(build_session("hailfare-corpus"), args.corpus, args.output)


if __name__ == "__main__":
    main()
