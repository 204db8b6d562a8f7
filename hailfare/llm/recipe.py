"""Settings and transformations shared by the built-in queries and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.llm.packing import pack_documents
from hailfare.llm.tokenizing import Vocabulary, ids_checksum

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SEQUENCE_TOKENS = 1024


def map_labels_to_domains(labels: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to a ``domain``: junk, toxic, clean, or null if labels are missing."""
    domain = (
        F.when(F.col("quality") == 0, "junk")
        .when(F.col("toxic") == 1, "toxic")
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), "clean")
    )
    return labels.select("doc_id", domain.alias("domain"))


def pack_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents as byte-level BPE token ids (EOS id 0) and add each piece's ``ids_crc32``."""
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=0)
    pieces = pack_documents(docs, vocabulary, SEQUENCE_TOKENS)
    checksum = ids_checksum("ids", vocabulary.dtype).alias("ids_crc32")
    placement_cols = ("sequence_id", "offset", "method")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *placement_cols, "ids"
    )
