"""Production parameters shared by the corpus jobs and pipeline stages."""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.llm.mixing import MixConfig
from hearthlink.sources.tables import get_table_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
TOXICITY_THRESHOLD = 0.5


def repeating_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 5, 2 and 1."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


MIX_CONFIG = MixConfig(repeating_weights, share=1.0, max_repeats=3)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def is_label_held_out() -> Column:
    """Check whether a document is in the 20% held out from training to evaluate classifiers."""
    return in_fold(0, 5)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_label_held_out())
