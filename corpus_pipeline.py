"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output and is materialized to shared storage before the
next one starts. Each stage's docstring describes how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.llm import presets
from hearthlink.llm.mixing import mix_sources
from hearthlink.llm.packing import pack_pieces
from hearthlink.llm.personal_data import redact_personal_data
from hearthlink.llm.simhash import drop_near_duplicates
from hearthlink.llm.tokens import cut_into_pieces
from hearthlink.llm.toxicity import score_toxicity, train_toxicity_model
from hearthlink.session import eager_shuffle_cleanup
from hearthlink.storage.scratch import drop_materialized, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` in ``sf_dir``.

    Null and empty texts are kept, as is any text that resembles no toxic example. Without labels,
    nothing is dropped. Long texts are not truncated, and duplicate rows get the same result. Empty
    input gives empty output. All columns pass through unchanged, regardless of names or nulls.
    """
    model = train_toxicity_model(docs, presets.read_training_labels(spark, sf_dir))
    scored = score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), model)
    is_toxic = (F.col("score") >= presets.TOXICITY_THRESHOLD) & (F.size("evidence") > 0)
    return scored.filter(~is_toxic).select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates.

    Null and empty texts form one group, and long texts are hashed in full. Duplicate rows collapse
    to one, and null ids sort last. Empty input gives empty output. All columns pass through
    unchanged, regardless of names or nulls.
    """
    return drop_near_duplicates(
        docs, presets.SHINGLE_WORDS, presets.MAX_HAMMING_DISTANCE
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts and null lengths are preserved,
    and long texts are scanned in full. Empty input gives empty output. Other columns pass through
    unchanged.
    """
    redacted = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(F.col("n_chars").isNotNull(), F.coalesce(length, "n_chars"))
    return redacted.withColumn("n_chars", n_chars)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match each source's target weight, in shuffled shards.

    A document sampled twice yields two identical rows, and duplicate input rows count as separate
    documents. Null is treated as a distinct source. Texts without words are dropped, and long texts
    are not truncated. Empty input gives empty output. All columns pass through unchanged,
    regardless of names.
    """
    wrapped_docs = docs.select(F.struct("*").alias("doc"), "doc_id", "text", "source")
    return mix_sources(wrapped_docs, presets.MIX_CONFIG).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk of token ids a position in a packed sequence.

    A null or empty text yields only the end-of-document token, and long texts are split into
    several chunks. Duplicate rows are packed independently. Empty input gives empty output.
    ``doc_id`` is the only input column retained.
    """
    chunks = cut_into_pieces(docs, presets.SEQUENCE_TOKENS, presets.END_OF_DOCUMENT_ID)
    packed = pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")), presets.SEQUENCE_TOKENS
    )
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir`` and return the packed chunks."""
    docs = presets.read_corpus_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for stage_index, (name, stage) in enumerate(STAGES):
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir), name)
            if stage_index:
                drop_materialized(previous_docs)
    return docs
