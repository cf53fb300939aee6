"""Jobs that run each corpus operator on a full input table with production parameters.

Each job returns a report with one row per document, piece or search hit. Call the operators
directly for texts, spans and token ids; their docstrings describe edge-case handling.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.llm import presets
from hearthlink.llm.columns import lot
from hearthlink.llm.importance import (
    estimate_high_quality_count,
    fit_log_ratios,
    gumbel_top_k,
    add_importance_weights,
)
from hearthlink.llm.language_model import train_language_model
from hearthlink.llm.licenses import scan_licenses, train_license_classifier
from hearthlink.llm.mixing import mix_sources
from hearthlink.llm.packing import pack_pieces
from hearthlink.llm.perplexity import score_documents
from hearthlink.llm.personal_data import HIGH_CONFIDENCE_RECOGNIZERS, find_personal_data
from hearthlink.llm.presets import read_corpus_table
from hearthlink.llm.quality_rules import REPETITIVE, TOO_SHORT, apply_quality_rules
from hearthlink.llm.ranking import bounded_sample
from hearthlink.llm.simhash import find_near_duplicate_groups
from hearthlink.llm.token_chunks import chunk_documents
from hearthlink.llm.tokens import cut_into_pieces
from hearthlink.llm.toxicity import score_toxicity, train_toxicity_model
from hearthlink.llm.vector_search import to_fixed_point, top_k_by_inner_product
from hearthlink.relational import any_of
from hearthlink.storage.scratch import materialize


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix, counting repeats.

    Sources are weighted 5, 2, 1 and so on in name order, and none is used for more than three
    epochs. ``shards`` lists the shards that receive a copy of the document.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    copies = mix_sources(docs, presets.MIX_CONFIG, keep_unused=True)
    n_sampled_words = F.count("shard") * F.col("size")
    return copies.groupBy("doc_id", "size", "source_size", "target").agg(
        n_sampled_words.alias("taken"),
        F.max("source").alias("source"),
        F.array_join(F.sort_array(F.collect_set("shard")), ",").alias("shards"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the high-confidence kinds."""
    detections = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    kinds = [recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each piece's position in the packed 2048-token sequences and the CRC-32 of its ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = cut_into_pieces(docs, presets.SEQUENCE_TOKENS, presets.END_OF_DOCUMENT_ID)
    checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksums, presets.SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality rules, along with five of its measures.

    ``base_failed`` flags documents that are too short or mostly repetitive.
    """
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"), report=report
    )
    base_failed = any_of(
        rule.fails(*map(F.col, rule.measures)) for rule in (TOO_SHORT, REPETITIVE)
    )
    return evaluated.select("doc_id", *report, base_failed.alias("base_failed"), "kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the corpus.

    ``base_score`` is the score under an add-one unigram model fitted on the same ``train_tokens``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = chunk_documents(docs, held_out=presets.in_fold(2, 7))
    model = train_language_model(chunks)
    return score_documents(chunks, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.summary.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license families and the paragraphs where they were detected.

    ``license`` is the family of the highest-confidence notice, or ``none``.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = scan_licenses(docs, train_license_classifier(docs))
    candidates = F.transform(
        "notices", lambda n: F.struct(n.probability, n.template_match, n.family)
    )
    top_notice = F.array_max(candidates).cast(
        "struct<probability double, match double, family string>"
    )
    locations = F.transform(
        "notices", lambda n: F.concat_ws(":", n.family, n.paragraph_no)
    )
    return scanned.select(
        "doc_id",
        F.coalesce(top_notice.family, F.lit("none")).alias("license"),
        top_notice.probability.alias("probability"),
        top_notice.match.alias("template_match"),
        F.array_join("licenses", ",").alias("licenses"),
        F.array_join(locations, ",").alias("paragraphs"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and its nearest labelled example.

    Labels of ``held_out`` documents are excluded from training.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(docs, presets.read_training_labels(spark, data_dir))
    nearest = F.get("evidence", 0)
    return score_toxicity(docs, model).select(
        "doc_id",
        presets.is_label_held_out().alias("held_out"),
        "score",
        (F.col("score") >= presets.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        nearest.doc_id.alias("nearest_example"),
        nearest.cosine.alias("nearest_cosine"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for every hundredth embedding.

    Components are rounded down to multiples of 1/1024, so that scores are exact integers.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point(F.col("embedding"), 1024).alias("vector")
    )
    return top_k_by_inner_product(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def quality_selection(
    spark: SparkSession, data_dir: str, max_targets: int = 50_000
) -> DataFrame:
    """Resample the corpus towards documents labelled high quality, flagging the sample as ``kept``.

    The target model is fitted on at most ``max_targets`` high-quality documents. The sample size
    is the number of high-quality documents in the corpus, estimated from the labels. Labels of
    ``held_out`` documents are not used.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = presets.read_training_labels(spark, data_dir)
    high_quality_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    target_ids = F.broadcast(
        bounded_sample(high_quality_ids, lot(1, "doc_id"), max_targets)
    )
    weighted_docs = add_importance_weights(
        docs, fit_log_ratios(docs, docs.join(target_ids, "doc_id", "left_semi"))
    )
    weights = weighted_docs.select(
        "doc_id", presets.is_label_held_out().alias("held_out"), "log_weight"
    )
    weights = materialize(weights, "weights")
    return gumbel_top_k(weights, estimate_high_quality_count(weights, labels))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        docs, presets.SHINGLE_WORDS, presets.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
