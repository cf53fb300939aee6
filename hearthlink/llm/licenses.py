"""Scan documents for licence notices, paragraph by paragraph, using only built-in Spark functions.

A sparse logistic regression over word n-grams classifies each paragraph as a licence family, an
unknown licence or non-licence text. A family is reported only if it meets the probability threshold
and the paragraph also matches at least half of one of its templates. Other notices are ``unknown``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlink.llm.columns import (
    array_sum,
    nest_row,
    pushdown_barrier,
    array_literal,
    let,
    lot,
    find_matches,
    unnest_row,
    map_sliding_windows,
)
from hearthlink.llm.license_model import (
    NO_LICENSE,
    TERM_PATTERN,
    UNKNOWN,
    LicenseModel,
    fit_license_model,
)
from hearthlink.llm.ranking import bounded_sample

PARAGRAPH_BREAK = "\n"
MIN_PROBABILITY = 0.5
MIN_TEMPLATE_MATCH = 0.5

_TERMS_PER_EXAMPLE = 200


def train_license_classifier(docs: DataFrame, max_examples: int = 2000) -> LicenseModel:
    """Fit the classifier using up to ``max_examples`` corpus passages as negative examples."""
    sort_key = lot(0, "doc_id")
    sample = bounded_sample(docs.select("doc_id", "text"), sort_key, max_examples)
    passages = find_matches(
        F.col("text"), rf"(?:\S{{1,40}}+ *+){{1,{_TERMS_PER_EXAMPLE}}}+"
    )
    examples = sample.select(F.explode(passages).alias("passage"))
    examples = examples.orderBy(lot(0, "passage")).limit(max_examples)
    return fit_license_model([row.passage for row in examples.collect()])


def scan_licenses(
    docs: DataFrame, model: LicenseModel, paragraph_break: str = PARAGRAPH_BREAK
) -> DataFrame:
    """Add ``licenses``, the sorted licence families found in ``text``, and their ``notices``.

    Each notice is a struct (paragraph_no, family, predicted, probability, template_match): the
    zero-based paragraph index, the reported family, the top predicted class, its calibrated
    probability, and the fraction of that class's best-matching template found in the paragraph.
    ``paragraph_break`` is a regex; use one that matches blank lines for hard-wrapped text.

    Null or empty text has no notices, and long text is not truncated. Ties are broken by the
    model's class order. Duplicate rows and rows with a null id each get the notices for their own
    text. Empty input gives empty output. Other columns are preserved unless an output column has
    the same name; select only the ones you need, as they pass through a join.
    """
    keyed_docs = nest_row(docs, key=F.struct("doc_id", F.xxhash64("text")))
    paragraphs = F.posexplode(F.split(F.col("row.text"), paragraph_break))
    paragraphs = keyed_docs.select("key", paragraphs.alias("paragraph_no", "paragraph"))
    notices = _classify_paragraphs(_with_features(paragraphs, model), model)
    notices = notices.groupBy("key").agg(
        F.sort_array(F.collect_list("notice")).alias("notices")
    )
    # Unnesting right after the join lets Spark prune unused columns before the shuffle.
    scanned = unnest_row(keyed_docs.join(notices, "key", "left"), "notices")
    notices_or_empty = F.coalesce("notices", F.array())
    families = F.sort_array(F.array_distinct(notices_or_empty.family))
    return scanned.withColumns({"notices": notices_or_empty, "licenses": families})


def _with_features(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the feature indices of each paragraph, dropping paragraphs that have none."""

    def build_ngrams(terms: Column) -> Column:
        bigrams = map_sliding_windows(terms, 2, lambda pair, _: F.concat_ws(" ", *pair))
        has_features = F.exists(terms, lambda term: term.isin(model.key_terms))
        return F.when(has_features, F.concat(terms, bigrams))

    normalized = F.replace(F.lower("paragraph"), F.lit("licenc"), F.lit("licens"))
    ngram = F.explode_outer(
        let(find_matches(normalized, TERM_PATTERN), build_ngrams)
    ).alias("gram")
    indexed_features = F.posexplode(
        array_literal(model.features, "array<string>")
    ).alias("feature", "gram")
    # Safe to broadcast: the vocabulary size depends on the model's notices, not on the corpus.
    vocabulary = F.broadcast(paragraphs.sparkSession.range(1).select(indexed_features))
    return (
        paragraphs.select("key", "paragraph_no", ngram)
        .join(vocabulary, "gram")
        .groupBy("key", "paragraph_no")
        .agg(F.sort_array(F.collect_set("feature")).alias("features"))
    )


def _classify_paragraphs(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    features = F.col("features")
    probabilities = F.col("probabilities")
    weights = array_literal(model.weights.tolist(), "array<array<double>>")
    logits = F.aggregate(
        features,
        array_literal(model.intercepts.tolist(), "array<double>"),
        lambda acc, feature: F.zip_with(acc, weights[feature], lambda a, b: a + b),
    )
    scored = paragraphs.withColumn("probabilities", pushdown_barrier(_softmax(logits)))
    notices = scored.filter(
        probabilities[model.classes.index(NO_LICENSE)] < MIN_PROBABILITY
    )

    probability = F.array_max(probabilities)
    class_idx = (F.array_position(probabilities, probability) - 1).cast("int")
    predicted = array_literal(model.classes, "array<string>")[class_idx]
    templates = array_literal(model.templates, "array<array<array<int>>>")[class_idx]
    overlaps = F.transform(
        templates, lambda t: F.size(F.array_intersect(t, features)) / F.size(t)
    )
    template_match = F.coalesce(F.array_max(overlaps), F.lit(0.0))
    is_confirmed = (probability >= MIN_PROBABILITY) & (
        template_match >= MIN_TEMPLATE_MATCH
    )
    notice = F.struct(
        "paragraph_no",
        F.when(is_confirmed, predicted).otherwise(UNKNOWN).alias("family"),
        predicted.alias("predicted"),
        probability.alias("probability"),
        template_match.alias("template_match"),
    )
    return notices.select("key", notice.alias("notice"))


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_logit: F.transform(values, lambda x: F.exp(x - max_logit)),
        )

    def normalize(values: Column) -> Column:
        total = array_sum(values, "double")
        return let(
            total, lambda denominator: F.transform(values, lambda x: x / denominator)
        )

    return let(let(logits, exponentiate), normalize)
