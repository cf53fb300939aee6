"""Score toxicity with a k-nearest-neighbours (kNN) classifier over labelled examples.

Texts are TF-IDF vectors over the terms significantly associated with the toxic class. With the full
vocabulary, neighbours would match on topic instead, since abuse is only a few words of a text.
Neighbours are found by exact cosine similarity in a block-max index. Their weighted vote share is
calibrated on examples held out from both feature selection and voting.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.llm.batches import (
    Words,
    map_in_batches,
    lengths_to_offsets,
    iter_batch_slices,
    split_words,
)
from hearthlink.llm.columns import (
    nest_row,
    pushdown_barrier,
    lot,
    text_or_empty,
    unnest_row,
)
from hearthlink.llm.logistic import Calibration, fit_sigmoid
from hearthlink.llm.neighbour_votes import KnnClassifier, TermCounts
from hearthlink.llm.ranking import bounded_sample
from hearthlink.storage.scratch import drop_materialized, materialize

N_FOLDS = 5
# Feature selection thresholds, tuned by cross-validation: a term's minimum G statistic and minimum
# lift (its rate in toxic examples divided by its rate in non-toxic ones).
G_TEST_THRESHOLDS = (28, 15, 8)
LIFT_THRESHOLDS = (50, 5)

_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id long, cosine double, toxic int>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """The selected terms, the kNN classifier with its example ids, and the score calibration."""

    terms: pa.Array
    electorate: KnnClassifier
    example_ids: np.ndarray
    calibration: Calibration


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 15,
    max_examples: int = 30_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Train on at most ``max_examples`` labelled documents, using at most ``max_terms`` terms.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels and labels without a document are
    ignored. Duplicate texts become one example, which is toxic if any of their labels is. Document
    frequencies are computed over all of ``docs``. With no examples, every text scores 0.5.
    """
    examples = materialize(
        _sample_training_examples(docs, labels, max_examples), "toxicity-examples"
    )
    metadata = examples.select("doc_id", "toxic", "fold").toArrow().sort_by("doc_id")
    ids, toxic, folds = (column.to_numpy() for column in metadata.columns)
    terms, term_masks = _select_toxic_terms(examples, toxic, folds, max_terms)
    counts = _collect_example_term_counts(examples, ids, terms)
    drop_materialized(examples)
    build_classifier = partial(
        KnnClassifier, labels=toxic, idf=_compute_idf(docs, terms), k=k
    )

    vote_shares = _out_of_fold_vote_shares(
        docs.sparkSession, counts, folds, term_masks, build_classifier
    )
    calibrations = [fit_sigmoid(shares, toxic) for shares in vote_shares]
    calibration, best_mask = min(
        zip(calibrations, term_masks), key=lambda pair: pair[0].loss
    )
    is_selected = best_mask[:, N_FOLDS]
    classifier = build_classifier(counts.only(is_selected[counts.terms]))
    return ToxicityModel(
        pc.if_else(is_selected, terms, None), classifier, ids, calibration
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``evidence``.

    ``evidence`` lists the neighbours that voted, nearest first, as (doc_id, cosine, toxic). Ties
    are broken by id. The score depends only on the text.

    A text with none of the model's terms, including a null or empty one, gets no evidence and the
    calibrated score for such examples. Long texts are not truncated. Each row is scored
    independently, including duplicates, and empty input gives empty output. Other columns are
    preserved, nulls included, unless an output column has the same name.
    """

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return map_in_batches(lambda batch: _predict_batch(batch, model), texts)

    predictions = nest_row(docs, verdict=pushdown_barrier(predict("text")))
    return unnest_row(predictions.select("row", "verdict.*"), "score", "evidence")


def _predict_batch(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    votes = model.electorate.vote(_count_terms(texts, model.terms))
    is_match = votes.cosines > 0
    neighbours = votes.neighbours[is_match]
    fields = [
        model.example_ids[neighbours],
        votes.cosines[is_match],
        model.electorate.labels[neighbours],
    ]
    entries = pa.StructArray.from_arrays(fields, ["doc_id", "cosine", "toxic"])
    evidence = pa.ListArray.from_arrays(
        lengths_to_offsets(is_match.sum(axis=1)), entries
    )
    scores = model.calibration.probabilities(votes.shares)
    return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def _split_terms(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase alphanumeric terms."""
    return split_words(texts).refined(
        lambda words: pc.replace_substring_regex(
            pc.utf8_lower(words), r"[^\pL\pM\pN]+", " "
        )
    )


def _count_term_ids(words: Words, term_ids: np.ndarray, n_terms: int) -> TermCounts:
    """Count each text's words by their ``term_ids``, skipping words with a negative id."""
    token_ids = term_ids[words.codes.values]
    flat_indices = (words.codes.owners * n_terms + token_ids)[token_ids >= 0]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return TermCounts(
        *np.divmod(flat_indices, max(n_terms, 1)), counts, len(words.codes)
    )


def _count_terms(texts: pa.Array, terms: pa.Array) -> TermCounts:
    words = _split_terms(texts)
    term_ids = pc.index_in(words.vocabulary, terms).fill_null(-1)
    return _count_term_ids(words, term_ids.to_numpy(), len(terms))


def _bags_of_terms(texts: pa.Array) -> pa.Array:
    words = _split_terms(texts)
    term_counts = _count_term_ids(
        words, np.arange(len(words.vocabulary)), len(words.vocabulary)
    )
    fields = [words.vocabulary.take(term_counts.terms), term_counts.counts]
    offsets = lengths_to_offsets(
        np.bincount(term_counts.texts, minlength=term_counts.n_texts)
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["term", "n"])
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    @F.arrow_udf("array<struct<term string, n long>>")
    def bag_of_terms(texts: pa.Array) -> pa.Array:
        return map_in_batches(_bags_of_terms, texts)

    valid_labels = labels.select(
        "doc_id", (F.col("toxic") != 0).cast("int").alias("toxic")
    ).dropna()
    sample = F.broadcast(bounded_sample(valid_labels, lot(0, "doc_id"), max_examples))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(sample, "doc_id")
    toxic = F.max("toxic").alias("toxic")
    texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"), toxic)
    texts = texts.groupBy("text").agg(
        F.min("doc_id").cast("long").alias("doc_id"), toxic
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(N_FOLDS))
    return texts.select(
        "doc_id", "toxic", fold.alias("fold"), bag_of_terms("text").alias("bag")
    )


def _select_toxic_terms(
    examples: DataFrame, toxic: np.ndarray, folds: np.ndarray, max_terms: int
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the terms associated with toxicity, and a selection mask for each threshold pair.

    A mask has one column per fold, computed with that fold held out, and a last one using all data.
    """

    def association_excluding(fold: int) -> Column:
        is_train = F.col("fold") != fold
        doc_counts = [
            F.count_if(is_train & (F.col("toxic") == label)) for label in (1, 0)
        ]
        totals = [np.count_nonzero(toxic[folds != fold] == label) for label in (1, 0)]
        return _term_association(*doc_counts, *map(int, totals))

    def g_stat_if_min_lift(association: Column) -> Column:
        return F.when(association[1] >= min(LIFT_THRESHOLDS), association[0])

    associations = F.array(*map(association_excluding, range(N_FOLDS + 1))).alias(
        "leanings"
    )
    terms = examples.select("toxic", "fold", F.explode("bag.term").alias("term"))
    max_g_stat = F.array_max(F.transform("leanings", g_stat_if_min_lift))
    terms = (
        terms.groupBy("term")
        .agg(associations)
        .filter(max_g_stat >= min(G_TEST_THRESHOLDS))
    )
    top_terms = terms.orderBy(max_g_stat.desc(), "term").take(max_terms)
    g_stat, lift = (
        np.array([row.leanings for row in top_terms]).reshape(-1, N_FOLDS + 1, 2).T
    )
    term_masks = [
        ((g_stat >= min_g) & (lift >= min_lift)).T
        for min_g, min_lift in product(G_TEST_THRESHOLDS, LIFT_THRESHOLDS)
    ]
    return pa.array([row.term for row in top_terms], pa.string()), term_masks


def _term_association(
    toxic_freq: Column, clean_freq: Column, n_toxic: int, n_clean: int
) -> Column:
    """Compute a term's G statistic and toxic-class lift from its document frequency per label."""
    if not n_toxic or not n_clean:
        return F.array(F.sum(F.lit(0.0)), F.lit(0.0))
    rate = (toxic_freq + clean_freq) / (n_toxic + n_clean)
    cells = [(toxic_freq, n_toxic * rate), (n_toxic - toxic_freq, n_toxic * (1 - rate))]
    cells += [
        (clean_freq, n_clean * rate),
        (n_clean - clean_freq, n_clean * (1 - rate)),
    ]
    summands = [
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in cells
    ]
    return F.array(
        2 * sum(summands),
        toxic_freq / n_toxic / F.greatest(clean_freq / n_clean, F.lit(1e-9)),
    )


def _out_of_fold_vote_shares(
    spark: SparkSession,
    counts: TermCounts,
    folds: np.ndarray,
    term_masks: list[np.ndarray],
    build_classifier: Callable[[TermCounts], KnnClassifier],
) -> np.ndarray:
    """Compute each example's out-of-fold vote share for every term mask.

    Each (mask, fold) pair runs as its own task. Only the bounded training sample is sent to them.
    """

    def predict_fold(trial_id: int) -> pa.RecordBatch:
        mask_index, fold = divmod(trial_id, N_FOLDS)
        is_selected = term_masks[mask_index][counts.terms, fold]
        held_out = folds[counts.texts] == fold
        votes = build_classifier(counts.only(is_selected & ~held_out)).vote(
            counts.only(is_selected & held_out)
        )
        test_indices = np.flatnonzero(folds == fold)
        return pa.record_batch(
            [mask_index * len(folds) + test_indices, votes.shares[test_indices]],
            ["place", "share"],
        )

    def run_trials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(predict_fold, batch["id"].to_pylist())

    n_trials = len(term_masks) * N_FOLDS
    trials = spark.range(n_trials, numPartitions=n_trials)
    results = (
        trials.mapInArrow(run_trials, "place long, share double")
        .toArrow()
        .sort_by("place")
    )
    return results["share"].to_numpy().reshape(len(term_masks), len(folds))


def _collect_example_term_counts(
    examples: DataFrame, ids: np.ndarray, terms: pa.Array
) -> TermCounts:
    term_lookup = pa.table({"term": terms, "term_no": np.arange(len(terms))})
    vocabulary = F.broadcast(examples.sparkSession.createDataFrame(term_lookup))
    entries = examples.select("doc_id", F.inline("bag")).join(vocabulary, "term")
    entries = entries.select("doc_id", "term_no", "n").toArrow()
    entries = entries.sort_by([("doc_id", "ascending"), ("term_no", "ascending")])
    doc_ids, term_ids, counts = (column.to_numpy() for column in entries.columns)
    return TermCounts(ids.searchsorted(doc_ids), term_ids, counts, len(ids))


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_docs = np.zeros(len(terms), np.int64)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                np.add.at(
                    n_docs, _count_terms(batch["text"][batch_slice], terms).terms, 1
                )
        yield pa.record_batch(
            [np.flatnonzero(n_docs), n_docs[n_docs > 0]], ["term_no", "n"]
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_frequencies, "term_no long, n long"
    )
    frequencies = np.zeros(len(terms))
    for term_no, n_docs in partial_counts.groupBy("term_no").sum("n").collect():
        frequencies[term_no] = n_docs
    return 1 + np.log((1 + docs.count()) / (1 + frequencies))
