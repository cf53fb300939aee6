"""Train the paragraph classifier for licence notices on a bounded set of labelled paragraphs."""

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from hearthlink.llm.license_notices import (
    HARD_NEGATIVE_SENTENCES,
    NOTICES,
    OTHER_NOTICES,
)
from hearthlink.llm.logistic import fit_sparse_softmax, fit_temperature

NO_LICENSE, UNKNOWN = "none", "unknown"
# Terms are matches of this pattern in the lowercased text. Features are their unigrams and bigrams.
TERM_PATTERN = "[a-z0-9]+"
# English stop words. A feature must contain at least one word outside this set.
STOP_WORDS = frozenset(
    "a all an and any are as at be been by can for has in into is it may no of on or that the this "
    "to v via with without you".split()
)

VARIANTS_PER_NOTICE = 24
# A truncated notice is used for training if it has at least this many features unique to its class.
MIN_DISTINCTIVE_FEATURES = 4
L1_PENALTY = 1e-4


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated multinomial regression over word n-grams, with templates to verify predictions.

    ``weights`` has a row for each of the ``features`` and a column for each of the ``classes``.
    ``templates`` holds the feature indices of each notice, grouped by class.
    """

    classes: list[str]
    features: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    templates: list[list[list[int]]]

    @property
    def key_terms(self) -> list[str]:
        """The unigram features. Every feature contains at least one of them."""
        return [feature for feature in self.features if " " not in feature]


def terms_of(text: str) -> list[str]:
    """Tokenize text into lowercase terms, normalizing "licence" to the American spelling."""
    return re.findall(TERM_PATTERN, text.lower().replace("licenc", "licens"))


def extract_features(terms: Sequence[str]) -> set[str]:
    """Return the unigrams and bigrams, excluding those made up only of stop words and numbers."""
    ngrams = [*zip(terms), *zip(terms, terms[1:])]
    content_terms = {
        term for term in terms if term not in STOP_WORDS and not term.isdigit()
    }
    return {" ".join(ngram) for ngram in ngrams if content_terms.intersection(ngram)}


def fit_license_model(
    background: Sequence[str],
    notices: Mapping[str, Sequence[str]] = NOTICES,
    seed: int = 0,
) -> LicenseModel:
    """Fit a classifier over the families in ``notices``, unknown licences and non-licence text.

    ``background`` is a sample of corpus paragraphs used as negative examples; any that mention
    licences or contain a notice are excluded. A fifth of the examples is held out to calibrate the
    probabilities.
    """
    classes = [NO_LICENSE, UNKNOWN, *notices]
    features_by_family = {
        name: [extract_features(terms_of(text)) for text in notices[name]]
        for name in notices
    }
    notice_features = [
        features for family in features_by_family.values() for features in family
    ]
    generic_features = [
        extract_features(terms_of(part))
        for text in OTHER_NOTICES
        for part in text.split("{}")
    ]
    vocabulary = {
        name: i
        for i, name in enumerate(
            sorted(set().union(*notice_features, *generic_features))
        )
    }

    def is_negative_example(terms: list[str]) -> bool:
        features = extract_features(terms) & vocabulary.keys()
        has_notice = any(
            2 * len(features & notice) > len(notice) for notice in notice_features
        )
        return not has_notice and not features & {"license", "licensed"}

    negatives = [
        terms
        for terms in map(terms_of, background)
        if terms and is_negative_example(terms)
    ]
    examples = sorted(
        {
            (
                classes.index(label),
                *sorted(
                    vocabulary[f] for f in extract_features(terms) & vocabulary.keys()
                ),
            )
            for label, terms in _generate_training_examples(
                notices, negatives, random.Random(seed)
            )
        }
    )
    labels = np.array([label for label, *_ in examples])
    design_matrix = np.zeros((len(examples), len(vocabulary)), np.float32)
    for row, (_, *feature_indices) in zip(design_matrix, examples):
        row[feature_indices] = 1

    held_out = np.random.default_rng(seed).random(len(labels)) < 0.2
    params = fit_sparse_softmax(
        design_matrix[~held_out], labels[~held_out], len(classes), L1_PENALTY
    )
    temperature = fit_temperature(
        design_matrix[held_out] @ params[0] + params[1], labels[held_out]
    )
    weights, intercepts = (values / temperature for values in params)
    templates = [
        [
            sorted(map(vocabulary.get, notice))
            for notice in features_by_family.get(name, [])
        ]
        for name in classes
    ]
    return LicenseModel(classes, list(vocabulary), weights, intercepts, templates)


def _generate_training_examples(
    notices: Mapping[str, Sequence[str]], negatives: list[list[str]], rng: random.Random
) -> Iterator[tuple[str, list[str]]]:
    """Yield (label, terms) examples, augmented by truncation, word dropout and added text."""
    hard_negatives = [terms_of(text) for text in HARD_NEGATIVE_SENTENCES]
    labelled = [(name, terms_of(text)) for name in notices for text in notices[name]]
    notice_terms = sorted({term for _, terms in labelled for term in terms})
    labelled += [(UNKNOWN, terms_of(text.format("other"))) for text in OTHER_NOTICES]
    generic_terms = sorted(
        {term for label, terms in labelled if label == UNKNOWN for term in terms}
    )
    labelled += [(NO_LICENSE, terms) for terms in hard_negatives]

    for label, terms in labelled:
        yield label, terms
        other_features = set().union(
            *(
                extract_features(other_terms)
                for other_label, other_terms in labelled
                if other_label != label
            )
        )
        for size in range(len(terms) // 2, len(terms)):
            for truncated in terms[:size], terms[-size:]:
                if (
                    len(extract_features(truncated) - other_features)
                    >= MIN_DISTINCTIVE_FEATURES
                ):
                    yield label, truncated
        for _ in range(VARIANTS_PER_NOTICE):
            # Drop only generic terms, as removing family-specific ones would change the licence.
            variant = [
                term
                for term in terms
                if term not in generic_terms or rng.random() > 0.12
            ]
            if label != NO_LICENSE:
                variant += rng.sample(generic_terms, rng.randrange(3))
            prefix = (
                rng.choice(negatives or hard_negatives) if rng.random() < 0.3 else []
            )
            yield label, [*prefix, *variant]
    for terms in [[], *negatives, *([term] for term in notice_terms)]:
        yield NO_LICENSE, terms
    for _ in range(2 * len(notice_terms)):
        isolated_terms = [
            part
            for term in rng.sample(notice_terms, rng.randint(2, 6))
            for part in (term, "")
        ]
        yield NO_LICENSE, isolated_terms
