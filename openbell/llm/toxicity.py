"""Multi-label toxicity classification with a chain of linear classifiers.

Each classifier is a logistic regression on a text's words and the probabilities from the preceding
classifiers. Training uses out-of-fold probabilities, so these features are as uncertain as they will
be on unseen texts. Spark draws a bounded sample and hashes all its words into sparse feature vectors,
the regressions are fitted on the driver, and full texts are then scored with a column expression that
needs no shuffle.
"""

import itertools
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.llm.arrays import flatten_lists
from openbell.llm.columns import text_or_empty
from openbell.llm.logistic import SparseBinaryMatrix, fit_sparse_logistic

log = logging.getLogger(__name__)

MAX_TRAINING_ROWS = 40_000
MAX_TRAINING_BYTES = 2**28
N_HASH_BUCKETS = 2**22
N_FOLDS = 3
SEED = 42
THRESHOLD = 0.5

# English keywords used to categorise texts that are already labelled toxic.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "strangle"),
}

# The L1 penalty, in units of one example's log loss.
_REGULARISATION = 0.5


def hash_words(text: Column | str = "text") -> Column:
    """Hash lower-cased words to distinct buckets. Features are binary, so text length does not dilute a toxic word."""
    words = F.regexp_extract_all(
        F.lower(text_or_empty(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.array_distinct(
        F.transform(words, lambda word: F.pmod(F.hash(word), F.lit(N_HASH_BUCKETS)))
    )


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic model for one category, with weights for preceding categories' probabilities and sparse word weights."""

    intercept: float
    earlier_weights: Sequence[float]
    word_weights: Mapping[int, float]

    def probability(
        self, word_buckets: Column, earlier_probs: Sequence[Column]
    ) -> Column:
        """Predict the category's probability from ``hash_words`` output and the preceding categories' probabilities."""
        weights = F.expr(
            f"map({', '.join(f'{bucket}, {weight!r}D' for bucket, weight in self.word_weights.items())})"
        )
        base_margin = sum(
            (
                weight * prob
                for weight, prob in zip(self.earlier_weights, earlier_probs)
            ),
            F.lit(self.intercept),
        )
        weight_map = weights.cast("map<int, double>")
        margin = F.aggregate(
            word_buckets,
            base_margin,
            lambda acc, bucket: acc + F.coalesce(weight_map[bucket], F.lit(0.0)),
        )
        return 1 / (1 + F.exp(-margin))


def _sample_training_data(
    examples: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> DataFrame:
    """Sample distinct texts by smallest seeded hash, within both limits. Returns draw, words and label_<i>."""
    labels = {
        f"label_{i}": (F.col(name).cast("int") > 0).cast("double")
        for i, name in enumerate(categories)
    }
    hashed_df = examples.dropna("all", subset=list(categories)).select(
        text_or_empty().alias("text"),
        F.xxhash64(F.lit(seed), text_or_empty()).alias("draw"),
        *[label.alias(name) for name, label in labels.items()],
    )
    candidates = (
        hashed_df.select("draw", F.octet_length("text"))
        .distinct()
        .orderBy("draw")
        .take(max_rows)
    )
    cumulative_bytes = itertools.accumulate(size for _, size in candidates)
    max_hash = max(
        (
            text_hash
            for (text_hash, _), total in zip(candidates, cumulative_bytes)
            if total <= max_bytes
        ),
        default=None,
    )
    grouped_sample = hashed_df.where(F.col("draw") <= max_hash).groupBy(
        "draw", hash_words().alias("words")
    )
    return grouped_sample.agg(*[F.max(name).alias(name) for name in labels])


def _fit_category_classifier(
    features: SparseBinaryMatrix,
    earlier_probs: Sequence[np.ndarray],
    labels: np.ndarray,
) -> tuple[CategoryClassifier, np.ndarray]:
    """Fit on rows with a non-NaN label, and return the classifier and its predictions for all rows."""
    (intercept, *earlier_weights), word_weights, predictions = fit_sparse_logistic(
        features, earlier_probs, _REGULARISATION, labels
    )
    return CategoryClassifier(intercept, earlier_weights, word_weights), predictions


def fit_classifier_chain(
    examples: DataFrame,
    categories: Sequence[str],
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> dict[str, CategoryClassifier]:
    """Fit one classifier per category, in order, on texts with a 0/1 label column for each category.

    Training uses all words of a seeded sample of distinct texts, capped at ``max_training_rows`` rows and
    ``max_training_bytes`` in total. Duplicates are merged so they cannot leak across folds, and count as
    positive if any copy is. A null label excludes the text for that category only. A category with no positive
    examples in the sample is skipped with a warning; one with only positive examples is always predicted.
    """
    sample = (
        _sample_training_data(
            examples, categories, max_training_rows, max_training_bytes, seed
        )
        .toArrow()
        .sort_by("draw")
    )
    features = SparseBinaryMatrix(
        *flatten_lists(sample["words"].combine_chunks()), N_HASH_BUCKETS
    )
    folds = sample["draw"].to_numpy() % n_folds
    chain, earlier_probs = {}, []
    for i, category in enumerate(categories):
        labels = sample[f"label_{i}"].to_numpy()
        out_of_fold_probs = np.zeros(len(sample))
        if not np.nansum(labels):
            log.warning(
                "No training text is in the category %s, so it is not scored.", category
            )
            continue
        for holdout_fold in range(n_folds if category != categories[-1] else 0):
            _, predictions = _fit_category_classifier(
                features, earlier_probs, np.where(folds == holdout_fold, np.nan, labels)
            )
            out_of_fold_probs[folds == holdout_fold] = predictions[
                folds == holdout_fold
            ]
        chain[category], _ = _fit_category_classifier(features, earlier_probs, labels)
        earlier_probs.append(out_of_fold_probs)
    return chain


def score(
    docs: DataFrame,
    chain: Mapping[str, CategoryClassifier],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return doc_id and, for each category, <category>_probability and a flag for exceeding ``threshold``.

    Texts are not truncated. A null or empty text scores the same as one with no weighted words,
    and duplicate rows are kept.
    """
    weighted_buckets = sorted(
        {bucket for classifier in chain.values() for bucket in classifier.word_weights}
    )
    df = docs.select(
        "doc_id",
        F.filter(hash_words(), lambda bucket: bucket.isin(weighted_buckets)).alias(
            "words"
        ),
    )
    probs = []
    for category, classifier in chain.items():
        df = df.withColumn(
            f"{category}_probability", classifier.probability(F.col("words"), probs)
        )
        probs.append(F.col(f"{category}_probability"))
    flags = [(prob > threshold).alias(category) for category, prob in zip(chain, probs)]
    return df.select("doc_id", *flags, *probs)


def with_weak_labels(
    examples: DataFrame, keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS
) -> DataFrame:
    """Derive weak category labels from ``toxic``: a text is positive if it is toxic and contains a category keyword."""
    is_toxic = F.col("toxic").cast("int") > 0
    patterns = {
        name: rf"(?iU)\b({'|'.join(words)})\b" for name, words in keywords.items()
    }
    labels = {
        name: (is_toxic & text_or_empty().rlike(pattern)).cast("int")
        for name, pattern in patterns.items()
    }
    return examples.withColumns(
        {name: F.when(is_toxic.isNotNull(), label) for name, label in labels.items()}
    )
