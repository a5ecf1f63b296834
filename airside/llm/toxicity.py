"""Toxicity scoring with a classifier chain (Read et al., "Classifier Chains", 2011).

Each category has a linear model over a text's terms, including stems and surface-form features,
and the probabilities of the preceding categories. Training uses out-of-fold predictions for those
probabilities, so later models weight earlier ones by how well they generalize to unseen text.
Scoring needs no shuffle.

A long text would dilute a short abusive passage, so the chain also scores each passage and takes
the maximum. The maximum over many passages is more prone to false positives than a single score,
so passage scores get a penalty, which is also tuned on out-of-fold predictions.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from airside.llm import logistic
from airside.llm.batches import MAX_SLICE_BYTES, find_run_starts, text_udf
from airside.llm.features import (
    extract_features,
    extract_features_with_passages,
    drop_redundant_stems,
)
from airside.llm.logistic import Examples, LinearModel, sigmoid
from airside.sources.storage import checkpoint_to_shared_folder

# Training extracts all of a text's features, many times more than scoring does.
TRAINING_SLICE_BYTES = 1024**2

# Scoring holds each word in memory three times: in its text and in two passages.
SCORING_SLICE_BYTES = MAX_SLICE_BYTES // 3


class ClassifierChain(NamedTuple):
    """A model and a probability threshold for each category.

    ``handicaps`` holds the per-category penalty subtracted from passage log-odds.
    """

    categories: tuple[str, ...]
    vocabulary: pa.Array
    models: list[LinearModel]
    thresholds: list[float]
    handicaps: list[float]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Predict probabilities, with one row per text and one column per category."""
        text_margins, passage_margins = _compute_margins(
            self.models, *_build_examples_with_passages(texts, self.vocabulary)
        )
        return sigmoid(np.maximum(text_margins, passage_margins - self.handicaps))


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    n_folds: int = 4,
    max_examples: int = 20_000,
    max_cells: int = 8_000_000,
    max_vocabulary: int = 2**17,
    whole_only: Sequence[str] = (),
) -> ClassifierChain:
    """Fit a classifier chain on ``labels``, which has ``doc_id`` and a 0/1 column per category.

    Trains on a deterministic sample of at most ``max_examples`` labelled documents (fewer if their
    distinct term counts sum to over ``max_cells``) and its ``max_vocabulary`` most frequent terms.
    A null label excludes the document from that category's fit; duplicate labels resolve to the
    maximum. A category without positive examples flags nothing. A single passage can flag a text
    in any category except those in ``whole_only``.
    """
    sample = _sample_training_data(docs, labels, categories, max_examples, max_cells)
    terms = text_udf(_distinct_terms, ArrayType(StringType()), TRAINING_SLICE_BYTES)(
        "text"
    )
    doc_freqs = sample.select(F.explode(terms).alias("term")).groupBy("term").count()
    top_terms = (
        doc_freqs.filter("count > 1")
        .orderBy(F.desc("count"), "term")
        .limit(max_vocabulary)
    )
    term_counts = dict(zip(*top_terms.toArrow().to_pydict().values()))
    vocabulary = pa.array(drop_redundant_stems(term_counts), pa.string())
    base_examples, targets, text_hashes = _collect_examples(
        sample, vocabulary, len(categories)
    )

    # Assign duplicate texts to the same fold to avoid data leakage.
    fold_ids = text_hashes % n_folds
    chain_features = base_examples.extras
    models = []
    thresholds = []
    fold_models = [[] for _ in range(n_folds)]
    for y in targets.T:
        examples = base_examples._replace(extras=chain_features)
        is_positive = y > 0
        has_label = y >= 0
        oof_margins = np.zeros(len(y))
        for fold in range(n_folds):
            model = logistic.fit(
                examples, is_positive, has_label & (fold_ids != fold), len(vocabulary)
            )
            oof_margins = np.where(
                fold_ids == fold, model.margins(examples), oof_margins
            )
            fold_models[fold].append(model)
        models.append(logistic.fit(examples, is_positive, has_label, len(vocabulary)))
        thresholds.append(
            _find_best_threshold(oof_margins[has_label], is_positive[has_label])
        )
        chain_features = np.column_stack([chain_features, sigmoid(oof_margins)])

    passage_margins = _score_held_out_passages(sample, vocabulary, fold_models)
    penalties = []
    for category, threshold, margins, y in zip(
        categories, thresholds, passage_margins.T, targets.T
    ):
        if category in whole_only or np.isinf(threshold):
            penalties.append(np.inf)
        else:
            has_label = y >= 0
            penalties.append(
                max(
                    _find_best_threshold(margins[has_label], y[has_label] > 0)
                    - threshold,
                    0.0,
                )
            )

    vocabulary, [models] = _prune_zero_weight_terms(vocabulary, [models])
    return ClassifierChain(
        tuple(categories),
        vocabulary,
        models,
        sigmoid(np.array(thresholds)).tolist(),
        penalties,
    )


def with_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add or replace ``p_<category>`` and ``is_<category>`` for each category in the chain.

    Every row is scored on its full ``text`` and its passages; null text is treated as empty.
    """
    probabilities = _predict_probabilities(chain)
    columns = {}
    for index, (category, threshold) in enumerate(
        zip(chain.categories, chain.thresholds)
    ):
        columns[f"p_{category}"] = probabilities[index]
        columns[f"is_{category}"] = probabilities[index] > threshold
    return docs.withColumns(columns)


def drop_toxic(docs: DataFrame, chain: ClassifierChain, category: str) -> DataFrame:
    """Filter out rows classified as ``category``, leaving the rest unchanged."""
    index = chain.categories.index(category)
    return docs.filter(_predict_probabilities(chain)[index] <= chain.thresholds[index])


def _predict_probabilities(chain: ClassifierChain) -> Column:
    def predict_batch(texts: list[bytes]) -> list[np.ndarray]:
        return list(chain.probabilities(texts))

    return text_udf(predict_batch, ArrayType(DoubleType()), SCORING_SLICE_BYTES)("text")


def _build_examples_with_passages(
    texts: list[bytes], vocabulary: pa.Array
) -> tuple[Examples, np.ndarray]:
    """Return examples for the texts followed by their passages, and each passage's text index."""
    features, text_indices = extract_features_with_passages(texts, vocabulary)
    terms = _lookup_term_indices(features.names, vocabulary)[features.numbers]
    extras = np.zeros((len(texts) + len(text_indices), 0))
    return Examples(features.rows, terms, features.values, extras), text_indices


def _compute_margins(
    models: list[LinearModel], examples: Examples, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-text log-odds and the maximum passage log-odds per text and category."""
    margins = examples.extras
    for model in models:
        model_margins = model.margins(examples._replace(extras=sigmoid(margins)))
        margins = np.column_stack([margins, model_margins])
    text_margins, passage_margins = np.split(
        margins, [len(margins) - len(text_indices)]
    )
    return text_margins, np.maximum.reduceat(
        passage_margins, find_run_starts(text_indices)
    )


def _prune_zero_weight_terms(
    vocabulary: pa.Array, chains: list[list[LinearModel]]
) -> tuple[pa.Array, list[list[LinearModel]]]:
    """Return the vocabulary and models without the terms that have zero weight in every model."""
    weights = [model.term_weights for models in chains for model in models]
    nonzero_indices = np.flatnonzero(np.any(weights, axis=0))
    return vocabulary.take(nonzero_indices), [
        [
            model._replace(term_weights=model.term_weights[nonzero_indices])
            for model in models
        ]
        for models in chains
    ]


def _count_terms(texts: list[bytes]) -> np.ndarray:
    return np.bincount(extract_features(texts).rows, minlength=len(texts))


def _distinct_terms(texts: list[bytes]) -> pa.Array:
    features = extract_features(texts)
    return _group_items_by_row(
        features.names.take(features.numbers), features.rows, len(texts)
    )


def _group_items_by_row(items: pa.Array, rows: np.ndarray, n_rows: int) -> pa.Array:
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets, items.take(order))


def _lookup_term_indices(terms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each term's vocabulary index, or -1 for out-of-vocabulary terms."""
    return pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    max_cells: int,
) -> DataFrame:
    """Sample examples by ID to avoid shuffling text. Missing labels are encoded as -1."""
    label_cols = [
        F.coalesce(F.max(F.col(name).cast("int")), F.lit(-1)) for name in categories
    ]
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.array(*label_cols).alias("labels"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    n_terms = text_udf(_count_terms, LongType(), TRAINING_SLICE_BYTES)("text").alias(
        "cells"
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sample = texts.select(
        "draw", "labels", "text", F.xxhash64("text").alias("text_hash"), n_terms
    )
    sample = checkpoint_to_shared_folder(sample).withColumn(
        "place", F.monotonically_increasing_id()
    )

    # Deduplicate rows that share a document ID.
    first_row = F.min(F.struct("text_hash", "place", "cells")).alias("first")
    deduped = (
        sample.groupBy("draw")
        .agg(first_row)
        .select("draw", "first.*")
        .toArrow()
        .sort_by("draw")
    )
    within_limit = deduped.filter(np.cumsum(deduped["cells"].to_numpy()) <= max_cells)
    row_ids = docs.sparkSession.createDataFrame(
        within_limit.select(["place"]), "place long"
    )
    return sample.join(F.broadcast(row_ids), "place", "left_semi")


def _collect_examples(
    sample: DataFrame, vocabulary: pa.Array, n_categories: int
) -> tuple[Examples, np.ndarray, np.ndarray]:
    """Collect the sample's sparse features, labels (by row and category) and text hashes."""

    def vectorize(texts: list[bytes]) -> pa.Array:
        features = extract_features(texts, vocabulary)
        terms = _lookup_term_indices(features.names, vocabulary)[features.numbers]
        entries = pa.StructArray.from_arrays(
            [terms, features.values], ["term", "value"]
        )
        return _group_items_by_row(entries, features.rows, len(texts))

    entry_schema = StructType.fromDDL("term int, value float")
    features_col = text_udf(vectorize, ArrayType(entry_schema), TRAINING_SLICE_BYTES)(
        "text"
    ).alias("cells")
    table = (
        sample.select("draw", "labels", "text_hash", features_col)
        .toArrow()
        .sort_by("draw")
    )
    terms, values = (
        field.to_numpy() for field in pc.list_flatten(table["cells"]).flatten()
    )
    sizes = pc.list_value_length(table["cells"]).to_numpy()
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    targets = pc.list_flatten(table["labels"]).to_numpy().reshape(-1, n_categories)
    pa.default_memory_pool().release_unused()
    examples = Examples(rows, terms, values, np.zeros((len(sizes), 0)))
    return examples, targets, table["text_hash"].to_numpy()


def _score_held_out_passages(
    sample: DataFrame, vocabulary: pa.Array, fold_models: list[list[LinearModel]]
) -> np.ndarray:
    """Return the maximum out-of-fold passage log-odds per example and category."""
    vocabulary, fold_models = _prune_zero_weight_terms(vocabulary, fold_models)
    n_folds = len(fold_models)
    n_categories = len(fold_models[0])

    def score_folds(texts: list[bytes]) -> list[np.ndarray]:
        examples, text_indices = _build_examples_with_passages(texts, vocabulary)
        return list(
            np.hstack(
                [
                    _compute_margins(models, examples, text_indices)[1]
                    for models in fold_models
                ]
            )
        )

    margins_col = text_udf(score_folds, ArrayType(DoubleType()), SCORING_SLICE_BYTES)(
        "text"
    )
    table = (
        sample.select("draw", "text_hash", margins_col.alias("margins"))
        .toArrow()
        .sort_by("draw")
    )
    margins = (
        pc.list_flatten(table["margins"]).to_numpy().reshape(-1, n_folds, n_categories)
    )
    return margins[np.arange(len(margins)), table["text_hash"].to_numpy() % n_folds]


def _find_best_threshold(margins: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the log-odds midpoint between adjacent held-out margins that minimizes errors."""
    if not is_positive.any():
        return np.inf
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    gains = np.bincount(inverse, np.where(is_positive, 1, -1))
    gains_above = (gains.sum() - np.cumsum(gains))[:-1]
    if gains_above.max(initial=0) <= max(gains.sum(), 0):
        return 0.0
    best_split = gains_above.argmax()
    return float(unique_margins[best_split : best_split + 2].mean())
