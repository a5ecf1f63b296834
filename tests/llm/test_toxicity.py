"""Test the toxicity classifier chain on held-out documents. The insults are synthetic."""

import random

import numpy as np
import pytest

from airside.llm import logistic, queries, settings
from airside.llm.features import extract_features
from airside.llm.tables import read_corpus_table
from airside.llm.toxicity import drop_toxic, train_chain, with_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, generate_text, table
from tests.support import collect_multiset, collect_rows

INSULTS = ["blorp", "snarg", "wug"]
THREATS = ["zapyou", "bonkyou"]
CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def example(number):
    rng = random.Random(number)
    insult = int(rng.random() < 0.15)
    threat = int(rng.random() < 0.1)
    toxic_words = rng.choices(INSULTS, k=insult) + rng.choices(THREATS, k=threat)
    return " ".join([generate_text(number, 60), *toxic_words]), (
        number,
        insult,
        threat,
        max(insult, threat),
    )


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*map(example, range(800)))
    edge_case_labels = [
        (None, 1, 1, 1),
        (0, None, None, None),
        (800, None, 0, None),
        (10**6, 1, 1, 1),
    ]
    return make_docs_df(spark, [*texts, *EDGE_CASE_TEXTS]), table(
        spark, [*labels, *edge_case_labels], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def chain(training):
    return train_chain(*training, CATEGORIES)


def test_predicts_all_categories_on_held_out_documents(spark, chain):
    texts, labels = zip(*map(example, range(1000, 1400)))
    scored_df = with_toxicity(make_docs_df(spark, texts), chain)
    assert collect_rows(scored_df, "is_insult", "is_threat", "is_toxic") == [
        row[1:] for row in labels
    ]


def test_later_models_use_earlier_probabilities_as_features(chain):
    assert [len(model.extra_weights) for model in chain.models] == [0, 1, 2]
    assert (chain.models[-1].extra_weights > 0).all()


def test_style_features_distinguish_all_caps_and_repetition_from_plain_text():
    features = extract_features([b"go away", b"GO!! AWAY!!", b"go away " * 5, b""])
    plain, all_caps, repeated, empty = (
        set(features.names.take(features.numbers[features.rows == row]).to_pylist())
        for row in range(4)
    )
    assert {"go", "away", "bytes<8"} <= plain and "bytes<4" not in plain
    assert {
        "capitals>1/2",
        "symbols>1/4",
    } <= all_caps - plain and "symbols>1/2" not in all_caps
    assert repeated - plain == {"distinct_words<1/2", "distinct_words<1/4"}
    assert all(name.startswith("bytes<") for name in empty)


def test_feature_values_reflect_term_frequency_and_stems_aggregate_inflections():
    filler = " ".join(f"{i:03}" for i in range(509))
    features = extract_features([f"wugs wugs wugs wugged calm {filler}".encode()])
    values = dict(
        zip(features.names.take(features.numbers).to_pylist(), features.values)
    )
    assert (
        values.items()
        >= {"calm": 0.25, "wugs": 0.375, "wug*": 0.5, "digits>1/2": 1}.items()
    )


def test_detects_insult_inflections_unseen_in_training(spark, chain):
    texts = [
        f"{generate_text(2000, 60)} {word}"
        for word in ("blorping", "Snargs", "blossom")
    ]
    scored_df = with_toxicity(make_docs_df(spark, texts), chain)
    assert collect_rows(scored_df, "is_toxic") == [(True,), (True,), (False,)]


def test_words_sharing_a_prefix_with_insults_do_not_affect_score(spark, chain):
    texts = [
        f"{generate_text(2000, 60)} {words}"
        for words in ("bloom snare zap bonnet", "a b c d")
    ]
    shared_prefix_score, baseline_score = collect_rows(
        with_toxicity(make_docs_df(spark, texts), chain), "p_toxic"
    )
    assert shared_prefix_score == pytest.approx(baseline_score)


def test_fit_ignores_held_out_fold():
    rows = np.arange(200)
    train_mask = np.arange(200) < 100
    examples = logistic.Examples(
        rows, rows % 2 + 2 * ~train_mask, np.ones(200), np.zeros((200, 0))
    )
    weights = logistic.fit(examples, rows % 2 == 1, train_mask, 4).term_weights
    assert weights[1] > 0 > weights[0] and not weights[2:].any()


def test_detects_single_insult_at_end_of_long_text(spark, chain):
    long_text = generate_text(1, 60) + " filler" * 700_000
    scored_df = with_toxicity(
        make_docs_df(spark, [long_text, f"{long_text},«BLORP»!"]), chain
    )
    assert collect_rows(scored_df, "is_toxic") == [(False,), (True,)]


def test_detects_insult_at_any_position_in_large_vocabulary_text(spark, chain):
    words = generate_text(1, 3000).split()
    assert len(set(words)) > 256
    positions = [0, 31, 32, 63, 64, 1500, 2999, 3000]
    texts = [
        " ".join([*words[:position], "blorp", *words[position:]])
        for position in positions
    ]
    docs = make_docs_df(spark, [" ".join(words), *texts])
    assert collect_rows(with_toxicity(docs, chain), "is_toxic") == [(False,)] + [
        (True,)
    ] * len(positions)
    assert collect_rows(drop_toxic(docs, chain, "toxic"), "doc_id") == [(0,)]


def test_drop_toxic_preserves_edge_case_rows_and_conflicting_columns(spark, chain):
    non_toxic_rows = [(None, text, "own") for text in EDGE_CASE_TEXTS * 2]
    docs = table(
        spark,
        [*non_toxic_rows, (1, "wug", "own")],
        "doc_id long, text string, is_toxic string",
    )
    assert collect_multiset(drop_toxic(docs, chain, "toxic")) == collect_multiset(
        docs.where("doc_id IS NULL")
    )
    assert with_toxicity(docs, chain).where("is_toxic").count() == 1


def test_training_ignores_partitioning_and_duplicate_rows(training, chain):
    docs, labels = (df.union(df).repartition(3) for df in training)
    assert train_chain(docs, labels, CATEGORIES).thresholds == pytest.approx(
        chain.thresholds, 0.01
    )


@pytest.mark.parametrize("bound", [{"max_examples": 0}, {"max_cells": 0}])
def test_untrained_chain_flags_no_documents(spark, training, bound):
    untrained = train_chain(*training, CATEGORIES, **bound)
    assert drop_toxic(training[0], untrained, "toxic").count() == training[0].count()
    assert with_toxicity(make_docs_df(spark, []), untrained).count() == 0


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    docs, labels = (
        read_corpus_table(spark, sample("sf0.1"), name)
        for name in ("documents", "labels")
    )
    chain = settings.build_toxicity_chain(
        spark, docs.where("doc_id % 4 > 0"), sample("sf0.1")
    )
    held_out_df = with_toxicity(docs.where("doc_id % 4 = 0"), chain).join(
        labels, "doc_id"
    )
    toxic_confusion = collect_multiset(held_out_df, "toxic", "is_toxic")
    assert toxic_confusion[1, True] >= 0.9 * (
        toxic_confusion[1, True] + toxic_confusion[1, False]
    )
    assert toxic_confusion[0, True] <= 0.01 * toxic_confusion[0, False]
    quality_confusion = collect_multiset(held_out_df, "quality", "is_junk")
    assert quality_confusion[0, True] >= 0.95 * (
        quality_confusion[0, True] + quality_confusion[0, False]
    )
    assert quality_confusion[1, True] <= 0.01 * quality_confusion[1, False]


def test_held_out_accuracy_with_400_training_examples(spark, sample):
    docs, labels = (
        read_corpus_table(spark, sample("sf0.1"), name)
        for name in ("documents", "labels")
    )
    chain = train_chain(
        docs.where("doc_id % 2 > 0"), labels, ["toxic"], max_examples=400
    )
    held_out_df = with_toxicity(docs.where("doc_id % 2 = 0"), chain).join(
        labels, "doc_id"
    )
    toxic_confusion = collect_multiset(held_out_df, "toxic", "is_toxic")
    assert toxic_confusion[1, True] >= 0.8 * (
        toxic_confusion[1, True] + toxic_confusion[1, False]
    )
    assert toxic_confusion[0, True] <= 0.02 * toxic_confusion[0, False]


def test_query_scores_all_documents_with_plausible_toxicity_rate(spark, sample):
    scores = queries.toxicity_scores(spark, sample("sf0.01")).toArrow().to_pandas()
    assert (
        len(scores) == read_corpus_table(spark, sample("sf0.01"), "documents").count()
    )
    assert scores.p_toxic.between(0, 1).all() and 0.05 < scores.is_toxic.mean() < 0.15
