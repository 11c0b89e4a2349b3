"""Tests for the factorization machine against its formula and on held-out texts. Insults and groups are fictional."""

from itertools import combinations, product

import numpy as np
import pytest

from millwright.llm.factorization import Machine
from millwright.llm.toxicity import fit_toxicity
from tests.helpers import make_df, rows
from tests.llm.corpora import make_docs_df, random_text, with_clashing_columns

LABELS_SCHEMA = "doc_id long, toxic int"


def test_scores_sum_pairwise_interactions_and_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = Machine(rng.normal(size=1), rng.normal(size=4), rng.normal(size=(3, 4)))
    row_ids = np.zeros(3, int)
    terms = np.array([0, 2, 3])
    interaction_sum = sum(
        model.factors[:, a] @ model.factors[:, b] for a, b in combinations(terms, 2)
    )
    baseline = model.probabilities(row_ids, terms, 1)
    assert baseline == pytest.approx(
        1 / (1 + np.exp(-model.bias - model.weights[terms].sum() - interaction_sum / 3))
    )
    gradient = model.gradients(row_ids, terms, np.ones(1), np.ones(1)).factors[1, 2]
    model.factors[1, 2] += 1e-6
    assert np.log(baseline / model.probabilities(row_ids, terms, 1)) == pytest.approx(
        gradient * 1e-6, rel=1e-3
    )


def test_learns_term_interactions_that_linear_model_misses(spark):
    cases = list(product(["blorg", "snarf"], ["zorbs", "quills"])) * 200
    labels = [int((word == "blorg") == (group == "zorbs")) for word, group in cases]
    docs_df = make_docs_df(
        spark,
        [
            f"{random_text(seed, 6, 30)} {word}, {group}!"
            for seed, (word, group) in enumerate(cases)
        ],
    )
    labels_df = make_df(spark, LABELS_SCHEMA, *enumerate(labels[:600]))

    def compute_held_out_accuracy(rank):
        scores = rows(
            docs_df, "doc_id", fit_toxicity(docs_df, labels_df, rank=rank).score()
        )[600:]
        return np.mean([(score >= 0.5) == labels[doc_id] for doc_id, score in scores])

    assert compute_held_out_accuracy(8) > 0.97 and compute_held_out_accuracy(0) < 0.8


def test_model_trained_on_bounded_sample_scores_full_texts(spark):
    texts = [
        random_text(seed, 30, 300) + " blorg" * (seed % 8 == 0) for seed in range(800)
    ]
    labels = [(seed, int(seed % 8 == 0)) for seed in range(800)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (800, 0),
        (999, 1),
    ]
    model = fit_toxicity(
        make_docs_df(spark, [*texts, None]),
        make_df(spark, LABELS_SCHEMA, *labels),
        rows_per_label=200,
    )
    long_text = random_text(1, 400_000, 300)
    cases = [None, "", "🙂", long_text, "w1", "w1", long_text + " «BLORG»", "blorging"]
    test_df = with_clashing_columns(
        make_docs_df(spark, cases, ids=[None, 1, 2, 3, 4, 4, 5, 6])
    )
    assert (
        rows(model.drop_toxic(test_df.filter("doc_id IS DISTINCT FROM 6")))
        == rows(test_df)[:6]
    )
    scores = dict(rows(test_df, "doc_id", model.score()))
    assert scores[None] == scores[1] == scores[2] < scores[6]
    assert rows(model.drop_toxic(make_docs_df(spark, []))) == []


def test_scores_are_constant_without_both_classes(spark):
    docs_df = make_docs_df(spark, ["a b", "a c"])
    for labels, expected in [([], 1 / 3), ([(0, 0), (1, 0)], 1 / 5)]:
        model = fit_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, *labels))
        assert rows(docs_df, model.score()) == [(pytest.approx(expected),)] * 2
