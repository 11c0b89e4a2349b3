"""Tests for data mixing: per-source token targets, epochs and training order."""

import numpy as np
import pytest

from millwright.errors import InputError
from millwright.llm.mixing import Curriculum, Mixer
from millwright.llm.queries import MIXER
from tests.helpers import rows, settings
from tests.llm.corpora import make_docs_df, random_text, with_clashing_columns, words


def allocate_budget_by_weight(sizes, weights, budget):
    capped = set()
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (budget - sum(2 * sizes[source] for source in capped)) / sum(
            weights[source] for source in uncapped
        )
        if not (
            over_cap := {
                source
                for source in uncapped
                if scale * weights[source] > 2 * sizes[source]
            }
        ):
            return {
                source: min(2 * sizes[source], scale * weights[source])
                for source in sizes
            }
        capped |= over_cap


def test_targets_are_redistributed_and_met_regardless_of_partitioning(
    spark, at_any_size
):
    doc_counts = {"B": 3, "a": 200, "b": 20, "empty": 0, "é": 60, None: 90}
    sources = [source for source, count in doc_counts.items() for _ in range(count)] + [
        "empty",
        "a",
        "a",
    ]
    texts = [random_text(seed, 1 + seed % 30) for seed in range(len(sources) - 3)] + [
        None,
        "",
        "a b\x0cc",
    ]
    corpus_df = with_clashing_columns(make_docs_df(spark, texts, sources=sources))
    plan = rows(MIXER.plan(corpus_df))
    sizes = {
        name: sum(len(words(t)) for t, source in zip(texts, sources) if source == name)
        for name in doc_counts
    }
    targets = allocate_budget_by_weight(
        sizes, dict(zip(doc_counts, [3, 1, 2] * 2)), 1.5 * sum(sizes.values())
    )
    sampled_by_source = dict.fromkeys(doc_counts, 0)
    for (
        (_, doc_size, source_size, target, sampled_tokens, positions),
        text,
        source,
    ) in zip(plan, texts, sources, strict=True):
        assert (doc_size, source_size, target) == (
            len(words(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert sampled_tokens == len(positions) * doc_size <= 2 * doc_size
        sampled_by_source[source] += sampled_tokens
    assert sampled_by_source == pytest.approx(targets, abs=15)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert rows(MIXER.plan(corpus_df.repartition(5))) == plan


def test_training_order_follows_curriculum_schedules(spark):
    sources = ["early", "late", "unnamed"] * 400
    corpus_df = make_docs_df(
        spark, [random_text(seed, 10) for seed in range(1200)], sources=sources
    )
    mixer = Mixer(
        Curriculum.by_name({"early": [2, 1, 0], "late": [0, 1, 2]}), budget=2 / 3
    )
    mixed_pdf = mixer.mix(corpus_df).toPandas()
    assert sorted(mixed_pdf.doc_id) == [
        doc_id for doc_id, source in enumerate(sources) if source != "unnamed"
    ]
    late_share = (mixed_pdf.source == "late").to_numpy().reshape(4, -1).mean(axis=1)
    assert late_share == pytest.approx([1 / 8, 3 / 8, 5 / 8, 7 / 8], abs=0.01)
    positions = dict(rows(mixer.plan(corpus_df), "doc_id", "positions"))
    assert [positions[doc_id][0] for doc_id in mixed_pdf.doc_id] == pytest.approx(
        np.arange(800) * 10 + 5, abs=10
    )


def test_handles_duplicate_rows_null_ids_and_very_long_text(spark):
    corpus_df = with_clashing_columns(
        make_docs_df(
            spark, ["a b", "a b", "c", "w " * 500_000, None], ids=[1, 1, None, 2, 3]
        )
    )
    mixed_df = Mixer(MIXER.curriculum, budget=5, max_epochs=2).mix(corpus_df)
    assert mixed_df.columns == corpus_df.columns
    assert rows(mixed_df, "doc_id") == [(None,)] * 2 + [(1,)] * 4 + [(2,)] * 2


def test_handles_empty_input_null_text_and_invalid_schedules(spark):
    assert rows(MIXER.mix(make_docs_df(spark, []))) == []
    assert rows(MIXER.plan(make_docs_df(spark, [None]))) == [(0, 0, 0, 0.0, 0, [])]
    with pytest.raises(InputError):
        Curriculum.in_turn([[1, 2], [1]])
