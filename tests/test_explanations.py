"""Tests for feature contributions against exact Shapley values: the mean marginal contribution over all permutations."""

from itertools import permutations

import pytest

from millwright.models.explanations import explain_dangers
from millwright.models.serving import Registry
from millwright.schemas import FAMILIES, FEATURES
from millwright.sources.tables import read_table
from tests.helpers import make_registry_event, make_df, rows, table


@pytest.mark.parametrize("family", FAMILIES)
def test_contributions_match_exact_shapley_values(spark, tiny_tables, family):
    artifacts_df, readings_df = (
        read_table(spark, tiny_tables, name)
        for name in ("model_artifacts", "sensor_readings")
    )
    path = artifacts_df.where(artifacts_df.family == family).first().artifact_path
    registry = Registry(
        table(
            spark,
            "stage_events",
            [make_registry_event(1, 7, "Staging", source_path=path)],
        ),
        artifacts_df,
    )
    served = registry.load("line", "Staging")
    scored = served.model.score(served.inputs(readings_df)).toPandas()
    predicted_failures = scored[scored.probability > 0.5]
    baseline = scored[list(FEATURES)].mean()

    explanations = (
        explain_dangers(readings_df, registry, "line", "Staging")
        .toPandas()
        .set_index(["udi", "feature_name"])
    )
    assert sorted(explanations.index) == sorted(
        (udi, name) for udi in predicted_failures.udi for name in FEATURES
    )
    for _, reading in predicted_failures.head(3).iterrows():
        value_pairs = [(baseline[name], reading[name]) for name in FEATURES]
        coalition_inputs = [
            [pair[mask >> i & 1] for i, pair in enumerate(value_pairs)]
            for mask in range(64)
        ]
        schema = ", ".join(f"{name} double" for name in ("bits", *FEATURES))
        coalitions_df = make_df(
            spark,
            schema,
            *(
                map(float, (mask, *values))
                for mask, values in enumerate(coalition_inputs)
            ),
        )
        coalition_scores = dict(
            rows(served.model.score(coalitions_df), "bits", "probability")
        )
        for i, name in enumerate(FEATURES):
            predecessor_masks = [
                sum(1 << j for j in order[: order.index(i)])
                for order in permutations(range(6))
            ]
            shapley_value = sum(
                coalition_scores[mask | 1 << i] - coalition_scores[mask]
                for mask in predecessor_masks
            ) / len(predecessor_masks)
            row = explanations.loc[reading.udi, name]
            assert tuple(row)[1:] == pytest.approx(
                (7, reading[name], baseline[name], shapley_value), abs=1e-9
            )
    totals = (
        explanations.groupby("udi")
        .contribution.sum()[predicted_failures.udi]
        .to_numpy()
    )
    assert totals == pytest.approx(
        predicted_failures.probability.to_numpy() - coalition_scores[0], abs=1e-9
    )
