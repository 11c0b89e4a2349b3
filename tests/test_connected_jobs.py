"""Integration tests for jobs that consume the output of other jobs."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from millwright.errors import InputError
from millwright.plans import plant
from millwright.plans.drift import score_then_monitor
from millwright.schemas import FLEET_MODEL
from millwright.sources.archive import search_archive
from millwright.sources.streams import read_stream, stream_table
from millwright.sources.tables import read_table, table_path
from millwright.streaming.archive import Archiver
from millwright.streaming.scoring import Scorer
from tests.helpers import rows, table


def wasserstein(reference, current):
    values = np.union1d(reference, current)
    cdfs = [
        np.searchsorted(np.sort(sample), values[:-1], "right") / len(sample)
        for sample in (reference, current)
    ]
    return np.abs(cdfs[0] - cdfs[1]) @ np.diff(values) / max(np.std(reference), 0.001)


def jensen_shannon(reference, current):
    proportions = pd.concat(
        [sample.value_counts(normalize=True) for sample in (reference, current)], axis=1
    )
    return np.sqrt(
        (proportions * np.log(proportions.div(proportions.sum(axis=1) / 2, axis=0)))
        .sum()
        .sum()
        / 2
    )


def test_streaming_scorer_archive_is_searchable_and_rejects_incompatible_input(
    spark, tiny_tables, tmp_path
):
    scorer = Scorer(spark, tmp_path / "scorer")
    archiver = Archiver(spark, tmp_path / "archive")
    records_df = stream_table(spark, tiny_tables, "stream_records")
    scorer.start(
        records_df, plant.load_registry(spark, tiny_tables), FLEET_MODEL
    ).awaitTermination()
    archiver.start(scorer.stream()).awaitTermination()
    expected = rows(
        scorer.read()
        .where("probability >= 0.75")
        .select("seq_no", "input_id")
        .distinct()
    )
    assert (
        expected
        and rows(
            search_archive(archiver.read(), severities=["red"]),
            "prediction_id",
            "input_id",
        )
        == expected
    )

    with pytest.raises(InputError, match="Unknown columns: input_id"):
        archiver.start(scorer.stream().drop("input_id"))
    with pytest.raises(InputError, match="Unknown columns: prediction_id"):
        read_stream(
            spark, table_path(tiny_tables, "sensor_readings"), "prediction_records"
        )
    with pytest.raises(InputError, match="as Parquet"):
        read_stream(spark, scorer.predictions.path, "prediction_records")
