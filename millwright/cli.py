"""Command-line interface with one subcommand per job, intended to be called by a scheduler.

Each command is a function that takes the Spark session and its options. Its signature defines the CLI
arguments: parameters without a default are positional. On a ``MillwrightError``, the CLI prints the
message and exits with code 1.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from millwright.errors import InputError, MillwrightError
from millwright.functions.times import on_day, utc_now
from millwright.jobs import monitoring, registry, training, validation
from millwright.jobs.actuals import Actuals
from millwright.jobs.inference import BatchScorer
from millwright.jobs.ingest import DataLake
from millwright.jobs.manifests import build_manifest, update_manifest
from millwright.jobs.partition import split_folder
from millwright.jobs.publish import Outbox
from millwright.jobs.retraining import DAILY_TRIALS, RetrainingLoop
from millwright.models.explanations import explain_dangers
from millwright.models.serving import Registry
from millwright.models.tuning import TRIALS
from millwright.operators.splits import SPLIT_SEED
from millwright.plans.catalog import QUERIES
from millwright.schemas import FLEET_MODEL, PRODUCTION, STAGING, TABLE_SCHEMAS
from millwright.session import build_session
from millwright.sources.archive import VERSION_COLUMN, read_archive, search_archive
from millwright.sources.deliveries import read_csv_lines
from millwright.sources.folders import Folder
from millwright.sources.readings import load_readings
from millwright.sources.store import TABLE_KEYS, Store
from millwright.sources.stored import Request, StoredTable
from millwright.sources.streams import read_kafka_records, read_stream, write_kafka
from millwright.sources.tables import local_frame
from millwright.streaming.archive import LIVE_FLUSH_INTERVAL, Archiver
from millwright.streaming.boards import Dashboard, FeatureBoard, StatusBoard
from millwright.streaming.history import HistoryScorer
from millwright.streaming.scoring import Scorer

MAX_DISPLAY_ROWS = 50
BOARDS = {
    "status": (StatusBoard, "prediction_records"),
    "dashboard": (Dashboard, "scorer_logs"),
    "features": (FeatureBoard, "sensor_readings"),
}
_COMMANDS: list[Callable] = []


def command(function: Callable) -> Callable:
    """Register the function as a CLI subcommand."""
    _COMMANDS.append(function)
    return function


@command
def check_files(
    spark: SparkSession, deliveries: str, output: str, fail_fast: bool = False
) -> DataFrame:
    """Validate the CSV files in a directory against the expected schema."""
    return validation.validate_files(
        read_csv_lines(spark, deliveries), output, fail_fast
    )


@command
def check_readings(
    spark: SparkSession, readings: str, output: str, fail_fast: bool = False
) -> DataFrame:
    """Count and store the readings that fail a validation rule."""
    return validation.validate_readings(
        load_readings(spark, readings), output, fail_fast
    )


@command
def ingest(spark: SparkSession, deliveries: str, lake: str) -> None:
    """Load new CSV files through the raw, processed and feature layers."""
    DataLake(spark, lake).load_folder(deliveries)


@command
def partition(
    spark: SparkSession, deliveries: str, output: str, seed: int = SPLIT_SEED
) -> None:
    """Split CSV files 70/15/15 into train, test and stream sets, and print the output directory."""
    print(split_folder(spark, deliveries, output, seed).folder)


@command
def manifest(spark: SparkSession, data: str, output: str) -> None:
    """Version a directory of data files and print whether it differs from the previous manifest."""
    print(
        "changed"
        if update_manifest(build_manifest(spark, data), StoredTable(spark, output))
        else "unchanged"
    )


@command
def adopt(spark: SparkSession, tables: str, store: str) -> None:
    """Bootstrap a store from the registry, run log and metrics in a directory of plant tables."""
    Store(spark, store).adopt(
        tables, *(name for name in TABLE_KEYS if name in TABLE_SCHEMAS)
    )


@command
def train(
    spark: SparkSession,
    train_set: str,
    test_set: str,
    store: str,
    model: str = FLEET_MODEL,
    flow_id: int | None = None,
    trials: int = TRIALS,
) -> DataFrame:
    """Tune three model families and promote the champion if it beats Production. The flow id defaults to today."""
    datasets = load_readings(spark, train_set), load_readings(spark, test_set)
    flow_id = int(f"{utc_now():%Y%m%d}") if flow_id is None else flow_id
    return training.train_and_promote(
        Store(spark, store), *datasets, model, flow_id, trials
    )


@command
def train_from_lake(
    spark: SparkSession,
    lake: str,
    store: str,
    family: str = "logistic",
    model: str = FLEET_MODEL,
    feature_version: str | None = None,
    stage: str = STAGING,
) -> None:
    """Train a model on a feature layer version (default: latest), register it and print the model version."""
    state_store = Store(spark, store)
    run_id = training.fit_from_lake(
        state_store, DataLake(spark, lake), family, model, feature_version
    )
    print(registry.register(state_store, model, run_id, stage))


@command
def move(
    spark: SparkSession,
    store: str,
    version: int,
    stage: str,
    model: str = FLEET_MODEL,
    archive_others: bool = False,
) -> None:
    """Manually transition a registered model version to a stage."""
    registry.move_version(Store(spark, store), model, version, stage, archive_others)


@command
def roll_back(
    spark: SparkSession, store: str, request: str, model: str = FLEET_MODEL
) -> DataFrame:
    """Roll back a model's last promotion. The request is an arbitrary idempotency key; reusing it is a no-op."""
    models_df = local_frame(spark, [{"model_name": model}], "model_name string")
    return registry.roll_back(
        Store(spark, store), Request(f"roll back {model} {request}"), models_df
    )


@command
def score(
    spark: SparkSession,
    readings: str,
    store: str,
    output: str,
    model: str = FLEET_MODEL,
) -> None:
    """Run the Production model on readings that have not been scored yet."""
    BatchScorer(spark, output).score(
        load_readings(spark, readings), Registry.of(Store(spark, store)), model
    )


@command
def explain(
    spark: SparkSession,
    readings: str,
    store: str,
    output: str,
    model: str = FLEET_MODEL,
    stage: str = PRODUCTION,
) -> None:
    """Write per-feature risk contributions for every reading that the model classifies as dangerous."""
    explained_df = explain_dangers(
        load_readings(spark, readings), Registry.of(Store(spark, store)), model, stage
    )
    explained_df.write.parquet(output)


@command
def publish(
    spark: SparkSession, deliveries: str, outbox: str, request: str | None = None
) -> None:
    """Publish CSV files to OUTBOX/records as scorer input. The request is an optional idempotency key."""
    Outbox(spark, outbox).publish_folder(
        deliveries, Request(request) if request else None
    )


@command
def serve(
    spark: SparkSession,
    records: str,
    store: str,
    output: str,
    model: str = FLEET_MODEL,
    interval: str | None = None,
    files_per_batch: int | None = None,
    kafka: str | None = None,
    output_topic: str | None = None,
) -> None:
    """Score a record stream from a directory, or a topic if Kafka servers are set. Set an interval to keep running."""
    if output_topic and not kafka:
        raise InputError("An output topic needs Kafka servers.")
    if kafka:
        stream = read_kafka_records(spark, kafka, records)
    else:
        stream = read_stream(spark, records, "stream_records", files_per_batch)
    sink = (
        partial(write_kafka, servers=kafka, topic=output_topic)
        if output_topic
        else None
    )
    Scorer(spark, output, interval).start(
        stream, Registry.of(Store(spark, store)), model, sink
    ).awaitTermination()


@command
def serve_readings(
    spark: SparkSession,
    readings: str,
    store: str,
    output: str,
    model: str = FLEET_MODEL,
    interval: str | None = None,
) -> None:
    """Score a stream of readings with a model that may need each machine's history."""
    stream = read_stream(spark, readings, "sensor_readings")
    model_registry = Registry.of(Store(spark, store))
    HistoryScorer(spark, output, interval).start(
        stream, model_registry, model
    ).awaitTermination()


@command
def archive(
    spark: SparkSession, predictions: str, output: str, live: bool = False
) -> None:
    """Archive a stream of predictions by day. In live mode, flush every minute until stopped."""
    archiver = Archiver(spark, output, LIVE_FLUSH_INTERVAL if live else None)
    archiver.start(
        read_stream(spark, predictions, "prediction_records", optional=[VERSION_COLUMN])
    ).awaitTermination()


@command
def search(
    spark: SparkSession,
    folder: str,
    machine: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    severities: str | None = None,
) -> DataFrame:
    """Search the prediction archive by machine, time range and severities such as 'yellow,red'."""
    return search_archive(
        read_archive(spark, folder),
        machine,
        start,
        end,
        severities and severities.split(","),
    )


@command
def board(
    spark: SparkSession,
    kind: str,
    source: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a live board: 'status' from predictions, 'dashboard' from scorer logs, or 'features' from readings."""
    job_class, table = _resolve_choice(BOARDS, kind)
    job = job_class(spark, output, interval)
    job.start(read_stream(spark, source, table)).awaitTermination()
    return job.read()


@command
def actuals(spark: SparkSession, reports: str, output: str) -> None:
    """Merge a batch of inspection reports into the actuals table."""
    Actuals(spark, output).merge(_read_parquet(spark, reports))


@command
def monitor(
    spark: SparkSession,
    reference: str,
    current: str,
    store: str,
    day: date | None = None,
    model: str = FLEET_MODEL,
    reference_version: str | None = None,
) -> DataFrame:
    """Publish data drift for a day (default: yesterday). Uses all current readings if they have no timestamp column."""
    day = day or utc_now().date() - timedelta(days=1)
    current_df = load_readings(spark, current)
    current_df = (
        current_df.filter(on_day("recorded_at", day))
        if "recorded_at" in current_df.columns
        else current_df
    )
    reference_df = load_readings(spark, reference)
    return monitoring.monitor_drift(
        Store(spark, store),
        reference_df,
        current_df,
        day,
        model,
        reference_version=reference_version,
    )


@command
def monitor_outputs(
    spark: SparkSession,
    predictions: str,
    reference_end: date,
    store: str,
    day: date | None = None,
) -> DataFrame:
    """Test every served model for prediction drift on one day, or on all days since the reference period."""
    days = [day] if day else None
    return monitoring.monitor_prediction_drift(
        Store(spark, store), _read_parquet(spark, predictions), reference_end, days
    )


@command
def health(
    spark: SparkSession,
    predictions: str,
    reports: str,
    reference_end: date,
    store: str,
    model: str = FLEET_MODEL,
) -> DataFrame:
    """Update one model's daily data drift, prediction drift and recall metrics."""
    inputs = _read_parquet(spark, predictions), _read_parquet(spark, reports)
    return monitoring.monitor_model(Store(spark, store), *inputs, reference_end, model)


@command
def performance(
    spark: SparkSession, predictions: str, reports: str, store: str
) -> DataFrame:
    """Update daily recall, F1 and accuracy for the served models."""
    return monitoring.track_performance(
        Store(spark, store),
        _read_parquet(spark, predictions),
        _read_parquet(spark, reports),
    )


@command
def alarms(spark: SparkSession, rules: str, store: str) -> DataFrame:
    """Evaluate alarm rules against the store's metrics and show the notifications."""
    state_store = Store(spark, store)
    return monitoring.check_alarms(
        state_store, _read_parquet(spark, rules), state_store.read("metric_points")
    ).filter("notify")


@command
def loop(
    spark: SparkSession,
    reference: str,
    readings: str,
    predictions: str,
    reports: str,
    machine_lines: str,
    store: str,
    day: date | None = None,
    trials: int = DAILY_TRIALS,
) -> DataFrame:
    """Run one iteration of the retraining loop for a day (default: today)."""
    now = datetime.combine(day or utc_now().date(), datetime.min.time())
    inputs = load_readings(spark, readings), *(
        _read_parquet(spark, path) for path in (predictions, reports, machine_lines)
    )
    return RetrainingLoop(Store(spark, store), *inputs, now, trials).run(
        load_readings(spark, reference)
    )


@command
def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame | None:
    """Run a predefined query on a directory of plant tables, and show the result or write it to a new directory."""
    result = _resolve_choice(QUERIES, name)(spark, tables)
    return result.write.parquet(output) if output else result


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = argparse.ArgumentParser(
        "millwright", description="Machine-failure analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in _COMMANDS:
        name = job.__name__.replace("_", "-")
        _add_options(
            subparsers.add_parser(name, help=job.__doc__, description=job.__doc__), job
        )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("millwright").setLevel(logging.INFO)
    try:
        result = job(build_session(f"millwright {job.__name__}"), **options)
    except MillwrightError as error:
        print(f"millwright: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    for param in list(inspect.signature(job).parameters.values())[1:]:
        param_type = (get_args(param.annotation) or [param.annotation])[0]
        converter = getattr(param_type, "fromisoformat", param_type)
        flag = "--" + param.name.replace("_", "-")
        if param.default is param.empty:
            parser.add_argument(param.name, type=converter)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(flag, type=converter, default=param.default)


def _resolve_choice(choices: dict, name: str):
    if name not in choices:
        raise InputError(f"Unknown name {name!r}; choose from {', '.join(choices)}.")
    return choices[name]


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(Folder(spark, path).require())
