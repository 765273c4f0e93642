"""The command line: ``python -m fleetprint <command> --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fleetprint.learning.requests import answer, answer_self_scaled
from fleetprint.learning.stages import chain
from fleetprint.learning.training import Settings
from fleetprint.operators.labels import plates_as_labels
from fleetprint.operators.point_ids import with_point_ids
from fleetprint.operators.trajectories import Boundary
from fleetprint.plans import (
    features,
    ingest,
    models,
    points,
    reports,
    scoring,
    streams,
    traces,
    training,
    trajectories,
)
from fleetprint.session import session_builder
from fleetprint.sources.daily_files import DailyFolder, parse_lines
from fleetprint.sources.model_store import load_model
from fleetprint.sources.output import JobOutput, read_feature_csv
from fleetprint.sources.tables import SCHEMAS
from fleetprint.streaming.feeds import DailyFileStream

_PREPROCESSING_MODULES = (ingest, points, trajectories, features, reports, streams)
_CLASSIFICATION_MODULES = (training, models, scoring, traces)
_TRAINING_OPTIONS = {
    "cell": str,
    "hidden_size": int,
    "num_layers": int,
    "dropout": float,
    "learning_rate": float,
    "batch_size": int,
    "epochs": int,
    "n_classes": int,
    "seed": int,
    "learners": int,
    "average_every": int,
    "branching": int,
    "boundary": Boundary,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The ready-made jobs by name: the public functions of a session and a data folder."""
    return {
        name: function
        for topic in _PREPROCESSING_MODULES + _CLASSIFICATION_MODULES
        for name, function in inspect.getmembers(topic, inspect.isfunction)
        if function.__module__ == topic.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetprint").setLevel(logging.INFO)
    options.command(
        SparkSession.getActiveSession() or session_builder().getOrCreate(), options
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the daily CSV logs that have landed since the last run to a table of fixes."""
    DailyFileStream(spark, options.output).drain(
        DailyFolder(spark, options.logs).stream_lines()
    )


def _preprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn a folder of daily CSV logs into the scaled feature table."""
    ingest.preprocess_folder(
        DailyFolder(spark, options.logs), options.output, options.boundary
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train, save and test a classifier; run it again to carry on after a stop."""
    settings = replace(Settings(), **_get_training_options(options))
    output = JobOutput(spark, "train", options.output)
    if options.features:
        exported = read_feature_csv(spark, options.features)
        training.train_on_export(
            exported, _load_labels(exported, options), settings, output
        )
    else:
        training.train_on_log(*_read_fixes_and_labels(spark, options), settings, output)


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a saved model's predictions beside the targets, and report its accuracy."""
    model = load_model(spark, options.model, options.model_name)
    scoring.evaluate(*_read_fixes_and_labels(spark, options), model, options.output)


def _bundle(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save a model and its preprocessing together, as one fitted chain of stages."""
    model = load_model(spark, options.model, options.model_name)
    chain(model).save(options.output)


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Classify every trajectory in a folder of daily CSV logs with a saved chain."""
    scoring.classify_folder(
        options.chain, DailyFolder(spark, options.logs), options.output
    )


def _classify(spark: SparkSession, options: argparse.Namespace) -> None:
    """Predict the class of each raw trace with a saved model."""
    model = load_model(spark, options.model, options.model_name)
    reader = spark.read.schema(SCHEMAS["trace_requests"]).option("mode", "FAILFAST")
    requests = reader.load(options.traces, options.format)
    answers = (answer_self_scaled if options.self_scaled else answer)(requests, model)
    JobOutput(spark, "classify", options.output).csv("answers", answers)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made job over a data folder and store its result as Parquet."""
    job = discover_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    extra = {}
    if "output_dir" in parameters:
        extra["output_dir"] = f"{options.output}/{options.job}"
    if choices := _get_training_options(options):
        if "settings" not in parameters:
            raise SystemExit(f"{options.job} takes no training options.")
        extra["settings"] = replace(parameters["settings"].default, **choices)
    JobOutput(spark, options.job, options.output).table(
        "result", job(spark, options.data, **extra)
    )


def _read_fixes_and_labels(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    if options.logs:
        fixes = parse_lines(DailyFolder(spark, options.logs).lines())
    else:
        fixes = spark.read.parquet(options.points)
    if "point_id" not in fixes.columns:
        fixes = with_point_ids(fixes)
    return fixes, _load_labels(fixes, options)


def _load_labels(rows: DataFrame, options: argparse.Namespace) -> DataFrame:
    reader = rows.sparkSession.read
    return reader.parquet(options.labels) if options.labels else plates_as_labels(rows)


def _get_training_options(options: argparse.Namespace) -> dict:
    """The training options that were given."""
    chosen = {*_TRAINING_OPTIONS, "quartile_scaling"} & vars(options).keys()
    return {name: getattr(options, name) for name in chosen}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetprint")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(function: Callable, **extra) -> argparse.ArgumentParser:
        name = function.__name__.lstrip("_")
        text = function.__doc__
        sub = commands.add_parser(name, help=text, description=text, **extra)
        sub.add_argument("--output", required=True, help="folder for the results")
        sub.set_defaults(command=function)
        return sub

    append = command(_ingest)
    preprocess = command(_preprocess)
    train = command(_train)
    evaluate = command(_evaluate)
    classify = command(_classify)
    bundle = command(_bundle)
    predict = command(_predict)
    for sub in (append, preprocess, predict):
        sub.add_argument("--logs", required=True, help="folder of daily CSV files")
    preprocess.add_argument(
        "--boundary", type=Boundary, choices=Boundary, default="plate_day"
    )
    predict.add_argument("--chain", required=True, help="folder of a saved chain")

    for sub in (train, evaluate):
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument("--logs", help="folder of daily CSV files")
        source.add_argument("--points", help="Parquet table of fixes")
        if sub is train:
            source.add_argument(
                "--features", help="feature CSV, as `preprocess` exports it"
            )
        sub.add_argument(
            "--labels", help="Parquet table of plate and label (default: the plate)"
        )

    for sub in (evaluate, classify, bundle):
        sub.add_argument("--model", required=True, help="folder of a saved model")
        sub.add_argument("--model-name", help="which one, if the folder holds several")
    classify.add_argument(
        "--traces", required=True, help="table of request_id and points"
    )
    classify.add_argument("--format", choices=["parquet", "json"], default="parquet")
    classify.add_argument(
        "--self-scaled", action="store_true", help="scale each trace by itself"
    )

    catalogue = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    run = command(
        _run,
        epilog=f"jobs:\n{catalogue}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("--data", required=True, help="folder that holds the input tables")

    for sub in (train, run):
        group = sub.add_argument_group(
            "training options", argument_default=argparse.SUPPRESS
        )
        for name, kind in _TRAINING_OPTIONS.items():
            usual = f"usually {getattr(Settings, name)}"
            group.add_argument(f"--{name.replace('_', '-')}", type=kind, help=usual)
        group.add_argument(
            "--quartile-scaling", action="store_true", help="resist position jumps"
        )
    return parser
