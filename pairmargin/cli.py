"""Command-line interface. Run ``python -m pairmargin <job> --help`` to list a job's options."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pairmargin import queries
from pairmargin.errors import InputError, JobError
from pairmargin.model import Model
from pairmargin.operators.preparation import filter_valid_rows
from pairmargin.plans import (
    evaluation,
    experiment,
    intake,
    prediction,
    retraining,
    upkeep,
)
from pairmargin.session import build_session
from pairmargin.sources import models, synthetic, tables, text
from pairmargin.sources.folders import write_table
from pairmargin.streaming import label_join, monitoring, scoring
from pairmargin.streaming.online import OnlineFit
from pairmargin.streaming.runner import StreamOptions
from pairmargin.training.settings import SOLVERS, TrainingSettings

Option = tuple[str, dict]
Job = Callable[[SparkSession, Namespace], DataFrame | StreamingQuery]

_JOBS: list[tuple[Job, Sequence[Option]]] = []
_TABLES_BY_NAME = {
    t.name: t for t in (tables.LABELED_VECTORS, tables.LABELED_PAIRS, tables.READINGS)
}


def _option(name: str, help: str, **kwargs: object) -> Option:
    return f"--{name}", {"help": help, **kwargs}


def _path_option(name: str, help: str) -> Option:
    return _option(name, help, required=True, metavar="PATH")


def _flag_option(name: str, help: str) -> Option:
    return _option(name, help, action="store_true", default=None)


_INPUT = _path_option("input", "Parquet file or folder to read")
_OUTPUT = _path_option("output", "folder for the job's results")
_MODEL = _path_option("model", "model folder")
_MODELS = _path_option("models", "model table")
_REGISTRY = _path_option("registry", "model registry")
_NAME = _option("name", "name of the model", required=True)
_PAIRS = _flag_option("pairs", "also accept packed pairs")
_LAYOUT_OPTIONS = (
    _option("key", "column that identifies a row (default: id, if there is one)"),
    _PAIRS,
    _option(
        "layout",
        "read a standard table instead of (key, label, features)",
        choices=_TABLES_BY_NAME,
    ),
)
_NUM_FEATURES = _option("features", "length of one vector", type=int, required=True)
_THRESHOLD = _option(
    "threshold", "classify at this score, not at the best F1", type=float
)
_SEED = _option(
    "seed", "decides splits and draws", type=int, default=TrainingSettings.seed
)
_SYNTHETIC_DATA_OPTIONS = (
    _option("rows", "number of rows", type=int, default=100_000),
    _option("features", "length of one vector", type=int, default=5),
    _flag_option("pairs", "generate packed pairs of counts"),
)
_STEP_OPTIONS = (
    _option("reg-param", "strength of the L2 penalty", type=float),
    _option("step-size", "first step size of gradient descent", type=float),
    _flag_option("violator-decay", "let each margin violator also shrink the weights"),
)
_GD_OPTIONS = (*_STEP_OPTIONS, _option("max-iter", "the most steps to take", type=int))
_MINI_BATCH_OPTIONS = (
    _option("batch-fraction", "share of the rows per descent step", type=float),
    _SEED,
)
_TRAINING_OPTIONS = (
    _option("solver", "how to train", choices=SOLVERS),
    _option("gap-tol", "how close to the minimum lbfgs must get", type=float),
    _option(
        "max-gap",
        "fail if lbfgs ends further from it than this; inf never fails",
        type=float,
    ),
    *_GD_OPTIONS,
    *_MINI_BATCH_OPTIONS,
)
_STREAM_OPTIONS = (
    _option(
        "interval", "keep running and look for files this often, such as '1 minute'"
    ),
    _option("files-per-batch", "the most files in a micro-batch", type=int),
    _option("forget-after", "bound the state by forgetting ids after, say, '30 days'"),
)


def _register_job(*options: Option) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS.append((job, options))
        return job

    return register


def _apply_cli_overrides(defaults, args: Namespace):
    """Return a copy of the ``defaults`` dataclass with command-line overrides applied."""
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(defaults)
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _build_gd_settings(args: Namespace) -> TrainingSettings:
    return _apply_cli_overrides(TrainingSettings(solver="gd"), args)


def _build_stream_options(args: Namespace) -> StreamOptions:
    return _apply_cli_overrides(StreamOptions(), args)


def _table(
    spark: SparkSession, args: Namespace, labelled: bool = True
) -> tables.Table | tables.PlainTable:
    if args.layout:
        return _TABLES_BY_NAME[args.layout]
    key = args.key or ("id" if "id" in spark.read.parquet(args.input).columns else None)
    return tables.PlainTable(key, bool(args.pairs), labelled)


def _read_valid_rows(spark: SparkSession, args: Namespace, d: int) -> DataFrame:
    table = _table(spark, args)
    return filter_valid_rows(table.read(spark, args.input), d, table.holds_pairs)


def _load_stored_model(spark: SparkSession, args: Namespace) -> Model:
    return models.get_model_by_name(
        tables.STORED_MODELS.read(spark, args.models), args.name
    )


@_register_job(
    _INPUT,
    _OUTPUT,
    *_LAYOUT_OPTIONS,
    _NUM_FEATURES,
    *_TRAINING_OPTIONS,
    _flag_option("with-mean", "centre the features"),
    _flag_option("with-std", "scale the features to unit deviation"),
    _flag_option(
        "keep-statistics",
        "record the features' means and deviations even without scaling",
    ),
    _option("train-share", "share of the rows to train on", type=float),
    _THRESHOLD,
)
def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split the data, train a model, evaluate it on the held-out set and save it."""
    table = _table(spark, args)
    settings = _apply_cli_overrides(experiment.HIGH_ITERATION_SETTINGS, args)
    config = experiment.Experiment(
        table.key, args.features, table.holds_pairs, settings
    )
    df = table.read(spark, args.input)
    return experiment.train_and_evaluate(
        df, args.output, _apply_cli_overrides(config, args)
    )


@_register_job(_OUTPUT, *_SYNTHETIC_DATA_OPTIONS, *_TRAINING_OPTIONS)
def accept(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and evaluate on synthetic data to verify an installation."""
    settings = _apply_cli_overrides(experiment.HIGH_ITERATION_SETTINGS, args)
    return experiment.run_acceptance_test(
        spark,
        args.output,
        args.rows,
        args.features,
        args.seed,
        bool(args.pairs),
        settings,
    )


@_register_job(_OUTPUT, *_SYNTHETIC_DATA_OPTIONS, _SEED)
def generate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a balanced synthetic dataset with two known classes."""
    generate_data = synthetic.vector_pairs if args.pairs else synthetic.single_vectors
    return write_table(
        generate_data(spark, args.rows, args.features, args.seed),
        f"{args.output}/vectors",
    )


@_register_job(_MODEL, _INPUT, _OUTPUT, *_LAYOUT_OPTIONS)
def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a table with a saved model."""
    table = _table(spark, args, labelled=False)
    return prediction.predict(spark, args.model, args.input, args.output, table)


@_register_job(_MODEL, _INPUT, _OUTPUT, *_LAYOUT_OPTIONS, _THRESHOLD)
def evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate a saved model on a labelled table and write its curves and metrics."""
    table = _table(spark, args)
    return evaluation.evaluate(
        spark, args.model, args.input, args.output, table, args.threshold
    )


@_register_job(_INPUT, _OUTPUT, _NUM_FEATURES, _PAIRS)
def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate rows, quarantine invalid ones and count errors per feed."""
    df = spark.read.parquet(args.input)
    return intake.validate_and_quarantine(
        df, args.output, args.features, bool(args.pairs)
    )


@_register_job(
    _path_option("input", "folder of text files"),
    _OUTPUT,
    _NUM_FEATURES,
    _flag_option("from-table", "the input is a Parquet table of lines instead"),
)
def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse text lines of the form 'label index:value ...' into a typed table."""
    read = tables.VECTOR_LINES.read if args.from_table else text.read_lines
    return intake.ingest_text(read(spark, args.input), args.output, args.features)


@_register_job(_MODELS, _OUTPUT)
def export_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export each model in a model table to its own directory."""
    exported_df = models.export_models(
        tables.STORED_MODELS.read(spark, args.models), args.output
    )
    return exported_df.select("model_name", "status", "folder")


@_register_job(
    _INPUT,
    _OUTPUT,
    *_LAYOUT_OPTIONS,
    _NUM_FEATURES,
    *_GD_OPTIONS,
    *_MINI_BATCH_OPTIONS,
    _option("stop-after", "stop at this step, to continue later", type=int),
)
def resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a checkpointed gradient descent run."""
    df = _read_valid_rows(spark, args, args.features)
    return retraining.resume_training(
        df, args.features, args.output, _build_gd_settings(args), args.stop_after
    )


@_register_job(_MODELS, _NAME, _INPUT, _OUTPUT, *_LAYOUT_OPTIONS, *_TRAINING_OPTIONS)
def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Warm-start training from a stored model and save the result as a new model."""
    initial_model = _load_stored_model(spark, args)
    settings = _apply_cli_overrides(TrainingSettings(), args)
    df = _read_valid_rows(spark, args, initial_model.d)
    return retraining.retrain_with_warm_start(
        df, initial_model, f"{args.output}/model", settings
    )


@_register_job(
    _INPUT,
    _OUTPUT,
    _NUM_FEATURES,
    _PAIRS,
    _option("by", "group column", required=True),
    *_GD_OPTIONS,
)
def fit_per_group(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train one model per group and write the results to a model table."""
    df = spark.read.parquet(args.input)
    tables.require_columns(df, "label double, features array<double>")
    df = filter_valid_rows(df, args.features, bool(args.pairs))
    return retraining.train_models_per_group(
        df, args.by, args.features, args.output, _build_gd_settings(args)
    )


@_register_job(_REGISTRY, _MODELS, _NAME)
def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a model from a model table to a registry."""
    registry = models.ModelRegistry(spark, args.registry)
    registry.publish(args.name, _load_stored_model(spark, args))
    return registry.models().select("model_name", "d")


@_register_job(_REGISTRY, _NAME, _INPUT, *_LAYOUT_OPTIONS, *_TRAINING_OPTIONS)
def challenge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a challenger model and publish it if it outperforms the live model."""
    registry = models.ModelRegistry(spark, args.registry)
    df = _read_valid_rows(
        spark, args, models.get_model_by_name(registry.models(), args.name).d
    )
    key = _table(spark, args).key
    settings = _apply_cli_overrides(TrainingSettings(), args)
    if key is None:
        raise InputError(
            "old and new model must be judged on the same rows; give their --key"
        )
    return retraining.train_and_promote_challenger(
        df, key, registry, args.name, settings
    )


@_register_job(
    _MODEL,
    _OUTPUT,
    _option("vectors", "vectors to start the table from", metavar="PATH"),
    _option("changes", "changes to merge", metavar="PATH"),
)
def rescore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Initialize a stored score table, or merge vector changes into it."""
    score_table = upkeep.ScoreTable(
        spark, args.output, models.load_classifier(spark, args.model)
    )
    if args.vectors:
        score_table.start(tables.LABELED_VECTORS.read(spark, args.vectors))
    if args.changes:
        score_table.merge(tables.VECTOR_CHANGES.read(spark, args.changes))
    return score_table.read()


@_register_job(
    _OUTPUT,
    _option("scores", "logged scores to add", metavar="PATH"),
    _option("labels", "late reports to merge", metavar="PATH"),
)
def merge_labels(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge late-arriving labels into a stored request table and evaluate each scorer."""
    outcome_table = upkeep.OutcomeTable(spark, args.output)
    if args.scores:
        outcome_table.add_requests(tables.SCORE_LOG.read(spark, args.scores))
    if args.labels:
        outcome_table.merge(tables.LATE_LABELS.read(spark, args.labels))
    return outcome_table.metrics()


@_register_job(_MODEL, _INPUT, _OUTPUT, *_STREAM_OPTIONS)
def stream_predict(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score a stream of vectors with a saved model."""
    return scoring.predict_stream(
        spark, args.model, args.input, args.output, _build_stream_options(args)
    )


@_register_job(
    _path_option("model", "model folder, or with --name a model registry"),
    _option("name", "name of the model in the registry"),
    _INPUT,
    _OUTPUT,
    *_STREAM_OPTIONS,
)
def stream_predict_live(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score a stream of vectors with the latest saved or published model."""

    def load_latest_model() -> models.Revision:
        if args.name:
            return models.ModelRegistry(spark, args.model).revision(args.name)
        return models.load_revision(spark, args.model)

    return scoring.predict_stream_with_refresh(
        spark, load_latest_model, args.input, args.output, _build_stream_options(args)
    )


@_register_job(
    _MODELS,
    _NAME,
    _path_option("entities", "entity vectors"),
    _INPUT,
    _OUTPUT,
    *_STREAM_OPTIONS,
)
def stream_pairs(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Score a stream of entity id pairs."""
    entities_df = tables.ENTITY_VECTORS.read(spark, args.entities)
    model = _load_stored_model(spark, args)
    return scoring.score_pair_stream(
        entities_df, model, args.input, args.output, _build_stream_options(args)
    )


@_register_job(
    _INPUT,
    _OUTPUT,
    _option("threshold", "lowest positive score", type=float, default=0),
    *_STREAM_OPTIONS,
)
def stream_confusion(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a daily confusion matrix for each scorer."""
    monitor = monitoring.daily_confusion(args.threshold)
    return monitor.start(spark, args.input, args.output, _build_stream_options(args))


@_register_job(_INPUT, _OUTPUT, *_STREAM_OPTIONS)
def stream_auroc(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a running ROC AUC estimate for each scorer."""
    return monitoring.running_roc_area().start(
        spark, args.input, args.output, _build_stream_options(args)
    )


@_register_job(_INPUT, _OUTPUT, _NUM_FEATURES, *_STREAM_OPTIONS)
def stream_statistics(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain running feature means and standard deviations for each feed."""
    monitor = monitoring.running_feature_statistics(args.features)
    return monitor.start(spark, args.input, args.output, _build_stream_options(args))


@_register_job(
    _path_option("scores", "arriving scores"),
    _path_option("labels", "arriving reports"),
    _OUTPUT,
    *_STREAM_OPTIONS,
)
def stream_labels(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Join a stream of scores with labels reported within seven days."""
    return label_join.join_labels(
        spark,
        args.scores,
        args.labels,
        args.output,
        options=_build_stream_options(args),
    )


@_register_job(_MODELS, _NAME, _INPUT, _OUTPUT, *_STEP_OPTIONS, *_STREAM_OPTIONS)
def stream_learn(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Update a stored model with one gradient descent step per week of streamed vectors."""
    trainer = OnlineFit(
        spark, args.output, _load_stored_model(spark, args), _build_gd_settings(args)
    )
    return trainer.start(args.input, _build_stream_options(args))


@_register_job(
    _option(
        "name",
        "see below",
        required=True,
        choices=queries.get_jobs_by_name(),
        metavar="NAME",
    ),
    _path_option("tables", "folder that holds each input table as <name>.parquet"),
    _option("output", "also write the result to <output>/result", metavar="PATH"),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined job on a directory of tables."""
    result = queries.get_jobs_by_name()[args.name](spark, args.tables)
    return write_table(result, f"{args.output}/result") if args.output else result


def _format_job_list() -> str:
    """List each predefined job with the first line of its docstring."""
    jobs = queries.get_jobs_by_name().items()
    return "\n".join(f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in jobs)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pairmargin")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, options in _JOBS:
        name = job.__name__.replace("_", "-")
        summary = job.__doc__
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            epilog=_format_job_list() if job is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=job)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job. Batch jobs print a result preview; streaming jobs block until termination."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        result = args.run(
            spark or build_session(f"pairmargin {args.run.__name__}"), args
        )
    except JobError as error:
        raise SystemExit(f"pairmargin: {error}") from error
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(truncate=200, vertical=len(result.columns) > 8)
