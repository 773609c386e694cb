"""Command-line interface to prepare and export raw files, train and test models, and run built-in jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalframe.datasets import (
    DATASET_NAMES,
    HOLDOUT_RATIO,
    SEED,
    override_dataset_sources,
)
from signalframe.export import export_tables
from signalframe.plans import (
    feeding,
    fitting,
    fusion,
    ingest,
    preparing,
    profiles,
    runs,
    sampling,
    scoring,
    spectra,
    streams,
    training,
)
from signalframe.plans.inputs import (
    read_archives,
    read_corpus,
    read_lines,
    open_model_store,
)
from signalframe.preparation import (
    PreparationPipeline,
    read_archive_lines,
    count_stored_by_class,
)
from signalframe.sources.model_store import ModelStore
from signalframe.sources.prepared_store import PreparedStore
from signalframe.training.corpus import Corpus
from signalframe.training.experiment import MODES, Experiment
from signalframe.training.recipes import TRAINABLE_MODELS, build_recipe

JOB_MODULES = (
    ingest,
    preparing,
    profiles,
    sampling,
    feeding,
    spectra,
    scoring,
    fusion,
    fitting,
    training,
    runs,
    streams,
)
MAX_DISPLAY_ROWS = 40
SOURCES_HELP = 'other source names, as in {"mitbih": {"a": "train", "b": "test"}, "ptbdb": {"pool": null}}'


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public jobs whose only required parameters are ``spark`` and ``data_dir``, keyed by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and name[0] != "_"
            ):
                parameters = inspect.signature(function).parameters.values()
                required_params = [
                    p.name
                    for p in parameters
                    if p.default is p.empty and p.kind != p.VAR_KEYWORD
                ]
                if required_params == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Spark settings come from ``spark-submit`` or the Spark configuration files."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("signalframe").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="signalframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs)

    run_parser = add_command("run", _run_job)
    run_parser.add_argument(
        "job",
        choices=get_available_jobs(),
        metavar="job",
        help="one of the names that 'jobs' lists",
    )
    run_parser.add_argument("data", help="the folder of input tables")
    run_parser.add_argument(
        "--output", help="where a job that stores tables or models keeps them"
    )
    run_parser.add_argument(
        "--result", help="write the whole result to this new Parquet folder"
    )

    prepare_parser = add_command("prepare", _prepare)
    prepare_parser.add_argument(
        "input", help="a folder of CSV files, or one with the csv_lines table"
    )
    prepare_parser.add_argument(
        "output", help="the folder for the prepared tables and class weights"
    )
    prepare_parser.add_argument(
        "--archives", action="store_true", help="read zip files, or the archives table"
    )
    prepare_parser.add_argument(
        "--datasets", nargs="+", choices=DATASET_NAMES, default=DATASET_NAMES
    )
    prepare_parser.add_argument(
        "--sources", type=json.loads, default={}, help=SOURCES_HELP
    )
    prepare_parser.add_argument(
        "--shards", type=int, help="the number of files per table; by default, by size"
    )
    prepare_parser.add_argument(
        "--test-ratio", type=float, default=HOLDOUT_RATIO, help="for pooled datasets"
    )
    prepare_parser.add_argument("--seed", type=int, default=SEED)
    prepare_parser.add_argument(
        "--overwrite", action="store_true", help="prepare finished datasets again"
    )

    export_parser = add_command("export", _export)
    export_parser.add_argument("prepared", help="a folder that 'prepare' has filled")
    export_parser.add_argument("data", help="the data folder that gets the two tables")

    train_parser = add_command("train", _train)
    train_parser.add_argument("model", choices=TRAINABLE_MODELS)
    source_group = train_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--prepared", help="a folder that 'prepare' has filled")
    source_group.add_argument(
        "--data", help="a folder with the beats and class_names tables"
    )
    train_parser.add_argument(
        "--output", required=True, help="the folder for models, curves and test results"
    )
    train_parser.add_argument(
        "--pretrained",
        help="the model table with the networks and projections for fusion",
    )
    train_parser.add_argument("--datasets", nargs="+", help="by default, all")
    train_parser.add_argument(
        "--reduce", action="store_true", help="use the class-capped variant, unweighted"
    )
    train_parser.add_argument(
        "--modes", nargs="+", choices=MODES, default=["validate", "test"]
    )
    train_parser.add_argument(
        "--epochs", type=int, help="by default, the model's own number"
    )
    train_parser.add_argument("--seed", type=int, default=SEED)
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("signalframe").getOrCreate()


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, function in get_available_jobs().items():
        print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run a built-in job and display or save its result."""
    job = get_available_jobs()[arguments.job]
    options = {"output_dir": arguments.output} if arguments.output else {}
    if options and not {"output_dir", "options"} & set(
        inspect.signature(job).parameters
    ):
        raise SystemExit(f"{arguments.job} stores nothing, so it takes no --output")
    result_df = job(_get_spark_session(), arguments.data, **options)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(MAX_DISPLAY_ROWS)


def _prepare(arguments: argparse.Namespace) -> None:
    """Convert raw CSV files or zip archives into prepared tables and class weights."""
    spark = _get_spark_session()
    datasets = [
        dataset
        for dataset in override_dataset_sources(arguments.sources)
        if dataset.name in arguments.datasets
    ]
    store = PreparedStore(spark, arguments.output)
    settings = arguments.test_ratio, arguments.seed, arguments.shards
    pipeline = PreparationPipeline(store, datasets, *settings, require_sources=True)

    def load_lines() -> DataFrame:
        if arguments.archives:
            return read_archive_lines(
                read_archives(spark, arguments.input), store.archive_report, datasets
            )
        return read_lines(spark, arguments.input)

    pipeline.run(load_lines, arguments.overwrite)
    count_stored_by_class(store).orderBy("dataset", "split", "variant", "label").show(
        MAX_DISPLAY_ROWS
    )


def _export(arguments: argparse.Namespace) -> None:
    """Export prepared data to the beats and class_names tables that the jobs read."""
    export_tables(
        PreparedStore(_get_spark_session(), arguments.prepared), arguments.data
    )


def _train(arguments: argparse.Namespace) -> None:
    """Train, validate or test a model."""
    spark = _get_spark_session()
    if arguments.prepared:
        store = PreparedStore(spark, arguments.prepared)
        corpus = Corpus.from_prepared(store, arguments.datasets, arguments.reduce)
    else:
        corpus = read_corpus(
            spark, arguments.data, arguments.datasets, arguments.reduce
        )
    experiment = Experiment(corpus, arguments.output, arguments.seed)

    if arguments.pretrained:
        pretrained_store = ModelStore(spark, arguments.pretrained)
    else:
        pretrained_store = (
            open_model_store(spark, arguments.data)
            if arguments.data
            else experiment.models
        )
    recipe = build_recipe(arguments.model, pretrained_store, list(corpus.n_classes))
    experiment.run(recipe, arguments.modes, arguments.epochs)
    run_filter = col("model").isin(*recipe.names) & col("dataset").isin(
        *corpus.n_classes
    )
    report_df = experiment.report().filter(run_filter).filter("kept OR phase = 'test'")
    report_df.orderBy("dataset", "model", "phase").show(MAX_DISPLAY_ROWS)
