"""Command-line interface: ``python -m riskframe JOB INPUT OUTPUT [options]``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from riskframe.ml.boosting.rows import MAX_BINS
from riskframe.ml.neural import NetworkSettings
from riskframe.operators.folds import KFoldSplitter
from riskframe.plans import presets
from riskframe.plans.audits import columns, keys
from riskframe.plans.features.matrix import MatrixOptions, write_matrix
from riskframe.plans.features.matrix_store import MatrixStore
from riskframe.plans.ingest.loan_files import STRICT_SCHEMAS, load_csv_files
from riskframe.plans.modelling import boosted, neural, searches, tuned
from riskframe.session import build_session
from riskframe.sources.schemas import LOAN_TABLES, SCHEMAS
from riskframe.sources.tables import read_tables
from riskframe.storage import write_table
from riskframe.tuning.search import TRIALS_AT_ONCE

_AUDIT_JOBS = (
    columns.missing_value_profile,
    columns.column_ranges,
    columns.category_vocabulary,
    columns.cleaning_rule_audit,
    keys.input_key_audit,
    keys.history_coverage,
)
_SEARCH_STRATEGIES = {
    "grid": (searches.run_grid_search, searches.GRID_SCORING),
    "tpe": (searches.run_tpe_search, searches.TPE_SCORING),
    "gp": (searches.run_gaussian_process_search, searches.GAUSSIAN_PROCESS_SCORING),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    spark = build_session(master=args.master)
    # Boosting runs thousands of small jobs, whose INFO logs would obscure the progress messages.
    spark.sparkContext.setLogLevel("WARN")
    args.run(spark, args)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert the eight CSV files to Parquet tables, with a report on what was loaded."""
    schemas = SCHEMAS if args.lenient else STRICT_SCHEMAS
    write_table(
        load_csv_files(spark, args.input, args.output, schemas),
        f"{args.output}/load_report",
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile the inputs' columns and keys."""
    for audit in _AUDIT_JOBS:
        write_table(audit(spark, args.input), f"{args.output}/{audit.__name__}")


def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the wide feature matrix and its catalog."""
    write_matrix(spark, args.input, args.output, _matrix_options(args))


def _ensemble(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score unlabelled applicants with a five-seed boosted-tree ensemble."""
    kwargs = {
        "options": _matrix_options(args),
        "single_file": args.single_file,
        "max_bins": args.max_bins,
    }
    boosted.run_ensemble(spark, args.input, args.output, args.trees, **kwargs)


def _cross_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-validate boosted trees, writing held-out scores and feature importances."""
    kwargs = {
        "options": _matrix_options(args),
        "folds": KFoldSplitter(stratified=not args.plain_folds),
        "max_bins": args.max_bins,
    }
    boosted.run_cross_validation(spark, args.input, args.output, args.trees, **kwargs)


def _network(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score unlabelled applicants with a neural network."""
    neural.run_network(
        spark,
        args.input,
        args.output,
        _network_settings(args),
        _matrix_options(args),
        args.single_file,
    )


def _validate_network(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-validate the neural network, writing held-out scores and each epoch's fit to an empty folder."""
    neural.run_network_validation(
        spark, args.input, args.output, _network_settings(args), _matrix_options(args)
    )


def _bins(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the binned training rows and a report of the bins to an empty folder."""
    scoring = searches.Scoring(options=_matrix_options(args), max_bins=args.max_bins)
    searches.run_binning(spark, args.input, args.output, scoring)


def _tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search the tree settings and score unlabelled applicants with the best, writing to an empty folder."""
    overrides = {
        "max_rounds": args.trees,
        "options": _matrix_options(args),
        "max_bins": args.max_bins,
    }
    scoring = replace(searches.GAUSSIAN_PROCESS_SCORING, **overrides)
    tuned.run_tuned_ensemble(
        spark, args.input, args.output, args.trials, scoring, args.single_file
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery into the feature matrix that is stored in the output folder."""
    if not MatrixStore(spark, args.output).merge(
        read_tables(spark, args.input, args.tables), args.delivery
    ):
        logging.getLogger(__name__).info("delivery %s was merged before", args.delivery)


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tune the tree settings. Started again with the same output folder, it goes on where it stopped."""
    run_search, scoring = _SEARCH_STRATEGIES[args.method]
    overrides = {
        "options": _matrix_options(args),
        "max_bins": args.max_bins,
        "trials_at_once": args.trials_at_once,
    }
    scoring = replace(scoring, max_rounds=args.trees, **overrides)
    ranked_trials = run_search(
        spark, args.input, args.trials, scoring=scoring, store=f"{args.output}/store"
    )
    write_table(ranked_trials, f"{args.output}/trials")


def _matrix_options(args: argparse.Namespace) -> MatrixOptions:
    return MatrixOptions(num_rows=args.num_rows, narrow=args.narrow)


def _network_settings(args: argparse.Namespace) -> NetworkSettings:
    return NetworkSettings(
        epochs=args.epochs, shards=args.shards, steps_per_wave=args.steps_per_wave
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Credit-risk features and models on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(name: str, handler: Callable) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument(
            "input", help="folder with the loan tables, as Parquet or headed CSV"
        )
        command.add_argument("output", help="folder for the results")
        command.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
        command.set_defaults(run=handler)
        return command

    load = add_job("load", _load)
    add_job("audit", _audit)
    features = add_job("features", _features)
    ensemble = add_job("ensemble", _ensemble)
    validate = add_job("cross-validate", _cross_validate)
    network = add_job("network", _network)
    search = add_job("search", _search)
    validate_network = add_job("cross-validate-network", _validate_network)
    bins = add_job("bins", _bins)
    tune = add_job("tune-and-predict", _tune)
    refresh = add_job("refresh", _refresh)

    for command in (
        features,
        ensemble,
        validate,
        network,
        search,
        validate_network,
        bins,
        tune,
    ):
        command.add_argument(
            "--num-rows", type=int, help="read only the first rows of each input"
        )
        command.add_argument(
            "--narrow", action="store_true", help="narrow the matrix's numeric types"
        )
    for command in (ensemble, network, tune):
        command.add_argument(
            "--single-file", action="store_true", help="write one prediction file"
        )
    for command in (validate, search, tune):
        command.add_argument(
            "--trees", type=int, default=presets.MAX_ROUNDS, help="most trees per model"
        )
    for command in (ensemble, validate, search, bins, tune):
        command.add_argument(
            "--max-bins",
            type=int,
            default=MAX_BINS,
            help="most bins per feature, from 2 to 255",
        )
    load.add_argument(
        "--lenient",
        action="store_true",
        help="require only the columns that a rule names",
    )
    ensemble.add_argument(
        "--trees", type=int, default=presets.ENSEMBLE_ROUNDS, help="trees per model"
    )
    validate.add_argument(
        "--plain-folds", action="store_true", help="do not stratify the folds"
    )
    for command in (network, validate_network):
        defaults = NetworkSettings()
        command.add_argument("--epochs", type=int, default=defaults.epochs)
        command.add_argument(
            "--shards",
            type=int,
            default=defaults.shards,
            help="tasks that train side by side",
        )
        command.add_argument(
            "--steps-per-wave",
            type=int,
            default=defaults.steps_per_wave,
            help="batches per averaging",
        )
    search.add_argument(
        "--trials-at-once",
        type=int,
        default=TRIALS_AT_ONCE,
        help="trials that share their passes",
    )
    search.add_argument("--method", choices=_SEARCH_STRATEGIES, default="tpe")
    search.add_argument(
        "--trials",
        type=int,
        default=5,
        help="for gp, the guided trials after two random ones",
    )
    tune.add_argument(
        "--trials", type=int, default=10, help="the guided trials after two random ones"
    )
    refresh.add_argument(
        "--delivery",
        required=True,
        help="a name by which a repeated delivery is recognised",
    )
    refresh.add_argument(
        "--tables",
        nargs="+",
        choices=LOAN_TABLES,
        default=LOAN_TABLES,
        help="the tables delivered",
    )
    return parser
