"""Load page-view logs, measure engagement and predict churn."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ebbtide.jobs import end_to_end, gold, modelling
from ebbtide.jobs.dashboard import write_dashboard
from ebbtide.jobs.exploration import explore
from ebbtide.jobs.following import StreamingTables
from ebbtide.jobs.lakehouse import REFRESH_FILES_PER_BATCH, Lakehouse
from ebbtide.model.boosting import DEFAULT_PARAMS, BoostingParams
from ebbtide.model.tuning import standard_grid
from ebbtide.operators.predictions import DEFAULT_THRESHOLD
from ebbtide.plans.catalog import QUERIES
from ebbtide.session import build_session
from ebbtide.sources.scratch import scratch_scope

_THRESHOLD_HELP = "score from which a day counts as churn"
# Options for the query command. Each maps to the same-named parameter of queries that accept it.
QUERY_OPTIONS = {
    "root": {"help": "folder for the tables that the query stores"},
    "database": {"help": "database for its named tables"},
    "domain": {"help": "domain whose trend is shown"},
    "threshold": {"type": float, "help": _THRESHOLD_HELP},
    "first": {"type": dt.date.fromisoformat, "help": "first date of a backfill"},
    "last": {"type": dt.date.fromisoformat, "help": "last date of a backfill"},
    "max_delay": {
        "type": lambda hours: dt.timedelta(hours=float(hours)),
        "help": "hours after which a row is late",
    },
    "count_vanished": {
        "action": "store_true",
        "help": "count a vanished domain as churned",
    },
}


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new files and bring every table up to date."""
    Lakehouse(spark, args.root).update(args.landing, args.files_per_batch)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the silver and gold tables from all of bronze."""
    lakehouse = Lakehouse(spark, args.root)
    lakehouse.full_refresh(files_per_batch=args.files_per_batch)
    lakehouse.rebuild_labels()


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge already parsed rows into daily counts, KPIs, labels and rule counts."""
    model = (
        end_to_end.get_model_store(Lakehouse(spark, args.root)).load()
        if args.score
        else None
    )
    StreamingTables(spark, f"{args.root}/live", model=model).follow(
        args.inbox, args.every
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the exploratory analysis of the daily table."""
    explore(Lakehouse(spark, args.root).daily.read(), f"{args.root}/exploration")


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the churn rates, funnel, survival curve and cohort matrix."""
    write_dashboard(
        Lakehouse(spark, args.root).read_gold(gold.RETENTION), f"{args.root}/dashboard"
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save the churn model, and publish its predictions."""
    lakehouse = Lakehouse(spark, args.root)
    params = BoostingParams(rounds=args.rounds)
    training_set = end_to_end.load_training_set(lakehouse)
    store = end_to_end.get_model_store(lakehouse, args.threshold)
    if args.tune:
        modelling.run_training_pipeline(training_set, store, standard_grid(params))
    else:
        modelling.train_and_publish(training_set, store, params)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score each domain's latest day with the saved model."""
    lakehouse = Lakehouse(spark, args.root)
    modelling.score_current(
        lakehouse.daily.read(), end_to_end.get_model_store(lakehouse, args.threshold)
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder."""
    query = QUERIES[args.name]
    options = {
        name: value for name, value in vars(args).items() if name in QUERY_OPTIONS
    }
    if unsupported := sorted(
        options.keys() - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"{args.name} does not take {', '.join(map(_flag, unsupported))}"
        )
    result = query(spark, args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _flag(parameter: str) -> str:
    return f"--{parameter.replace('_', '-')}"


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI argument parser; ``run`` is set to the selected subcommand's handler."""
    parser = argparse.ArgumentParser(prog="ebbtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for handler in (
        _update,
        _refresh,
        _follow,
        _explore,
        _dashboard,
        _train,
        _score,
        _query,
    ):
        command = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=handler)
        if handler is not _query:
            command.add_argument("root", help="folder of the lakehouse")
        commands[handler] = command

    update, stream, train, query = (
        commands[handler] for handler in (_update, _follow, _train, _query)
    )
    update.add_argument("landing", help="folder in which the text files arrive")
    for command, batch_size in (
        (update, None),
        (commands[_refresh], REFRESH_FILES_PER_BATCH),
    ):
        command.add_argument(
            "--files-per-batch",
            type=int,
            default=batch_size,
            help="save progress after this many files",
        )
    for command in (train, commands[_score]):
        command.add_argument(
            "--threshold", type=float, default=DEFAULT_THRESHOLD, help=_THRESHOLD_HELP
        )
    stream.add_argument(
        "inbox", help="folder in which Parquet files of hourly rows arrive"
    )
    stream.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    stream.add_argument(
        "--score", action="store_true", help="also keep the saved model's risks"
    )
    train.add_argument(
        "--tune", action="store_true", help="also tune, evaluate and explain"
    )
    train.add_argument(
        "--rounds", type=int, default=DEFAULT_PARAMS.rounds, help="number of trees"
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument("data_dir", help="folder of the input tables")
    query.add_argument(
        "--output", help="new folder for the result; without it, print a preview"
    )
    for name, settings in QUERY_OPTIONS.items():
        query.add_argument(_flag(name), default=argparse.SUPPRESS, **settings)
    query.epilog = "\n".join(
        f"{name}: {query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and clean up its scratch tables on success."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ebbtide").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        args.run(spark, args)
