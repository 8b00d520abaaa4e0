"""Command-line interface: load, label, train, block, dedupe, identify, stream and query."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from rollmatch import queries
from rollmatch.console import ConsoleLabeller
from rollmatch.enrolment import CORE_FIELDS, ENROLMENT_SCHEMA, compared_field
from rollmatch.model import (
    MATCH_THRESHOLD,
    RECALL_TARGET,
    REPORT_THRESHOLD,
    Field,
    MatchModel,
    ModelError,
    Predicate,
    default_predicates,
)
from rollmatch.operators.cleaning import clean_values
from rollmatch.operators.clustering import Resolution
from rollmatch.operators.constraints import KeyViolation
from rollmatch.operators.labels import LABEL_COLUMNS, TooFewLabels
from rollmatch.plans.database_blocking import MAP_TABLE, block_table
from rollmatch.plans.deduplication import deduplicate, stored_or_trained_model
from rollmatch.plans.identities import PupilIdStore
from rollmatch.plans.labelling import LabelStore, draw_pool, labelling_session
from rollmatch.plans.loading import load_export
from rollmatch.plans.training import train_model, with_similarity_predicates
from rollmatch.session import MissingSetting, start_session
from rollmatch.sources.chunks import CHUNK_ROWS
from rollmatch.sources.database import Database
from rollmatch.sources.dataset import CHANGE_SCHEMA, LABEL_SCHEMA
from rollmatch.sources.export_files import stream_export
from rollmatch.sources.models import load_model
from rollmatch.sources.tables import StoredTable
from rollmatch.streaming.ingest import ExportIngest
from rollmatch.streaming.labels import LabelMonitor
from rollmatch.streaming.matching import ArrivalWarnings, DoubleEntries, LiveReport
from rollmatch.streaming.register import DailyIntake, RegisterUpsert
from rollmatch.streaming.runner import StreamJob, read_parquet_stream

Arguments = argparse.Namespace

PLAIN_STREAMS = {
    "ingest": ExportIngest,
    "upsert": RegisterUpsert,
    "intake": DailyIntake,
}
MATCHING_STREAMS = {
    "warnings": ArrivalWarnings,
    "report": LiveReport,
    "labels": LabelMonitor,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in ``rollmatch.queries``, keyed by name."""
    query_functions = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_query_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if has_query_signature and not name.startswith("_"):
                query_functions[name] = function
    return query_functions


def _records(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.table:
        return clean_values(
            Database.from_session(spark).read_table(args.table), ENROLMENT_SCHEMA
        )
    if args.register:
        return clean_values(spark.read.parquet(args.register), ENROLMENT_SCHEMA)
    return StoredTable(spark, f"{args.folder}/clean").read()


def _labels(spark: SparkSession, args: Arguments) -> DataFrame:
    labels = LabelStore(spark, args.folder).read_answers()
    if args.labels:
        labels = labels.union(spark.read.parquet(args.labels).select(LABEL_COLUMNS))
    return labels


def _fields(args: Arguments) -> list[Field]:
    return [compared_field(name) for name in args.fields]


def _get_predicates(args: Arguments) -> list[Predicate]:
    predicates = default_predicates([compared_field(name) for name in args.block_on])
    return with_similarity_predicates(predicates) if args.similarity else predicates


def _load_saved_model(spark: SparkSession, args: Arguments) -> MatchModel:
    return load_model(spark, args.model or f"{args.folder}/model")


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load CSV export files into the raw and clean tables."""
    result = load_export(spark, args.source, args.folder, truncate=args.truncate)
    if args.table:
        Database.from_session(spark).replace_table(result.clean, args.table)
    print(
        f"{result.clean.count()} records loaded, {result.quarantine.count()} lines refused, "
        f"{result.flagged_values.count()} values flagged"
    )


def _label(spark: SparkSession, args: Arguments) -> None:
    """Interactively label the most informative record pairs (active learning)."""
    records = _records(spark, args)
    fields = _fields(args)
    pool = draw_pool(records, default_predicates(fields))
    labelling_session(
        records, pool, fields, ConsoleLabeller(args.fields), args.folder, args.batch
    )
    LabelStore(spark, args.folder).read_answers().groupBy("answer").count().show()


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train a scorer and blocking rules from the labels, replacing any saved model."""
    inputs = (
        _records(spark, args),
        _labels(spark, args),
        _fields(args),
        _get_predicates(args),
    )
    for rule in train_model(*inputs, args.folder, args.recall).rules:
        print(f"rule {rule.rule_id}: {rule}")


def _block(spark: SparkSession, args: Arguments) -> None:
    """Populate the blocking map for a register in the database, or resume an interrupted run."""
    database = Database.from_session(spark, chunk_rows=args.chunk_rows)
    rules = load_model(spark, args.model).rules
    keys = block_table(
        database, args.table, rules, args.map_table, resume=not args.afresh
    )
    print(f"{keys.count()} keys in {args.map_table}")


def _dedupe(spark: SparkSession, args: Arguments) -> None:
    """Report pupils with multiple enrolment numbers, training first if no model is saved."""
    records = _records(spark, args)
    if args.model:
        model = _load_saved_model(spark, args)
    else:
        inputs = records, _labels(spark, args), _fields(args), _get_predicates(args)
        model = stored_or_trained_model(*inputs, args.folder, args.recall)
    thresholds = {"threshold": args.threshold, "min_score": args.min_score}
    report = deduplicate(records, model, args.folder, **thresholds)
    report.show(args.show, truncate=False)
    print(f"{report.count()} duplicate pairs, stored in {args.folder}/report")


def _identify(spark: SparkSession, args: Arguments) -> None:
    """Assign every record a pupil id that is stable across runs."""
    clusters = Resolution(
        _records(spark, args), _load_saved_model(spark, args)
    ).clusters()
    id_store = PupilIdStore(spark, f"{args.folder}/pupil_ids")
    pupils = id_store.carry_over(clusters).where("rec_no = anchor_id")
    n_pupils, n_inherited = pupils.selectExpr("count(*)", "count(inherited_id)").first()
    print(
        f"{n_pupils} pupils, {n_inherited} with an earlier id; {id_store.retired().count()} ids retired"
    )


def _build_stream_job(spark: SparkSession, args: Arguments) -> StreamJob:
    folder = f"{args.folder}/streams/{args.job}"
    if args.job in PLAIN_STREAMS:
        return PLAIN_STREAMS[args.job](spark, folder)
    if args.job in MATCHING_STREAMS:
        return MATCHING_STREAMS[args.job](
            _records(spark, args), _load_saved_model(spark, args), folder
        )
    return DoubleEntries(spark, _load_saved_model(spark, args), folder)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on a folder of incoming export files, changes or labels."""
    if args.job == "ingest":
        stream_df = stream_export(spark, args.source, args.files_per_batch)
    else:
        schema = LABEL_SCHEMA if args.job == "labels" else CHANGE_SCHEMA
        stream_df = read_parquet_stream(
            spark, args.source, schema, args.files_per_batch
        )
    job = _build_stream_job(spark, args)
    if args.every:
        job.start(stream_df, args.every).awaitTermination()
    else:
        job.catch_up(stream_df).show(args.show)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query on a data folder."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show)


_COMMANDS = {
    "load": _load,
    "label": _label,
    "train": _train,
    "block": _block,
    "dedupe": _dedupe,
    "identify": _identify,
    "stream": _stream,
    "query": _query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        "rollmatch", description="Find duplicates in a register."
    )
    parser.add_argument(
        "-v", "--verbose", action="store_true", help="log each stored table"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    load, label, train, block, dedupe, identify, stream, query = subparsers = [
        commands.add_parser(name, help=handler.__doc__, description=handler.__doc__)
        for name, handler in _COMMANDS.items()
    ]
    for command, handler in zip(subparsers, _COMMANDS.values()):
        command.set_defaults(run=handler)

    stream.add_argument("job", choices=[*PLAIN_STREAMS, *MATCHING_STREAMS, "doubles"])
    for command in (load, stream):
        command.add_argument("source", help="the input file or folder")
    for command in (load, label, train, dedupe, identify, stream):
        command.add_argument(
            "folder", help="where tables, labels and the model are kept"
        )
        command.add_argument(
            "--table", help="a database table that holds the clean register"
        )
    for command in (label, train, dedupe, identify, stream):
        command.add_argument(
            "--register", help="a Parquet register, in place of the loaded one"
        )
    for command in (label, train, dedupe):
        command.add_argument(
            "--fields", nargs="+", default=CORE_FIELDS, help="fields to compare"
        )
    for command in (train, dedupe):
        command.add_argument(
            "--labels", help="Parquet labels to use beside the stored answers"
        )
        command.add_argument(
            "--block-on", nargs="+", default=CORE_FIELDS, help="fields for rules"
        )
        command.add_argument(
            "--similarity", action="store_true", help="offer similarity rules"
        )
        command.add_argument(
            "--recall", type=float, default=RECALL_TARGET, help="of the rules"
        )
    for command in (dedupe, identify, stream):
        command.add_argument("--model", help="a saved model, in place of the folder's")

    load.add_argument("--truncate", action="store_true", help="cut over-wide values")
    label.add_argument("--batch", type=int, default=10, help="questions between refits")
    block.add_argument("table", help="the database table that holds the clean register")
    block.add_argument("model", help="the saved model whose rules give the keys")
    block.add_argument("--map-table", default=MAP_TABLE, help="the table for the keys")
    block.add_argument(
        "--chunk-rows", type=int, default=CHUNK_ROWS, help="rows per transaction"
    )
    block.add_argument(
        "--afresh", action="store_true", help="discard what a stopped run added"
    )
    dedupe.add_argument(
        "--threshold", type=float, default=MATCH_THRESHOLD, help="to cluster"
    )
    dedupe.add_argument(
        "--min-score", type=float, default=REPORT_THRESHOLD, help="to report"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files to take at a time"
    )
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument("data_dir", help="a folder of Parquet tables")
    query.add_argument("--output", help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rollmatch").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    spark_conf = {
        name: value for name, _, value in (item.partition("=") for item in args.conf)
    }
    try:
        args.run(SparkSession.getActiveSession() or start_session(spark_conf), args)
    except (
        FileNotFoundError,
        KeyViolation,
        MissingSetting,
        ModelError,
        TooFewLabels,
    ) as error:
        print(f"rollmatch: {error}", file=sys.stderr)
        return 1
    return 0
