"""CLI for the batch and streaming jobs: ``python -m clickodds <command> --help``."""

import argparse
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickodds.model.boosting import BoostingSettings
from clickodds.model.setups import STANDARD_SETUPS, Setup
from clickodds.operators.days import number_days
from clickodds.operators.prepare import add_day_and_hour, drop_text_columns, union_logs
from clickodds.plans import (
    deliveries,
    exports,
    features,
    history_store,
    ingest,
    publishing,
    scoring,
)
from clickodds.plans.late_rows import TrainingLog
from clickodds.plans.snapshot import Snapshot, prepare_tables
from clickodds.presets import (
    EXTRA_DAY,
    HOLDOUT_HOUR,
    LOOKBACK_DAYS,
    TARGET_DAY,
    UTC_OFFSET_HOURS,
    FeatureSpec,
)
from clickodds.schema import CLICK_SCHEMA, DELIVERY_SCHEMA, UNLABELLED_SCHEMA
from clickodds.session import build_session
from clickodds.sources.delivery import TextSource
from clickodds.sources.stored import StoredOutput, StoredTable, read_table
from clickodds.streaming import clicks, requests
from clickodds.streaming.runtime import read_parquet_stream
from clickodds.streaming.text_files import start_text_ingest

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], None]

_SETUP_HELP = "base, or any of history_stats, extra_day and class_balanced joined by +"

_ARGUMENT_OPTIONS = {
    "texts": {"nargs": "+", "help": "a delivery folder, or files as KIND=PATH"},
    "request_files": {
        "nargs": "+",
        "help": "text logs whose every line asks for a score",
    },
    "scores": {"help": "a score file, a folder of its parts or its stored output"},
    "outcomes": {"help": "a log with labels, such as the stored training log"},
    "source": {"help": "folder that the input files arrive in"},
    "logs": {"nargs": "+", "help": "raw click logs, as Parquet or stored tables"},
    "snapshot": {"help": "location of the snapshot"},
    "features": {"help": "location of the feature table"},
    "requests": {"help": "table with an instance_id for each requested score"},
    "model": {"help": "location of the saved model"},
    "scorer": {"help": "location of the saved model with its dictionaries and totals"},
    "totals": {"help": "location of the history totals"},
    "training_log": {"help": "location of the stored training log"},
    "deliveries": {"help": "table of late rows, each with a delivery_id"},
    "location": {"help": "location of a stored output"},
    "output": {"help": "location to write to"},
    "--delivery": {
        "required": True,
        "help": "name of the log, which is appended only once",
    },
    "--target-day": {"type": int, "default": TARGET_DAY},
    "--lookbacks": {
        "type": int,
        "nargs": "+",
        "default": LOOKBACK_DAYS,
        "metavar": "DAYS",
    },
    "--utc-offset": {"type": float, "default": UTC_OFFSET_HOURS, "metavar": "HOURS"},
    "--rounds": {"type": int, "help": "boosting rounds"},
    "--learning-rate": {"type": float},
    "--depth": {"type": int, "help": "levels per tree; 5 allows 32 leaves"},
    "--min-leaf-rows": {"type": int},
    "--bins": {"type": int, "help": "candidate splits per input"},
    "--input-share": {"type": float, "help": "share of the inputs drawn at each split"},
    "--seed": {"type": int},
    "--parallelism": {"type": int, "help": "tasks to train in"},
    "--stop-on-holdout": {
        "action": "store_true",
        "help": "keep only the rounds that validate",
    },
    "--holdout-hour": {
        "type": int,
        "default": HOLDOUT_HOUR,
        "help": "first hour that validates",
    },
    "--setup": {"default": "base", "help": _SETUP_HELP},
    "--setups": {"nargs": "+", "default": list(STANDARD_SETUPS), "help": _SETUP_HELP},
    "--extra-day": {
        "type": int,
        "default": EXTRA_DAY,
        "help": "the day that extra_day adds",
    },
    "--text-requests": {"action": "store_true", "help": "the requests are a text log"},
    "--dates-per-pass": {"type": int, "default": features.DATES_PER_PASS},
    "--dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "dates to build again",
    },
    "--every": {"help": 'keep running at this interval, such as "10 minutes"'},
}

_FEATURE_SPEC_ARGS = ("--target-day", "--lookbacks")
_HOLDOUT_ARGS = ("--holdout-hour", "--stop-on-holdout")
_SETUP_ARGS = ("--setup", "--extra-day")
_BOOSTING_ARGS = (
    "--rounds",
    "--learning-rate",
    "--depth",
    "--min-leaf-rows",
    "--bins",
    "--input-share",
    "--seed",
    "--parallelism",
)

_COMMANDS: dict[Job, Sequence[str]] = {}


def _register_command(*argument_names: str) -> Callable[[Job], Job]:
    def decorator(job: Job) -> Job:
        _COMMANDS[job] = argument_names
        return job

    return decorator


def _build_feature_spec(args: Arguments) -> FeatureSpec:
    return FeatureSpec(target_days=(args.target_day,), lookbacks=tuple(args.lookbacks))


def _build_boosting_settings(args: Arguments) -> BoostingSettings:
    overrides = {
        field.name: getattr(args, field.name, None)
        for field in fields(BoostingSettings)
    }
    return BoostingSettings(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _build_setup(args: Arguments) -> Setup:
    return Setup.named(args.setup, args.extra_day)


def _parse_text_source(args: Arguments) -> TextSource:
    matches = [re.fullmatch(r"(\w+)=(.+)", arg) for arg in args.texts]
    if matches == [None]:
        return args.texts[0]
    if not all(matches):
        raise SystemExit("give either one delivery folder or every file as KIND=PATH")
    return {
        kind: [match[2] for match in matches if match[1] == kind]
        for kind in {m[1] for m in matches}
    }


def _read_raw_log(spark: SparkSession, args: Arguments) -> DataFrame:
    return drop_text_columns(
        union_logs([read_table(spark, path) for path in args.logs])
    )


def _read_log_with_days(spark: SparkSession, args: Arguments) -> DataFrame:
    return number_days(add_day_and_hour(_read_raw_log(spark, args), args.utc_offset))


@_register_command(
    "texts",
    "output",
    "--utc-offset",
    *_FEATURE_SPEC_ARGS,
    *_BOOSTING_ARGS,
    *_HOLDOUT_ARGS,
    *_SETUP_ARGS,
)
def run(spark: SparkSession, args: Arguments) -> None:
    """Run the full pipeline from text logs to score file. A restart reuses a completed snapshot."""
    options = (
        _build_boosting_settings(args),
        _build_feature_spec(args),
        args.holdout_hour,
        _build_setup(args),
        args.utc_offset,
    )
    scoring.score_text(spark, _parse_text_source(args), args.output, *options)


@_register_command(
    "texts", "output", "--utc-offset", *_FEATURE_SPEC_ARGS, *_BOOSTING_ARGS
)
def train_text(spark: SparkSession, args: Arguments) -> None:
    """Build and save a snapshot and a model from text logs, for scoring later requests."""
    options = (
        _build_boosting_settings(args),
        _build_feature_spec(args),
        args.utc_offset,
    )
    deliveries.train_from_text(spark, _parse_text_source(args), args.output, *options)


@_register_command("request_files", "output", *_FEATURE_SPEC_ARGS)
def score_delivery(spark: SparkSession, args: Arguments) -> None:
    """Add request files to the output of train-text, and score them without refitting."""
    deliveries.score_delivery(
        spark, args.request_files, args.output, _build_feature_spec(args)
    )


@_register_command("texts", "output")
def ingest_text(spark: SparkSession, args: Arguments) -> None:
    """Load text logs into a typed table and quarantine invalid records."""
    ingest.ingest_text(spark, _parse_text_source(args), args.output)


@_register_command("texts", "snapshot", "--utc-offset")
def prepare_text(spark: SparkSession, args: Arguments) -> None:
    """Build a snapshot from text logs."""
    ingest.prepare_text(spark, _parse_text_source(args), args.snapshot, args.utc_offset)


@_register_command("logs", "snapshot", "--utc-offset")
def prepare(spark: SparkSession, args: Arguments) -> None:
    """Build a snapshot from typed logs."""
    prepare_tables(spark, args.logs, args.snapshot, args.utc_offset)


@_register_command("logs", "snapshot", "--delivery")
def append(spark: SparkSession, args: Arguments) -> None:
    """Append a log to a snapshot, preserving existing dictionary codes."""
    Snapshot(spark, args.snapshot).append(_read_raw_log(spark, args), args.delivery)


@_register_command("snapshot", "features", *_FEATURE_SPEC_ARGS, *_SETUP_ARGS)
def build_features(spark: SparkSession, args: Arguments) -> None:
    """Build the feature table for the target day."""
    features.write_features(
        spark,
        args.snapshot,
        args.features,
        _build_feature_spec(args),
        _build_setup(args),
    )


@_register_command(
    "logs", "features", "--dates", "--dates-per-pass", "--lookbacks", "--utc-offset"
)
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill features for every date that is not stored yet."""
    spec = FeatureSpec(lookbacks=tuple(args.lookbacks))
    log_df = _read_raw_log(spark, args)
    rebuild_dates = args.dates or ()
    features.backfill(
        log_df, args.features, spec, rebuild_dates, args.dates_per_pass, args.utc_offset
    )


@_register_command("features", "output")
def export_matrix(spark: SparkSession, args: Arguments) -> None:
    """Export the training, validation and scoring sets for an external ML library."""
    exports.export_training_matrix(read_table(spark, args.features), args.output)


@_register_command(
    "features",
    "requests",
    "output",
    "--text-requests",
    *_BOOSTING_ARGS,
    *_HOLDOUT_ARGS,
    *_SETUP_ARGS,
)
def train(spark: SparkSession, args: Arguments) -> None:
    """Validate, refit, save the model and write the score file. --setup must match the features."""
    if args.text_requests:
        requests_df = ingest.read_requests(
            spark, [args.requests], f"{args.output}/quarantine"
        )
    else:
        requests_df = read_table(spark, args.requests)
    options = (_build_boosting_settings(args), args.holdout_hour, _build_setup(args))
    scoring.train_and_score(
        read_table(spark, args.features), requests_df, args.output, *options
    )


@_register_command(
    "snapshot",
    "requests",
    "output",
    "--setups",
    "--extra-day",
    *_FEATURE_SPEC_ARGS,
    *_BOOSTING_ARGS,
    *_HOLDOUT_ARGS,
)
def publish_best(spark: SparkSession, args: Arguments) -> None:
    """Write a score file per setup, and publish the one with the lowest holdout loss."""
    setups = {name: Setup.named(name, args.extra_day) for name in args.setups}
    options = (
        _build_boosting_settings(args),
        _build_feature_spec(args),
        args.holdout_hour,
        setups,
    )
    publishing.publish_best(spark, args.snapshot, args.requests, args.output, *options)


@_register_command("scores", "outcomes", "output", "--target-day", "--utc-offset")
def grade(spark: SparkSession, args: Arguments) -> None:
    """Evaluate a score file against the labels available so far."""
    paths = (args.scores, args.outcomes, args.output)
    report_df = scoring.grade_score_file(
        spark, *paths, args.target_day, args.utc_offset
    )
    report_df.orderBy(report_df.segment.try_cast("int")).show(25)


@_register_command("features", "model", "output")
def score(spark: SparkSession, args: Arguments) -> None:
    """Score the unlabelled clicks of a feature table with a saved model."""
    scoring.score_unlabelled(read_table(spark, args.features), args.model, args.output)


@_register_command("logs", "requests", "output", "--target-day", "--utc-offset")
def fallback_scores(spark: SparkSession, args: Arguments) -> None:
    """Write a score file from historical conversion rates, without a model."""
    log_df = _read_log_with_days(spark, args)
    requests_df = read_table(spark, args.requests)
    scoring.write_fallback_scores(log_df, requests_df, args.output, args.target_day)


@_register_command("logs", "output", "--dates", "--utc-offset")
def count_daily(spark: SparkSession, args: Arguments) -> None:
    """Write click and conversion counts per key and date."""
    log_df = _read_raw_log(spark, args)
    history_store.write_daily_counts(
        log_df, args.output, args.dates, utc_offset_hours=args.utc_offset
    )


@_register_command("logs", "training_log", "--utc-offset")
def start_log(spark: SparkSession, args: Arguments) -> None:
    """Initialize a stored training log that late-arriving rows can be merged into."""
    TrainingLog(spark, args.training_log).replace(
        _read_raw_log(spark, args), args.utc_offset
    )


@_register_command("deliveries", "training_log")
def merge_late_rows(spark: SparkSession, args: Arguments) -> None:
    """Merge late-arriving clicks and corrected labels into the stored training log."""
    TrainingLog(spark, args.training_log).merge(read_table(spark, args.deliveries))


@_register_command("training_log", "totals", "--target-day")
def update_totals(spark: SparkSession, args: Arguments) -> None:
    """Sync the history totals with the training log and advance them to the target day."""
    totals = history_store.HistoryTotals(spark, args.totals)
    totals.catch_up(TrainingLog(spark, args.training_log), args.target_day)


@_register_command("logs", "scorer", "--target-day", "--utc-offset", *_BOOSTING_ARGS)
def publish_scorer(spark: SparkSession, args: Arguments) -> None:
    """Save a model for scoring streaming requests, with its dictionaries and totals."""
    log_df = _read_raw_log(spark, args)
    settings = _build_boosting_settings(args)
    requests.publish_scorer(
        log_df, args.scorer, settings, args.target_day, args.utc_offset
    )


@_register_command("source", "output", "--every")
def stream_text(spark: SparkSession, args: Arguments) -> None:
    """Ingest text logs as they arrive."""
    start_text_ingest(
        spark, args.source, args.output, every=args.every
    ).awaitTermination()


@_register_command("source", "output", "--every", "--utc-offset")
def stream_prepare(spark: SparkSession, args: Arguments) -> None:
    """Clean incoming clicks and append them to a prepared table."""
    stream_df = read_parquet_stream(spark, args.source, CLICK_SCHEMA)
    clicks.start_click_cleaning(
        [stream_df], args.output, args.every, args.utc_offset
    ).awaitTermination()


@_register_command("source", "output", "--every", "--utc-offset")
def stream_counts(spark: SparkSession, args: Arguments) -> None:
    """Maintain daily click and conversion counts per user, item, shop and brand."""
    stream_df = read_parquet_stream(spark, args.source, CLICK_SCHEMA)
    clicks.start_daily_counts(
        stream_df, args.output, args.every, args.utc_offset
    ).awaitTermination()


@_register_command("source", "output", "--every", "--utc-offset")
def stream_sequences(spark: SparkSession, args: Arguments) -> None:
    """Compute each click's time since the previous click and its sequence position."""
    stream_df = read_parquet_stream(spark, args.source, CLICK_SCHEMA)
    clicks.start_sequence_features(
        stream_df, args.output, args.every, args.utc_offset
    ).awaitTermination()


@_register_command("source", "output", "--every")
def stream_late_rows(spark: SparkSession, args: Arguments) -> None:
    """Upsert delivered clicks, keeping the latest version of each."""
    stream_df = read_parquet_stream(spark, args.source, DELIVERY_SCHEMA)
    clicks.start_upserting(stream_df, args.output, args.every).awaitTermination()


@_register_command("source", "totals", "output", "--every")
def stream_history(spark: SparkSession, args: Arguments) -> None:
    """Enrich incoming requests with stored history totals."""
    stream_df = read_parquet_stream(spark, args.source, UNLABELLED_SCHEMA)
    requests.start_history_lookup(
        stream_df, args.totals, args.output, args.every
    ).awaitTermination()


@_register_command("source", "scorer", "output", "--every")
def stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Score requests as they arrive."""
    stream_df = read_parquet_stream(spark, args.source, UNLABELLED_SCHEMA)
    requests.start_scoring(
        stream_df, args.scorer, args.output, args.every
    ).awaitTermination()


@_register_command("location")
def locate(spark: SparkSession, args: Arguments) -> None:
    """Print the directories that hold an output's current data."""
    print(*StoredOutput(spark, args.location).folders(), sep="\n")


@_register_command("location")
def superseded(spark: SparkSession, args: Arguments) -> None:
    """Print the directories that an output no longer references."""
    print(*StoredOutput(spark, args.location).superseded(), sep="\n")


@_register_command("location")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a stored table into fewer, larger files."""
    StoredTable(spark, args.location).compact()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "clickodds", description="Conversion prediction on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job, argument_names in _COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in argument_names:
            subparser.add_argument(argument, **_ARGUMENT_OPTIONS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clickodds").setLevel(logging.INFO)
    args.job(
        SparkSession.getActiveSession() or build_session(f"clickodds {args.command}"),
        args,
    )


if __name__ == "__main__":
    main()
