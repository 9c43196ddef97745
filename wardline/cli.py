"""Command-line interface with one subcommand per job.

Each command is a function that takes the Spark session and its CLI arguments. Parameters without a default become
positional arguments, those with a default become options, and the docstring becomes the help text.
"""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardline import schemas
from wardline.errors import WardlineError
from wardline.functions.time_layouts import listed_layouts
from wardline.jobs import (
    explore,
    incremental,
    ingest,
    privacy,
    promotion,
    scoring,
    training,
    warehouse,
)
from wardline.models.grown_forest import GrownForest
from wardline.models.learners import Forest, Logistic
from wardline.plans.privacy import MIN_GROUP_SIZE
from wardline.queries.catalog import QUERIES, find_query
from wardline.session import build_session
from wardline.sources.csv_export import EXPORT_FORMATS, read_export
from wardline.sources.deliveries import (
    DELIVERY_FORMATS,
    read_deliveries,
    stream_deliveries,
)
from wardline.sources.outputs import require_no_overlap
from wardline.sources.silver_table import read_silver
from wardline.sources.tables import read_table, replace_table
from wardline.streaming import encounters, predictions
from wardline.streaming.sinks import Run
from wardline.streaming.sources import read_stream

SECRET_ENV_VAR = "WARDLINE_EXTRACT_SECRET"

_COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}

_OPTIONS = {
    "export_format": {
        "choices": EXPORT_FORMATS,
        "help": "CSV files, or a table with the bronze columns",
    },
    "delivery_format": {
        "choices": DELIVERY_FORMATS,
        "help": "a folder of CSV files, or a table with one file per row",
    },
    "database": {
        "help": "catalog database for the tables; by default the warehouse folder's name"
    },
    "quarantine": {"help": "also write the rows that fail a range check to this table"},
    "trees": {"type": int, "help": "number of trees in the forest"},
    "max_depth": {"type": int, "help": "depth of each tree"},
    "depths": {
        "nargs": "+",
        "type": lambda text: None if text == "none" else int(text),
        "help": "numbers, or 'none'",
    },
    "max_train_rows": {
        "type": int,
        "help": "grow each group of trees on a random sample this large, not on all rows",
    },
    "time_layouts": {
        "type": listed_layouts,
        "help": "layouts such as 'M/d/yyyy H:mm', or 'common', parted by commas",
    },
    "smallest_group": {
        "type": int,
        "help": "mask the demographic groups that hold fewer patients",
    },
    "cutoff": {"type": date.fromisoformat, "help": "a day such as 2023-01-01"},
    "interval": {
        "help": "keep running and look for input this often, e.g. '10 seconds'; by default stop when idle"
    },
    "output": {
        "help": "write the result to this Parquet table instead of showing its first rows"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    handler = _COMMANDS[options.pop("command")]
    settings = dict(options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardline").setLevel(logging.INFO)
    if "spark" in inspect.signature(handler).parameters:
        options["spark"] = build_session(settings)
    try:
        result = handler(**options)
    except WardlineError as error:
        print(f"wardline: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardline", description="Hospital encounter analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for parameter in inspect.signature(handler).parameters.values():
            if parameter.name == "spark":
                continue
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, **_OPTIONS.get(parameter.name, {})
                )
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=parameter.default, **_OPTIONS[parameter.name]
                )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _command(run: Callable[..., DataFrame | None]) -> Callable[..., DataFrame | None]:
    _COMMANDS[run.__name__.strip("_").replace("_", "-")] = run
    return run


@_command
def _ingest(
    spark: SparkSession,
    export: str,
    silver: str,
    export_format: str = "csv",
    quarantine: str = "",
    time_layouts: Sequence[str] = (),
) -> None:
    """Overwrite the silver table with a cleaned export."""
    ingest.ingest_export(spark, export, silver, export_format, time_layouts)
    if quarantine:
        require_no_overlap(spark, quarantine, export, silver)
        ingest.quarantine_rejected(
            read_export(spark, export, export_format), quarantine, time_layouts
        )


@_command
def _merge(
    spark: SparkSession, export: str, silver: str, export_format: str = "csv"
) -> None:
    """Merge new rows from an export into the silver table."""
    ingest.merge_load(read_export(spark, export, export_format), silver)


@_command
def _merge_feed(spark: SparkSession, feed: str, silver: str) -> None:
    """Merge new encounters from a table of feed messages into the silver table."""
    ingest.merge_feed(read_table(spark, feed, schemas.FEED, "Feed table"), silver)


@_command
def _ingest_files(
    spark: SparkSession,
    deliveries: str,
    silver: str,
    audit: str,
    delivery_format: str = "csv",
) -> None:
    """Load delivered CSV files into silver, rejecting malformed files."""
    ingest.ingest_deliveries(
        read_deliveries(spark, deliveries, delivery_format), silver, audit
    )


@_command
def _build_gold(
    spark: SparkSession, silver: str, gold: str, database: str = ""
) -> DataFrame:
    """Rebuild the star schema and both marts from silver."""
    return warehouse.reconcile(warehouse.build_gold(spark, silver, gold, database))


@_command
def _publish(spark: SparkSession, gold: str, metric: str, records: str) -> None:
    """Publish a metric (department_metrics or daily_volume) as JSON records."""
    warehouse.publish_metric(spark, gold, metric, records)


@_command
def _refresh(
    spark: SparkSession,
    export: str,
    silver: str,
    gold: str,
    metrics: str,
    export_format: str = "csv",
) -> None:
    """Refresh silver and gold from an export, then publish the metrics."""
    warehouse.refresh(spark, export, silver, gold, metrics, export_format)


@_command
def _upsert_daily_volume(
    spark: SparkSession, silver: str, mart: str, load: str
) -> None:
    """Upsert a named load of silver rows into the daily mart; name the initial load 'history'."""
    incremental.upsert_daily_volume(read_silver(spark, silver), mart, load)


@_command
def _extend_departments(
    spark: SparkSession, silver: str, dimension: str, load: str
) -> None:
    """Add new departments from a named load to the dimension, preserving existing IDs."""
    incremental.extend_departments(read_silver(spark, silver), dimension, load)


@_command
def _explore(spark: SparkSession, silver: str, report: str) -> DataFrame:
    """Write an exploratory data analysis report for a silver table."""
    return explore.explore(spark, silver, report)


@_command
def _compare(
    spark: SparkSession,
    silver: str,
    report: str,
    trees: int = Forest.trees,
    max_depth: int = Forest.max_depth,
) -> DataFrame:
    """Compare logistic regression and random forest models, and write the best model's evaluation."""
    return training.compare_learners(
        read_silver(spark, silver),
        report,
        [Logistic(), Forest(trees=trees, max_depth=max_depth)],
    )


@_command
def _train(
    spark: SparkSession,
    gold: str,
    model: str,
    trees: int = Forest.trees,
    max_depth: int = Forest.max_depth,
) -> None:
    """Train, evaluate and save the random forest admission model."""
    training.train(spark, gold, model, Forest(trees=trees, max_depth=max_depth))


@_command
def _retrain(
    spark: SparkSession,
    export: str,
    silver: str,
    gold: str,
    model: str,
    export_format: str = "csv",
    trees: int = Forest.trees,
    max_depth: int = Forest.max_depth,
) -> DataFrame:
    """Refresh silver and gold from an export, then train and save a new model."""
    return training.retrain(
        spark,
        export,
        silver,
        gold,
        model,
        export_format,
        Forest(trees=trees, max_depth=max_depth),
    )


@_command
def _select_depth(
    spark: SparkSession,
    gold: str,
    model: str,
    depths: Sequence[int | None] = training.CANDIDATE_DEPTHS,
    trees: int = GrownForest.trees,
    max_train_rows: int | None = GrownForest.max_train_rows,
) -> DataFrame:
    """Compare fully grown and depth-limited random forests, and save the best model."""
    return training.select_depth(
        spark, gold, model, depths, GrownForest(trees, max_train_rows)
    )


@_command
def _promote(
    spark: SparkSession,
    silver: str,
    export: str,
    model: str,
    export_format: str = "csv",
    trees: int = Forest.trees,
    max_depth: int = Forest.max_depth,
) -> None:
    """Retrain with an export, and promote the new model if it performs better on the latest outcomes."""
    promotion.promote_if_better(
        spark,
        silver,
        export,
        model,
        export_format,
        Forest(trees=trees, max_depth=max_depth),
    )


@_command
def _validate_requests(spark: SparkSession, requests: str, results: str) -> None:
    """Validate prediction requests, writing valid and rejected requests separately."""
    scoring.split_requests(spark, requests, results)


@_command
def _score_requests(
    spark: SparkSession, requests: str, model: str, results: str
) -> None:
    """Score valid prediction requests and quarantine invalid ones."""
    scoring.score_requests(spark, requests, model, results)


@_command
def _score_export(
    spark: SparkSession,
    export: str,
    model: str,
    results: str,
    export_format: str = "csv",
) -> None:
    """Clean and score every encounter in an export."""
    scoring.score_export(spark, export, model, results, export_format)


@_command
def _explain_requests(
    spark: SparkSession, requests: str, model: str, results: str
) -> None:
    """Write per-feature contributions to the prediction for each valid request."""
    scoring.explain_requests(spark, requests, model, results)


@_command
def _publish_extract(
    spark: SparkSession, silver: str, extract: str, smallest_group: int = MIN_GROUP_SIZE
) -> None:
    """Publish a silver extract pseudonymized with the secret in the WARDLINE_EXTRACT_SECRET environment variable."""
    privacy.publish_extract(
        spark, silver, extract, os.environ.get(SECRET_ENV_VAR, ""), smallest_group
    )


@_command
def _apply_retention(spark: SparkSession, silver: str, gold: str, cutoff: date) -> None:
    """Delete encounters from the silver and fact tables for patients not seen since the cutoff."""
    privacy.apply_retention(spark, silver, gold, cutoff)


@_command
def _stream_feed(
    spark: SparkSession, feed: str, silver: str, progress: str, interval: str = ""
) -> None:
    """Clean a stream of feed messages and write them to a silver table."""
    encounters.ingest_feed(
        read_stream(spark, feed, schemas.FEED), silver, Run(progress, interval)
    ).finish()


@_command
def _stream_files(
    spark: SparkSession,
    deliveries: str,
    silver: str,
    audit: str,
    progress: str,
    interval: str = "",
    delivery_format: str = "csv",
) -> None:
    """Stream delivered CSV files into silver as they arrive."""
    file_stream = stream_deliveries(spark, deliveries, delivery_format)
    source_dir = deliveries if delivery_format == "csv" else ""
    encounters.ingest_files(
        file_stream, silver, audit, Run(progress, interval), source_dir
    ).finish()


@_command
def _stream_daily_volume(
    spark: SparkSession, silver: str, mart: str, progress: str, interval: str = ""
) -> None:
    """Update the daily mart from a stream of silver rows."""
    encounters.daily_volume(
        read_stream(spark, silver, schemas.SILVER), mart, Run(progress, interval)
    ).finish()


@_command
def _stream_department_waits(
    spark: SparkSession, feed: str, mart: str, progress: str, interval: str = ""
) -> None:
    """Update the department metrics directly from the feed stream."""
    encounters.department_waits(
        read_stream(spark, feed, schemas.FEED), mart, Run(progress, interval)
    ).finish()


@_command
def _stream_wait_monitor(
    spark: SparkSession, silver: str, monitor: str, progress: str, interval: str = ""
) -> None:
    """Monitor wait times per department over sliding 24-hour windows."""
    encounters.wait_monitor(
        read_stream(spark, silver, schemas.SILVER), monitor, Run(progress, interval)
    ).finish()


@_command
def _stream_requests(
    spark: SparkSession,
    requests: str,
    counts: str,
    rejected: str,
    progress: str,
    interval: str = "",
) -> None:
    """Maintain hourly counts of prediction requests, and quarantine rejected requests."""
    request_stream = read_stream(spark, requests, schemas.REQUESTS)
    predictions.validate_requests(
        request_stream, counts, rejected, Run(progress, interval)
    ).finish()


@_command
def _stream_answers(
    spark: SparkSession,
    calls: str,
    model: str,
    answers: str,
    progress: str,
    interval: str = "",
) -> None:
    """Score JSON prediction calls as they arrive."""
    predictions.score_calls(
        read_stream(spark, calls, schemas.CALLS),
        model,
        answers,
        Run(progress, interval),
    ).finish()


@_command
def _stream_model_monitor(
    spark: SparkSession, cases: str, monitor: str, progress: str, interval: str = ""
) -> None:
    """Update each model's daily confusion matrix from a stream of scored cases."""
    case_stream = read_stream(spark, cases, schemas.SCORED_CASES)
    predictions.model_monitor(case_stream, monitor, Run(progress, interval)).finish()


@_command
def _queries() -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:30}{query.run.__doc__}")


@_command
def _query(
    spark: SparkSession, name: str, data_dir: str, output: str = ""
) -> DataFrame | None:
    """Run a named query against the standard tables in a data directory."""
    result = find_query(name).run(spark, data_dir)
    if not output:
        return result
    replace_table(result, output)
    return None
