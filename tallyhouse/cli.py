"""Command-line interface: ``python -m tallyhouse <job> --source <folder> [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.catalog import JOBS, Job, sort_for_display
from tallyhouse.loads.buckets import BUCKET_KEYS
from tallyhouse.loads.layout import SALES_KEYS
from tallyhouse.session import build_session
from tallyhouse.settings import DEFAULTS, Settings, Targets
from tallyhouse.sources.database import Database
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.batches import Pace

EXIT_BLOCKED = 1

# Options passed through unchanged to any job that has a parameter of the same name.
JOB_OPTIONS = {
    "source": {"help": "folder of landed or stored tables, or catalog:<namespace>"},
    "release": {"help": "folder of the tables to compare with the source"},
    "grains": {"type": json.loads, "help": 'JSON, such as {"year": ["cal_year"]}'},
    "where": {"type": json.loads, "help": 'JSON, such as {"segment": ["A", "B"]}'},
    "slices": {
        "type": json.loads,
        "help": "JSON, from each slice's name to its filters",
    },
    "sales_key": {
        "nargs": "+",
        "choices": SALES_KEYS,
        "help": "columns to order the sales by",
    },
    "top": {"type": int, "help": "how many names to list"},
    "years": {"type": int, "help": "how many years to add"},
    "by": {"nargs": "+", "help": "attributes to group by"},
    "web_channel": {"help": "name of the web channel"},
    "store_channel": {"help": "name of the store channel"},
    "channel_id": {"type": int, "help": "the channel that the events belong to"},
    "namespace": {"help": "catalog database to publish in"},
    "waive": {"nargs": "+", "help": "checks that have no say in the verdict"},
    "accept_warnings": {
        "action": "store_true",
        "help": "promote on the verdict REVIEW too",
    },
    "keys": {"nargs": "+", "help": "columns that look-ups will name"},
    "blocks": {"type": int, "help": "how many blocks to store the sales in"},
    "bucket_key": {
        "choices": BUCKET_KEYS,
        "help": "key of the dimension to share buckets with",
    },
    "buckets": {"type": int, "help": "how many buckets to store both tables in"},
    "file_bytes": {"type": int, "help": "size to merge small files to"},
    "scale": {"type": float, "help": "share of the orders and responses to keep"},
    "seed": {"type": int, "help": "decides which are kept"},
    "loaded_at": {
        "type": datetime.fromisoformat,
        "help": "load time to stamp the rows with",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show its result. The exit status is 1 if the quality gate blocks."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(options["master"], dict(options["conf"]))

    job, target = options["job"], options["target"]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: options[name] for name in JOB_OPTIONS if options.get(name) is not None
    }
    if "settings" in parameters:
        job_kwargs["settings"] = Settings(
            options["as_of"],
            options["year"],
            options["targets"],
            options["discount_per_unit"],
        )
    if "pace" in parameters:
        job_kwargs["pace"] = Pace(every=options["every"])
    if "database" in parameters:
        job_kwargs["database"] = Database.from_session(spark)
    if "target" in parameters:
        job_kwargs["target"] = target

    result_df = job(spark, **job_kwargs)
    if target and "target" not in parameters:
        result_df = TableStore(spark, target).replace(
            f"reports/{job.__name__}", result_df
        )
    sort_for_display(job.__name__, result_df).show(options["show"], truncate=False)
    return EXIT_BLOCKED if _is_blocked(result_df) else 0


def _is_blocked(result_df: DataFrame) -> bool:
    return (
        "verdict" in result_df.columns
        and not result_df.where(col("verdict") == "BLOCKED").isEmpty()
    )


def _targets_from(path: str) -> Targets:
    return Targets(**json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a warehouse job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS.values():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(job.__name__, help=summary, description=description),
            job,
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    add_argument = subparser.add_argument
    subparser.set_defaults(job=job)
    for name, option in JOB_OPTIONS.items():
        if name in parameters:
            is_required = parameters[name].default is inspect.Parameter.empty
            add_argument(f"--{name.replace('_', '-')}", required=is_required, **option)
    add_argument("--target", help="folder to store the tables in")
    if "settings" in parameters:
        add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=DEFAULTS.as_of,
            help="today, as yyyy-mm-dd",
        )
        add_argument(
            "--year",
            type=int,
            help="year of single-year reports; by default the last full one",
        )
        add_argument(
            "--targets",
            type=_targets_from,
            default=Targets(),
            help="JSON file of changed targets",
        )
        add_argument(
            "--discount-per-unit",
            action="store_true",
            help="in KPIs, discount every unit",
        )
    if "pace" in parameters:
        add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    add_argument("--show", type=int, default=40, help="rows of the result to print")
    add_argument("--master", help="Spark master, if not set by spark-submit")
    add_argument(
        "--conf",
        type=lambda setting: setting.split("=", 1),
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
