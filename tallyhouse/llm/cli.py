"""Command-line interface: ``python -m tallyhouse.llm <job> --source <table> --target <folder>``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from tallyhouse.llm.jobs import JOBS
from tallyhouse.llm.search import METRICS
from tallyhouse.session import build_session

# A job's keyword-only parameters become its CLI options; those without a default are required.
JOB_OPTIONS = {
    "labels": {"help": "Parquet table of doc_id and a 0/1 column for each category"},
    "categories": {
        "nargs": "+",
        "help": "categories to predict, in order, or to reject",
    },
    "training_rows": {"type": int, "help": "most labelled documents to train on"},
    "chain": {"help": "folder that train_toxicity wrote"},
    "above": {"type": float, "help": "probability above which a document goes"},
    "shingle_words": {"type": int, "help": "words in a shingle"},
    "distance": {"type": int, "help": "most bits in which linked fingerprints differ"},
    "min_words": {"type": int, "help": "words in the shortest passage or run to cut"},
    "min_repeats": {"type": int, "help": "periods in the shortest run to cut"},
    "quality": {
        "help": "column of quality scores; by default one is guessed from the text"
    },
    "weights": {"type": json.loads, "help": 'JSON, such as {"web": 2, "books": 1}'},
    "share": {"type": float, "help": "size of the mix, as a multiple of the corpus"},
    "max_epochs": {"type": float, "help": "most times that a source is repeated"},
    "seed": {"type": int, "help": "seed of the sample"},
    "vocabulary": {"help": "tokenizer file: a path, or a name in TOKENIZER_DIR"},
    "other_vocabulary": {"help": "the second tokenizer file or SentencePiece model"},
    "capacity": {"type": int, "help": "tokens in a sequence"},
    "end_id": {"type": int, "help": "id that ends each document"},
    "shards": {"type": int, "help": "number of shards"},
    "together": {"help": "column whose equal values share a shard"},
    "batch": {"help": "name of this state of the corpus"},
    "query_vectors": {"help": "Parquet table of vec_id and embedding to search for"},
    "k": {"type": int, "help": "matches for each query"},
    "metric": {"choices": METRICS, "help": "what makes a match good"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on the table in ``--source``."""
    options = vars(_build_parser().parse_args(argv))
    spark = build_session(options.pop("master"), dict(options.pop("conf")))
    job = options.pop("job")
    source = options.pop("source")
    job(spark.read.parquet(source), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse.llm", description="Run a corpus job."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(job.__name__, help=summary, description=description),
            job,
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable[..., None]) -> None:
    add_argument = subparser.add_argument
    subparser.set_defaults(job=job)
    add_argument("--source", required=True, help="Parquet file or folder to read")
    add_argument("--target", required=True, help="folder to write")
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = f"--{name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            add_argument(
                flag, required=required, default=argparse.SUPPRESS, **JOB_OPTIONS[name]
            )
    add_argument("--master", help="Spark master, if not set by spark-submit")
    add_argument(
        "--conf",
        type=lambda setting: setting.split("=", 1),
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
