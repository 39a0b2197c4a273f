"""CLI entry point that exposes the functions in :mod:`eventmart.commands` as subcommands."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame

from eventmart import commands
from eventmart.errors import WarehouseError
from eventmart.functions.text import MISSING_TOKENS
from eventmart.functions.times import utc_now
from eventmart.lineage import DEFAULT_SOURCE, Lineage
from eventmart.named_queries import MODEL_QUERIES, NAMED_QUERIES
from eventmart.session import build_session
from eventmart.sources.csv_files import CsvFormat
from eventmart.sources.warehouse import Warehouse
from eventmart.tables import LAYER_TABLES
from eventmart.warehouse_reports import REPORTS

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 100

# Maps each command parameter to the argparse arguments that supply its value.
_ARGUMENTS: dict[str, dict[str, dict[str, Any]]] = {
    "spark": {},
    "warehouse": {"warehouse": {"help": "the folder of the warehouse"}},
    "export": {"export": {"help": "a clickstream CSV file or a folder of them"}},
    "users": {"users": {"help": "a users CSV file or a folder of them"}},
    "events": {"events": {"help": "an events CSV file or a folder of them"}},
    "folder": {"folder": {}},
    "statement": {"statement": {}},
    "mends": {
        "mends": {
            "help": "Parquet rows of mend_id, reject_id, column_name and new_text"
        }
    },
    "addresses": {"addresses": {"nargs": "+", "help": "email addresses"}},
    "cutoff": {
        "cutoff": {"type": datetime.fromisoformat, "help": "a UTC time in ISO form"}
    },
    "kind": {"kind": {"choices": MODEL_QUERIES}},
    "models": {"models": {"help": "the folder of the stored models"}},
    "table": {"table": {"choices": LAYER_TABLES}},
    "report": {
        "report": {"choices": REPORTS, "metavar": "report", "help": "%(choices)s"}
    },
    "name": {
        "name": {
            "choices": NAMED_QUERIES,
            "metavar": "name",
            "help": "see list-queries",
        }
    },
    "first_id": {
        "--first-id": {"type": int, "default": 1, "help": "the id of the first event"}
    },
    "incremental": {
        "--incremental": {"action": "store_true", "help": "stage only what is new"}
    },
    "keep_versions": {"--keep-versions": {"type": int, "default": 10}},
    "prepared": {"--prepared": {"help": "the output folder of prepare-export"}},
    "file_mb": {
        "--file-mb": {
            "type": int,
            "default": 128,
            "help": "the size to aim at per file",
        }
    },
    "every": {
        "--every": {"help": "keep running with this interval, such as '5 minutes'"}
    },
    "max_files": {
        "--max-files": {"type": int, "help": "publish after at most this many files"}
    },
    "url": {
        "--url": {
            "help": "a JDBC address; by default PostgreSQL as PGHOST etc. give it"
        }
    },
    "lineage": {
        "--source": {"default": DEFAULT_SOURCE, "help": "the source label of the rows"},
        "--load-ts": {
            "type": datetime.fromisoformat,
            "help": "the UTC load time; by default now",
        },
    },
    "form": {
        "--keep-token": {
            "action": "append",
            "default": [],
            "help": "read this, e.g. NA, as data",
        },
        "--multi-line": {
            "action": "store_true",
            "help": "quoted cells may hold line breaks",
        },
        "--time-format": {
            "help": "the Spark pattern of times that are not in ISO form"
        },
        "--lenient-times": {
            "action": "store_true",
            "help": "read zones and other usual spellings",
        },
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("eventmart").setLevel(logging.INFO)
    parameters = inspect.signature(args.command).parameters
    try:
        result = args.command(
            **{name: _resolve_argument(name, args) for name in parameters}
        )
    except (
        WarehouseError,
        FileNotFoundError,
        ValueError,
        SparkRuntimeException,
    ) as exc:
        log.error("%s", exc)
        return 1
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="eventmart", description="A warehouse for user events on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in vars(commands).items():
        if not inspect.isfunction(command) or command.__module__ != commands.__name__:
            continue
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        signature = inspect.signature(command)
        for parameter in signature.parameters:
            for flag, kwargs in _ARGUMENTS[parameter].items():
                subparser.add_argument(flag, **kwargs)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save", help="write the whole result to a new Parquet folder"
            )
    return parser


def _resolve_argument(parameter: str, args: Namespace) -> Any:
    match parameter:
        case "spark":
            return build_session()
        case "warehouse":
            return Warehouse(build_session(), args.warehouse)
        case "lineage":
            return Lineage(args.source, args.load_ts or utc_now())
        case "form":
            null_tokens = [
                token for token in MISSING_TOKENS if token not in args.keep_token
            ]
            return CsvFormat(
                null_tokens, args.multi_line, args.time_format, args.lenient_times
            )
        case _:
            return getattr(args, parameter)
