"""Command-line entry point. Run with ``python -m hailfare COMMAND`` or via ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

import hailfare
from hailfare.catalogue import get_query_registry
from hailfare.commands import COMMANDS
from hailfare.errors import JobError
from hailfare.session import build_session
from hailfare.storage.warehouse import DEFAULT_GRAIN, Grain, Warehouse
from hailfare.streaming.launch import JOBS

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if it raises a ``JobError``."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(hailfare.__name__).setLevel(logging.INFO)

    command = options.pop("command")
    parameters = inspect.signature(command).parameters
    app_name = f"hailfare {_to_kebab_case(command.__name__)}"
    if "spark" in parameters:
        options["spark"] = build_session(app_name)
    if "warehouse" in parameters:
        warehouse_args = (
            options["warehouse"],
            options.pop("database"),
            Grain(options.pop("grain")),
        )
        options["warehouse"] = Warehouse(build_session(app_name), *warehouse_args)
    try:
        command(**options)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="hailfare", description=hailfare.__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        doc = inspect.getdoc(command)
        subparser = subcommands.add_parser(
            _to_kebab_case(command.__name__), help=doc, description=doc
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    arg_specs = {
        "job": {"choices": list(JOBS)},
        "name": {"choices": list(get_query_registry()), "metavar": "QUERY"},
        "month": {"type": _month, "metavar": "YYYY-MM"},
        "by_date": {"action": "store_true", "help": "divide each month by pickup date"},
        "file_bytes": {"type": int, "help": "the size that merged files should have"},
        "every": {"help": 'the time between batches, like "1 hour"'},
        "batch_bytes": {
            "help": "how much input one batch takes; the rest waits for the next"
        },
    }
    for name, parameter in inspect.signature(command).parameters.items():
        if name == "warehouse":
            _add_warehouse_options(parser)
        elif name != "spark":
            required = parameter.default is parameter.empty
            default = None if required else parameter.default
            flags = dict.fromkeys((f"--{_to_kebab_case(name)}", f"--{name}"))
            parser.add_argument(
                *flags, required=required, default=default, **arg_specs.get(name, {})
            )


def _add_warehouse_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="the folder of the tables")
    parser.add_argument(
        "--database", default="hailfare", help="its name in the Spark catalog"
    )
    parser.add_argument(
        "--grain",
        choices=[Grain.DAY.value, Grain.MONTH.value],
        default=DEFAULT_GRAIN.value,
        help="what new tables are partitioned by (default: %(default)s)",
    )


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
