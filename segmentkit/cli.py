"""Command-line interface for running a job on input paths or a query on a data directory."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from segmentkit import plans
from segmentkit.session import build_session
from segmentkit.sources.store import Store

PipelineFunction = Callable[..., DataFrame]

PREVIEW_COLUMNS = 12
_HELPER_MODULES = ("inputs", "sql")
_OPTION_HELP = {
    "households": "Parquet file or folder of households",
    "updates": "Parquet file or folder of household updates",
    "extract": "CSV files with headers, or a .parquet table of their lines",
    "catalogue": "headerless CSV, or .parquet table, of columns and topics",
    "centres": "Parquet table, or .csv file with a header, of stored lifestyle centres",
    "parts": "folder of part-NNNNN-*.parquet files",
    "trained": "output folder of the job that trained the model",
    "output": "folder to write the results to",
}


class _NamedNumbers(argparse.Action):
    """Parse NAME=NUMBER arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None):
        pairs = (value.rpartition("=") for value in values)
        try:
            setattr(
                namespace, self.dest, {name: int(number) for name, _, number in pairs}
            )
        except ValueError:
            parser.error(f"{option_string} takes values of the form NAME=NUMBER")


_OPTION_KWARGS_BY_TYPE = {
    int: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, int]: {
        "action": _NamedNumbers,
        "nargs": "+",
        "metavar": "NAME=NUMBER",
    },
}


def _find_pipeline_functions(parameter_name: str) -> dict[str, PipelineFunction]:
    """Return the public functions in the plan modules that accept the given parameter."""
    functions_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name in _HELPER_MODULES:
            continue
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_definition
                and parameter_name in inspect.signature(function).parameters
            ):
                functions_by_name[name] = function
    return functions_by_name


def find_jobs() -> dict[str, PipelineFunction]:
    """Return the jobs keyed by name. Each takes a session, input paths and an `output` directory."""
    return _find_pipeline_functions("output")


def find_queries() -> dict[str, PipelineFunction]:
    """Return the queries keyed by name. Each takes a session and a `data_dir`."""
    return _find_pipeline_functions("data_dir")


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame:
    """Run a query on a data directory and, if an output path is given, save the result under the query name."""
    result_df = find_queries()[name](spark, data_dir)
    return Store(spark, output).write(name, result_df) if output else result_df


def _add_options(subparser: argparse.ArgumentParser, job: PipelineFunction) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        option = "--" + parameter.name.replace("_", "-")
        if parameter.default is parameter.empty:
            subparser.add_argument(
                option, required=True, metavar="PATH", help=_OPTION_HELP[parameter.name]
            )
        else:
            option_kwargs = _OPTION_KWARGS_BY_TYPE[parameter.annotation]
            subparser.add_argument(
                option,
                default=parameter.default,
                help="default: %(default)s",
                **option_kwargs,
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a `query` subcommand and one subcommand per job, exposing its parameters as options."""
    parser = argparse.ArgumentParser(prog="segmentkit", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, plan: PipelineFunction) -> argparse.ArgumentParser:
        description = inspect.getdoc(plan)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=description
        )
        subparser.set_defaults(plan=plan)
        return subparser

    query_parser = add_command("query", run_query)
    query_parser.add_argument(
        "name", choices=sorted(find_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--data-dir", required=True, metavar="PATH", help="folder of <table>.parquet"
    )
    query_parser.add_argument("--output", metavar="PATH", help=_OPTION_HELP["output"])
    for name, job in find_jobs().items():
        _add_options(add_command(name, job), job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and preview the first rows and columns of its main result."""
    options = vars(build_parser().parse_args(argv))
    result_df = options.pop("plan")(build_session(), **options)
    result_df.select(result_df.columns[:PREVIEW_COLUMNS]).show()
