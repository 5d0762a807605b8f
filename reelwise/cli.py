"""Command-line interface with one subcommand per job, plus ``query`` for predefined queries."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import curation, loading, personal, refresh, release, reports
from reelwise.jobs.intake import INPUT_NAMES, InputError, Intake
from reelwise.plans.index import all_queries
from reelwise.session import build_session
from reelwise.sources.sinks import write_output
from reelwise.sources.storage import is_file, read_bytes
from reelwise.workspace import create_scratch_folder

MAX_PRINTED_LISTS = 20

JOBS = (
    reports.rating_statistics,
    reports.mean_predictors,
    reports.similarity_evaluation,
    reports.knn_evaluation,
    personal.baseline_recommendations,
    personal.knn_recommendations,
    loading.load_rating_files,
    loading.check_rating_files,
    loading.load_personal_files,
    loading.split_ratings,
    loading.add_personal_ratings,
    loading.merge_rating_events,
    refresh.refresh_baseline_model,
    refresh.refresh_neighbours,
    refresh.refresh_recommendations,
    curation.dense_core,
    curation.merge_duplicate_movies,
    curation.erase_users,
    release.knn_release,
)

# Maps each job parameter to its CLI option. Parameters without a default are required.
CLI_OPTIONS = {
    "ratings_path": (
        "--ratings",
        {"help": "rating files, or a .parquet table of their lines"},
    ),
    "train_path": ("--train", {"help": "rating files to learn from"}),
    "test_path": ("--test", {"help": "rating files to predict"}),
    "personal_path": (
        "--personal",
        {"help": "personal files, or a .parquet table of their lines"},
    ),
    "lines_path": ("--lines", {"help": "Parquet table of delivered lines"}),
    "manifest_path": ("--manifest", {"help": "Parquet table of announced files"}),
    "stored_path": ("--stored", {"help": "Parquet table of ratings"}),
    "events_path": ("--events", {"help": "Parquet table of rating events"}),
    "movies_path": ("--movies", {"help": "Parquet table of the catalogue"}),
    "requests_path": ("--requests", {"help": "Parquet table of the users to erase"}),
    "data_dir": ("--data", {"help": "folder that holds the Parquet tables"}),
    "report_path": ("--report", {"help": "where to write the result as JSON"}),
    "output_dir": ("--output", {"help": "folder for the job's tables"}),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "fail on any faulty input"},
    ),
    "n": ("--top", {"type": int, "help": "length of each list"}),
    "ks": ("--k", {"type": int, "nargs": "+", "help": "neighbourhood sizes"}),
    "baseline_mae": (
        "--baseline-mae",
        {"type": float, "help": "error to compare with"},
    ),
    "ram_bytes": (
        "--ram-bytes",
        {"type": int, "help": "memory of the serving machine"},
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its report or first rows, and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if "expected_lines" in options:
        options["intake"] = Intake(
            options.pop("strict"),
            dict(options.pop("expected_lines")),
            options.pop("quarantine"),
        )
    spark = build_session()
    try:
        if "report_path" in options:
            path = (
                options["report_path"]
                or f"{create_scratch_folder(spark, 'report')}/report"
            )
            command(spark, **options | {"report_path": path})
            print(_read_report_text(spark, path))
        elif command is release.knn_release:
            command(spark, **options)
        else:
            command(spark, **options).show(truncate=60)
    except InputError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def run_query(
    spark: SparkSession, name: str, data: str, output: str | None, folder: str | None
) -> DataFrame:
    """Run a predefined query against a directory of tables."""
    query = all_queries()[name]
    if folder and "folder" not in inspect.signature(query).parameters:
        raise InputError(f"The query {name} takes no --folder")
    result = query(spark, data, folder) if folder else query(spark, data)
    return write_output(result, output) if output else result


def _read_report_text(spark: SparkSession, path: str) -> str:
    """Read a JSON report file, or the first records of a JSON Lines directory as a JSON array."""
    if is_file(spark, path):
        return read_bytes(spark, path).decode().rstrip()
    records = ",\n".join(
        row.value for row in spark.read.text(path).take(MAX_PRINTED_LISTS)
    )
    return f"[\n{records}\n]"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "reelwise", description="Rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        job_parser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=job.__doc__
        )
        _add_job_options(job_parser, job)

    queries = all_queries()
    query_parser = subparsers.add_parser(
        "query",
        help=_get_docstring_summary(run_query),
        epilog="\n".join(
            f"{name}\n    {_get_docstring_summary(query)}"
            for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder that holds the Parquet tables"
    )
    query_parser.add_argument("--output", help="where to write the result as Parquet")
    query_parser.add_argument(
        "--folder", help="where the query keeps its model, tables or stream state"
    )
    query_parser.set_defaults(command=run_query)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(command=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.name == "intake":
            _add_intake_options(parser)
            continue
        flag, kwargs = CLI_OPTIONS[parameter.name]
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            dest=parameter.name,
            required=is_required,
            default=parameter.default,
            **kwargs,
        )


def _add_intake_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail on any malformed line"
    )
    parser.add_argument("--quarantine", help="folder for malformed lines")
    parser.add_argument(
        "--expect-lines",
        dest="expected_lines",
        type=_expected_count,
        nargs="+",
        default=[],
        metavar="INPUT=N",
        help="fail unless an input has this many lines, as in train=80000",
    )


def _expected_count(text: str) -> tuple[str, int]:
    name, _, count = text.partition("=")
    if name not in INPUT_NAMES or not count.isdecimal():
        raise argparse.ArgumentTypeError(
            f"{text} is not INPUT=N with an input of {INPUT_NAMES}"
        )
    return name, int(count)


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
