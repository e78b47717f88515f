"""Run audit jobs on a ledger and a trial balance. Inputs are Parquet files, directories or globs."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tickmark import session
from tickmark.jobs import audit, extracts, loading, resumable, stack, updating
from tickmark.plans import (
    analytics,
    balances,
    deliveries,
    journals,
    reports,
    stacks,
    streams,
)
from tickmark.sources import folders
from tickmark.sources.writers import write_dataset
from tickmark.streaming import feed, ledger, monitors
from tickmark.streaming.running import Arrivals

QUERIES = {
    name: function
    for module in (reports, stacks, deliveries, journals, balances, analytics, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def write_query(spark: SparkSession, name: str, books: str, output: str) -> DataFrame:
    """Run a predefined query on a directory of tables and write the result to `<name>.parquet`."""
    path = folders.target(spark, output, f"{name}.parquet", [books])
    return write_dataset(QUERIES[name](spark, books), path)


JOBS: dict[str, Callable] = {
    "audit": audit.run,
    "audit-by-year": resumable.run,
    "audit-legacy": extracts.legacy_unbalanced,
    "stack": stack.run,
    "stack-and-audit": stack.run_with_audit,
    "conform": loading.conform,
    "quarantine": loading.quarantine,
    "rewrite": loading.rewrite,
    "upsert": updating.upsert_ledger,
    "refresh": updating.refresh_completeness,
    "history": updating.line_history,
    "entry-tests": extracts.journal_entry_tests,
    "exception-lines": extracts.exception_lines,
    "corrections": extracts.corrections,
    "stream-unbalanced": ledger.unbalanced_journals,
    "stream-completeness": ledger.completeness,
    "stream-ingest": feed.ingest,
    "stream-upsert": feed.upsert_ledger,
    "stream-windows": monitors.posting_windows,
    "stream-overdue": monitors.overdue_journals,
    "query": write_query,
}

# Each job accepts the options that match its function's parameter names.
OPTIONS = {
    "--gl": {"help": "the general ledger"},
    "--tb": {"help": "the trial balance"},
    "--feed": {"help": "the change feed"},
    "--legacy": {"help": "an older ledger export with typed columns and no journal id"},
    "--chart": {"help": "the chart of accounts"},
    "--books": {"help": "a folder that holds each table as <name>.parquet"},
    "--output": {"help": "the folder to write below"},
    "--variant": {
        "help": "which definitions of the reports to use",
        "choices": audit.VARIANTS,
    },
    "--name": {"help": "the query", "choices": QUERIES, "metavar": "QUERY"},
    "--number": {"help": "how many copies to make", "type": int},
    "--chunks": {"help": "how many copies may share a file (default 10)", "type": int},
    "--file-bytes": {"help": "the size to aim at for each file", "type": int},
}
STREAM_OPTIONS = {
    "--files-per-batch": {"help": "the most files to take in at once", "type": int},
    "--interval": {
        "help": "keep running and look for new files this often, like '1 minute'"
    },
    "--state-partitions": {
        "help": "how many parts a new stream's state gets",
        "type": int,
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    name = args.pop("job")
    input_paths = [args[key] for key in session.INPUTS if key in args]
    is_stream = any(
        parameter.annotation is Arrivals
        for parameter in _get_job_parameters(JOBS[name])
    )
    spark = session.create(f"tickmark {name}", [] if is_stream else input_paths)
    if "variant" in args:
        args["variant"] = audit.VARIANTS[args["variant"]]
    stream_options = {
        field.name: args.pop(field.name)
        for field in fields(Arrivals)
        if field.name in args
    }
    for parameter in _get_job_parameters(JOBS[name]):
        if parameter.annotation is Arrivals:
            args[parameter.name] = Arrivals(args[parameter.name], **stream_options)
    JOBS[name](spark, **args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickmark", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.split("\n")[0], description=docstring
        )
        for flag, option in _get_job_options(job).items():
            subparser.add_argument(flag, default=argparse.SUPPRESS, **option)
    return parser


def _get_job_options(job: Callable) -> dict[str, dict]:
    options = {}
    for parameter in _get_job_parameters(job):
        flag = "--" + parameter.name.replace("_", "-")
        options[flag] = OPTIONS[flag] | {
            "required": parameter.default is parameter.empty
        }
        if parameter.annotation is Arrivals:
            options |= STREAM_OPTIONS
    return options


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]
