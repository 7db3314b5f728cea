"""Command-line interface for running the three reports from raw call arguments, or any job by name."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from claimloom.jobs.loading.reporting_model import open_model
from claimloom.jobs.registry import discover_jobs
from claimloom.model import Model, load_model
from claimloom.operators.calls import BROWSE, EXPORT, FACETS
from claimloom.plans.browse import browse_contracts
from claimloom.plans.export import run_export
from claimloom.plans.facets import filter_facets, in_display_order
from claimloom.plans.requests import Request, request_from_call
from claimloom.session import build_session
from claimloom.sources.delivery import FORMAT_OPTIONS, write_export_files
from claimloom.sources.export_store import StoredExport
from claimloom.sources.published import PublishedFolder, output_folder

# Each report's call arguments with their defaults.
_CALLER_DEFAULTS = {"user_role": None, "role_value": None, "umr_criteria": "All"}
_FILTER_DEFAULTS = {"uw_option": "Lead", "parameter_list": "[]"}
CALL_DEFAULTS = {
    EXPORT: {
        **_CALLER_DEFAULTS,
        **_FILTER_DEFAULTS,
        "column_list": None,
        "flag_list": "[]",
        "group_by": None,
        "export_by": "",
        "group_by_selection": "",
    },
    FACETS: {**_CALLER_DEFAULTS, **_FILTER_DEFAULTS},
    BROWSE: {
        **_CALLER_DEFAULTS,
        "fcp_status": "All",
        "reserve": "All",
        "claim_status": "All",
        "page_no": 1,
        "page_size": 25,
        "search_text": "",
        "sort_by": "id",
    },
}

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On invalid arguments or missing or mismatched sources, exit with a message, not a traceback."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.error(str(error))


def export(options: argparse.Namespace) -> None:
    """Build an export, store it under its ID and optionally write delivery files."""
    spark = build_session()
    target = StoredExport(output_folder(spark, options.output), options.id)
    export_df = run_export(
        _load_model_from_options(options), _request(EXPORT, options), target
    )
    summary = {
        "table": target.table,
        "path": target.folder.current(),
        "rows": export_df.count(),
    }
    if options.deliver:
        summary["delivery"] = write_export_files(
            export_df, target.folder.subfolder("files"), options.deliver
        )
    print(json.dumps(summary))


def facets(options: argparse.Namespace) -> None:
    """Print the available filter values as JSON lines, or write them to --output (useful for large results)."""
    facets_df = in_display_order(
        filter_facets(_load_model_from_options(options), _request(FACETS, options))
    )
    if options.output:
        _write_rows(
            facets_df,
            output_folder(build_session(), options.output).subfolder("results/facets"),
        )
    else:
        _print_rows(facets_df)


def browse(options: argparse.Namespace) -> None:
    """Print the number of matching contracts, followed by one page of results, as JSON lines."""
    page = browse_contracts(
        _load_model_from_options(options), _request(BROWSE, options)
    )
    print(json.dumps({"total_records": page.total_records}))
    _print_rows(page.rows.orderBy("position"))


def run(options: argparse.Namespace) -> None:
    """Run a job and store its result. Reusing an output folder resumes the job or overwrites its result."""
    spark = build_session()
    job = discover_jobs()[options.job]
    base_folder = output_folder(spark, options.output)
    job_kwargs = (
        {"output_dir": base_folder.root}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    _write_rows(
        job(spark, options.data, **job_kwargs),
        base_folder.subfolder(f"results/{options.job}"),
    )


def jobs(_: argparse.Namespace) -> None:
    """List the available jobs with their descriptions."""
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for command in (export, facets, browse, run, jobs):
        commands[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        commands[command].set_defaults(command=command)

    for command in (export, facets, browse, run):
        source_group = commands[command].add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--data", help="the folder that holds the source tables"
        )
        if command is not run:
            source_group.add_argument(
                "--model", help="the folder of a stored model, to report from instead"
            )
    commands[facets].add_argument(
        "--output", help="a folder to store the values in, instead of printing them"
    )
    for command in (export, run):
        commands[command].add_argument(
            "--output", required=True, help="the folder to store results in"
        )
    commands[run].add_argument(
        "job",
        choices=discover_jobs(),
        metavar="JOB",
        help="a name from the `jobs` command",
    )
    commands[export].add_argument(
        "--id", required=True, help="names the export's table"
    )
    commands[export].add_argument(
        "--deliver", choices=FORMAT_OPTIONS, help="also write the files in this format"
    )
    commands[export].add_argument(
        "--trust-selection",
        action="store_true",
        help="let selected parties reach beyond the caller's own sections",
    )
    for command in (export, facets, browse):
        for name, default in CALL_DEFAULTS[command.__name__].items():
            commands[command].add_argument(
                f"--{name.replace('_', '-')}",
                default=default,
                help="default: %(default)r",
            )
    return parser


def _load_model_from_options(options: argparse.Namespace) -> Model:
    spark = build_session()
    if options.model:
        return open_model(output_folder(spark, options.model))
    return load_model(spark, options.data, verify=True)


def _request(kind: str, options: argparse.Namespace) -> Request:
    call_args = {name: getattr(options, name) for name in CALL_DEFAULTS[kind]}
    trust_selection = getattr(options, "trust_selection", False)
    return request_from_call(
        build_session(), enforce_access=not trust_selection, kind=kind, **call_args
    )


def _write_rows(df: DataFrame, folder: PublishedFolder) -> None:
    stored_df = folder.replace(df)
    print(json.dumps({"path": folder.current(), "rows": stored_df.count()}))


def _print_rows(df: DataFrame) -> None:
    for (line,) in df.select(to_json(struct("*"), JSON_OPTIONS)).toLocalIterator():
        print(line)
