"""Command-line interface: one subcommand per job, with its keyword-only parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from trailmart.jobs import (
    adhoc,
    dimensions,
    end_to_end,
    housekeeping,
    layers,
    maintenance,
    publish,
    sketches,
)
from trailmart.queries.index import QUERIES
from trailmart.session import build_session
from trailmart.streaming import ingest, reports, visits

JOBS = (
    layers.ingest_access_log,
    layers.date_mixed_format_logs,
    layers.enrich_requests,
    layers.classify_requests,
    layers.load_star_table,
    layers.restore_star_from_csv,
    publish.export_pv_fact,
    publish.publish_pv_reports,
    publish.publish_visit_lengths,
    publish.export_dimensions,
    dimensions.load_dimension_files,
    dimensions.build_time_dimension,
    dimensions.extend_dimensions,
    dimensions.extend_time_dimension,
    dimensions.rekey_star_topics,
    maintenance.merge_late_log_lines,
    maintenance.restate_districts,
    maintenance.refresh_daily_pv,
    maintenance.update_region_history,
    housekeeping.archive_old_requests,
    housekeeping.compact_star_files,
    housekeeping.erase_visitors,
    end_to_end.raw_log_to_reports,
    end_to_end.raw_log_to_visits,
    sketches.store_visitor_sketches,
    sketches.estimate_unique_visitors,
    adhoc.adhoc_sql,
    adhoc.register_tables,
    adhoc.load_external_warehouse,
    ingest.stream_ingest_access_log,
    ingest.stream_load_star,
    ingest.stream_drop_repeated_requests,
    reports.stream_hourly_pv_uv,
    reports.stream_top_pages,
    reports.stream_error_alerts,
    reports.stream_redirect_follow_ups,
    visits.stream_visits,
)

_PREVIEW_ROWS = 50


def query(spark: SparkSession, *, name: str, dataset: str) -> DataFrame:
    """Run a predefined query against a dataset directory."""
    return QUERIES[name](spark, dataset)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output", None)
    result = job(build_session(f"trailmart {job.__name__}"), **options)
    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show(_PREVIEW_ROWS, truncate=80)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "trailmart", description="A clickstream warehouse on Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for job in (*JOBS, query):
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_summary(job),
            description=inspect.getdoc(job),
            epilog=_format_query_list() if job is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    signature = inspect.signature(job)
    for name, parameter in signature.parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            settings = _option_settings(parameter)
            if job is query and name == "name":
                settings |= {"choices": QUERIES, "metavar": "NAME"}
            subparser.add_argument(f"--{name.replace('_', '-')}", **settings)
    if signature.return_annotation is DataFrame:
        subparser.add_argument(
            "--output", help="a new Parquet folder; by default rows are previewed"
        )


def _option_settings(parameter: inspect.Parameter) -> dict[str, Any]:
    option_type = parameter.annotation
    if get_origin(option_type) is UnionType:
        option_type = get_args(option_type)[0]
    if option_type is bool:
        return {"action": "store_true"}
    if get_origin(option_type) is Sequence:
        return {"nargs": "+", "default": parameter.default}
    if parameter.default is parameter.empty:
        return {"type": option_type, "required": True}
    help_text = None if parameter.default is None else "default: %(default)s"
    return {"type": option_type, "default": parameter.default, "help": help_text}


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _format_query_list() -> str:
    return "queries:\n" + "\n".join(
        f"  {name}: {_summary(fn)}" for name, fn in QUERIES.items()
    )
