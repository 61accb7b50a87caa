"""Command-line interface for the corpus operators: `python -m skytally.llm COMMAND`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skytally.llm import plans
from skytally.llm.token_counts import TokenFormat, count_tokens, read_token_files
from skytally.session import build_session

_REPORTS = (
    plans.page_texts,
    plans.url_verdicts,
    plans.document_languages,
    plans.quality_scores,
    plans.exact_copy_groups,
    plans.near_copy_groups,
    plans.secret_findings,
    plans.benchmark_leaks,
    plans.source_mix,
)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return args.plan(spark, args.data)


def _token_counts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    token_format = TokenFormat(args.separator, args.token_bytes)
    return count_tokens(read_token_files(spark, args.files), token_format)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "skytally.llm", description="Reports on a text corpus."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for plan in _REPORTS:
        command = commands.add_parser(
            plan.__name__.replace("_", "-"), help=plan.__doc__
        )
        command.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        command.set_defaults(action=_report, plan=plan)
    command = commands.add_parser(
        "token-counts", help="The documents in flat token files."
    )
    command.add_argument("--files", required=True, help="a folder or glob")
    command.add_argument(
        "--separator", required=True, type=int, help="the id that ends a document"
    )
    command.add_argument("--token-bytes", type=int, default=2, help="the size of an id")
    command.set_defaults(action=_token_counts)
    for command in commands.choices.values():
        command.add_argument(
            "--output", help="a new folder; without, the first rows are shown"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in `argv`, which defaults to the command-line arguments."""
    args = build_parser().parse_args(argv)
    result = args.action(build_session(f"skytally {args.command}"), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
