"""Command-line interface: ``python -m dinelens JOB --data DIR --output DIR``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from dinelens.outputs import open_table
from dinelens.plans import (
    backtests,
    deliveries,
    hospitals,
    models,
    neighbors,
    ratings,
    recommendations,
    reports,
    screens,
    streams,
    terms,
)
from dinelens.session import build_session
from dinelens.settings import Settings
from dinelens.sources.schemas import TABLES

_MODULES = (
    reports,
    deliveries,
    ratings,
    neighbors,
    recommendations,
    backtests,
    hospitals,
    terms,
    screens,
    models,
    streams,
)
_SCALAR_FIELDS = [
    field for field in fields(Settings) if field.type in (int, float, bool)
]


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result to ``<output>/results/<job>`` and show its first rows."""
    args = _build_parser().parse_args(argv)
    settings = Settings(
        inputs=dict(args.input),
        output_dir=args.output,
        matrix_table=args.matrix,
        neighbor_table=args.graph,
        target_users=args.user,
        target_zips=args.zip,
        **{field.name: getattr(args, field.name) for field in _SCALAR_FIELDS},
    )
    spark = build_session(args.master)
    result_df = jobs()[args.job](spark, args.data, settings)
    saved_df = open_table(spark, args.output, f"results/{args.job}").replace(result_df)
    saved_df.orderBy(*saved_df.columns[:3]).show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="dinelens",
        epilog="jobs:\n" + "\n".join(summaries).replace("%", "%%"),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=jobs(), metavar="JOB", help="one of the jobs listed below")
    add("--data", default=".", help="folder that holds <table>.parquet for each input")
    add("--output", required=True, help="folder for the tables that the job writes")
    add(
        "--input",
        action="append",
        default=[],
        type=_parse_input_arg,
        metavar="TABLE=PATH",
        help="read a table from elsewhere, as Parquet or raw files; an empty PATH means no rows",
    )
    add(
        "--matrix",
        help="the rating_matrix table of an earlier job, to use instead of building it",
    )
    add(
        "--graph",
        help="the user_neighbors or business_neighbors table of an earlier job, to predict from",
    )
    add(
        "--user",
        action="append",
        help="a target user, in place of the target_users table",
    )
    add(
        "--zip",
        action="append",
        help="a target zip code, in place of the target_zips table",
    )
    add("--master", help="Spark master, if not set by spark-submit")
    add("--show", type=int, default=20, help="rows of the result to print")
    for field in _SCALAR_FIELDS:
        flag = f"--{field.name.replace('_', '-')}"
        if field.type is bool:
            add(flag, action="store_true")
        else:
            add(
                flag,
                type=field.type,
                default=field.default,
                metavar="N",
                help="default: %(default)s",
            )
    return parser


def _parse_input_arg(text: str) -> tuple[str, str | None]:
    name, separator, path = text.partition("=")
    if name not in TABLES or not separator:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(TABLES)}"
        )
    return name, path or None
