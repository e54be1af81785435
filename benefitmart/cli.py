"""Build and maintain a monthly fact table of benefit payments."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession

from benefitmart import storage
from benefitmart.errors import BenefitMartError
from benefitmart.functions.months import is_valid_period
from benefitmart.operators.facts import control_totals
from benefitmart.plans.changes import load_changed_months
from benefitmart.plans.load import LoadReport, close_month, load_incremental
from benefitmart.plans.prepare import backfill_slices, prepare_extract, prepare_month
from benefitmart.plans.preview import preview_load
from benefitmart.registry import all_queries
from benefitmart.rules import DEFAULT_RULES, Rules
from benefitmart.session import build_session
from benefitmart.streaming.facts import stream_monthly_fact
from benefitmart.streaming.feed import PAYMENT_SCHEMA, Feed
from benefitmart.tables.catalog import (
    COMPRESSION,
    register_table,
    create_table_if_not_exists,
    get_fact_schema,
    has_metastore,
    scan_table,
)
from benefitmart.tables.convert import ORIGINAL_SUFFIX, convert_table
from benefitmart.tables.layout import (
    DEFAULT_LAYOUT,
    Layout,
    compact_table,
    zorder_table,
)
from benefitmart.tables.merge import restate_uplift
from benefitmart.tables.periods import delete_periods
from benefitmart.tables.swap import list_superseded_folders
from benefitmart.workspace import cleaned_up

log = logging.getLogger(__name__)

Options = argparse.Namespace

_LOCATION_HELP = "the table's folder, for a session without a lasting metastore"
_NO_MONTH_MESSAGE = "Nothing was written: the name of the extract holds no month."


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if it was refused for a reason that its operator has to resolve."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("benefitmart").setLevel(logging.INFO)
    try:
        spark = build_session(options.master)
        with cleaned_up(spark):
            options.run(spark, options)
    except BenefitMartError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _prepare(spark: SparkSession, options: Options) -> None:
    """Reduce the newest monthly extract, or a chosen one, to one sorted slice file."""
    if options.extract:
        extract = storage.join(options.raw_dir, options.extract)
        prepared = prepare_extract(
            spark, extract, options.out_dir, _build_rules(options)
        )
    else:
        prepared = prepare_month(
            spark, options.raw_dir, options.out_dir, _build_rules(options)
        )
    print(
        f"Slice: {prepared.path}\nBad rows: {prepared.quarantine}"
        if prepared
        else _NO_MONTH_MESSAGE
    )


def _backfill(spark: SparkSession, options: Options) -> None:
    """Reduce every monthly extract that has no finished slice yet."""
    backfill = backfill_slices(
        spark, options.raw_dir, options.out_dir, _build_rules(options)
    )
    print(
        f"Wrote {len(backfill.written)} slices and kept {len(backfill.kept)}",
        *backfill.paths,
        sep="\n",
    )


def _load(spark: SparkSession, options: Options) -> None:
    """Replace the months that the files of a landing tree deliver, and show their control totals."""
    report = load_incremental(
        spark,
        options.root,
        _resolve_table(spark, options, create=True),
        periods=options.months,
        quarantine_dir=options.quarantine,
        rules=_build_rules(options),
        layout=_build_layout(options),
        optimize_history=not options.no_optimize_history,
    )
    _show_load(report, options)


def _preview(spark: SparkSession, options: Options) -> None:
    """Show what a load would do, without writing."""
    is_absent = options.location and not storage.list_child_names(
        spark, options.location
    )
    table = options.table if is_absent else _resolve_table(spark, options)
    found = preview_load(
        spark, options.root, table, periods=options.months, rules=_build_rules(options)
    )
    _show_files(found.files)
    for path, headers in found.headers.items():
        print(
            f"{path} is {headers.layout}\n  spelled: {headers.spelled}\n  normalised: {headers.normalised}"
        )
    print(
        f"Would replace: {found.replaced}\nWould add: {found.added}\nWould hold back: {found.held_back}"
    )
    _show(found.sample, options)


def _sync(spark: SparkSession, options: Options) -> None:
    """Replace only the months whose files have changed since the last run, and show the control totals."""
    table = _resolve_table(spark, options, create=True)
    rules = _build_rules(options)
    layout = _build_layout(options)
    report = load_changed_months(spark, options.root, table, rules=rules, layout=layout)
    _show_files(report.files)
    print(
        f"Rewritten months: {report.rewritten}\nHeld back as partial: {report.held_back}"
    )
    _show(report.totals, options)


def _convert(spark: SparkSession, options: Options) -> None:
    """Partition an existing table by month under its own name, so that it can be loaded into."""
    converted = convert_table(spark, options.table)
    print(
        f"Converted; the old table is now {options.table}{ORIGINAL_SUFFIX}"
        if converted
        else "Nothing to convert"
    )


def _superseded(spark: SparkSession, options: Options) -> None:
    """List the old versions that earlier runs have left in an atomic table, which can be expired."""
    print(*list_superseded_folders(spark, options.table), sep="\n")


def _close(spark: SparkSession, options: Options) -> None:
    """Reduce the newest extract, land the slice beside it and load it."""
    table = _resolve_table(spark, options, create=True)
    if report := close_month(
        spark,
        options.folder,
        table,
        rules=_build_rules(options),
        layout=_build_layout(options),
    ):
        _show_load(report, options)
    else:
        print(_NO_MONTH_MESSAGE)


def _follow(spark: SparkSession, options: Options) -> None:
    """Add newly arrived payment files to a fact table of their own."""
    feed = Feed(
        options.folder,
        options.checkpoint,
        interval=options.interval,
        schema=options.schema,
    )
    stream_monthly_fact(
        spark, feed, _resolve_table(spark, options, create=True), _build_rules(options)
    ).awaitTermination()
    _show(control_totals(scan_table(spark, options.table)), options)


def _totals(spark: SparkSession, options: Options) -> None:
    """Show rows, payments and money for each month of the table."""
    _show(
        control_totals(
            scan_table(spark, _resolve_table(spark, options), options.months)
        ),
        options,
    )


def _delete(spark: SparkSession, options: Options) -> None:
    """Withdraw whole months from the table."""
    delete_periods(spark, _resolve_table(spark, options), options.months)
    print(f"Withdrawn months: {options.months}")


def _compact(spark: SparkSession, options: Options) -> None:
    """Rewrite fragmented months into few large files."""
    report = compact_table(
        spark, _resolve_table(spark, options), options.months, _build_layout(options)
    )
    print(f"Files before: {report.files_before}\nFiles after: {report.files_after}")


def _zorder(spark: SparkSession, options: Options) -> None:
    """Cluster months on municipality and gender, and show each file's key ranges before and after."""
    report = zorder_table(
        spark, _resolve_table(spark, options), options.months, _build_layout(options)
    )
    for title, ranges in (
        ("Before:", report.ranges_before),
        ("After:", report.ranges_after),
    ):
        print(title)
        _show(ranges.orderBy(*ranges.columns), options)


def _restate(spark: SparkSession, options: Options) -> None:
    """Recompute the uplifted totals that are missing or stale."""
    print(
        f"Rewritten months: {restate_uplift(spark, _resolve_table(spark, options), _build_rules(options))}"
    )


def _query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made report, check or model over a folder of datasets."""
    result = all_queries()[options.name](spark, options.data_dir)
    if options.out:
        result.write.option("compression", COMPRESSION).parquet(options.out)
    else:
        _show(result, options)


def _build_rules(options: Options) -> Rules:
    return Rules(
        **{
            rule.name: getattr(options, rule.name)
            for rule in fields(Rules)
            if rule.name in options
        }
    )


def _build_layout(options: Options) -> Layout:
    return Layout(rows_per_file=options.rows_per_file, min_files=options.min_files)


def _resolve_table(spark: SparkSession, options: Options, create: bool = False) -> str:
    if options.location:
        register_table(spark, options.table, options.location, create=create)
        return options.table
    if not has_metastore(spark):
        log.warning(
            "This session has no lasting metastore; give --location to find %s again",
            options.table,
        )
    if create and options.atomic:
        create_table_if_not_exists(spark, options.table, get_fact_schema(), atomic=True)
    return options.table


def _show(rows: DataFrame, options: Options) -> None:
    rows.show(options.rows, truncate=False)


def _show_files(verdicts: Mapping[str, str]) -> None:
    for path, verdict in verdicts.items():
        print(f"{verdict}: {path}")


def _show_load(report: LoadReport, options: Options) -> None:
    _show_files(report.files)
    print(
        f"Replaced months: {report.periods}\nHeld back as partial: {report.held_back}\nBad rows: {report.quarantine}"
    )
    _show(report.totals, options)


def _month(text: str) -> int:
    if not (text.isdecimal() and is_valid_period(int(text))):
        raise argparse.ArgumentTypeError(f"{text!r} is not a month of the form yyyymm")
    return int(text)


def _count(text: str) -> int:
    if not (text.isdecimal() and int(text)):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a whole number of at least 1"
        )
    return int(text)


def _number(text: str) -> Decimal:
    try:
        if (number := Decimal(text)).is_finite() and number >= 0:
            return number
    except InvalidOperation:
        pass
    raise argparse.ArgumentTypeError(f"{text!r} is not a number of at least 0")


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="benefitmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *paths: str, options: Sequence[Callable] = ()
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            run.__name__.lstrip("_"),
            help=_get_doc_summary(run),
            description=_get_doc_summary(run),
        )
        own.set_defaults(run=run)
        own.add_argument("--master", help="Spark master, unless spark-submit gives one")
        own.add_argument(
            "--rows", type=int, default=100, help="how many rows of a result to print"
        )
        for path in paths:
            own.add_argument(path)
        for add_options in options:
            add_options(own)
        return own

    loading = [_new_table_options, _extract_options, _guard_options, _layout_options]
    prepare = command(_prepare, "raw_dir", "out_dir", options=[_extract_options])
    prepare.add_argument(
        "--extract",
        help="the path below raw_dir of the extract to take instead of the newest",
    )
    command(_backfill, "raw_dir", "out_dir", options=[_extract_options])
    load = command(_load, "root", options=[*loading, _month_options])
    load.add_argument(
        "--quarantine", help="folder for bad rows; by default _quarantine in the root"
    )
    load.add_argument(
        "--no-optimize-history",
        action="store_true",
        help="leave the files of other months alone",
    )
    command(
        _preview,
        "root",
        options=[_table_options, _month_options, _extract_options, _guard_options],
    )
    command(_sync, "root", options=loading)
    command(_close, "folder", options=loading)
    follow = command(
        _follow, "folder", "checkpoint", options=[_new_table_options, _extract_options]
    )
    follow.add_argument(
        "--interval",
        help="keep running, and look for files this often, such as '5 minutes'",
    )
    follow.add_argument(
        "--schema",
        default=PAYMENT_SCHEMA,
        help="the files' headers and types, as in a CREATE TABLE",
    )
    command(_totals, options=[_table_options, _month_options])
    for run in (_compact, _zorder):
        command(run, options=[_table_options, _month_options, _layout_options])
    for run in (_convert, _superseded):
        command(run, "table")
    command(_delete, options=[_table_options]).add_argument(
        "--months", type=_month, nargs="+", required=True
    )
    command(_restate, options=[_table_options, _uplift_options])
    command(_query, options=[_query_options])
    return parser


def _table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table")
    parser.add_argument("--location", help=_LOCATION_HELP)


def _new_table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table")
    kind = parser.add_mutually_exclusive_group()
    kind.add_argument("--location", help=_LOCATION_HELP)
    kind.add_argument(
        "--atomic",
        action="store_true",
        help="make a new table atomic even without a metastore",
    )


def _month_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--months", type=_month, nargs="+", help="only these months, as yyyymm"
    )


def _layout_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rows-per-file",
        type=_count,
        default=DEFAULT_LAYOUT.rows_per_file,
        help="target file size",
    )
    parser.add_argument(
        "--min-files",
        type=_count,
        default=DEFAULT_LAYOUT.min_files,
        help="per clustered month",
    )


def _uplift_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--uplift-since",
        type=_month,
        default=DEFAULT_RULES.uplift_since,
        help="first raised month",
    )
    parser.add_argument(
        "--uplift-factor",
        type=_number,
        default=DEFAULT_RULES.uplift_factor,
        help="its factor",
    )


def _extract_options(parser: argparse.ArgumentParser) -> None:
    _uplift_options(parser)
    parser.add_argument(
        "--repair-local-formats",
        action="store_true",
        help="accept values such as 600,00 or 07/2026",
    )


def _guard_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--min-month-share",
        type=_number,
        default=DEFAULT_RULES.min_month_share,
        help="hold back a month that brings less than this share of its stored payments, such as 0.8",
    )


def _query_options(parser: argparse.ArgumentParser) -> None:
    queries = all_queries()
    parser.add_argument("name", choices=queries, metavar="name")
    parser.add_argument("data_dir")
    parser.add_argument(
        "--out",
        help="write the whole result to this new Parquet folder instead of printing it",
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        [
            "queries:",
            *(
                f"  {name}\n      {_get_doc_summary(run)}"
                for name, run in queries.items()
            ),
        ]
    )
