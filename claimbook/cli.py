"""Turn health-plan companies' quarterly ledgers into claim-expense reports, on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from claimbook import storage
from claimbook.functions.identifiers import VALID
from claimbook.jobs import (
    consolidation,
    discovery,
    end_to_end,
    fetching,
    registry,
    summary,
)
from claimbook.jobs.claim_store import ClaimStore
from claimbook.jobs.warehouse import load_tables, compute_table_totals
from claimbook.operators import reports
from claimbook.operators.reports import DEFAULT_OPTIONS, ReportOptions
from claimbook.plans.catalog import get_all_queries
from claimbook.schemas import CONSOLIDATED_SCHEMA, INPUT_SCHEMAS
from claimbook.session import build_session
from claimbook.sinks.handover import MissingColumn, read_staged_csv
from claimbook.sinks.warehouse import COMPANIES_TABLE, FACTS_TABLE, Warehouse
from claimbook.sources.files import list_files
from claimbook.streaming import claims, totals
from claimbook.streaming.sources import read_table_stream

Arguments = argparse.Namespace


def crawl(spark: SparkSession, args: Arguments) -> None:
    """Fetch the listing pages below the given root and registry pages."""
    starts = spark.createDataFrame([(url,) for url in args.url], "url string")
    storage.save_table(fetching.crawl_listings(starts, args.connections), args.pages)


def discover(spark: SparkSession, args: Arguments) -> DataFrame:
    """Pick each site's latest archives, and write the list of those still to fetch."""
    pages = spark.read.schema(INPUT_SCHEMAS["listing_pages"]).parquet(args.pages)
    logs = [args.landed] if storage.exists(spark, args.landed) else []
    landed = spark.read.schema(INPUT_SCHEMAS["landed_files"]).parquet(*logs)
    discovery.plan_registry_fetch(pages, f"{args.output}/registry_fetch_list")
    return discovery.discover_archives(
        pages, landed, args.output, args.years, args.archives
    )


def fetch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Download a fetch list, log the files that landed, and show those that failed."""
    fetch_list = spark.read.parquet(args.fetch_list)
    outcomes = fetching.download_files(fetch_list, args.output, args.connections)
    outcomes.filter(col("error").isNull()).drop("error").write.parquet(
        args.landed, mode="append"
    )
    return outcomes.dropna(subset="error")


def load_registry(spark: SparkSession, args: Arguments) -> None:
    """Read a folder of registry files into one clean row per company."""
    registry.load_registry(list_files(spark, args.registry), args.output)


def consolidate(spark: SparkSession, args: Arguments) -> None:
    """Turn the zipped ledgers and the registry files into the consolidated CSV hand-over."""
    companies = registry.load_registry(
        list_files(spark, args.registry), f"{args.output}/registry"
    )
    consolidation.consolidate(list_files(spark, args.raw_zone), companies, args.output)


def extract(spark: SparkSession, args: Arguments) -> None:
    """Add the claims of the archives that no earlier run has finished to a claim store."""
    store = ClaimStore(spark, args.store)
    store.update(
        list_files(spark, args.raw_zone),
        store.next_run(),
        args.steps,
        args.retry_failed,
    )


def summarize(spark: SparkSession, args: Arguments) -> list[DataFrame]:
    """Write a hand-over's expense summary and tax-ID report; show the report and the top five."""
    condensed = summary.ClaimTotals(
        read_staged_csv(spark, args.consolidated, CONSOLIDATED_SCHEMA)
    )
    beside_summary = f"{args.summary.rstrip('/')}_{summary.VALIDATION_REPORT}"
    return [
        condensed.publish(args.summary, args.validation or beside_summary),
        condensed.leaders(),
    ]


def validate_handover(spark: SparkSession, args: Arguments) -> list[DataFrame]:
    """Write a hand-over's summary and tax-ID report, and show the names with a faulty tax ID."""
    names = summary.validate_consolidated_csv(spark, args.consolidated, args.output)
    faulty = names.filter(col("cnpj_status") != VALID).orderBy(desc("total"))
    return [_read_validation_report(spark, args), faulty]


def load_warehouse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace the warehouse's three tables from the two CSV hand-overs."""
    warehouse = Warehouse(spark, args.database, args.location)
    load_tables(warehouse, args.consolidated, args.summary)
    return compute_table_totals(warehouse)


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer one of the standing reports from the warehouse."""
    warehouse = Warehouse(spark, args.database, args.location)
    if args.location and storage.exists(spark, args.location):
        warehouse.create_tables()
    options = _parse_report_options(args)
    if args.name == "top_growth":
        quarters = reports.quarter_totals(
            warehouse.read_quarters(options.start, options.end)
        )
        return reports.top_growth(quarters, warehouse.read(COMPANIES_TABLE), options)
    quarters = reports.quarter_totals(warehouse.read(FACTS_TABLE))
    if args.name == "top_states":
        return reports.top_states(quarters, warehouse.read(COMPANIES_TABLE), options)
    return reports.consistent_count(quarters, options)


def run_all(spark: SparkSession, args: Arguments) -> list[DataFrame]:
    """Run every stage from the published files to the reports, going on after the last finished."""
    lines = end_to_end.run_pipeline(
        spark,
        args.raw_zone,
        args.registry,
        args.output,
        args.database,
        _parse_report_options(args),
    )
    return [_read_validation_report(spark, args), lines.orderBy("report", "place")]


def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep a table current from a folder that fills with archives or with Parquet rows."""
    if args.name == "archives":
        job = claims.build_archive_claims_job(
            spark, args.input, args.folder, args.files
        )
    elif args.name == "registry":
        lines = read_table_stream(spark, args.input, "registry_rows", args.files)
        job = totals.build_current_companies_job(lines, args.folder)
    else:
        sources = [read_table_stream(spark, args.input, "ledger_rows", args.files)]
        if args.name in _ENRICHING_STREAMS:
            if not args.companies:
                raise SystemExit(f"stream {args.name} needs --companies")
            sources.append(registry.read_companies(spark, args.companies))
        job = {**_LEDGER_STREAMS, **_ENRICHING_STREAMS}[args.name](
            *sources, args.folder
        )
    if args.interval:
        job.keep_up(args.interval)
        return job.table()
    return job.catch_up()


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query over a folder of Parquet tables."""
    named = get_all_queries()[args.name]
    takes_options = "options" in inspect.signature(named).parameters
    result = named(
        spark, args.tables, *([_parse_report_options(args)] if takes_options else [])
    )
    return storage.save_table(result, args.output) if args.output else result


_LEDGER_STREAMS = {
    "distinct_claims": claims.distinct_claims,
    "quarter_totals": totals.quarter_totals,
    "daily_intake": totals.daily_intake,
    "refilings": totals.refilings,
}
_ENRICHING_STREAMS = {
    "consolidate": claims.consolidated_claims,
    "states": totals.state_report,
}

_PATH_HELP = {
    "pages": "Parquet table of listing pages",
    "landed": "Parquet log of the files fetched so far; need not exist yet",
    "fetch-list": "Parquet table of root_url, target and url, as written by discover",
    "raw-zone": "folder with one subfolder per delivery, such as 2025_1T2025/1T2025.zip",
    "registry": "folder of registry CSV files",
    "consolidated": "CSV hand-over of the consolidated claims",
    "summary": "CSV hand-over of the expense summary",
    "database": "name of the warehouse in Spark's catalog",
    "store": "folder of the claim store",
    "input": "folder in which the input lands",
    "folder": "folder of the job's checkpoint and tables",
    "tables": "folder of input tables",
    "output": "folder to write to",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimbook", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="most result rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable, *paths: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(f"--{path}", required=True, help=_PATH_HELP[path])
        return command

    crawling = add(crawl, "pages")
    crawling.add_argument(
        "url", nargs="+", help="address ending in /ledger/ or /registry/"
    )
    discovering = add(discover, "pages", "landed", "output")
    discovering.add_argument(
        "--years", type=int, default=2, help="latest years to look into"
    )
    discovering.add_argument(
        "--archives", type=int, default=3, help="archives to pick per site"
    )
    for command in (crawling, add(fetch, "fetch-list", "landed", "output")):
        command.add_argument(
            "--connections", type=int, default=4, help="most requests at once"
        )

    add(load_registry, "registry", "output")
    add(consolidate, "raw-zone", "registry", "output")
    extracting = add(extract, "raw-zone", "store")
    extracting.add_argument(
        "--steps", type=int, default=1, help="commits to split the run into"
    )
    extracting.add_argument(
        "--retry-failed", action="store_true", help="reopen damaged archives"
    )
    summarizing = add(summarize, "consolidated", "summary")
    summarizing.add_argument(
        "--validation", help="tax-ID report; by default beside the summary"
    )
    add(validate_handover, "consolidated", "output")

    loading = add(load_warehouse, "consolidated", "summary", "database")
    reporting = add(report, "database")
    reporting.add_argument(
        "name", choices=("top_growth", "top_states", "consistent_count")
    )
    for command in (loading, reporting):
        command.add_argument(
            "--location", help="folder of the tables; by default the catalog's"
        )
    running = add(run_all, "raw-zone", "registry", "output", "database")

    streaming = add(stream, "input", "folder")
    streams = ("archives", "registry", *_LEDGER_STREAMS, *_ENRICHING_STREAMS)
    streaming.add_argument("name", choices=streams)
    streaming.add_argument("--companies", help="output folder of load-registry")
    streaming.add_argument(
        "--files", type=int, default=1000, help="most input files per batch"
    )
    streaming.add_argument(
        "--interval", type=int, help="keep running; seconds between batches"
    )

    querying = add(query, "tables")
    querying.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="one of: %(choices)s"
    )
    querying.add_argument("--output", help="Parquet table to write the result to")
    for command in (reporting, running, querying):
        _add_report_options(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimbook").setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
    except (FileNotFoundError, FileExistsError, MissingColumn) as error:
        raise SystemExit(str(error)) from error
    for table in [result] if isinstance(result, DataFrame) else result or []:
        table.show(args.show, truncate=False)


def _read_validation_report(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.parquet(f"{args.output}/{summary.VALIDATION_REPORT}")


def _add_report_options(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("standing reports")
    group.add_argument(
        "--start", help="quarter that growth is measured from (%(default)s)"
    )
    group.add_argument("--end", help="quarter that growth is measured to (%(default)s)")
    group.add_argument(
        "--min-base", type=float, help="start total to exceed (%(default)s)"
    )
    group.add_argument(
        "--rows", type=int, dest="n_rows", help="lines per ranking (%(default)s)"
    )
    group.add_argument(
        "--min-quarters", type=int, help="quarters above the market (%(default)s)"
    )
    command.set_defaults(**vars(DEFAULT_OPTIONS))


def _parse_report_options(args: Arguments) -> ReportOptions:
    return ReportOptions(
        **{name: getattr(args, name) for name in vars(DEFAULT_OPTIONS)}
    )
