"""Source file discovery queries over ``listing_pages`` and the ``landed_files`` log."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.jobs import discovery as jobs
from claimbook.operators import discovery
from claimbook.sources.tables import read_table
from claimbook.storage import generate_work_path


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from the listing pages and resolve their absolute URLs."""
    return discovery.extract_page_links(read_table(spark, data_dir, "listing_pages"))


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract content links from the listing pages, excluding navigation links."""
    return discovery.extract_listing_links(read_table(spark, data_dir, "listing_pages"))


def latest_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two latest years that each site links to."""
    return discovery.get_latest_years(listing_links(spark, data_dir))


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quarterly archives available on each site across all years."""
    pages = read_table(spark, data_dir, "listing_pages")
    return discovery.build_archive_manifest(discovery.build_site_tree(pages))


def discover_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each site's three latest archives with their download status."""
    pages = read_table(spark, data_dir, "listing_pages")
    landed_files = read_table(spark, data_dir, "landed_files")
    return jobs.discover_archives(
        pages, landed_files, generate_work_path(spark, "discovery")
    )


def pending_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a backfill of all available archives that have not been downloaded yet."""
    pages = read_table(spark, data_dir, "listing_pages")
    landed_files = read_table(spark, data_dir, "landed_files")
    return jobs.plan_backfill(
        pages, landed_files, generate_work_path(spark, "fetch-list")
    )


def registry_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the link to the current registry file on each site's registry page."""
    return discovery.find_registry_link(read_table(spark, data_dir, "listing_pages"))
