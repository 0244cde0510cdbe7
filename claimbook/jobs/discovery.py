"""Plan downloads from crawled listing pages."""

import logging
import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from claimbook.operators import discovery
from claimbook.storage import save_table

log = logging.getLogger(__name__)

FETCH_LIST_COLUMNS = ("root_url", "target", "url")


def discover_archives(
    pages: DataFrame,
    landed_files: DataFrame,
    output: str,
    n_years: int = 2,
    n_archives: int = 3,
) -> DataFrame:
    """Select each site's latest archives and flag those not yet downloaded as ``pending``.

    Writes three tables under ``output``: ``archives`` (also returned), ``fetch_list`` with the
    pending archives, and ``empty_roots`` with the sites that have no archives.
    """
    latest = discovery.get_latest_archives(
        discovery.build_site_tree(pages), n_years, n_archives
    )
    flagged = discovery.flag_pending(latest, landed_files)
    archives = save_table(flagged, posixpath.join(output, "archives"))
    fetch_list = archives.filter("pending").select(*FETCH_LIST_COLUMNS).distinct()
    n_pending = save_table(fetch_list, posixpath.join(output, "fetch_list")).count()
    empty_roots = discovery.find_roots_without_archives(pages, archives)
    n_empty = save_table(empty_roots, posixpath.join(output, "empty_roots")).count()
    log.info(
        "%d archives to fetch; %d roots offer none (see %s)", n_pending, n_empty, output
    )
    return archives


def plan_backfill(
    pages: DataFrame, landed_files: DataFrame, fetch_list_path: str
) -> DataFrame:
    """Write and return a fetch list of all archives not yet downloaded, across all years."""
    manifest = discovery.build_archive_manifest(discovery.build_site_tree(pages))
    return save_table(
        discovery.get_pending_archives(manifest, landed_files), fetch_list_path
    )


def plan_registry_fetch(pages: DataFrame, fetch_list_path: str) -> DataFrame:
    """Write and return a fetch list of each site's current registry file.

    The target name is fixed, so each download overwrites the site's previous registry file.
    """
    links = discovery.find_registry_link(pages).dropna(subset="abs_url")
    target = lit("registry.csv")
    return save_table(
        links.select("url", target, "abs_url").toDF(*FETCH_LIST_COLUMNS),
        fetch_list_path,
    )
