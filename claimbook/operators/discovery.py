"""Discover published files in fetched directory listings, given as a table of ``url, html``.

A site has a root page that ends in ``/ledger/``, one page per year below it, and on each year page
either ZIPs or quarter folders containing them. Its registry is on a page ending in ``/registry/``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    lit,
    min_by,
    posexplode,
    replace,
    struct,
    substring_index,
    when,
)

from claimbook.functions.links import (
    extract_hrefs,
    decode_entities,
    is_navigation,
    resolve_url,
)
from claimbook.operators.ordering import get_top_n_per_group
from claimbook.storage import checkpoint

ROOT_SUFFIX = "/ledger/"
REGISTRY_SUFFIX = "/registry/"
ARCHIVE_COLUMNS = ("ano", "identificador", "nome_arquivo", "url")


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return every link as ``url, pos, href, abs_url``, numbered from 1 in page order."""
    raw_links = pages.select(
        "url", posexplode(extract_hrefs(col("html"))).alias("index", "raw")
    )
    links = raw_links.select(
        "url",
        (col("index") + 1).alias("pos"),
        decode_entities(col("raw")).alias("href"),
    )
    return links.withColumn("abs_url", resolve_url(col("url"), col("href")))


def extract_listing_links(pages: DataFrame) -> DataFrame:
    """Return the non-navigation links, preserving their original positions."""
    return extract_page_links(pages).filter(~is_navigation(col("href")))


def build_site_tree(pages: DataFrame) -> DataFrame:
    """Parse the pages once and checkpoint the links that can lead to an archive."""
    href = col("href")
    is_candidate = _is_zip(href) | href.endswith("/") | href.rlike(r"^[0-9/]+\z")
    return checkpoint(extract_listing_links(pages).filter(is_candidate))


def get_year_urls(pages: DataFrame) -> DataFrame:
    """Return the ``url`` of each year page linked from a root page in ``pages``."""
    return _extract_years(extract_listing_links(pages)).select(
        _build_year_url().alias("url")
    )


def get_folder_urls(pages: DataFrame) -> DataFrame:
    """Return the ``url`` of each folder linked from ``pages``."""
    folders = extract_listing_links(pages).filter(col("href").endswith("/"))
    return folders.select(col("abs_url").alias("url"))


def get_latest_years(tree: DataFrame, n_years: int = 2) -> DataFrame:
    """Return each root's top years in descending lexicographic order, without deduplicating."""
    return get_top_n_per_group(
        _extract_years(tree), ["root_url"], [desc("ano")], n_years, place="year_place"
    )


def build_archive_manifest(tree: DataFrame) -> DataFrame:
    """List the distinct archives of each site across all years."""
    links = tree.groupBy("url", "href", "abs_url").agg(F.min("pos").alias("pos"))
    archives = _find_year_archives(
        _extract_years(links).distinct(), links, links.filter(_is_zip(col("href")))
    )
    return archives.select("root_url", *ARCHIVE_COLUMNS).distinct()


def get_latest_archives(
    tree: DataFrame, n_years: int = 2, n_archives: int = 3
) -> DataFrame:
    """Return each site's latest archives, with a 1-based ``seq`` and their ``target`` path.

    Years and the entries of a year page are sorted in descending lexicographic order, and the ZIPs
    of a quarter folder in page order.
    """
    zips = tree.filter(_is_zip(col("href")))
    first_zips = get_top_n_per_group(zips, ["url"], ["pos"], n_archives)
    archives = _find_year_archives(get_latest_years(tree, n_years), tree, first_zips)
    sort_order = ["year_place", desc("entry"), "entry_pos", "zip_pos"]
    latest = get_top_n_per_group(
        archives, ["root_url"], sort_order, n_archives, place="seq"
    )
    return latest.select(
        "root_url", "seq", *ARCHIVE_COLUMNS, _build_target_path().alias("target")
    )


def flag_pending(archives: DataFrame, landed: DataFrame) -> DataFrame:
    """Add ``pending``, true if the archive's root and target are not in the log of landed files."""
    landed_targets = landed.select(
        "root_url", "target", lit(False).alias("pending")
    ).distinct()
    flagged = archives.join(landed_targets, ["root_url", "target"], "left").fillna(
        {"pending": True}
    )
    return flagged.select(*archives.columns, "pending")


def get_pending_archives(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Return each target that has not landed yet, with its lexicographically smallest URL."""
    targets = manifest.groupBy("root_url", _build_target_path().alias("target")).agg(
        F.min("url").alias("url")
    )
    landed_targets = landed.select("root_url", "target").distinct()
    return targets.join(landed_targets, ["root_url", "target"], "left_anti")


def find_roots_without_archives(pages: DataFrame, archives: DataFrame) -> DataFrame:
    """Return the roots with no row in ``archives``, flagging those whose own fetch failed."""
    roots = pages.filter(col("url").endswith(ROOT_SUFFIX)).select(
        col("url").alias("root_url"), col("html").isNull().alias("fetch_failed")
    )
    return roots.join(archives, "root_url", "left_anti")


def find_registry_link(pages: DataFrame) -> DataFrame:
    """Find the first link to a non-metadata CSV file on each registry page."""
    registries = pages.filter(col("url").endswith(REGISTRY_SUFFIX))
    href = col("href")
    first_links = (
        extract_page_links(registries)
        .filter(href.rlike(r"(?i)\.csv\z") & ~href.rlike("(?i)metadados"))
        .groupBy("url")
        .agg(min_by(struct("href", "abs_url"), "pos").alias("link"))
    )
    return registries.join(first_links, "url", "left").select("url", "link.*")


def _is_zip(href: Column) -> Column:
    return href.rlike(r"(?i)\.zip\z")


def _build_target_path() -> Column:
    """Return an archive's relative path in the raw zone."""
    return concat("ano", lit("_"), "identificador", lit("/"), "nome_arquivo")


def _build_year_url() -> Column:
    return concat("root_url", "ano", lit("/"))


def _extract_years(links: DataFrame) -> DataFrame:
    return (
        links.filter(col("url").endswith(ROOT_SUFFIX))
        .select(col("url").alias("root_url"), replace("href", lit("/")).alias("ano"))
        .filter(col("ano").rlike(r"^[0-9]+\z"))
    )


def _find_year_archives(
    years: DataFrame, links: DataFrame, zips: DataFrame
) -> DataFrame:
    """Join each year to the ZIPs in its page's ``links`` and its folders' ``zips``."""
    entry = col("entry")
    entries = links.select(
        col("url").alias("year_url"),
        col("href").alias("entry"),
        col("pos").alias("entry_pos"),
        col("abs_url").alias("entry_url"),
    )
    folder_zips = zips.select(
        col("url").alias("folder_url"),
        col("href").alias("zip"),
        col("pos").alias("zip_pos"),
        col("abs_url").alias("zip_url"),
    )
    is_folder = entry.endswith("/")
    stem = substring_index(entry, ".", 1)
    identifier = when(is_folder, replace(entry, lit("/"))).otherwise(stem)
    return (
        years.withColumn("year_url", _build_year_url())
        .join(entries, "year_url")
        .join(folder_zips, (col("entry_url") == col("folder_url")) & is_folder, "left")
        .filter(_is_zip(entry) | col("zip").isNotNull())
        .withColumns(
            {
                "identificador": identifier,
                "nome_arquivo": coalesce("zip", entry),
                "url": coalesce("zip_url", "entry_url"),
            }
        )
    )
