"""Tests for file discovery and downloads, checked against a pure-Python reference crawler."""

import io
from urllib.parse import urljoin

import pytest

from claimbook.jobs import discovery as jobs
from claimbook.jobs import fetching
from claimbook.plans import discovery
from claimbook.schemas import INPUT_SCHEMAS
from tests import plain
from tests.odd_rows import PAGES, BASE_URL
from tests.support import LANDED_AT, assert_same_rows, make_df


class ReferenceCrawler:
    def __init__(self, tables):
        self.hrefs = {
            page["url"]: plain.hrefs(page["html"]) for page in tables["listing_pages"]
        }
        self.roots = [url for url in self.hrefs if url.endswith("/ledger/")]
        self.landed = {
            (file["root_url"], file["target"]) for file in tables["landed_files"]
        }

    def content(self, url):
        return [
            h
            for h in self.hrefs.get(url, [])
            if h not in ("../", "#") and h[0] not in "?/"
        ]

    def years(self, root):
        names = (href.replace("/", "") for href in self.content(root))
        return sorted(filter(str.isdigit, names), reverse=True)

    def archives(self, root, n_years=None):
        """Yield year, identifier, file name, URL and target path per archive, latest first."""
        for year in self.years(root)[:n_years]:
            for entry in sorted(self.content(f"{root}{year}/"), reverse=True):
                page_url, identifier, hrefs = (
                    f"{root}{year}/",
                    entry.partition(".")[0],
                    [entry],
                )
                if entry.endswith("/"):
                    page_url = urljoin(page_url, entry)
                    identifier = entry.replace("/", "")
                    hrefs = self.content(page_url)
                for href in (href for href in hrefs if href.lower().endswith(".zip")):
                    yield year, identifier, href, urljoin(
                        page_url, href
                    ), f"{year}_{identifier}/{href}"


@pytest.fixture(scope="module")
def sites(tables):
    return ReferenceCrawler(tables)


def test_page_links_and_listing_links(spark, data_dir, sites):
    links = [
        (url, pos, href, url + href if href == "#" else urljoin(url, href))
        for url, hrefs in sites.hrefs.items()
        for pos, href in enumerate(hrefs, 1)
    ]
    assert_same_rows(discovery.page_links(spark, data_dir), links)
    content_links = [link for link in links if link[2] in sites.content(link[0])]
    assert_same_rows(discovery.listing_links(spark, data_dir), content_links)


def test_latest_years(spark, data_dir, sites):
    expected = [
        (root, year, rank)
        for root in sites.roots
        for rank, year in enumerate(sites.years(root)[:2], 1)
    ]
    assert_same_rows(discovery.latest_years(spark, data_dir), expected)


def test_archive_manifest(spark, data_dir, sites):
    expected = {
        (root, *archive[:4]) for root in sites.roots for archive in sites.archives(root)
    }
    assert_same_rows(discovery.archive_manifest(spark, data_dir), expected)


def test_discover_archives(spark, data_dir, sites):
    expected = [
        (root, seq, *archive, (root, archive[-1]) not in sites.landed)
        for root in sites.roots
        for seq, archive in enumerate([*sites.archives(root, 2)][:3], 1)
    ]
    assert_same_rows(discovery.discover_archives(spark, data_dir), expected)


def test_pending_archives(spark, data_dir, sites):
    available = [
        (root, *archive[3:]) for root in sites.roots for archive in sites.archives(root)
    ]
    first_url_by_target = {
        (root, target): url for root, url, target in sorted(available, reverse=True)
    }
    expected = [
        (*key, url)
        for key, url in first_url_by_target.items()
        if key not in sites.landed
    ]
    assert_same_rows(discovery.pending_archives(spark, data_dir), expected)


def test_registry_link(spark, data_dir, sites):
    expected = []
    for url in (url for url in sites.hrefs if url.endswith("/registry/")):
        csv_hrefs = [h for h in sites.hrefs[url] if h.lower().endswith(".csv")]
        href = next((h for h in csv_hrefs if "metadados" not in h.lower()), None)
        expected.append((url, href, href and urljoin(url, href)))
    assert_same_rows(discovery.registry_link(spark, data_dir), expected)


def test_discovery_writes_fetch_list_and_empty_roots(spark, tmp_path):
    empty_pages = {
        "https://a.example.org/ledger/": None,
        "https://b.example.org/ledger/": "<p>",
    }
    pages = make_df(
        spark, INPUT_SCHEMAS["listing_pages"], [*PAGES.items(), *empty_pages.items()]
    )
    landed_rows = [(f"{BASE_URL}/ledger/", "2025_2T/z&a.zip", 0, LANDED_AT)]
    landed_files = make_df(spark, INPUT_SCHEMAS["landed_files"], landed_rows)
    jobs.discover_archives(pages, landed_files, str(tmp_path), n_years=3, n_archives=1)
    duplicate_year_root = f"{BASE_URL}/twice/ledger/"
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/fetch_list"),
        [(duplicate_year_root, "2025_1T/1T.zip", f"{duplicate_year_root}2025/1T.zip")],
    )
    empty_roots = [(url, html is None) for url, html in empty_pages.items()]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/empty_roots"), empty_roots)


def make_fake_opener(responses):
    """Return a URL opener that serves stubbed responses without network access."""

    def opener(url):
        if responses.get(url) is None:
            raise OSError("not found")
        return io.BytesIO(responses[url].encode())

    return opener


def test_crawl_depth_is_limited_to_year_subfolders(spark):
    seed_urls = make_df(
        spark, "url string", [(f"{BASE_URL}/ledger/",), (f"{BASE_URL}/registry/",)]
    )
    pages = fetching.crawl_listings(seed_urls, 2, make_fake_opener(PAGES))
    expected = [
        (url, html, html is None) for url, html in PAGES.items() if "twice" not in url
    ]
    assert_same_rows(pages.select("url", "html", pages.error.isNotNull()), expected)


def test_download_saves_files_per_site_and_reports_failures(spark, tmp_path):
    url_by_target = {
        "2025_1T/a.zip": "found",
        "2025_2T/b.zip": "gone",
        "../../c.zip": "found",
    }
    rows = [
        (f"{BASE_URL}/ledger/", target, url) for target, url in url_by_target.items()
    ]
    fetch_list = make_df(spark, "root_url string, target string, url string", rows)
    results = fetching.download_files(
        fetch_list, f"{tmp_path}/z", 2, make_fake_opener({"found": "abc"})
    )
    assert_same_rows(
        results.select("target", "n_bytes", results.error.isNotNull()),
        [
            ("2025_1T/a.zip", 3, False),
            ("2025_2T/b.zip", None, True),
            ("../../c.zip", None, True),
        ],
    )
    assert [*tmp_path.rglob("*.zip")] == [tmp_path / "z/odd.example.org/2025_1T/a.zip"]


def test_roots_on_same_host_download_to_separate_folders(spark, tmp_path):
    rows = [
        (f"{BASE_URL}{suffix}/ledger/", "2025_1T/a.zip", "found")
        for suffix in ("", "/north", ":81")
    ]
    fetch_list = make_df(spark, "root_url string, target string, url string", rows)
    fetching.download_files(
        fetch_list, f"{tmp_path}/z", 2, make_fake_opener({"found": "abc"})
    )
    assert len([*tmp_path.glob("z/*/2025_1T/a.zip")]) == 3


def test_open_url_rejects_non_http_urls():
    with pytest.raises(ValueError, match="Not a web address"):
        fetching.open_url("file:///etc/hostname")
