"""Crawl listing pages and download published files on the executors.

``n_connections`` sets the number of tasks, which caps the number of concurrent requests. A failed
request produces a row with an ``error`` instead of failing the job, and is retried on the next run.
"""

import shutil
import sys
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from http.client import HTTPException
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    localtimestamp,
    regexp_replace,
    url_encode,
)

from claimbook import storage
from claimbook.functions.text import decode, detect_encoding
from claimbook.operators import discovery
from claimbook.sources.files import create_file, is_safe_relative_path

# Pickle this module by value so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 60

_FETCH_ERRORS = (OSError, HTTPException, ValueError)
_PAGE_SCHEMA = pa.schema(
    {"url": pa.string(), "content": pa.binary(), "error": pa.string()}
)
_DOWNLOAD_SCHEMA = pa.schema(
    {
        "root_url": pa.string(),
        "target": pa.string(),
        "n_bytes": pa.int64(),
        "error": pa.string(),
    }
)

Opener = Callable[[str], BinaryIO]


def open_url(url: str) -> BinaryIO:
    """Open an HTTP(S) URL. Other schemes are rejected because links come from untrusted pages."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"Not a web address: {url}")
    encoded_url = urllib.parse.quote(url, safe="%/:?#[]@!$&'()*+,;=")
    return urllib.request.urlopen(encoded_url, timeout=TIMEOUT_SECONDS)


def crawl_listings(
    seed_urls: DataFrame, n_connections: int = 4, opener: Opener = open_url
) -> DataFrame:
    """Fetch each seed ``url``, the year pages linked from root listings, and their subdirectories.

    Returns ``url, html, error``, with a null ``html`` where the request failed.
    """

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (row for batch in batches for row in batch.to_pylist()):
            try:
                with opener(page["url"]) as response:
                    page["content"] = response.read()
            except _FETCH_ERRORS as error:
                page["error"] = repr(error)
            yield pa.RecordBatch.from_pylist([page], _PAGE_SCHEMA)

    def fetch_pages(urls: DataFrame) -> DataFrame:
        partitioned_urls = (
            urls.select("url").distinct().repartition(n_connections, "url")
        )
        responses = partitioned_urls.mapInArrow(
            fetch_partition, "url string, content binary, error string"
        )
        html = decode(col("content"), detect_encoding(col("content"))).alias("html")
        work_path = storage.generate_work_path(seed_urls.sparkSession, "pages")
        return storage.save_table(responses.select("url", html, "error"), work_path)

    root_pages = fetch_pages(seed_urls)
    year_pages = fetch_pages(
        discovery.get_year_urls(root_pages).join(root_pages, "url", "left_anti")
    )
    visited = root_pages.unionByName(year_pages)
    return visited.unionByName(
        fetch_pages(
            discovery.get_folder_urls(year_pages).join(visited, "url", "left_anti")
        )
    )


def download_files(
    fetch_list: DataFrame, root: str, n_connections: int = 4, opener: Opener = open_url
) -> DataFrame:
    """Stream each ``url`` in ``fetch_list`` to ``<root>/<site>/<target>``.

    ``site`` is the host of ``root_url`` plus any port and path before ``/ledger/``, URL-encoded as
    a single path segment so that each site has its own raw zone. Files are written atomically.
    Returns ``root_url, target, n_bytes, error, landed_at``.
    """
    root = storage.qualify_path(fetch_list.sparkSession, root)

    def download_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            try:
                if not is_safe_relative_path(file["path"]):
                    raise ValueError(f"Not a plain relative path: {file['path']!r}")
                with opener(file["url"]) as response, create_file(
                    root, file["path"]
                ) as target:
                    shutil.copyfileobj(response, target)
                    if getattr(response, "length", None):
                        raise HTTPException(
                            f"The last {response.length} bytes never came"
                        )
                    file["n_bytes"] = target.tell()
            except _FETCH_ERRORS as error:
                file["error"] = repr(error)
            yield pa.RecordBatch.from_pylist([file], _DOWNLOAD_SCHEMA)

    site = url_encode(regexp_replace("root_url", r"^[^/]*//([^/@]*@)?|/ledger/\z", ""))
    downloads = fetch_list.withColumn("path", concat_ws("/", site, "target"))
    results = downloads.repartition(n_connections, "path").mapInArrow(
        download_partition,
        "root_url string, target string, n_bytes bigint, error string",
    )
    return storage.checkpoint(results.withColumn("landed_at", localtimestamp()))
