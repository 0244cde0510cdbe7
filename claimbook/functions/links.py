"""Extract links from HTML directory listings and resolve them to absolute URLs."""

import html
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    arrow_udf,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

# Pickle this module by value so the package doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VALUE = r""""[^"]*+"|'[^']*+'|[^\s>]*+"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:{_VALUE}))?+"
_HREF_NAME = r"[\s/]*+href(?![^\s/>=])"

# Match comments, scripts and other tags in full so their contents aren't mistaken for anchors.
# The capture group is set only for anchors and holds the first href attribute.
_MARKUP = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|script(?=[\s/>]).*?(?:</script(?=[\s/>])|\z)"
    rf"|a(?=[\s/])(?:(?!{_HREF_NAME}){_ATTRIBUTE})*+({_ATTRIBUTE})(?:{_ATTRIBUTE})*+[\s/]*+>"
    rf"|[a-z][^\s/>]*+(?:{_ATTRIBUTE})*+)"
)
_ATTRIBUTE_VALUE = r"""(?s)=\s*+(["']?+)(.*)\1\z"""
_ENTITY = re.compile(r"&(#[0-9]{1,20};?|#[xX][0-9a-fA-F]{1,20};?|[A-Za-z0-9]+[;=]?)")

# URL components (RFC 3986, appendix B), each captured with its delimiter.
_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*+:)?(//[^/?#]*+)?([^?#]*+)(\?[^#]*+)?(#.*)?"
)
_SIMPLE_FOLDER_URL = r"^[a-z]++://(?:[^/?#.][^/?#]*+/)++\z"
_SIMPLE_PATH_SEGMENT = r"^[^/?#:.][^/?#:]*+/?\z"


def extract_hrefs(page: Column) -> Column:
    """Return each anchor's ``href`` without decoding entities, ignoring comments and scripts."""
    attributes = array_remove(regexp_extract_all(page, lit(_MARKUP), 1), "")
    return transform(attributes, lambda attr: regexp_extract(attr, _ATTRIBUTE_VALUE, 2))


def decode_entities(value: Column) -> Column:
    """Decode HTML entities in an attribute value. Only values with ``&`` are sent to the UDF."""

    @arrow_udf("string")
    def unescape(values: pa.Array) -> pa.Array:
        decoded = [
            text and _ENTITY.sub(_decode_entity, text) for text in values.to_pylist()
        ]
        return pa.array(decoded, pa.string())

    return coalesce(unescape(when(value.contains("&"), value)), value)


def is_navigation(href: Column) -> Column:
    """Return whether a link is site navigation rather than a directory entry."""
    return href.isin("../", "#") | href.startswith("?") | href.startswith("/")


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve a link against a base URL per RFC 3986, without additional percent-encoding."""
    scheme, authority, path, query, fragment = _split_url(href)
    base_scheme, base_authority, base_path, base_query, _ = _split_url(base)
    base_folder = when((base_authority != "") & (base_path == ""), "/").otherwise(
        regexp_extract(base_path, "(?s)^.*/", 0)
    )
    has_origin = (scheme != "") | (authority != "")
    origin = (
        when(scheme != "", concat(scheme, authority))
        .when(authority != "", concat(base_scheme, authority))
        .otherwise(concat(base_scheme, base_authority))
    )
    full_path = when(has_origin | path.startswith("/"), path).otherwise(
        concat(base_folder, path)
    )
    base_path_with_query = concat(
        base_path, when(query != "", query).otherwise(base_query)
    )
    return (
        when(
            href.rlike(_SIMPLE_PATH_SEGMENT) & base.rlike(_SIMPLE_FOLDER_URL),
            concat(base, href),
        )
        .when(
            ~has_origin & (path == ""), concat(origin, base_path_with_query, fragment)
        )
        .otherwise(concat(origin, _remove_dot_segments(full_path), query, fragment))
    )


def _decode_entity(entity: re.Match) -> str:
    # Within an attribute, "&copy=1" is a query parameter rather than a copyright sign.
    is_entity = entity[1].startswith("#") or entity[1] in html.entities.html5
    return html.unescape(entity[0]) if is_entity else entity[0]


def _split_url(url: Column) -> list[Column]:
    return [regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6)]


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"(?:^[^/]++|(?<=/)[^/]*+)/\z", "")
        return (
            when(segment.isin("./", "."), acc)
            .when(segment.isin("../", ".."), parent)
            .otherwise(concat(acc, segment))
        )

    return aggregate(
        regexp_extract_all(path, lit("[^/]*+/|[^/]++"), 0), lit(""), apply_segment
    )
