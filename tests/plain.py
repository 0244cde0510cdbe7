"""Slow, simple reference implementations of the parsing rules, used to verify the Spark jobs."""

import io
import re
import zipfile
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser

from claimbook.functions.text import NULL_MARKERS

LEDGER_HEADERS = ("REG_ANS", "DESCRICAO", "VL_SALDO_FINAL")
WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def value(text):
    return None if text in NULL_MARKERS else text


def normalize_key(text):
    return None if value(text) is None else text.strip(WHITESPACE).lstrip("0")


def is_claim(text):
    return text is not None and ("EVENTO" in text.upper() or "SINISTRO" in text.upper())


def parse_amount(text):
    """Return the amount as a Decimal, or None if it is malformed or out of range."""
    text = (text or "").strip(WHITESPACE)
    if set(text) - set("0123456789.-"):
        text = text.translate({ord("."): None, ord(","): "."})
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    if Decimal(text).copy_abs() >= 10**18:
        return None
    rounded = Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**18 else None


def parse_period(path):
    """Parse the quarter label and year from a path's top-level folder."""
    year, quarter, *_ = *path.split("/")[0].split("_"), "N/A"
    return quarter, int(year) if re.fullmatch("[0-9]{1,9}", year) else None


def decode_content(content):
    try:
        return "UTF-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "ISO-8859-1", content.decode("latin-1")


def parse_csv_records(text):
    """Parse semicolon-delimited CSV with a character-level state machine."""
    records = []
    fields = []
    field = ""
    state = "new line"
    index = 0
    while index < len(text):
        char, pair = text[index], text[index : index + 2]
        index += 1
        if state == "quoted":
            index += pair == '""'
            if char != '"' or pair == '""':
                field += char
            else:
                state = "plain"
        elif char == "\n" or pair == "\r\n":
            if state != "new line":
                records.append([*fields, field])
            fields, field, state = [], "", "new line"
        elif char == ";":
            fields = [*fields, field]
            field = ""
            state = "new field"
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            field, state = field + char, "plain"
    return records if state == "new line" else [*records, [*fields, field]]


def parse_csv_file(content):
    """Return the column names and one dictionary per record (None if it has too many fields)."""
    header, *records = parse_csv_records(decode_content(content)[1]) or [[]]
    columns = [name.strip(WHITESPACE).upper() for name in header]

    def to_dict(fields):
        padded = [*map(value, fields), *[None] * len(columns)]
        return {name: padded[columns.index(name)] for name in columns}

    return columns, [
        None if len(fields) > len(columns) else to_dict(fields) for fields in records
    ]


def archives(files):
    contents = {
        file["path"]: file["content"] for file in files if file["path"].count("/") == 1
    }
    return {
        path: content
        for path, content in contents.items()
        if path.lower().endswith(".zip")
    }


def select_archives(files):
    contents = archives(files)
    first_path_by_folder = {
        path.split("/")[0]: path for path in sorted(contents, reverse=True)
    }
    return {path: contents[path] for path in first_path_by_folder.values()}


def read_csv_members(content):
    """Return an archive's top-level CSV files, or None if the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = {name: archive.read(name) for name in archive.namelist()}
    except zipfile.BadZipFile:
        return None
    return {
        name: data
        for name, data in members.items()
        if re.fullmatch(r"(?i)[^/]*\.csv", name)
    }


def iter_ledger_records(contents):
    """Yield path, member, record number, quarter, year and three raw fields per valid record."""
    for path, content in contents.items():
        for member, data in (read_csv_members(content) or {}).items():
            columns, records = parse_csv_file(data)
            for record_no, record in enumerate(records, 1):
                if record and set(LEDGER_HEADERS) <= set(columns):
                    yield path, member, record_no, *parse_period(path), *map(
                        record.get, LEDGER_HEADERS
                    )


def claims(contents):
    """Yield path, member, record number, key, quarter, year, amount and description per claim."""
    for *lineage, quarter, year, raw_key, description, balance in iter_ledger_records(
        contents
    ):
        if is_claim(description):
            yield *lineage, normalize_key(raw_key), quarter, year, parse_amount(
                balance
            ) or 0, description.strip(WHITESPACE)


def match_registry_headers(columns):
    patterns = (
        "(?!.*DATA).*REGISTRO",
        ".*CNPJ",
        ".*(RAZAO|NOME)",
        "UF$|.*ESTADO",
        ".*MODALIDADE",
    )
    return [
        next(filter(re.compile(pattern).match, columns), None) for pattern in patterns
    ]


def iter_registry_records(files):
    """Yield path, record number and the five raw company fields per valid record, in order."""
    for file in sorted(files, key=lambda file: file["path"]):
        columns, records = parse_csv_file(file["content"])
        headers = match_registry_headers(columns)
        for record_no, record in enumerate(records, 1):
            if record and all(headers[:3]):
                yield file["path"], record_no, *(
                    record.get(header, "ND") for header in headers
                )


def companies(rows):
    """Map each key to its four attributes, keeping the last raw five-field row per key."""
    companies_by_key = {}
    for raw_key, tax_id, *other_fields in ([*map(value, row)] for row in rows):
        normalized_tax_id = tax_id and (
            re.sub("[^0-9]", "", tax_id) or tax_id.strip(WHITESPACE)
        )
        companies_by_key[normalize_key(raw_key)] = (normalized_tax_id, *other_fields)
    companies_by_key.pop(None, None)
    return companies_by_key


def hrefs(html):
    links = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a":
                links.extend([href or "" for name, href in attrs if name == "href"][:1])

    AnchorParser().feed(html or "")
    return links
