"""Candidate span generation and feature extraction for PII detection.

Generation favors recall: every contiguous subsequence of adjacent numbers is emitted as a candidate
for each kind of PII it could match.
"""

import ipaddress
import re
from collections.abc import Iterator

import regex

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "ssn", "iban")

# Unambiguous formats. The lookbehinds only avoid redundant match attempts inside long runs.
_STRICT_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_STRICT_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_STRICT_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_STRICT_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?:@|\[at\]|\(at\))"
_DOT = r"(?:\.| ?\[dot\] ?| ?\(dot\) ?|\[\.\])"
_EMAIL_DOMAIN = re.compile(rf"{_AT} ?[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{0,6}}")
_EMAIL_LOCAL_PART = re.compile(r"[\w.%+-]{1,64} ?\Z")
_DIGIT = re.compile(r"[0-9]")
_NUMBER = re.compile(r"[+(0-9][0-9]*+(?<=[0-9])\)?")
_LOOSE_FORMATS = (
    ("ip", re.compile(rf"[0-9](?<![0-9]{{2}})[0-9]{{0,2}}(?:{_DOT}[0-9]{{1,3}}){{3}}")),
    ("ip", re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}")),
    ("iban", re.compile(r"[A-Z][A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?")),
)
_DIGITS_BY_KIND = {"card": range(13, 20), "phone": range(7, 16), "ssn": range(9, 10)}
_MAX_DIGITS = max(map(max, _DIGITS_BY_KIND.values()))

# Keywords that typically precede each kind of PII, and those that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "host", "server", "client", "logged in from"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "version",
    "isbn",
    "serial",
    "tracking",
    "total",
    "build",
    "ref",
)

_KEYWORD_PATTERNS = {
    kind: re.compile(rf"\b(?:{'|'.join(words)})\b")
    for kind, words in {**CONTEXT_KEYWORDS, None: NON_PII_KEYWORDS}.items()
}
_CONTEXT_CHARS = 28
_TOKEN_CONTINUATION = re.compile(r"\w|[.:/-][0-9]")
_NEXT_NUMBER = re.compile(r" [()]?[0-9]")
_VALID_EMAIL_TLD = re.compile(rf"{_DOT}[^\W\d_]{{2,}}\Z")
_VALID_SSN = re.compile(r"(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}")


def find_candidates(text: str) -> Iterator[tuple[str, int, int, bool, list[float]]]:
    """Yield ``kind, start, end, strict, features`` for each distinct candidate span."""
    strict_spans = set(find_strict_spans(text))
    for span in sorted(strict_spans.union(_find_loose_spans(text))):
        yield *span, span in strict_spans, extract_features(text, *span)


def find_strict_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield each kind's valid leftmost, non-overlapping matches, without retrying invalid ones."""
    if "@" in text:
        for match in _STRICT_EMAIL.finditer(text):
            yield "email", *match.span()
    if not _DIGIT.search(text):
        return
    for match in _STRICT_IP.finditer(text):
        if all(float(octet) <= 255 for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in _STRICT_CARD.finditer(text):
        if 14 <= len(_extract_digits(match[0])) <= 19 and luhn_remainder(match[0]) == 0:
            yield "card", *match.span()
    for match in _STRICT_PHONE.finditer(text):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _find_loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for domain in _EMAIL_DOMAIN.finditer(text):
        if local_part := _EMAIL_LOCAL_PART.search(
            text, max(domain.start() - 65, 0), domain.start()
        ):
            yield "email", local_part.start(), domain.end()
    if not _DIGIT.search(text):
        return
    for kind, pattern in _LOOSE_FORMATS:
        for match in pattern.finditer(text):
            yield kind, *match.span()
    # Track the start offset and digit count of each span ending at the current number.
    active_spans, end = [], 0
    for number in _NUMBER.finditer(text):
        if text[end : number.start()] not in ("", " ", ".", "-", "/"):
            active_spans = []
        n_new_digits, end = len(_extract_digits(number[0])), number.end()
        active_spans = [
            (start, n_digits + n_new_digits)
            for start, n_digits in (*active_spans, (number.start(), 0))
            if n_digits + n_new_digits <= _MAX_DIGITS
        ]
        for start, n_digits in active_spans:
            for kind, valid_lengths in _DIGITS_BY_KIND.items():
                if n_digits in valid_lengths:
                    yield kind, start, end


def extract_features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Return numeric features for a span's format and surrounding context."""
    value = text[start:end]
    left_context = text[max(start - _CONTEXT_CHARS, 0) : start].lower()
    contexts = (left_context[::-1], text[end : end + 3])
    digit_groups = re.findall("[0-9]+", value) or [""]
    has_keyword, has_non_pii_keyword = (
        bool(_KEYWORD_PATTERNS[k].search(left_context)) for k in (kind, None)
    )
    features = [
        *(kind == k for k in KINDS),
        _passes_validation(kind, value),
        len(value),
        sum(map(len, digit_groups)),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        int(digit_groups[0][:1] or -1),
        value.count("(") - value.count(")"),
        *(value.count(char) for char in "+(.-/: "),
        sum(bool(_TOKEN_CONTINUATION.match(context)) for context in contexts),
        sum(bool(_NEXT_NUMBER.match(context)) for context in contexts),
        has_keyword - has_non_pii_keyword,
    ]
    return [float(feature) for feature in features]


def luhn_remainder(value: str) -> int:
    digits = _extract_digits(value)
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(value: str) -> int:
    return (
        int(
            "".join(str(int(char, 36)) for char in value[4:] + value[:4] if char != " ")
        )
        % 97
    )


def _passes_validation(kind: str, value: str) -> bool:
    match kind:
        case "email":
            return bool(_VALID_EMAIL_TLD.search(value))
        case "ip":
            return _is_ip_address(re.sub(_DOT, ".", value))
        case "card":
            return luhn_remainder(value) == 0
        case "ssn":
            return bool(_VALID_SSN.fullmatch(_extract_digits(value)))
        case "iban":
            return iban_remainder(value) == 1
    return len(set(_extract_digits(value))) > 2


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT.findall(value))
