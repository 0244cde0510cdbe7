"""Synthetic labeled sentences for training the PII detector when no labeled corpus exists.

Each contains PII or a hard negative, randomly generated from one of the format templates below.
"""

import random
import re
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from claimbook.llm.batches import flat_map
from claimbook.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    iban_remainder,
    luhn_remainder,
)

# Template placeholders: # is a digit, % a digit from 2 to 9, & a hex digit and ~ a word. A trailing
# ! is a Luhn check digit, and ?? are IBAN check digits.
_PLACEHOLDER_CHARS = {
    "#": string.digits,
    "%": string.digits[2:],
    "&": string.hexdigits[:16],
}
_FORMATS = {
    "email": (
        "~.~@~.com",
        "~##@~.~.org",
        "~ [at] ~ [dot] net",
        "~(at)~(dot)de",
        "~ @ ~.fr",
    ),
    "ip": (
        "1##.%#.#.1##",
        "%#[.]1##[.]%#[.]#",
        "2&&&:&&&::&&&&:&&",
        "2&&&" + ":&&&&" * 7,
    ),
    "card": (
        "4##############!",
        "%##############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "37## ###### ####!",
        "4###########!",
        "4# ## ## ## ## ## ## #!",
    ),
    "phone": (
        "+1 (%##) %##-####",
        "+%# %# #### ####",
        "+%##########",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "0% ## ## ## ##",
        "0%# #### ####",
        "00 %# # ## ## ## ##",
    ),
    "ssn": ("1##-%#-%###", "4##-%#-%###", "5## %# %###"),
    "iban": (
        "DE?? #### #### #### #### ##",
        "ES??####################",
        "GB?? BANK #### #### #### ##",
    ),
}
# These count as PII only after a context keyword, and are hard negatives otherwise.
_AMBIGUOUS_FORMATS = {
    "phone": ("%#########", "%##-####", "%## ### ###"),
    "ssn": ("2##%#%###",),
}
_HARD_NEGATIVE_FORMATS = (
    "20##-0%-1#",
    "1#.0%.20##",
    "1#/0%/19##",
    "19##-20##",
    "1#:3#:4#",
    "% ### ###",
    "%#.###.###",
    "978-#-###-#####-#",
    "1#########",
    "1############",
    "%#######",
    "%# %## %# 1# %## %#",
    "%# # %# 1# # %# %# # 1# %#",
    "%" + " #" * 17,
    "19## 20## 19## 20## 20##",
    "%.#.%###.%##",
    "%.%#.9##.#",
    "&&:&&:&&:&&:&&:&&",
    "~@%#",
    "~ @~",
    "~ @ %#",
    "AB## #### ####",
    "RR#########",
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 6000
) -> DataFrame:
    """Generate ``doc_id, text, spans`` rows, deterministically for a given ``n_examples``."""
    schema = "doc_id bigint, text string, spans array<struct<kind:string, start:int, end:int>>"
    return flat_map(spark.range(n_examples, numPartitions=1), _generate_example, schema)


def _generate_example(number: int) -> Iterator[tuple]:
    rng = random.Random(number)
    text, spans = "", []
    for _ in range(rng.choice((1, 1, 2))):
        kind, keyword, value = _random_mention(rng)
        text += _random_words(rng) + (
            keyword and keyword + rng.choice((" ", ": ", " is ", " no. "))
        )
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + rng.choice((" ", " ", " ", ", ", ". ", "\n"))
    yield number, text + _random_words(rng), spans


def _random_mention(rng: random.Random) -> tuple[str | None, str, str]:
    """Sample a PII kind (None for a hard negative), an optional context keyword and a value."""
    formats = _AMBIGUOUS_FORMATS if rng.random() < 0.2 else _FORMATS
    kind = rng.choice(list(formats))
    value = _fill_template(rng.choice(formats[kind]), rng)
    keyword = rng.choice(CONTEXT_KEYWORDS[kind])
    if rng.random() < 0.5:
        return (
            kind,
            keyword if formats is _AMBIGUOUS_FORMATS else rng.choice((keyword, "")),
            value,
        )
    if kind in ("card", "iban"):
        value = value[:-1] + str((int(value[-1]) + rng.randint(1, 9)) % 10)
    elif formats is _FORMATS:
        value = _fill_template(rng.choice(_HARD_NEGATIVE_FORMATS), rng)
    return None, rng.choice((rng.choice(NON_PII_KEYWORDS), "")), value


def _fill_template(template: str, rng: random.Random) -> str:
    value = "".join(
        rng.choice(_PLACEHOLDER_CHARS.get(symbol, symbol)) for symbol in template
    )
    if value.endswith("!"):
        return value[:-1] + str(-luhn_remainder(value[:-1] + "0") % 10)
    if "??" in value:
        return value.replace(
            "??", f"{98 - iban_remainder(value.replace('??', '00')):02}"
        )
    return re.sub("~", lambda _: _random_word(rng), value)


def _random_words(rng: random.Random) -> str:
    return "".join(_random_word(rng) + " " for _ in range(rng.randint(0, 4)))


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
