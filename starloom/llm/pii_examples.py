"""Synthetic sentences with labeled PII spans, for training a detector without labeled data.

All values are randomly generated. Alongside PII, the sentences contain hard negatives that must
not be flagged: dates, amounts, order numbers, versions, times and numeric tables.
"""

from __future__ import annotations

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starloom.llm.pii_candidates import (
    CARD,
    EMAIL,
    IBAN,
    IP,
    KINDS,
    PHONE,
    SSN,
    Span,
    iban_checksum,
    passes_luhn,
)

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# Format placeholders: D = digit, N = digit from 2 to 9, H = hex digit, W = word, T = top-level
# domain, C = uppercase letter, L = Luhn check digit, KK = IBAN check digits.
_FORMATS = {
    EMAIL: (
        "W [at] W [dot] T",
        "W.W[at]W.T",
        "W(at)W(dot)T",
        "W at W dot T",
        "W dot W at W dot T",
        "W @ W.T",
        "WDD {at} W.T",
        "Wé@W.T",
        "W@Wü.T",
        "W.W@W.T",
    ),
    IP: (
        "2HHH:HHH:HHHH:HHHH:HHHH:HHHH:HHH:HHHH",
        "2001:HHH::HHHH",
        "fe80::HHH:HHHH:HHHH:HHHH",
        "2HHH:HHHH:H:HH::D",
        "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
    ),
    CARD: (
        "4DDDDDDDDDDDDDDL",
        "5DDDDDDDDDDDDDDL",
        "NDDDDDDDDDDDDDDL",
        "4DDD DDDD DDDD DDDL",
        "5DDD-DDDD-DDDD-DDDL",
        "4DDD.DDDD.DDDD.DDDL",
        "37DD DDDDDD DDDDL",
        "6DDD DDDD DDDD DDDL",
    ),
    PHONE: (
        "(NDD) NDD-DDDD",
        "NDD-NDD-DDDD",
        "NDD.NDD.DDDD",
        "1-NDD-NDD-DDDD",
        "+1 (DDD) NDD-DDDD",
        "+1-NDD-NDD-DDDD",
        "+ND DD DDDD DDDD",
        "+ND D DD DD DD DD",
        "+ND DDD DDDDDDD",
        "+1 NDD NDD DDDD",
        "0N DD DD DD DD",
        "0N.DD.DD.DD.DD",
        "0ND DDDD DDDD",
        "(0ND) DDDD DDDD",
        "0NDD/DDDDDDD",
    ),
    IBAN: (
        "CCKK DDDD DDDD DDDD DDDD DD",
        "CCKKDDDDDDDDDDDDDDDDDD",
        "CCKK CCCC DDDD DDDD DDDD DD",
        "CCKK DDDD DDDD DDDD DDDD DDDD DDD",
        "CCKKCCCCDDDDDDDDDD",
    ),
    SSN: ("DDD-DD-DDDD",),
}
# Formats that count as PII only when preceded by a context keyword.
_CONTEXT_DEPENDENT_FORMATS = {
    EMAIL: ("W at W.T",),
    CARD: ("4DDD DDDD DDDD DDDD", "5DDDDDDDDDDDDDDD", "NDDD-DDDD-DDDD-DDDD"),
    PHONE: (
        "NDDNDDDDDD",
        "NDD-DDDD",
        "NDD DDD DDD",
        "0DDDDDDDDDD",
        "NDD NDD DDDD",
        "0DDD DDDDDD",
    ),
    SSN: ("DDDDDDDDD", "DDD DD DDDD"),
}
_CONTEXT_PREFIXES = {
    EMAIL: ("email", "E-mail:", "write to", "contact", "courriel :", "correo"),
    IP: ("IP", "address", "host", "from client", "Adresse"),
    CARD: (
        "card",
        "card number:",
        "Visa",
        "credit card no.",
        "carte",
        "Karte",
        "tarjeta",
    ),
    PHONE: (
        "phone",
        "Tel.",
        "call",
        "call me on",
        "mobile:",
        "fax",
        "Telefon:",
        "teléfono",
    ),
    IBAN: ("IBAN", "IBAN:", "account", "Konto", "bank account no."),
    SSN: ("SSN", "SSN:", "social security number"),
    None: (
        "order",
        "invoice no.",
        "ISBN",
        "serial",
        "tracking",
        "ref",
        "id",
        "version",
        "total",
    ),
}
_HARD_NEGATIVE_FORMATS = (
    # Dates and times.
    "20DD-0N-1D",
    "1D.0N.19DD",
    "0N/1D/20DD",
    "20DD-0N-2D 1D:3D:4D",
    "19DD-20DD",
    "19DD - 20DD",
    "(19DD-20DD)",
    "20DD 20DD 20DD 20DD",
    "1D:3D:4D",
    "1DDDDDDDDD",
    "1DDDDDDDDDDDD",
    # Amounts and measurements.
    "N DDD DDD",
    "ND.DDD.DDD",
    "NDD DDD DDD",
    "NDD.NDD.NDD.NDD",
    "$NDDDDDD.DD",
    "D.DDDDDDDD",
    "NDDD.DDDD",
    "+N.DDDDDDD",
    "ND.DDDDD -ND.DDDDD",
    # ISBNs, article identifiers, order numbers and postal codes.
    "978-D-DD-DDDDDD-D",
    "D-DDD-DDDDD-D",
    "978DDDDDDDDDD",
    "10.DDDD/DDDDDDD",
    "DD(D) DDD-DDD",
    "NDDDDDDD",
    "NDDNDDDDDD",
    "DDDDDDDDDDDDDDDD",
    "#DDD-DDDDDDD-DDDDDDD",
    "NDD-NDDD",
    "NDDDD-DDDD",
    "NDDDDDD",
    "DDDDDDDDD",
    "NDDDDDDDDDD",
    "W/DDDD.DD/DDDD",
    # Software versions, code, URLs, MAC addresses, UUIDs and hashes.
    "ND.D.DDDDD.DDD",
    "W@D.D.D",
    "W::W",
    "W at W.T",
    "W at W.W",
    "W/DDDDDDDD/W",
    "HH:HH:HH:HH:HH:HH",
    "HHHHHHHH-HHHH-HHHH-HHHH-DDDDDDDDDDDD",
    "HHHHHHDDDDDDDDHHHHHHHHHHHDDDDDDDDDDDDDHH",
    # Numeric tables.
    "DD DD DD DD DD DD DD DD",
    "D D D D D D D D D",
    "DDD DDDD DD DDD DDDD D DDD",
    "D.DD D.DD D.DD D.DD",
    "DDDD DDDD DDDD DDDD DDDD DDDD",
    "DDD DDD DDD DDD DDD",
)
_PLACEHOLDER_VALUES = {
    "C": string.ascii_uppercase,
    "D": string.digits,
    "N": string.digits[2:],
    "H": string.hexdigits[:16],
    "T": ("com", "org", "net", "edu", "io", "de", "fr", "es"),
}


def generate_synthetic_examples(spark: SparkSession, count: int = 6_000) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` with labeled PII ``spans``."""
    schema = StructType.fromDDL(EXAMPLE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def generate_batch(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [_generate_example(Random(seed)) for seed in seeds.to_pylist()], arrow_type
        )

    example_col = arrow_udf(generate_batch, schema)("id").alias("row")
    return spark.range(count).select(example_col).select("row.*")


def _generate_example(rng: Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        text += _filled("W " * rng.choice([0, 0, 1, 3, 8, 8]), rng)
        kind = rng.choice([*KINDS, CARD, PHONE, PHONE, *[None] * 8])
        formats = _FORMATS[kind] if kind else _HARD_NEGATIVE_FORMATS
        if rng.random() < 0.4:
            text += f"{rng.choice(_CONTEXT_PREFIXES[kind])} "
            formats += _CONTEXT_DEPENDENT_FORMATS.get(kind, ()) * 2
        value = _filled(rng.choice(formats), rng)
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice([" ", " ", " ", ". ", ", ", "\n", "! ", "; "])
    return text + _filled("W " * rng.choice([0, 2, 8]), rng), spans


def _filled(template: str, rng: Random) -> str:
    def replace_placeholder(match: re.Match[str]) -> str:
        if match[0] == "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return rng.choice(_PLACEHOLDER_VALUES[match[0]])

    value = re.sub("[CDNHWT]", replace_placeholder, template)
    if "KK" in template:
        return f"{value[:2]}{98 - iban_checksum(f'{value[:2]}00{value[4:]}'):02}{value[4:]}"
    if not value.endswith("L"):
        return value
    digits = re.sub(r"\D", "", value)
    return value[:-1] + next(
        digit for digit in string.digits if passes_luhn(digits + digit)
    )
