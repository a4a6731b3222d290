"""Synthetic annotated sentences for training the PII model when no labelled data is available.

All values are randomly generated from templates, not taken from real people. PII values and hard
negatives are embedded in random filler words, with and without a context prefix.
"""

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from proteotally.llm.span_candidates import iban_remainder, passes_luhn
from proteotally.workspace import materialize

SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
ANNOTATED_SCHEMA = pa.schema([("text", pa.string()), ("spans", pa.list_(SPAN_TYPE))])

# In a template, {d4} expands to four characters from alphabet d, and {w} to a random word.
ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "s": "12",
    "h": "0123456789abcdef",
    "u": string.ascii_uppercase,
    "k": string.ascii_uppercase + "234567",
    "b": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits + "!#%&*?",
}

PHONE_PREFIXES = [
    "Phone: ",
    "Tel. ",
    "call me on ",
    "mobile ",
    "Fax: ",
    "Telefon ",
    "tél : ",
    "teléfono ",
]
SSN_PREFIXES = ["SSN: ", "social security number ", "my ssn is ", "taxpayer no. "]
ACCOUNT_PREFIXES = [
    "card ",
    "card number: ",
    "IBAN ",
    "account no. ",
    "Visa ",
    "Konto: ",
    "tarjeta ",
]
SECRET_PREFIXES = [
    "password=",
    "password: ",
    'token = "',
    "api_key=",
    "secret: '",
    "PWD=",
    "Passwort: ",
]
EMAIL_PREFIXES = ["mail ", "contact: ", "write to ", "reach me: ", "correo "]
HOST_PREFIXES = ["IP ", "client ", "host: ", "from address "]
BENIGN_NUMBER_PREFIXES = [
    "order ",
    "invoice no. ",
    "tracking number ",
    "serial: ",
    "ref ",
    "#",
    "total ",
    "$",
]
BENIGN_HASH_PREFIXES = ["commit ", "sha1: ", "checksum=", "md5 ", "version ", "id="]
BENIGN_FIELD_PREFIXES = [
    "name=",
    "note: ",
    "color: ",
    'title = "',
    "lang=",
    "see: ",
    "type: ",
]
NO_PREFIX = [""]

# (kind, context prefixes, value templates), where kind is None for negative examples.
EXAMPLE_TEMPLATES = [
    (
        "telephone",
        PHONE_PREFIXES + NO_PREFIX * 6,
        [
            "({n1}{d2}) {d3}-{d4}",
            "{n1}{d2}-{d3}-{d4}",
            "{n1}{d2}.{d3}.{d4}",
            "+1 ({d3}) {d3}-{d4}",
            "0{n1} {d2} {d2} {d2} {d2}",
            "+{n2} {d2} {d4} {d4}",
            "00{n2} {d3} {d6}",
            "+{n2}{d9}",
            "1-{n3}-{d3}-{d4}",
        ],
    ),
    (
        "telephone",
        PHONE_PREFIXES,
        [
            "{n1}{d9}",
            "{n1}{d2}-{d4}",
            "0{d3} {d6}",
            "0{d2}/{d7}",
            "{n3} {d3} {d3}",
            "0{d2} {d4} {d4}",
            "{n3} {d3} {d4}",
        ],
    ),
    ("ssn", SSN_PREFIXES + NO_PREFIX * 2, ["{d3}-{d2}-{d4}"]),
    ("ssn", SSN_PREFIXES, ["{d9}", "{d3} {d2} {d4}"]),
    (
        "account",
        ACCOUNT_PREFIXES + NO_PREFIX * 7,
        [
            "{card}",
            "{card}",
            "{dotted_card}",
            "{iban}",
            "{spaced_iban}",
        ],
    ),
    ("account", ACCOUNT_PREFIXES, ["{d4} {d4} {d4} {d4}", "{d16}", "{d12}"]),
    (
        "secret",
        SECRET_PREFIXES,
        ["{h18}", "{h32}", "{h40}", "{b24}", "{p8}", "{p12}", "{w}{w}{d2}"],
    ),
    (
        "secret",
        SECRET_PREFIXES + NO_PREFIX * 14,
        [
            "AKIA{k16}",
            "AKIA{u16}",
            "ghp_{b36}",
            "sk-{b32}",
            "AIza{b35}",
        ],
    ),
    (
        "mailbox",
        EMAIL_PREFIXES + NO_PREFIX * 5,
        [
            "{w} [at] {w} [dot] com",
            "{w}.{w}(at){w}.org",
            "{w} at {w} dot net",
            "{w}é@{w}.fr",
            "{w}{d2} @ {w}.de",
            "{w}[at]{w}[dot]{w}[dot]edu",
            "{w} AT {w} DOT com",
        ],
    ),
    (
        "host",
        HOST_PREFIXES + NO_PREFIX * 4,
        [
            "2{h3}:{h4}:{h4}:{h3}:{h4}:{h2}:{h4}:{h4}",
            "2{h3}:{h3}::{h4}:{h3}",
            "fe80::{h4}:{h4}",
            "1{d2}[.]{n2}[.]{d1}[.]1{d2}",
            "{n2}.1{d2}.{n2}[.]{n1}",
            "2{h3}:{h3}::{d1}",
        ],
    ),
    (
        None,
        BENIGN_NUMBER_PREFIXES + NO_PREFIX * 12,
        [
            "{d7}",
            "{d8}",
            "{d9}",
            "{d10}",
            "{d11}",
            "{serial}",
            "{serial}",
            "{serial}",
            "{d12}",
            "{d13}",
            "{d4}-{d6}",
            "{u2}{d2} {d4} {d4} {d4}",
            "{u2}{d14}",
            "{d3}-{d7}-{d7}",
        ],
    ),
    (
        None,
        BENIGN_NUMBER_PREFIXES,
        ["{n1}{d2}-{d4}", "{d3}-{d3}-{d4}", "{d4} {d4} {d4} {d4}", "{d3}-{d2}-{d4}"],
    ),
    (
        None,
        ["on ", "since ", "date: ", "called on "] + NO_PREFIX * 4,
        [
            "20{s2}-0{n1}-{s2}",
            "{s2}.0{n1}.19{d2}",
            "0{n1}/{s2}/20{s2}",
            "19{d2}-20{s2}",
            "20{s2}-0{n1}-{s2} {s2}:{s2}:{s2}",
            "{s2}:{s2}:{s2}",
            "19{d2} 19{d2} 20{s2}",
        ],
    ),
    (
        None,
        ["about ", "ISBN ", "version ", "pages "] + NO_PREFIX * 6,
        [
            "{n1} {d3} {d3}",
            "{n2}.{d3}.{d3}",
            "{n3} {d3} {d3}",
            "{n1}.{d8}",
            "{d5}.{d2}",
            "{d3}-{d4}",
            "978-{d1}-{d2}-{d6}-{d1}",
            "{d2} {d1} {d3} {d2} {d4} {d1}",
            "{n2} {n2} {n2} {n2} {n2}",
            "{n1}.{d2}.{d4}.{d3}",
            "9{d2}.{d3}.{d2}.{d3}",
            "{n2}.{d4} {n2}.{d4}",
            "({d4}) {d2}-{d3}",
        ],
    ),
    (
        None,
        BENIGN_HASH_PREFIXES + NO_PREFIX * 4,
        [
            "{h40}",
            "{h32}",
            "{h18}",
            "{h8}-{h4}-{h4}-{h4}-{h12}",
            "{h2}:{h2}:{h2}:{h2}:{h2}:{h2}",
        ],
    ),
    (
        None,
        BENIGN_FIELD_PREFIXES + NO_PREFIX * 7,
        [
            "{w}{w}",
            "{w}_{w}_{w}_{w}",
            "{w}-{w}-{w}-20{s2}",
            "{u6}_{u4}_{u7}",
            "{w}{u1}{w}{u1}{w}{u1}{w}",
            "https://{w}.com/{w}/{w}{d3}",
            "{w}{w}{d1}",
            "{u1}{w}{w}{w}{w}",
        ],
    ),
    (
        None,
        [
            "the key point: ",
            "the secret is simple: ",
            "keywords: ",
            "a token gesture: ",
        ],
        [
            "{w}{w}",
            "{w}{w}.",
        ],
    ),
    (None, NO_PREFIX, ["{w} at {w} dot {w}", "{w} @ {d2}.{d2}", "{d2} @ {d1}.{d2}"]),
    (None, NO_PREFIX, ["{u16}", "{u18}", "{u20}", "{u20}", "{u21}", "{u24}", "{u32}"]),
]


def generate_synthetic_examples(
    spark: SparkSession, n_texts: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate ``n_texts`` rows of ``text, spans``, deterministically for a given seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                _generate_annotated_example(Random(f"{seed} {row_id}"))
                for row_id in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(examples, ANNOTATED_SCHEMA)

    return materialize(
        spark.range(n_texts).mapInArrow(
            generate_batches, from_arrow_schema(ANNOTATED_SCHEMA)
        )
    )


def _generate_annotated_example(rng: Random) -> dict:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        kind, prefixes, templates = rng.choice(EXAMPLE_TEMPLATES)
        text += "".join(f"{_random_word(rng)} " for _ in range(rng.randint(0, 6)))
        text += rng.choice(prefixes)
        value = _fill_template(rng.choice(templates), rng)
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        closing_quote = text[-1] if text.endswith(("'", '"')) else ""
        text += value + closing_quote + rng.choice([" ", " ", " ", ", ", "\n"])
    return {"text": text + _random_word(rng), "spans": spans}


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        name, count = match.groups()
        if count:
            return "".join(rng.choices(ALPHABETS[name], k=int(count)))
        if name == "w":
            return _random_word(rng)
        separator_style, _, value_type = name.rpartition("_")
        value = (
            _random_iban(rng)
            if value_type == "iban"
            else _random_long_number(rng, is_card=value_type == "card")
        )
        return {"": "", "dotted": ".", "spaced": " "}[separator_style].join(
            re.findall(".{1,4}", value)
        )

    return re.sub(r"\{([a-z_]+)(\d*)\}", expand_placeholder, template)


def _random_word(rng: Random) -> str:
    syllables = range(rng.randint(1, 4))
    return "".join(rng.choice("bdfghlmnrstvw") + rng.choice("aeiou") for _ in syllables)


def _random_long_number(rng: Random, is_card: bool) -> str:
    prefix = rng.choice("3456" if is_card else string.digits) + _fill_template(
        "{d14}", rng
    )
    candidates = [prefix + check_digit for check_digit in string.digits]
    return rng.choice(
        [number for number in candidates if passes_luhn(number) == is_card]
    )


def _random_iban(rng: Random) -> str:
    country, template = rng.choice(
        [("DE", "{d18}"), ("GB", "{u4}{d14}"), ("ES", "{d20}")]
    )
    account = _fill_template(template, rng)
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
