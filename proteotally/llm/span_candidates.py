"""Rule-based PII detection, candidate span generation and features for classifying candidates."""

import re
import string
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

from proteotally.llm.models import FEATURE_LEVELS

# Rule-based kinds have strict formats and always count as PII; the rest are scored by the model.
RULE_BASED_KINDS = ("email", "ip", "card", "phone")
MODEL_SCORED_KINDS = ("mailbox", "host", "account", "telephone", "ssn", "secret")

# This pattern matches within or before every span, so texts without a match can be skipped.
PREFILTER_PATTERN = (
    r"[0-9@=]|:.|[A-Z]{2}[\w-]{14}|(?i:[\[({]at[\])}]|[ \[({]dot[ \])}])"
)

LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
IPV4_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGIT_RUN_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
RULE_BASED_PREFILTER = r"@[A-Za-z0-9-]+\.|[0-9](?:\.[0-9]+){3}|(?:[0-9][ ().-]*){9}"

NUMBER_PATTERN = re.compile(
    r"(?<![\w+])\+?(?:\([0-9]{1,5}\)-?[0-9]*+|[0-9]++)(?:[./-][0-9]++)*+"
)
NUMBER_PREFILTER = r"(?:[0-9][ ()+./-]*){7}"
MAX_NUMBERS_PER_SPAN = 6
DIGIT_COUNTS_BY_KIND = {
    "telephone": range(7, 16),
    "ssn": range(9, 10),
    "account": range(12, 20),
}

_DOT = r"(?: ?[\[({]dot[\])}] ?| dot )"
_AT = rf"(?: ?[\[({{]at[\])}}] ?| ?@ ?| at (?=[\w-]++{_DOT}))"
# (kind, pattern, prefilter), where the prefilter is a cheaper regex found in every pattern match.
CANDIDATE_PATTERNS = [
    (
        "mailbox",
        rf"(?i)(?<![\w.%+-])([\w.%+-]{{1,64}}+{_AT}[\w-]++(?:(?:\.|{_DOT})[\w-]++)++)",
        rf"(?i)@|[\[({{]at[\])}}]| at [^ ]+{_DOT}",
    ),
    (
        "host",
        r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})(?![\w:])",
        r"(?i):[0-9a-f]{0,4}:[0-9a-f]",
    ),
    (
        "host",
        r"(?<![0-9])([0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\.)[0-9]{1,3}){3})(?![0-9])",
        r"[0-9](?:[\[(]?\.[\])]?[0-9]+){3}",
    ),
    (
        "account",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
    ),
    ("secret", r"""[=:] ?["']?([^\s"',;=:]{6,}+)""", r"""[=:] ?["']?[^ "',;=:]{6}"""),
    (
        "secret",
        r"(?a)(?<![\w-])(?=[A-Z]{2}|[A-Za-z_-]*+[0-9])([\w-]{16,}+)",
        r"[\w-]{16}",
    ),
]

# Format features: date, social security number, hex string, common access key prefix, bracketed
# "at" or dot, common top-level domain, and MAC address.
FORMAT_PATTERNS = [
    re.compile(pattern)
    for pattern in (
        r"(?:^| )(?:(?:19|20)\d\d[./-][01]?\d[./-][0-3]?\d|[0-3]?\d[./-][0-3]?\d[./-]\d{4})(?: |$)",
        r"^\d{3}[ -]\d\d[ -]\d{4}$",
        r"^[0-9a-f]+$",
        r"^(?:AKIA|ASIA|AIza|gh[pousr]_|sk[-_]|xox[abps]-|eyJ)",
        r"(?i)[\[({](?:at|dot|\.)[\])}]",
        r"(?i)\b(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
        r"(?i)^(?:[0-9a-f]{2}:){5}[0-9a-f]{2}$",
    )
]
# Context features: keywords that precede a phone number, national ID, account, secret, email
# address, host, and non-PII number.
CUE_PATTERNS = [
    re.compile(pattern)
    for pattern in (
        r"phone|\bt[eé]l\b|telefon|tel[eé]fono|call|mobil|\bcell|fax|whatsapp|dial",
        r"ssn|social security|taxpayer|national id",
        r"card|karte|carte|tarjeta|visa|iban|account|konto|compte|cuenta|wire|\bpay",
        r"passw|pwd|secret|token|key|bearer|credential|contraseña|mot de passe",
        r"mail|contact|kontakt|write|reach|correo|courriel",
        r"\bip|host|client|address|server",
        r"order|invoice|isbn|version|commit|sha|md5|checksum|tracking|serial|total|\bref|[$€£#]",
    )
]
CONTEXT_CHARACTERS = 28
DIGITS_PATTERN = re.compile("[0-9]+")
CHAR_SHAPE_TABLE = str.maketrans(
    string.digits + string.ascii_letters, "9" * 10 + "a" * 26 + "A" * 26
)


class Span(NamedTuple):
    """A labelled half-open range ``[start, end)`` of code point offsets."""

    kind: str
    start: int
    end: int


class SpanFinder(NamedTuple):
    """A span search function and its prefilter. Spans never cross a line break.

    Every line containing a span matches ``sign``, a prefilter regex that Arrow runs much faster.
    """

    sign: str
    spans: Callable[[str], Iterator[Span]]


def base_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each rule-based format that pass validation."""
    # Scanning back from the "@" gives the same matches as a full email regex, in linear time.
    cursor = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        cursor = max(cursor, text.rfind("@", cursor, domain.start()) + 1)
        start = cursor + len(text[cursor : domain.start()].rstrip(LOCAL_PART_CHARS))
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, cursor)
    for match in IPV4_PATTERN.finditer(text):
        if _are_ipv4_octets(match[0].split(".")):
            yield Span("ip", *match.span())
    for match in DIGIT_RUN_PATTERN.finditer(text):
        digits = "".join(DIGITS_PATTERN.findall(match[0]))
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in INTERNATIONAL_PHONE_PATTERN.finditer(text):
        if 9 <= sum(map(len, DIGITS_PATTERN.findall(match[0]))) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield high-recall candidate spans, which may overlap and are mostly false positives."""
    return (span for finder in CANDIDATE_FINDERS for span in finder.spans(text))


def _find_pattern_spans(kind: str, pattern: re.Pattern, text: str) -> Iterator[Span]:
    return (Span(kind, *match.span(1)) for match in pattern.finditer(text))


def _find_number_spans(text: str) -> Iterator[Span]:
    window, last_end = [], 0
    for match in NUMBER_PATTERN.finditer(text):
        if match.start() != last_end + 1 or text[last_end] != " ":
            window = []
        n_digits, last_end = (
            sum(map(len, DIGITS_PATTERN.findall(match[0]))),
            match.end(),
        )
        window = [*window[1 - MAX_NUMBERS_PER_SPAN :], (match.start(), 0)]
        window = [(start, total_digits + n_digits) for start, total_digits in window]
        for start, total_digits in window:
            for kind, allowed_counts in DIGIT_COUNTS_BY_KIND.items():
                if total_digits in allowed_counts:
                    yield Span(kind, start, last_end)


RULE_BASED_FINDER = SpanFinder(RULE_BASED_PREFILTER, base_spans)
CANDIDATE_FINDERS = [
    *(
        SpanFinder(prefilter, partial(_find_pattern_spans, kind, re.compile(pattern)))
        for kind, pattern, prefilter in CANDIDATE_PATTERNS
    ),
    SpanFinder(NUMBER_PREFILTER, _find_number_spans),
]


def span_features(text: str, span: Span) -> bytes:
    """Encode a candidate span's format and context features, one byte per feature."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start].lower()
    right_context = text[span.end : span.end + 2]
    digit_groups = DIGITS_PATTERN.findall(value)
    shape = value.translate(CHAR_SHAPE_TABLE)
    digits = "".join(digit_groups)
    group_lengths = [len(group) for group in digit_groups] or [0]
    features = [
        *(span.kind == kind for kind in MODEL_SCORED_KINDS),
        len(value),
        len(set(value)),
        *map(shape.count, "9aA .-/:(+@_"),
        len(digit_groups),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(digits[0]) if digits else 10,
        12 <= len(digits) <= 19 and passes_luhn(digits),
        iban_remainder(value.replace(" ", "")) == 1,
        _are_ipv4_octets(digit_groups),
        "::" in value,
        *(pattern.search(value) is not None for pattern in FORMAT_PATTERNS),
        *(_cue_proximity(cue, left_context) for cue in CUE_PATTERNS),
        left_context.rstrip(" \"'").endswith(("=", ":")),
        DIGITS_PATTERN.search(left_context[-3:]) is not None,
        DIGITS_PATTERN.search(right_context) is not None,
        right_context[:1].isalpha(),
    ]
    return bytes(min(feature, FEATURE_LEVELS - 1) for feature in features)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int | None:
    """Return the IBAN mod-97 remainder (1 if valid), or None if the input is malformed."""
    if not (
        15 <= len(iban) <= 34
        and iban.isascii()
        and iban.isalnum()
        and iban[:2].isupper()
    ):
        return None
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _are_ipv4_octets(parts: list[str]) -> bool:
    stripped_parts = (part.lstrip("0") for part in parts)
    return len(parts) == 4 and all(
        (len(part), part) <= (3, "255") for part in stripped_parts
    )


def _cue_proximity(cue: re.Pattern, left_context: str) -> int:
    """Score how close the last cue match is to the span: higher is closer, and 0 means no match."""
    ends = [match.end() for match in cue.finditer(left_context)]
    return max(CONTEXT_CHARACTERS - len(left_context) + ends[-1], 1) if ends else 0
