"""PII detection and redaction using regex patterns, checksum validation and context scoring."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from carehouse.llm.rows import text_or_empty
from carehouse.llm.workers import make_text_udf

MIN_SCORE = 0.5
# Context window in code points on each side of a span, and the score boost and penalty applied
# when it contains supporting or negative context words.
CONTEXT_REACH, SUPPORT, DOUBT = 40, 0.3, 0.2
NEGATIVE_CONTEXT_WORDS = frozenset(
    "version build release order invoice serial isbn sku tracking".split()
)


def digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def is_card(value: str) -> bool:
    """Check that the value has 13 to 19 digits and passes the Luhn check."""
    number = digits(value)
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(number))
    )
    return 13 <= len(number) <= 19 and sum(n // 10 + n % 10 for n in weighted) % 10 == 0


def is_iban(value: str) -> bool:
    """Check that the value has 15 to 34 characters and passes the IBAN mod-97 check."""
    code = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in code[4:] + code[:4])
    return 15 <= len(code) <= 34 and int(number) % 97 == 1


def is_ip(value: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in value.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def is_phone(value: str) -> bool:
    return 9 <= len(digits(value)) <= 15


def is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


class Recognizer(NamedTuple):
    """A detection rule for one kind of PII.

    `pattern` only runs on texts that contain the substring `mark`. Matches that pass the `confirm`
    validator get `score` as their base score.
    """

    kind: str
    mark: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    supporting_words: str


# Validated matches are reported regardless of score. The lookbehinds do not change the matches;
# they keep the search linear on long runs of letters or digits.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.9,
        "email mail contact reply",
    ),
    Recognizer(
        "ip", ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_ip, 0.7, "ip address client"
    ),
    Recognizer(
        "card", "", r"[0-9](?:[\x20-]?[0-9])++", is_card, 0.8, "card credit debit visa"
    ),
    Recognizer(
        "phone",
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        is_phone,
        0.7,
        "phone tel call mobile",
    ),
)

# Matches are reported only if they reach the minimum score and are not fully covered by base spans.
# The first two match numbers with standard digit grouping, which the base patterns miss when
# another number immediately follows.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "grouped_card",
        "",
        r"(?<![0-9.])(?:[0-9]{15,16}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        is_card,
        0.6,
        "card credit debit visa",
    ),
    Recognizer(
        "grouped_phone",
        ")",
        r"(?:\+[0-9]{1,3}\x20?)?\([0-9]{3}\)\x20?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        is_phone,
        0.6,
        "phone tel call mobile",
    ),
    Recognizer(
        "national_phone",
        "",
        r"(?<![0-9.-])[0-9]{3}([\x20.-])[0-9]{3}\1[0-9]{4}(?![0-9])",
        is_phone,
        0.3,
        "phone tel call mobile",
    ),
    Recognizer(
        "iban",
        "",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[0-9]{1,3})?)\b",
        is_iban,
        0.8,
        "iban account bank transfer",
    ),
    Recognizer(
        "ssn",
        "-",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        is_social_security_number,
        0.4,
        "ssn social security taxpayer",
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in BASE_RECOGNIZERS)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


SPANS_TYPE = pa.list_(
    pa.struct(zip(Span._fields, [pa.string(), pa.int64(), pa.int64(), pa.float64()]))
)


def find_pii_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in a text, ordered by recognizer (base, then extended) and start."""
    if not any(char in text for char in "@0123456789"):
        return []
    spans = [
        span
        for recognizer in BASE_RECOGNIZERS
        for span in _find_validated_spans(recognizer, text)
    ]
    covered = np.zeros(len(text), bool)
    for span in spans:
        covered[span.start : span.end] = True
    extended_spans = (
        span
        for recognizer in EXTENDED_RECOGNIZERS
        for span in _find_validated_spans(recognizer, text)
    )
    confident_spans = (span for span in extended_spans if span.score >= min_score)
    return spans + [
        span for span in confident_spans if not covered[span.start : span.end].all()
    ]


def redact_text(text: str, min_score: float = MIN_SCORE) -> str:
    """Replace each PII span with `<KIND>`. Overlapping spans are merged under the first's kind."""
    parts, cursor = [], 0
    for span in sorted(
        find_pii_spans(text, min_score), key=lambda span: (span.start, -span.end)
    ):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_pii(
    docs: DataFrame, text_column: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add `personal_data`, an array of structs with `kind`, `start`, `end` (exclusive) and `score`.

    Every row, including duplicates, is scanned independently without a shuffle. Null and empty
    texts get an empty array. Spans of different kinds may overlap.
    """

    def scan_batch(texts: np.ndarray) -> pa.Array:
        return pa.array([find_pii_spans(text, min_score) for text in texts], SPANS_TYPE)

    return_type = "array<struct<kind: string, start: long, end: long, score: double>>"
    spans = make_text_udf(docs.sparkSession, scan_batch, return_type)(
        text_or_empty(text_column)
    )
    return docs.withColumn("personal_data", spans)


def redact_pii(
    docs: DataFrame,
    text_column: str = "text",
    min_score: float = MIN_SCORE,
    length_column: str | None = None,
) -> DataFrame:
    """Redact the spans that `find_pii` detects and recompute `length_column` for modified rows.

    No rows are dropped. Rows without PII, including those with null text, are unchanged.
    """

    def redact_batch(texts: np.ndarray) -> pa.Array:
        pairs = ((text, redact_text(text, min_score)) for text in texts)
        return pa.array(
            [None if new == old else new for old, new in pairs], pa.string()
        )

    redacted = make_text_udf(docs.sparkSession, redact_batch, "string")(
        text_or_empty(text_column)
    )
    updates = {text_column: redacted} | (
        {length_column: length(redacted)} if length_column else {}
    )
    return docs.withColumns(
        {name: coalesce(new, name) for name, new in updates.items()}
    )


def _find_validated_spans(recognizer: Recognizer, text: str) -> Iterator[Span]:
    if recognizer.mark not in text:
        return
    for match in regex.finditer(recognizer.pattern, text):
        if recognizer.confirm(match[0]):
            yield Span(
                recognizer.kind,
                *match.span(),
                _score_match(recognizer, text, *match.span()),
            )


def _score_match(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - CONTEXT_REACH, 0) : start]} {text[end : end + CONTEXT_REACH]}"
    words = set(re.findall(r"[^\W\d_]+", context.lower()))
    boost = SUPPORT if words.intersection(recognizer.supporting_words.split()) else 0
    penalty = DOUBT if words & NEGATIVE_CONTEXT_WORDS else 0
    return round(min(recognizer.score + boost - penalty, 1), 2)
