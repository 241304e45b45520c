"""All addresses and numbers in this file are synthetic or are published test numbers."""

import hashlib
import random
import re
from collections import Counter

import pytest

from carehouse.llm import queries
from carehouse.llm.pii import find_pii, find_pii_spans, redact_pii, redact_text
from tests.llm.support import corpus
from tests.support import to_multiset, get_final_plan

CARD_NUMBER = "4111111111111111"


def passes_luhn(value):
    digits = [int(digit) for digit in value[::-1] if digit.isdigit()]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def reference_summary(text):
    serialized = ",".join(
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return (
        *(serialized.count(kind) for kind in REFERENCE_RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_base_spans_match_reference_regex_scan(spark, sample_texts, tmp_path):
    fragments = [
        *"@.._-+  ()😀é",
        "a",
        "b.c",
        "@x.org",
        "1",
        "0255",
        "256",
        "1.2",
        "555 0100",
        CARD_NUMBER,
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    texts += [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", *sample_texts.values()]
    corpus(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    findings = queries.personal_data_findings(spark, str(tmp_path))
    assert to_multiset(findings.drop("spans")) == Counter(
        (n, *reference_summary(t)) for n, t in enumerate(texts)
    )
    assert get_final_plan(findings).count("in_portions(") == 1


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"é {CARD_NUMBER}, 4111111111111112", "é <CARD>, 4111111111111112"),
        (f"{CARD_NUMBER} {CARD_NUMBER}", "<GROUPED_CARD> <GROUPED_CARD>"),
        ("+1 (202) 555-0100 192.0.2.44", "<GROUPED_PHONE> <IP>"),
        ("GB82 WEST 1234 5698 7654 32 and DE89370400440532013000", "<IBAN> and <IBAN>"),
        ("DE88370400440532013000", "DE88370400440532013000"),
        ("call 202-555-0100", "call <NATIONAL_PHONE>"),
        ("part 202-555-0100", "part 202-555-0100"),
        ("SSN: 123-45-6789, 000-45-6789", "SSN: <SSN>, 000-45-6789"),
        ("root@192.0.2.1", "<EMAIL>"),
    ],
)
def test_redaction_depends_on_checksums_and_context(text, expected):
    assert redact_text(text) == expected


def test_context_adjusts_score_without_dropping_base_spans():
    prefixes = ["client", "seen", "version", "client" + " " * 50]
    scores = [
        find_pii_spans(f"{prefix} 192.0.2.1", min_score=0.9)[0].score
        for prefix in prefixes
    ]
    assert scores == [1.0, 0.7, 0.5, 0.7]


def test_edge_case_rows(spark):
    long_text = "a" * 10**6 + " @ " + "1" * 10**6 + ".1.1.1 + "
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (None, "a@b.c"),
        (3, long_text + "a@b.c"),
    ]
    docs = corpus(spark, rows)
    starts = find_pii(docs).select("personal_data.start").collect()
    assert [row.start for row in starts] == [[], [], [0], [0], [len(long_text)]]
    redacted = redact_pii(docs.selectExpr("*", "-1L AS size"), length_column="size")
    assert redacted.dtypes == [*docs.dtypes, ("size", "bigint")]
    assert to_multiset(redacted, "text", "size") == Counter(
        [
            (None, -1),
            ("", -1),
            ("<EMAIL>", 7),
            ("<EMAIL>", 7),
            (long_text + "<EMAIL>", len(long_text) + 7),
        ]
    )
    assert get_final_plan(redacted).count("in_portions(") == 1


def test_empty_table(spark):
    assert find_pii(corpus(spark, [])).collect() == []
