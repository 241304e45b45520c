"""All keys, passwords and addresses in this file are synthetic test data."""

import hashlib
import random
import re
from collections import Counter

from carehouse.llm import credentials, queries
from carehouse.llm.credentials import find_credentials
from carehouse.sources.folders import materialize
from tests.llm.support import corpus, generate_text
from tests.support import to_multiset, get_final_plan

ACCESS = "AKIA" + "MADEUP0" * 3
TOKEN = "MadeUp0Token1For2The3Test"
KEYWORD_PATTERN = "(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    rf"""(?ai){KEYWORD_PATTERN}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_summary(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        *(serialized.count(kind) for kind in REFERENCE_RULES),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_base_spans_match_reference_regex_scan(spark, sample_texts, tmp_path):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀",
        "é",
        "abc",
    ]
    fragments += ["AKIA", ACCESS, TOKEN, "0123456789ab", "-", "user=someone"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += [
        None,
        "",
        "token: token: abcdefgh",
        "a" * 24,
        "a" * 23,
        *sample_texts.values(),
    ]
    corpus(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    findings = queries.secret_findings(spark, str(tmp_path)).drop("spans")
    assert to_multiset(findings) == Counter(
        (n, *reference_summary(text)) for n, text in enumerate(texts)
    )


def test_weak_matches_require_nearby_partner_in_same_scope(spark):
    cases = {
        TOKEN: [],
        "user=someone at https://db.example.org": [],
        f"{TOKEN} {TOKEN}": [],
        f"{ACCESS} and {TOKEN}": ["access", "opaque"],
        f"{TOKEN} for https://db.example.org/v1": ["opaque", "endpoint"],
        "host: db.example.org\nuser: someone\npassword: made-up": [
            "endpoint",
            "login",
            "assign",
        ],
        f"{ACCESS}\n \n{TOKEN}": ["access"],
        f"[one]\nuser=someone\n[other]\n{TOKEN}": [],
        ACCESS + " " * 200 + TOKEN: ["access", "opaque"],
        ACCESS + " " * 201 + TOKEN: ["access"],
        TOKEN * 100 + " " * 200 + ACCESS: ["opaque", "access"],
        f"{ACCESS} secret={TOKEN}": ["access", "assign"],
        f"{ACCESS} {TOKEN.lower()}": ["access"],
    }
    findings = (
        find_credentials(corpus(spark, enumerate(cases))).orderBy("start").collect()
    )
    assert {
        text: [f.kind for f in findings if f.doc_id == n]
        for n, text in enumerate(cases)
    } == cases


def test_edge_case_rows(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    monkeypatch.setattr(credentials, "materialize", materialize_spy)
    long_text = generate_text(1, 200_000)
    tie_text = f"user=one {TOKEN} user=two"
    rows = [
        (1, None),
        (2, ""),
        (None, ACCESS),
        (3, tie_text),
        (3, tie_text),
        (4, f"{long_text} {ACCESS}"),
    ]
    findings = find_credentials(
        corpus(spark, [*rows, (5, f"{ACCESS} {TOKEN} " * 3000)])
    )
    assert to_multiset(
        findings.filter("NOT doc_id <=> 5"), "doc_id", "start", "partner.start"
    ) == Counter(
        [
            (None, 0, None),
            (3, 0, 9),
            (3, 9, 0),
            (3, 35, 9),
            (4, len(long_text) + 1, None),
        ]
    )
    assert findings.filter("doc_id = 5 AND partner IS NOT NULL").count() == 6000
    assert not re.search(
        "Python|Cartesian|NestedLoop", plans[0] + get_final_plan(findings)
    )


def test_empty_table(spark):
    assert find_credentials(corpus(spark, [])).count() == 0
