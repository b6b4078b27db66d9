"""Test credential scanning against a reference implementation. All credentials here are fake."""

import hashlib
import random
import re
from liftlab.llm.credentials import (
    CREDENTIAL_PATTERNS,
    find_credentials,
    redact_credentials,
)
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, make_corpus, collect_texts
from tests.support import index_by_key

ACCESS = "AKIA" + "TEST" * 4
HEX = "0123456789abcdef" * 2
BLOB = "Zm9v/YmFy+" * 4


def reference_findings(text: str | None, max_distance: int = 200) -> list[tuple]:
    """Find credentials by matching every pattern and comparing all pairs of candidates."""
    candidates = sorted(
        (*match.span(1)[:1], rule_index, match.end(1), rule)
        for rule_index, rule in enumerate(CREDENTIAL_PATTERNS)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[1]) >= rule.shortest
    )
    boundaries = [start for start, _, _, rule in candidates if rule.role == "boundary"]
    candidates = [
        (start, end, rule, sum(boundary <= start for boundary in boundaries))
        for i, (start, _, end, rule) in enumerate(candidates)
        if rule.role != "boundary"
        if rule.strong
        or not any(
            other.role == rule.role and other_end >= end
            for *_, other_end, other in candidates[:i]
        )
    ]
    findings = []
    for start, end, rule, paragraph in candidates:
        nearby = [
            other
            for s, e, other, p in candidates
            if p == paragraph and 0 <= max(s - end, start - e) <= max_distance
        ]
        linked_roles = sorted(
            {
                other.role
                for other in nearby
                if (other.role == "secret") != (rule.role == "secret")
            }
        )
        if rule.strong or linked_roles:
            findings.append((rule.name, rule.role, start, end, linked_roles))
    return findings


def reference_report(text: str | None) -> list[str]:
    """Format :func:`reference_findings` as report entries, extending assignment spans back to the key name."""
    rule_names = [rule.name for rule in CREDENTIAL_PATTERNS]
    assignment_starts = {
        ("assign", match.end()): match.start()
        for match in re.finditer(CREDENTIAL_PATTERNS[0].pattern, text or "", re.ASCII)
    }
    spans = [
        (assignment_starts.get((kind, end), start), rule_names.index(kind), end)
        for kind, _, start, end, _ in reference_findings(text)
    ]
    return [
        f"{rule_names[rule_index]}:{start}:{end}"
        for start, rule_index, end in sorted(spans)
    ]


def test_finds_expected_credentials_in_known_examples(spark):
    cases = {
        '🙂é API_Key\' : "abc.def"': [("assign", "abc.def")],
        f"token={ACCESS}": [("assign", ACCESS), ("access", ACCESS)],
        f"{ACCESS[:-1]} {HEX[:23]} {HEX[:24]}": [("hex", HEX[:24])],
        "token=token: abcdefgh": [],
        "pin: 1234": [],
        "Read https://example.com/news/2024/01/how-to-bake-the-best-sourdough-bread today": [],
        f"See https://example.com/files/{BLOB} and Notes-On-The-2024-Harvest-In-The-Northern-Valley": [],
        f"https://example.com/files?key={BLOB}": [
            ("url_host", "example.com"),
            ("blob", BLOB),
        ],
        f"user=ann https://example.com/\n\n{BLOB}": [],
        "user=ann pin: 1234": [("user", "ann"), ("phrase", "1234")],
        "user=ann" + " " * 196 + "pin=1": [("user", "ann"), ("phrase", "1")],
        "user=ann" + " " * 197 + "pin=1": [],
        f"{ACCESS}\n{BLOB}": [("access", ACCESS), ("blob", BLOB)],
        "db://ann:s3@db.example:54/x": [
            ("url_user", "ann"),
            ("url_password", "s3"),
            ("url_host", "db.example:54"),
        ],
    }
    rows_by_id = index_by_key(
        find_credentials(make_corpus(spark, enumerate(cases))), "doc_id"
    )
    for doc_id, (text, expected) in enumerate(cases.items()):
        assert [
            (finding.kind, text[finding.start : finding.end])
            for finding in rows_by_id[doc_id].findings
        ] == expected


def test_matches_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = [
        ACCESS,
        HEX,
        BLOB,
        "token",
        "PassWord",
        "user",
        "host",
        "=",
        ": ",
        "'",
        "ab",
        "a.example",
        "🙂",
        " ",
        "\n",
    ]
    fragments += ["\n\n", "http://", "u:p@", "10.0.0.1:80", "pin=7 ", " " * 15]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 40))))
        for doc_id in range(400)
    ] + EDGE_CASE_ROWS
    rows += [(None, f"user=a {HEX}"), (7, f"user=a {HEX}"), (7, f"user=a {HEX}")]
    assert to_multiset(
        find_credentials(make_corpus(spark, rows), reach=12)
    ) == to_multiset((doc_id, reference_findings(text, 12)) for doc_id, text in rows)


def test_scans_text_with_many_credentials_without_truncation(spark):
    [row] = find_credentials(
        make_corpus(spark, [(1, "user=é1 user=ann secret=abcdef " * 10_000)])
    ).collect()
    assert len(row.findings) == 20_000 and row.findings[-1].end == 310_000 - 1


def test_redaction_masks_overlapping_findings_once(spark):
    docs = make_corpus(
        spark, [(1, f"é token={HEX}, user=ann."), (2, "user=ann"), (3, None)]
    )
    expected = [(1, "é token=#, user=#"), (2, "user=ann"), (3, None)]
    assert collect_texts(redact_credentials(docs, "#"), docs) == to_multiset(expected)


def test_redacts_long_text_with_many_findings(spark):
    docs = make_corpus(spark, [(1, "🙂 secret=abcdef\ufeff and so on " * 60_000)])
    assert (
        redact_credentials(docs, "#").first().text
        == "🙂 secret=#\ufeff and so on " * 60_000
    )


def test_strong_findings_match_reference_regexes(spark):
    reference_patterns = {
        "assign": (
            r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    rng = random.Random(2)
    fragments = [
        "AKIA",
        "TEST0123",
        "0123abcdef45",
        "passwd",
        "Api_Key",
        "SECRET",
        "apikey",
        "=",
        " : ",
        '"',
        "a.b",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    rows_by_id = index_by_key(
        find_credentials(make_corpus(spark, enumerate(texts))), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        for kind, (pattern, min_length) in reference_patterns.items():
            expected = [
                match.span(1)
                for match in re.finditer(pattern, text, re.ASCII)
                if len(match[1]) >= min_length
            ]
            assert [
                (finding.start, finding.end)
                for finding in rows_by_id[doc_id].findings
                if finding.kind == kind
            ] == expected


def test_empty_input(spark):
    assert find_credentials(make_corpus(spark, [])).isEmpty()
