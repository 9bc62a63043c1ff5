"""Tests secret scanning against Python regular expressions and a brute-force sliding-window entropy reference.

All credentials here are synthetic, and most are randomly generated.
"""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    in_order,
    edge_case_documents,
    stored,
    table,
    collect_sorted,
    with_conflicting_columns,
)
from tillwatch.llm.queries import secret_report
from tillwatch.llm.secret_scan import (
    CHARACTER_CLASSES,
    peak_entropy,
    redact_secrets,
    scan_secrets,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
BASE64 = string.ascii_letters + string.digits + "+/"


def expected_rule_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def max_window_entropy(value: str, window: int) -> float:
    window_counts = (
        Counter(value[start : start + window]).values()
        for start in range(len(value) - window + 1)
    )
    return max(
        -sum(count / window * math.log2(count / window) for count in counts)
        for counts in window_counts
    )


def expected_entropy_spans(text: str | None) -> list[tuple]:
    return [
        ("entropy", *match.span())
        for char_class in CHARACTER_CLASSES
        for match in re.finditer(
            f"[{char_class.characters}]{{{char_class.window},}}", text or ""
        )
        if max_window_entropy(match[0], char_class.window) >= char_class.bits
    ]


def collect_secret_spans(spark, docs: list[tuple], **scan_options) -> list[tuple]:
    rows = scan_secrets(
        with_conflicting_columns(table(spark, docs)), **scan_options
    ).collect()
    return in_order(
        (row.doc_id, [(span.kind, span.start, span.end) for span in row.secrets])
        for row in rows
    )


def test_sample_corpus_report_matches_reference_without_udfs_or_shuffles(
    spark, medium_shop
):
    expected = []
    for doc_id, text in stored(medium_shop, "documents", "doc_id", "text"):
        spans = expected_rule_spans(text)
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES),
                digest,
            )
        )
    report_df = secret_report(spark, medium_shop)
    assert collect_sorted(report_df.drop("spans")) == expected and any(
        row[1] for row in expected
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_scan_matches_reference_on_random_and_edge_case_documents(spark):
    rng = random.Random(0)
    literals = [
        "token",
        "API_KEY",
        "PassWd",
        "apikey",
        "ſecret",
        "toKen",
        "token=",
        "AKIA",
        *"=: \"'\né\U0001f600",
    ]

    def generate_fragment() -> str:
        alphabet = rng.choice(
            ["0123456789abcdef", string.ascii_uppercase, BASE64, "ab"]
        )
        return (
            rng.choice(literals)
            if rng.random() < 0.7
            else "".join(rng.choices(alphabet, k=rng.randrange(8, 30)))
        )

    docs = [
        (n, "".join(generate_fragment() for _ in range(rng.randrange(40))))
        for n in range(300)
    ] + edge_case_documents()
    docs.append(
        (1000, " é ".join(f"{rng.getrandbits(64):016x}" for _ in range(20_000)))
    )
    expected = [
        (
            doc_id,
            sorted(
                expected_rule_spans(text) + expected_entropy_spans(text),
                key=lambda span: span[1],
            ),
        )
        for doc_id, text in docs
    ]
    assert {span[0] for _, spans in expected for span in spans} == {
        *REFERENCE_RULES,
        "entropy",
    }
    assert collect_secret_spans(spark, docs, allowed=()) == in_order(expected)


def test_incremental_entropy_matches_brute_force(spark):
    rng = random.Random(1)
    values = [
        "".join(rng.choices(BASE64[: rng.randrange(1, 65)], k=rng.randrange(16, 200)))
        for _ in range(100)
    ]
    for value, entropy in (
        table(spark, enumerate(values))
        .select("text", peak_entropy(F.col("text"), 16))
        .collect()
    ):
        assert entropy == pytest.approx(max_window_entropy(value, 16), abs=1e-6)


def test_detects_unlabelled_random_keys_with_or_without_padding(spark):
    rng = random.Random(2)
    docs = [
        (n, f"see {'A' * (n % 2 * 200)}{''.join(rng.choices(BASE64, k=40))} here")
        for n in range(500)
    ]
    assert sum(bool(spans) for _, spans in collect_secret_spans(spark, docs)) >= 495


def test_redacts_short_and_small_alphabet_keys_but_not_prose(spark):
    # The keys are synthetic.
    rng = random.Random(4)
    lower_alnum = string.ascii_lowercase + string.digits
    base32 = string.ascii_uppercase + "234567"
    cases = [
        (alphabet, k)
        for alphabet in (
            lower_alnum,
            lower_alnum.upper(),
            base32,
            base32.lower(),
            BASE64,
        )
        for k in (20, 24, 32)
    ]
    docs = [
        (n, f"see {''.join(rng.choices(alphabet, k=k))} here")
        for n, (alphabet, k) in [*enumerate(cases)] * 400
    ]
    clean_text = (
        "Uncharacteristically, the Bundesausbildungsfoerderungsgesetz COUNTERREVOLUTIONARIES of summerconference2024 "
        "moved BaseHTTPRequestHandler to simd/x86_64/jcolor and ran x86_64-linux-gnu-gcc."
    )
    row_counts = Counter(
        collect_sorted(redact_secrets(table(spark, [*docs, (-1, clean_text)])))
    )
    recall = {
        case: row_counts[n, "see [REDACTED] here"] / 400 for n, case in enumerate(cases)
    }
    assert min(recall.values()) >= 0.93, recall
    assert row_counts[-1, clean_text] == 1


def test_allowlist_suppresses_entropy_findings_but_not_rule_matches(spark):
    key = "".join(random.Random(3).sample(BASE64, 30))
    names = "TheQuickBrownFoxJumpsOverLazyDogs", "usr/lib/python3/WHEEL_2024-backup"
    docs = list(enumerate([f"sha512-{key}", f"{key}EXAMPLE", *names]))
    assert all(spans for _, spans in collect_secret_spans(spark, docs, allowed=()))
    actual = collect_secret_spans(spark, [*docs, (9, f"token={key}EXAMPLE")])
    assert actual == [*((n, []) for n, _ in docs), (9, [("assign", 0, 43)])]


def test_redacts_overlapping_findings_once_and_preserves_other_text(spark):
    digest = hashlib.sha1(b"made up").hexdigest()
    docs = [(1, f'\U0001f600 token = "x{digest}" and {digest}'), *edge_case_documents()]
    expected = [
        (1, '\U0001f600 token = "[REDACTED]" and [REDACTED]'),
        *edge_case_documents(),
    ]
    redacted_df = redact_secrets(with_conflicting_columns(table(spark, docs)))
    assert collect_sorted(redacted_df) == in_order(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )
    assert (
        collect_sorted(redact_secrets(table(spark, [])))
        == collect_sorted(scan_secrets(table(spark, [])))
        == []
    )
