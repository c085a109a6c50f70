"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

from orderloom.llm import pii, queries
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    make_documents,
    collect_sorted,
    documents_from_texts,
    with_conflicting_columns,
)


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    luhn_terms = (
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(extract_digits(text)[::-1])
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts, **options) -> list[list]:
    return [
        row.pii_spans
        for row in collect_sorted(
            pii.detect_pii(documents_from_texts(spark, texts), **options)
        )
    ]


def redact_texts(spark, texts) -> list[str]:
    return [
        row.text
        for row in collect_sorted(pii.redact_pii(documents_from_texts(spark, texts)))
    ]


def test_mandatory_recognizers_match_reference_implementation(spark):
    fragments = [
        *(
            "a@b.c",
            "ann.lee+x@mail.example.com",
            "10.0.0.255",
            "256.1.1.1",
            "0001.2.3.4",
        ),
        *(
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "+1 (202) 555-0143",
            "+49 30",
            "4222222222222",
        ),
        *"@._-+ 7é😀\n(",
    ]
    rng = random.Random(0)
    texts = [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", *fragments]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(500)]
    actual = collect_pii_spans(spark, texts, recognizers=pii.MANDATORY_RECOGNIZERS)
    assert [[span[:3] for span in spans] for spans in actual] == list(
        map(plain_spans, texts)
    )


def test_optional_recognizers_use_checksums_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "DE89370400440532013000": ["iban"],
        "DE89370400440532013001": [],
        "SSN: 219-09-9999": ["ssn"],
        "SSN: 666-09-9999": [],
        "part 219-09-9999": [],
        "call (202) 555-0143": ["local_phone"],
        "call +1 (202) 555-0143": ["phone"],
        "recall 202-555-0143": [],
        'api_key = "madeup0madeup1madeup2madeup3"': ["secret"],
        'title = "madeup0madeup1madeup2madeup3"': [],
    }
    actual = collect_pii_spans(spark, list(expected))
    assert [[span.kind for span in spans] for spans in actual] == list(
        expected.values()
    )


def test_context_window_extends_past_adjacent_matches(spark):
    expected = {
        "SSN: 219-09-9999, 219-09-9998": "SSN: [SSN], [SSN]",
        "219-09-9999, 219-09-9998 (SSN)": "[SSN], [SSN] (SSN)",
        "call 202-555-0143 or 202-555-0144": "call [LOCAL_PHONE] or [LOCAL_PHONE]",
        f"SSN 219-09-9999{'😀' * 25}219-09-9998": f"SSN [SSN]{'😀' * 25}[SSN]",
        f"SSN 219-09-9999{'😀' * 26}219-09-9998": f"SSN [SSN]{'😀' * 26}219-09-9998",
    }
    assert redact_texts(spark, list(expected)) == list(expected.values())


def test_context_adjusts_score_without_dropping_mandatory_spans(spark):
    actual = collect_pii_spans(
        spark, ["server 1.2.3.4", "see 1.2.3.4", "version 1.2.3.4"]
    )
    assert [spans[0].score for spans in actual] == [0.95, 0.6, 0.25]


def test_handles_long_runs_and_many_matches_without_truncation(spark):
    texts = [
        "1 " * 300_000,
        "7" * 600_000,
        "a" * 600_000 + " @",
        "x@" + "y." * 200_000 + "z",
    ]
    assert list(map(len, collect_pii_spans(spark, texts))) == [0, 0, 0, 1]
    assert redact_texts(spark, ["😀 a@b.c " * 30_000]) == ["😀 [EMAIL] " * 30_000]


def test_redaction_merges_overlapping_spans_and_preserves_clean_text(spark):
    expected = {
        "é 😀 a@b.cc, 10.0.0.1﻿+49 30 1234567.": "é 😀 [EMAIL], [IP]﻿[PHONE].",
        "to root@10.0.0.1.example.com now": "to [EMAIL] now",
        "+4222222222222": "[PHONE]",
        "10.0.0.1@example.com": "[IP]",
        "Version 2.0, 1234567890123456": "Version 2.0, 1234567890123456",
        "": "",
        None: None,
    }
    assert redact_texts(spark, list(expected)) == list(expected.values())


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    input_df = with_conflicting_columns(
        make_documents(spark, [(None, "a@b.c")] * 2), "n_redacted", "start"
    )
    rows = pii.redact_pii(input_df).collect()
    assert [(row.text, row.n_redacted, row.start) for row in rows] == [
        ("[EMAIL]", 1, "given")
    ] * 2
    assert pii.detect_pii(documents_from_texts(spark, [])).isEmpty()


def test_detects_pii_in_sample_without_python_udfs_or_shuffle(spark, sample):
    result_df = queries.personal_data(spark, sample.folder)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    documents = collect_sorted(queries.read_table(spark, sample.folder, "documents"))
    for row, document in zip(collect_sorted(result_df), documents, strict=True):
        expected = plain_spans(document.text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_RULES
        ]
