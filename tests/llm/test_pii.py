"""Test PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from starloom.llm.jobs import personal_data_report
from starloom.llm.pii.candidates import KINDS
from starloom.llm.pii.examples import generate_annotated_sentences
from starloom.llm.pii.model import SpanModel
from starloom.llm.pii.redaction import find_personal_data, redact_personal_data
from starloom.llm.pii.training import ANNOTATED_SCHEMA, train_span_model
from starloom.llm.tables import read
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, uses_python_workers

PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def validated_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, pattern in PLAIN_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


def precision_and_recall(spark, model: SpanModel) -> tuple[float, float]:
    held_out_df = spark.createDataFrame(
        generate_annotated_sentences(2000, seed=99), ANNOTATED_SCHEMA
    )
    rows = find_personal_data(held_out_df, model).collect()
    is_correct = [
        span[:3] in map(tuple, row.spans)
        for row in rows
        for span in row.pii_spans
        if not span.validated
    ]
    is_detected = [
        tuple(span) in (pred[:3] for pred in row.pii_spans)
        for row in rows
        for span in row.spans
    ]
    return sum(is_correct) / len(is_correct), sum(is_detected) / len(is_detected)


def test_validated_spans_match_reference_patterns_and_all_spans_are_redacted(spark):
    rng = random.Random(1)
    fragments = [*"0129..  --+@()_a\né🐕\ufeff", "255", "256", "0007"]
    fragments += ["a@b.c", "4111 1111 1111 1111", "+1 555 010 0199", "1.2.3.4"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    for row in redact_personal_data(make_documents(spark, enumerate(texts))).collect():
        text = texts[row.doc_id]
        assert [
            span[:3] for span in row.pii_spans if span.validated
        ] == validated_spans(text)
        assert row.pii_spans == sorted(
            set(row.pii_spans), key=lambda s: (s.start, KINDS.index(s.kind), s.end)
        )
        pii_positions = {
            pos for span in row.pii_spans for pos in range(span.start, span.end)
        }
        non_pii_text = text and "".join(
            char for pos, char in enumerate(text) if pos not in pii_positions
        )
        assert (
            row.text and re.sub(r"\[(EMAIL|IP|CARD|PHONE)\]", "", row.text)
        ) == non_pii_text


def test_model_redacts_loose_formats_and_ignores_hard_negatives(spark):
    redactions = {
        "Please write to kim.lee [at] example [dot] org today": "Please write to [EMAIL] today",
        "You can call (415) 555-0134 after six": "You can call [PHONE] after six",
        "Telefon 030 5550123, abends": "Telefon [PHONE], abends",
        "seen at 2001:db8:85a3::8a2e:370:7334 twice": "seen at [IP] twice",
        "4111111111111111 192.0.2.17": "[CARD] [IP]",
        "Phone: 4155550134": "Phone: [PHONE]",
    }
    negatives = [
        "Order 4155550134",
        "on 2024-03-05 at 12:30:45",
        "ISBN 978-3-16-148410-0",
        "1 250 000 people",
        "std::vector",
    ]
    negatives += [
        "Apache License, Version 2.0.",
        "from 1914-1918",
        "pi is 3.14159265",
        "visit us at example.com",
    ]
    texts = [*redactions, *negatives]
    rows = redact_personal_data(make_documents(spark, enumerate(texts))).collect()
    assert {texts[row.doc_id]: row.text for row in rows} == redactions | dict(
        zip(negatives, negatives)
    )


def test_default_model_precision_and_recall_on_held_out_sentences(spark):
    precision, recall = precision_and_recall(spark, SpanModel.load())
    assert precision >= 0.98 and recall >= 0.95


def test_trains_calibrates_and_saves_model(spark, tmp_path):
    model = train_span_model(
        spark.createDataFrame(
            generate_annotated_sentences(3000, seed=1), ANNOTATED_SCHEMA
        ),
        trees=10,
    )
    model.save(tmp_path / "model.json")
    assert SpanModel.load(tmp_path / "model.json") == model and set(
        model.thresholds
    ) == set(KINDS)
    precision, recall = precision_and_recall(spark, model)
    assert precision >= 0.95 and recall >= 0.85


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 500_000,
        "1 " * 250_000,
        "a" * 500_000 + "@",
        "a@b" + ".c" * 200_000,
        "é x@y.de " * 30_000,
    ]
    rows = (
        redact_personal_data(make_documents(spark, enumerate(texts)))
        .select("doc_id", "text")
        .collect()
    )
    assert [text for _, text in sorted(rows)] == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL] " * 30_000,
    ]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    extra_columns = ("row", "loose", "features", "validated", "span")
    documents = make_documents(spark, [(None, "a@b.c")] * 2).withColumns(
        dict.fromkeys([*extra_columns, "PII_SPANS"], F.lit(1))
    )
    redacted = redact_personal_data(documents)
    assert redacted.columns == ["doc_id", "text", *extra_columns, "pii_spans"]
    assert [tuple(row)[:-1] for row in redacted.collect()] == [
        (None, "[EMAIL]", 1, 1, 1, 1, 1)
    ] * 2
    assert redact_personal_data(make_documents(spark, [])).collect() == []


def test_sample_corpus_report_matches_reference_without_python_workers(
    spark, sample_dir
):
    texts = dict(
        read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    report = personal_data_report(spark, sample_dir)
    rows = report.collect()
    assert len(rows) == len(texts) and not uses_python_workers(report)
    for row in rows:
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in validated_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span.startswith(kind) for span in spans) for kind in KINDS
        ]
        assert set(spans) <= set(row.spans.split(","))
