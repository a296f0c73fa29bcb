"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from cardmill.llm import jobs
from tests.llm.corpus import documents

HEX_SECRET = "9c1f0e7ab35d48c2f6e1a0b7d3c59e84"
RANDOM_SECRET = "q7Xk2LmZ9vBn4RtY8wPd3HsJ6cGf1AeU"
FRAGMENTS = [
    "token",
    "API_KEY",
    "apikey",
    "paſſwd",
    " : ",
    "AKIA",
    "Z9Z9Z9Z",
    "abc123",
    "deadbeef00",
    *'=".😀 ',
]
ALPHABETS = [
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_letters + string.digits + "+/",
]


def reference_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_corpus_report_matches_reference(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    report = jobs.scan_for_secrets(spark, small_dir).join(docs, "doc_id").collect()
    for row in report:
        spans = reference_secret_spans(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts_by_kind = Counter(span[0] for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            counts_by_kind["assign"],
            counts_by_kind["access"],
            counts_by_kind["hex"],
        )
        assert (row.base_sha256, row.spans) == (
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert any(row.spans for row in report)
