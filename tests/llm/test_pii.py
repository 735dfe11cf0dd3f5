"""Test base PII spans against reference regexes and evaluate the semi-Markov CRF on held-out lines.

All names, numbers and credentials in this file are synthetic.
"""

import itertools
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from restframe.llm import jobs
from restframe.llm.pii import detect_pii, mask_pii
from restframe.llm.pii_examples import generate_annotated_lines
from restframe.llm.pii_segments import BASE_KINDS, KINDS, find_base_spans
from restframe.llm.semi_markov import Lattice, SemiMarkovCRF
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_counts,
    documents,
    sample_rows,
    with_edge_case_ids,
)


def expected_spans(text):
    def get_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(get_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(get_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    ]
    matches = (
        (kind, m)
        for kind, (pattern, _) in enumerate(rules)
        for m in re.finditer(pattern, text or "")
    )
    spans = sorted(
        (m.start(), kind, m.end()) for kind, m in matches if rules[kind][1](m[0])
    )
    return [(BASE_KINDS[kind], start, end) for start, kind, end in spans]


def detect_spans(spark, rows):
    return documents(spark, rows).select("text", detect_pii("text")).collect()


def test_base_spans_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        *"0123456789..  -+@()a\n😀",
        "0000",
        "255.",
        ".256",
        "1.2.3.4",
        "a@b.c",
        "+49 30 ",
        "4111111111111111",
    ]
    rows = with_edge_case_ids(
        [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(fragments, k=20)) for _ in range(1500)),
        ]
    )
    actual = detect_spans(spark, rows)
    assert len(actual) == len(rows)
    for text, spans in actual:
        assert [span[:3] for span in spans if span.is_base] == expected_spans(text)
        assert spans == sorted(
            spans, key=lambda span: (span.start, KINDS.index(span.kind))
        )


def test_handles_very_long_repetitive_text(spark):
    texts = [
        "a" * 10**6 + "@",
        "7" * 10**6,
        "0" * 10**5 + "1.2.3.4",
        "word " * 200_000 + "a@b.c",
        "1 " * 5000,
    ]
    actual = {
        text: [span[:3] for span in spans if span.is_base]
        for text, spans in detect_spans(spark, texts)
    }
    assert [actual[text] for text in texts] == [
        [],
        [],
        [("ip", 0, 100_007)],
        [("email", 10**6, 10**6 + 5)],
        [],
    ]


def test_decode_returns_highest_scoring_path():
    rng, size = np.random.default_rng(0), 5
    segments = [
        (start, end)
        for end in range(1, size + 1)
        for start in range(max(end - 3, 0), end)
    ]
    lattice = Lattice(
        size,
        lambda end: {
            segment[0]: [str(segment)] for segment in segments if segment[1] == end
        },
    )
    feature_index = {str(segment): index for index, segment in enumerate(segments)}

    def enumerate_paths(pos):
        if pos == size:
            return [[]]
        steps = [
            (pos + 1, 0),
            *(
                (end, label)
                for start, end in segments
                if start == pos
                for label in (1, 2)
            ),
        ]
        return [
            [(pos, end, label), *rest]
            for end, label in steps
            for rest in enumerate_paths(end)
        ]

    for _ in range(20):
        crf = SemiMarkovCRF(
            ("a", "b"),
            feature_index,
            rng.normal(size=(len(feature_index), 2)),
            rng.normal(size=(3, 3)),
        )
        scores = [
            sum(
                crf.weights[feature_index[str((start, end))], label - 1]
                for start, end, label in path
                if label
            )
            + sum(
                crf.transitions[pair]
                for pair in itertools.pairwise([0, *(step[2] for step in path)])
            )
            for path in enumerate_paths(0)
        ]
        best_path = enumerate_paths(0)[np.argmax(scores)]
        assert crf.decode(lattice) == [
            (start, end, "ab"[label - 1]) for start, end, label in best_path if label
        ]


def test_held_out_precision_and_recall(spark):
    lines = {
        text: spans
        for text, spans in generate_annotated_lines(1000, seed=1)
        if not find_base_spans(text)
    }
    expected = {
        (text, KINDS[span.kind], span.start, span.end)
        for text, spans in lines.items()
        for span in spans
    }
    predicted = {
        (text, *span[:3])
        for text, spans in detect_spans(spark, lines)
        for span in spans
    }
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_masking_preserves_non_pii_text_and_other_columns(spark):
    masked_by_text = {
        "Mail é jo.81@mail7.example.com, or call (415) 555-0134.": "Mail é [EMAIL], or call [PHONE].",
        "Ask Dr. Maria Keller about it\nvia maria at clinic dot org": "Ask Dr. [NAME] about it\nvia [EMAIL]",
        'so token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" and': 'so token = "[SECRET]" and',
        "SSN 078-05-1120 from 10.0.0.1@a.b": "SSN [IDENTITY] from [EMAIL]",
    }
    non_pii_texts = [
        "Licensed under the Apache License, Version 2.0.",
        "On 2021-03-14 about 1,250 people met in Hall 7 at 10:30.",
        *EDGE_CASE_TEXTS,
    ]
    df = documents(spark, [*masked_by_text, *non_pii_texts]).withColumn(
        "spans", F.lit(1)
    )
    expected = Counter(
        (doc_id, text, 1)
        for doc_id, text in enumerate([*masked_by_text.values(), *non_pii_texts])
    )
    assert row_counts(mask_pii(df)) == expected
    assert mask_pii(df.limit(0)).collect() == []


def test_job_matches_reference_on_sample_data(spark, samples):
    texts = dict(sample_rows(samples / "sf0.1", "documents", "doc_id", "text"))
    actual = jobs.personal_data_spans(spark, str(samples / "sf0.1")).collect()
    assert len(actual) == len(texts)
    for row in actual:
        text = texts[row.doc_id]
        may_have_pii = re.search("@|[0-9a-f]{3}[0-9]|[0-9][0-9]", text)
        base_spans = expected_spans(text) if may_have_pii else []
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        secrets = (
            [
                f"secret:{m.start()}:{m.end()}"
                for m in re.finditer("[0-9a-fA-F]{40}", text)
            ]
            if may_have_pii
            else []
        )
        assert {*serialized_spans, *secrets} <= set(row.spans.split(","))
        assert may_have_pii or not row.spans
