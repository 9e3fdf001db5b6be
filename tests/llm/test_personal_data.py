"""Tests for personal data (PII) detection. All names, addresses, numbers and keys here are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from rollbook.llm import queries
from rollbook.llm.label_model import (
    estimate_reliabilities,
    compute_posteriors,
    train_classifier,
)
from rollbook.llm.personal_data import find_personal_data, learn_span_model
from tests.llm.support import make_corpus_from_texts, random_text
from tests.support import collect_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
    return 13 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0


BASELINE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_baseline_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans(spark, model, texts):
    return [
        spans
        for _, spans in collect_rows(
            find_personal_data(make_corpus_from_texts(spark, texts), model).select(
                "doc_id", "spans"
            )
        )
    ]


def test_baseline_spans_match_reference_on_random_texts(spark, span_model):
    rng = Random(0)
    fragments = ["a@b.c", "@", "x", ".", "-", " ", "\n", "🌱", "+", "1.2.3.4", "256"]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-0199"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(400)]
    texts += [
        None,
        "9" * 30 + ".1.1.1",
        "0" * 30 + "1.1.1.1",
        "1 " * 50_000,
        "a" * 100_000 + "@",
        "a@b.c " * 3000,
    ]
    spans_per_doc = detect_spans(spark, span_model, texts)
    for text, spans in zip(texts, spans_per_doc, strict=True):
        assert [
            (span["kind"], span["start"], span["end"]) for span in spans if span["base"]
        ] == find_baseline_spans(text)


def test_model_detects_additional_spans_and_ignores_hard_negatives(spark, span_model):
    cases = {
        "Please call (555) 010-0199 today.": [("phone", "(555) 010-0199")],
        "Write to jane [at] example [dot] org soon.": [
            ("email", "jane [at] example [dot] org")
        ],
        "Dear Maria Schmidt, welcome.": [("name", "Maria Schmidt")],
        "IBAN DE89 3704 0044 0532 0130 00 is it.": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "She was born on 1990-04-12.": [("birth_date", "1990-04-12")],
        "password = hunter2-made-up": [("secret", "hunter2-made-up")],
        "It opened on 1990-04-12 near Central Station.": [],
        "See commit 3f786850e387550fdab836ed7e6dc881de23001b and order 555-010-0199.": [],
    }
    for text, spans in zip(cases, detect_spans(spark, span_model, cases), strict=True):
        assert [
            (span["kind"], text[span["start"] : span["end"]]) for span in spans
        ] == cases[text]


def planted(seed):
    """Return a text containing one PII value or one hard negative, and the set of spans expected in it."""
    rng = Random(seed)

    def fill_template(*templates):
        return re.sub("#", lambda _: rng.choice("123457"), rng.choice(templates))

    first_name = rng.choice(["Anna", "Pedro", "Claire", "Thomas", "Odalys", "Tevita"])
    last_name = rng.choice(
        ["Weber", "Santos", "Moreau", "Patel", "Okonjo", "Brandvold"]
    )
    date, hex_token = (
        fill_template("19##-0#-1#", "1#/0#/19##"),
        f"{rng.getrandbits(128):032x}",
    )
    kind, cues, value = rng.choice(
        [
            ("name", ["Dear", "signed", "Dr", "we met"], f"{first_name} {last_name}"),
            (
                "phone",
                ["call", "phone:", "fax", "try"],
                fill_template("(###) ###-####", "###-###-####", "0## #######"),
            ),
            (
                "email",
                ["write to", "ask"],
                f"{first_name.lower()} [at] example [dot] org",
            ),
            (
                "address",
                ["ship to", "lives at", "near"],
                fill_template(f"## {last_name} Street", "### Old Mill Road"),
            ),
            ("birth_date", ["born on", "DOB:"], date),
            ("national_id", ["SSN", "filed under"], fill_template("###-##-####")),
            ("secret", ["token =", "password:"], hex_token),
            (None, ["opened on", "due"], date),
            (None, ["commit", "checksum", "see"], hex_token),
            (
                None,
                ["order", "invoice no", "serial"],
                fill_template("###-###-####", "###-##-####"),
            ),
            (
                None,
                ["past", "inside"],
                rng.choice(["Central Station", "Green Valley", f"{last_name} Museum"]),
            ),
        ]
    )
    prefix = f"{random_text(seed, 8)} {rng.choice(cues)} "
    return f"{prefix}{value} {random_text(-seed, 8)}.", (
        {(seed, kind, len(prefix), len(prefix + value))} if kind else set()
    )


def test_precision_and_recall_on_held_out_texts(spark):
    model = learn_span_model(
        make_corpus_from_texts(spark, [planted(seed)[0] for seed in range(1000, 2000)])
    )
    texts, spans = zip(*map(planted, range(500)), strict=True)
    expected = set().union(*spans)
    predicted = {
        (seed, span["kind"], span["start"], span["end"])
        for seed, doc_spans in enumerate(detect_spans(spark, model, texts))
        for span in doc_spans
    }
    assert len(predicted & expected) >= 0.95 * len(predicted)
    assert len(predicted & expected) >= 0.9 * len(expected)


def test_learns_reliabilities_and_feature_weights_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.choice([-1, 1], (20_000, 1))
    reliabilities = np.array([0.9, 0.8, 0.7, 0.6])
    votes = (
        true_labels
        * np.where(rng.random((20_000, 4)) < reliabilities, 1, -1)
        * (rng.random((20_000, 4)) < 0.7)
    )
    estimated = estimate_reliabilities(votes, np.ones(len(votes)))
    assert estimated == pytest.approx(reliabilities, abs=0.03)
    signal_feature = true_labels > 0
    noise_feature = rng.random(true_labels.shape) < 0.5
    *_, signal_weight, noise_weight = train_classifier(
        votes,
        np.hstack([signal_feature, noise_feature]),
        np.ones(len(votes)),
        estimated,
        0.5,
    )
    assert signal_weight > 5 * abs(noise_weight)


@pytest.mark.parametrize("scale", [1, 10**3, 10**9])
def test_agreeing_votes_for_rare_class_give_high_posterior_at_any_scale(scale):
    votes = np.array([[0, 0, 0], [0, 0, -1], [1, 0, 0], [0, 1, 0], [1, 1, 0]])
    estimated = estimate_reliabilities(
        votes, scale * np.array([5000, 3000, 200, 200, 300])
    )
    assert (compute_posteriors(votes, estimated, prior=0.03) > 0.8).tolist() == [
        False,
        False,
        False,
        False,
        True,
    ]


def test_model_trained_on_empty_corpus_detects_baseline_spans(spark):
    ((span,),) = detect_spans(
        spark, learn_span_model(make_corpus_from_texts(spark, [])), ["é a@b.c"]
    )
    assert (span["kind"], span["start"], span["end"]) == ("email", 2, 7)


def test_job_counts_and_digests_match_baseline_spans(spark, medium_dir):
    texts = dict(
        collect_rows(queries.read_corpus(spark, medium_dir).select("doc_id", "text"))
    )
    rows = collect_rows(queries.personal_data(spark, medium_dir))
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        expected_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_baseline_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in BASELINE_RULES
        ]
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))
