"""Tests that rule matches are exact and the network catches the rest. All credentials are fake."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings

from cartlight.llm import queries
from cartlight.llm.arrays import sigmoid
from cartlight.llm.secret_examples import bootstrap_findings
from cartlight.llm.secret_network import CharacterNetwork, iter_context_windows
from cartlight.llm.secret_scan import (
    PLACEHOLDER,
    find_secrets,
    fit_scanner,
    fit_platt_scaling,
    recall_threshold,
    redact_secrets,
)
from tests.compare import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = (
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    "toKen",
    "AKIA",
    "ABCD1234",
    "abcdef012345",
    "x",
    " ",
    "=",
    ":",
    '"',
    "'",
    "\n",
    "é",
    "\U0001f600",
    "-",
)


def reference_secret_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        *(
            ("assign", *m.span())
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner(odd_docs):
    return fit_scanner(bootstrap_findings(odd_docs))


def test_reports_full_assignment_but_redacts_only_the_value(scanner):
    # The key is a fake test value.
    texts = pa.array([f'\U0001f600 API_KEY = "{"0a" * 12}" end'])
    (spans,) = scanner.spans(texts)
    assert [span[:3] for span in spans] == [("assign", 2, 37), ("hex", 13, 37)]
    assert scanner.redact(texts).to_pylist() == [
        f'\U0001f600 API_KEY = "{PLACEHOLDER}" end'
    ]


def test_network_distinguishes_secrets_from_similar_non_secrets(scanner):
    # The token and the password are fake test values.
    secrets = [
        "use ghp_Zq81LmXw0Rt5Yb7NcK3vHs9Df2Ja6Ue4Po1G now",
        "pwd = 'k9#Tq!2vZx&Lw'",
    ]
    non_secrets = [
        "write to jo@mail7.example.com",
        "call getCustomerAddressLine",
        "pwd = ${DB_PASS}",
    ]
    spans_per_text = scanner.spans(pa.array(secrets + non_secrets))
    assert [[span[0] for span in spans] for spans in spans_per_text] == [
        ["key"],
        ["credential"],
        [],
        [],
        [],
    ]


def test_backpropagation_matches_finite_differences():
    network = CharacterNetwork(
        *(layer.astype(float) for layer in CharacterNetwork.untrained(1))
    )
    contexts = [("the key is ", "aB3$xY7qW", " ok"), ("", "plain-words-here" * 5, "é")]
    _, codes, sizes = map(np.array, zip(*iter_context_windows(contexts)))
    labels = np.array([1, 0, 0])
    rng = np.random.default_rng(0)

    def loss(model: CharacterNetwork) -> float:
        logits, _ = model.forward(codes, sizes)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(codes, sizes, labels)._asdict().items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert loss(perturbed) - loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_platt_scaling_recovers_known_slope_and_intercept():
    logits = np.tile(np.linspace(-4, 4, 17), 2)
    labels = np.repeat([1.0, 0.0], 17)
    probabilities = sigmoid(0.5 * logits - 1)
    counts = 1e6 * np.where(labels, probabilities, 1 - probabilities)
    assert fit_platt_scaling(logits, labels, counts) == pytest.approx(
        (0.5, -1), abs=1e-3
    )


def test_threshold_meets_target_recall():
    score_counts = [(0.9, 90), (0.1, 4), (0.4, 6)]
    assert [recall_threshold(score_counts, recall) for recall in (1, 0.95, 0.8)] == [
        0.1,
        0.4,
        0.9,
    ]


def test_redaction_changes_only_secrets(spark, scanner, no_docs):
    prefix = f"\U0001f600 {generate_text(1, 50_000)}"
    hex_secret = "0123456789abcdef" * 20_000
    secret_row = (50, f'{prefix} token = "{hex_secret}" end', "web")
    redacted_row = (50, f'{prefix} token = "{PLACEHOLDER}" end', "web")
    input_df, expected_df = (
        with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, row]))
        for row in (secret_row, redacted_row)
    )
    assert rows(redact_secrets(input_df, scanner)) == rows(expected_df)

    findings = (
        find_secrets(input_df, scanner)
        .filter("size(secrets) > 0")
        .select("secrets")
        .collect()
    )
    assert [[span[:3] for span in row.secrets] for row in findings] == [
        reference_secret_spans(secret_row[1])
    ]
    assert (
        find_secrets(no_docs, scanner).isEmpty()
        and redact_secrets(no_docs, scanner).isEmpty()
    )
