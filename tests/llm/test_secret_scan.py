"""Reference secret-scanning rules and tests for key format inference. All keys are synthetic."""

import random
import re
from itertools import product
from string import ascii_letters, digits

import numpy as np
import pytest

from hailfare.llm.automata import ALPHABET, infer_automaton
from tests.llm.build import documents

KEYWORDS = "password|passwd|secret|token|api_?key"
REFERENCE_RULES = (
    ("assign", rf"""(?ai:({KEYWORDS})["']? *[:=] *["']?([\w+/.=-]+))""", 8),
    ("access", "()(AKIA[A-Z0-9]+)", 16),
    ("hex", "()([0-9a-f]+)", 32),
)


def generate_fake_keys(prefix, alphabet, length, count, seed=0):
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[2]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_state_merging_separates_formats_and_generalises_to_unseen_keys():
    def generate_mixed_keys(count, seed):
        return generate_fake_keys(
            "tk_", ascii_letters + digits, 24, count, seed
        ) + generate_fake_keys("ID-", digits, 24, count, seed)

    automaton = infer_automaton(generate_mixed_keys(200, seed=0))
    assert len(automaton.moves) < 100
    assert min(map(automaton.log_likelihood, generate_mixed_keys(100, seed=1))) > -165
    assert (
        max(
            map(
                automaton.log_likelihood,
                generate_fake_keys("ID-", digits, 24, 9, seed=1),
            )
        )
        > -85
    )
    for invalid_key in ("ID-" + "aZ" * 12, "ID-" + "1" * 23, "99-" + "1" * 24):
        assert automaton.log_likelihood(invalid_key) == -np.inf


def test_automaton_probabilities_sum_to_one():
    automaton = infer_automaton(generate_fake_keys("", "01aZ", 2, 40))
    probabilities = (
        2 ** automaton.log_likelihood(a + b) for a, b in product(ALPHABET, repeat=2)
    )
    assert sum(probabilities) == pytest.approx(1)
    assert infer_automaton([]).log_likelihood("") == -np.inf
