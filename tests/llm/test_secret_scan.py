"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest

from shelfcast.llm.queries import document_secrets
from shelfcast.llm.randomness import (
    ENCODING_ALPHABETS,
    run_randomness_tests,
    chi_squared_tail,
    combine,
    infer_encoding,
)
from shelfcast.llm.secret_scan import (
    P_VALUE_THRESHOLDS,
    find_secrets,
    select_lowest_threshold,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import ZipfTextGenerator, documents, with_clashing_columns

NON_SECRETS = [
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "/usr/local/lib/python3/site-packages",
    "MAXIMUM_NUMBER_OF_OPEN_FILES",
    "annual-report-2019-final-version",
    "1234567890123456789012",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "-" * 40,
    "----------1----------",
    "12-------------------34",
]


def random_keys(n_keys, lengths=(24, 32, 44, 64)):
    rng = random.Random(0)
    alphabets = list(ENCODING_ALPHABETS.values())
    return [
        "".join(rng.choices(rng.choice(alphabets), k=rng.choice(lengths)))
        for _ in range(n_keys)
    ]


@pytest.mark.parametrize(
    ("statistic", "degrees"), [(3.841, 1), (5.991, 2), (24.996, 15), (82.529, 63)]
)
def test_chi_squared_tail_at_critical_values(statistic, degrees):
    assert chi_squared_tail(statistic, degrees) == pytest.approx(0.05, abs=1e-4)


def test_each_randomness_test_detects_its_target_pattern():
    alphabet = ENCODING_ALPHABETS["hex"]
    assert run_randomness_tests("a0a00aa0a00a0aa00aa0a0a0", alphabet)[0] < 1e-6
    assert run_randomness_tests("fadecbdafcebbdfacecfbdae", alphabet)[1] < 1e-6
    assert run_randomness_tests("08192a3b4c5d6e7f" * 2, alphabet)[2] < 1e-6
    assert run_randomness_tests("".join(sorted(alphabet * 2)), alphabet)[3] < 1e-6


def test_p_values_of_random_keys_are_approximately_uniform():
    encoded = filter(None, map(infer_encoding, random_keys(3000)))
    p_values = [
        combine(run_randomness_tests(symbols, ENCODING_ALPHABETS[name]))
        for name, symbols in encoded
    ]
    assert sum(p < 0.001 for p in p_values) < 30
    assert 220 < sum(p < 0.1 for p in p_values) < 380


def test_threshold_increases_only_with_excess_false_positives():
    key_counts = [round(1000 * (1 - threshold)) for threshold in P_VALUE_THRESHOLDS]
    false_positive_counts = [5000, 2000, 600, 200, 40, 5, 0]
    assert select_lowest_threshold(key_counts, 0.05) == P_VALUE_THRESHOLDS[0]
    assert (
        select_lowest_threshold(
            [a + b for a, b in zip(key_counts, false_positive_counts)], 0.05
        )
        == 0.02
    )


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 'API_Key' : 'abc.def'", [("assign", 15, 22)]),
        ("token=short", []),
        ("token:token=abcdef", [("assign", 6, 18)]),
        ("secret:token :abcdef", []),
        (
            "\N{LATIN SMALL LETTER LONG S}ecret=abcdefgh to\N{KELVIN SIGN}en=abcdefgh",
            [],
        ),
        ("AKIA" + "A" * 15 + " xAKIA" + "A" * 16, [("access", 21, 41)]),
        ("0" * 23 + " passwd=" + "0" * 24, [("assign", 31, 55), ("hex", 31, 55)]),
    ],
)
def test_patterns(text, spans):
    assert find_secrets(text, {}) == spans


def test_redacts_keys_and_preserves_other_text(spark):
    generator = ZipfTextGenerator(lang="de")
    keys = random_keys(300)
    clean_texts = [
        None,
        "",
        *(f"{generator.text(30)} {token}" for token in NON_SECRETS * 20),
    ]
    long_text = generator.text(60_000)
    texts = [
        *(f"é {key} ü" for key in keys),
        f'{long_text} token = "{"0f" * 20}"',
        *clean_texts,
    ]
    rows = redact_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    assert sum(row.text == "é [REDACTED] ü" for row in rows) >= 0.98 * len(keys)
    assert [row.text for row in rows[300:]] == [
        f'{long_text} token = "[REDACTED]"',
        *clean_texts,
    ]


def test_redacts_short_keys_and_keys_within_longer_tokens(spark):
    # The URLs, keys and order numbers are fake.
    cases = [
        ("https://example.com/web-hooks/{}", "base62", 32),
        ("https://example.com/web-hooks/{}/send_now", "base64url", 44),
        ("key-{}", "base36", 32),
        ("key_{}", "hex_upper", 32),
        ("use {} here", "base62", 16),
    ]
    rng = random.Random(0)
    texts = [
        template.format("".join(rng.choices(ENCODING_ALPHABETS[encoding], k=length)))
        for template, encoding, length in cases
        for _ in range(200)
    ]
    clean_texts = [
        *NON_SECRETS,
        "Responsibilities",
        "https://example.com/web-hooks/getting_started",
    ] * 20
    clean_texts += [f"order {rng.randrange(10**15, 10**19)}" for _ in range(20)]
    rows = (
        redact_secrets(documents(spark, texts + clean_texts))
        .orderBy("doc_id")
        .collect()
    )
    for index, (template, _, _) in enumerate(cases):
        results = [row.text for row in rows[200 * index : 200 * (index + 1)]]
        assert results.count(template.format("[REDACTED]")) >= 0.97 * 200
    assert [row.text for row in rows[len(texts) :]] == clean_texts


def test_handles_edge_case_rows_and_clashing_columns(spark):
    docs = documents(spark, ["secret=hunter22"] * 2 + [None], ids=[1, 1, None])
    rows = scan_secrets(with_clashing_columns(docs, "secrets", "encoding")).collect()
    assert [row.secrets for row in rows] == [[("assign", 7, 15)]] * 2 + [[]]
    assert scan_secrets(documents(spark, [])).count() == 0


def test_query_counts_and_hashes_pattern_matches(spark, medium_folder):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    rows_by_id = {
        row.doc_id: row for row in document_secrets(spark, medium_folder).collect()
    }
    for doc in spark.read.parquet(f"{medium_folder}/documents.parquet").collect():
        spans = sorted(
            (match.start(), index, f"{kind}:{match.start()}:{match.end()}")
            for index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, doc.text or "")
            if len(match[group]) >= min_length
        )
        span_strings, row = [span[2] for span in spans], rows_by_id[doc.doc_id]
        assert row[1:4] == tuple(
            sum(span[1] == index for span in spans) for index in range(3)
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    # Fake credentials, used only for testing.
    expected = {
        "😀 'API_Key' : 'abc.def'": "assign:3:22",
        "passwd=" + "0" * 24: "assign:0:31,hex:7:31",
        "password=short": "",
    }
    documents(spark, list(expected)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.spans, row.base_sha256) for row in rows] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in expected.values()
    ]
