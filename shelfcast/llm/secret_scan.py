"""Secret detection and redaction using known patterns and randomness tests on long tokens.

Long words, paths and identifiers occasionally pass randomness tests, especially the shorter ones,
and they may far outnumber the real keys in a corpus. The p-value threshold is therefore calibrated
per encoding and length class, using all tokens in the corpus. The p-values of real keys are
uniform, so the number of high p-values estimates the number of keys (Storey, 2002), and any excess
above a lower threshold counts as false discoveries. The lowest threshold that meets the target
false discovery rate is used.

A key may also follow a prefix or be embedded in a path, so when a whole token does not pass, its
subtokens are tested. Subtokens are calibrated separately so that the many paths in a corpus do not
raise the thresholds for standalone keys.

The texts are read twice and never shuffled.
"""

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from shelfcast.llm.randomness import (
    ENCODING_ALPHABETS,
    run_randomness_tests,
    combine,
    infer_encoding,
)

# Secret kind -> (regex, capture group containing the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
RANDOM_TOKEN_KIND = "random"
PLACEHOLDER = "[REDACTED]"

# Candidate thresholds for the combined p-value. Only real keys are assumed to reach the highest.
P_VALUE_THRESHOLDS = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1)
# The token lengths at which a new class starts.
LENGTH_CLASSES = (20, 24, 32, 48, 64, 128, 256)

_MIN_SYMBOLS = 16
# Shorter numbers are IDs, timestamps and card numbers, whose digits look as random as a key's.
_MIN_DIGITS = 20
_TOKEN_PATTERN = re.compile("[A-Za-z0-9+/_-]{16,}={0,2}")
# A key may contain "_-", "+/" or neither pair; the other characters delimit it within its token.
_SUBTOKEN_PATTERNS = [
    re.compile(f"[A-Za-z0-9{extra_chars}]{{16,}}={{0,2}}")
    for extra_chars in ("_-", "+/", "")
]
_LEADING_WORDS_PATTERN = re.compile("(?:[a-z]{3,}[/_-])*")
_PREFILTER_PATTERN = "(?i:password|passwd|secret|token|api_?key)|[A-Za-z0-9+/_-]{16}"
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

Span = tuple[str, int, int]
Stratum = tuple[str, int, bool]


def scan_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Offsets are in code points, and the end is exclusive. The kinds are the keys of
    ``SECRET_PATTERNS``, each matched leftmost and without overlaps, and ``random`` for other tokens
    that pass the randomness tests. Spans are sorted by start and then by kind in that order; spans
    of different kinds may overlap. An assignment's span covers its value or, with
    ``whole_matches``, the full match starting at its keyword.

    A null or empty text has no spans. No other column is read, and duplicate rows get the same
    spans.
    """
    thresholds = calibrate_randomness_thresholds(docs, false_discovery_rate)
    return docs.withColumn("secrets", _build_secrets_column(thresholds, whole_matches))


def redact_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret found by ``scan_secrets`` with a placeholder, merging overlapping spans.

    No rows are dropped. Null texts and texts without secrets are unchanged.
    """
    thresholds = calibrate_randomness_thresholds(docs, false_discovery_rate)

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row_idx, text in _prefilter_texts(texts):
            results[row_idx] = _redact(
                text, find_secrets(text, thresholds), placeholder
            )
        return pa.array(results, pa.string())

    return docs.withColumn("text", coalesce(redact_udf("text"), "text"))


def calibrate_randomness_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[Stratum, float]:
    """Compute the p-value threshold for each stratum (encoding, length class, subtoken flag)."""
    group_columns = ["encoding", "length_class", "is_part", "n_bars"]
    schema = "encoding string, length_class long, is_part boolean, n_bars long, n_tokens long"

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(
            (*stratum, bisect_right(P_VALUE_THRESHOLDS, p_value))
            for batch in batches
            for _, text in _prefilter_texts(batch["text"])
            for _, stratum, p_value in _score_tokens(text)
        )
        if counts:
            columns = [*map(list, zip(*counts)), list(counts.values())]
            yield pa.record_batch(columns, [*group_columns, "n_tokens"])

    # Safe to collect: the group count is bounded by the encodings, length classes and thresholds.
    histogram = (
        docs.select("text")
        .mapInArrow(count_candidates, schema)
        .groupBy(*group_columns)
        .sum("n_tokens")
        .collect()
    )
    n_passing = defaultdict(lambda: [0] * len(P_VALUE_THRESHOLDS))
    for encoding, length_class, is_subtoken, n_thresholds_met, n_tokens in histogram:
        for threshold_idx in range(n_thresholds_met):
            n_passing[encoding, length_class, is_subtoken][threshold_idx] += n_tokens
    return {
        stratum: select_lowest_threshold(counts, false_discovery_rate)
        for stratum, counts in n_passing.items()
    }


def select_lowest_threshold(
    n_passing: Sequence[int], false_discovery_rate: float
) -> float:
    """Return the lowest threshold whose estimated false discovery rate is within the target.

    ``n_passing`` holds the number of tokens that meet each of ``P_VALUE_THRESHOLDS``.
    """
    estimated_keys = (n_passing[-1] + 1) / (1 - P_VALUE_THRESHOLDS[-1])
    return next(
        threshold
        for threshold, n_tokens in zip(P_VALUE_THRESHOLDS, n_passing)
        if estimated_keys * (1 - threshold) >= (1 - false_discovery_rate) * n_tokens
    )


def find_secrets(
    text: str, thresholds: Mapping[Stratum, float], whole_matches: bool = False
) -> list[Span]:
    """Return the spans of all secrets in a text, sorted by start offset."""
    matches = [
        (kind, match.span(), match.span(group))
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    spans = [
        (kind, *(match_span if whole_matches else secret_span))
        for kind, match_span, secret_span in matches
    ]
    pattern_spans = {secret_span for _, _, secret_span in matches}
    last_end = 0
    for (start, end), stratum, p_value in _score_tokens(text):
        if (
            p_value >= thresholds.get(stratum, P_VALUE_THRESHOLDS[-1])
            and end > last_end
        ):
            last_end = end
            if (start, end) not in pattern_spans:
                spans.append((RANDOM_TOKEN_KIND, start, end))
    return sorted(spans, key=lambda span: span[1])


def _build_secrets_column(
    thresholds: Mapping[Stratum, float], whole_matches: bool
) -> Column:
    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        results = [[]] * len(texts)
        for row_idx, text in _prefilter_texts(texts):
            results[row_idx] = find_secrets(text, thresholds, whole_matches)
        return pa.array(results, pa.list_(_SPAN_TYPE))

    return find_secrets_udf("text")


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Return (index, text) for rows with a keyword or long token; only these can hold a secret."""
    row_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    )
    return zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())


def _score_tokens(text: str) -> Iterator[tuple[tuple[int, int], Stratum, float]]:
    """Score each token, followed by its subtokens unless it meets the highest threshold."""
    for token_match in _TOKEN_PATTERN.finditer(text):
        for start, end in _find_candidate_spans(token_match):
            encoding, symbols = infer_encoding(text[start:end]) or ("", "")
            # A token may be mostly dashes, leaving too few symbols to fail any test.
            if len(symbols) >= (_MIN_DIGITS if encoding == "decimal" else _MIN_SYMBOLS):
                is_subtoken = (start, end) != token_match.span()
                stratum = (
                    encoding,
                    bisect_right(LENGTH_CLASSES, len(symbols)),
                    is_subtoken,
                )
                p_value = combine(
                    run_randomness_tests(symbols, ENCODING_ALPHABETS[encoding])
                )
                yield (start, end), stratum, p_value
                if p_value >= P_VALUE_THRESHOLDS[-1] and not is_subtoken:
                    break


def _find_candidate_spans(token_match: re.Match) -> list[tuple[int, int]]:
    """Return the candidate key spans within a token, with enclosing spans before nested ones."""
    spans = {token_match.span()}
    for pattern in _SUBTOKEN_PATTERNS:
        for subtoken in pattern.finditer(token_match.string, *token_match.span()):
            prefix_length, suffix_length = (
                _LEADING_WORDS_PATTERN.match(subtoken[0][::step]).end()
                for step in (1, -1)
            )
            spans.add(
                (subtoken.start() + prefix_length, subtoken.end() - suffix_length)
            )
    return sorted(spans, key=lambda span: (span[0], -span[1]))


def _redact(text: str, spans: Sequence[Span], placeholder: str) -> str:
    parts, last_end = [], 0
    for _, start, end in spans:
        if start >= last_end:
            parts += [text[last_end:start], placeholder]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])
