"""Statistical tests for whether a token could have been drawn at random from its alphabet."""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# Alphabets of common key encodings, smallest first.
ENCODING_ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "-_",
}


def infer_encoding(token: str) -> tuple[str, str] | None:
    """Return the smallest matching encoding and the token without padding or grouping dashes.

    A token with only single-case letters and separators is treated as plain words and returns None.
    """
    unpadded = token.rstrip("=")
    if not any(map(str.isdigit, unpadded)) and unpadded in (
        unpadded.lower(),
        unpadded.upper(),
    ):
        return None
    for name, alphabet in ENCODING_ALPHABETS.items():
        symbols = unpadded.replace("-", "") if len(alphabet) <= 16 else unpadded
        if set(symbols) <= set(alphabet):
            return name, symbols
    return None


def run_randomness_tests(symbols: str, alphabet: str) -> list[float]:
    """Return each test's p-value under the null hypothesis of independent, uniform symbols.

    The tests are chi-squared uniformity over symbols, chi-squared over character classes (which has
    power even when a token is shorter than its alphabet), runs, and serial correlation.
    """
    values = [alphabet.index(symbol) for symbol in symbols]
    return [
        _uniformity_p_value(symbols, alphabet),
        _uniformity_p_value(
            list(map(_classify_symbol, symbols)), list(map(_classify_symbol, alphabet))
        ),
        _runs_p_value(values, len(alphabet)),
        _serial_correlation_p_value(values, len(alphabet)),
    ]


def combine(p_values: Sequence[float]) -> float:
    """Combine p-values by Fisher's method: roughly uniform for random tokens, near 0 otherwise."""
    statistic = -2 * sum(math.log(max(p_value, 1e-300)) for p_value in p_values)
    return chi_squared_tail(statistic, 2 * len(p_values))


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared survival function at ``statistic`` for ``dof`` degrees of freedom."""
    if statistic <= 0 or dof == 0:
        return 1.0
    half = statistic / 2
    terms = (
        math.exp(k / 2 * math.log(half) - half - math.lgamma(k / 2 + 1))
        for k in range(dof % 2, dof, 2)
    )
    return min(sum(terms, math.erfc(math.sqrt(half)) if dof % 2 else 0.0), 1.0)


def _classify_symbol(symbol: str) -> tuple[bool, bool]:
    return symbol.islower(), symbol.isupper()


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _uniformity_p_value(sample: Sequence, population: Sequence) -> float:
    observed = Counter(sample)
    population_counts = Counter(population)
    expected = {
        category: len(sample) * count / len(population)
        for category, count in population_counts.items()
    }
    statistic = sum(
        (observed[category] - mean) ** 2 / mean for category, mean in expected.items()
    )
    return chi_squared_tail(statistic, len(population_counts) - 1)


def _runs_p_value(values: Sequence[int], base: int) -> float:
    """Return the runs test p-value. Random symbols switch alphabet halves with probability 1/2."""
    n_pairs = max(len(values) - 1, 1)
    n_transitions = sum((2 * a < base) != (2 * b < base) for a, b in pairwise(values))
    return _two_sided_p_value((2 * n_transitions - n_pairs) / math.sqrt(n_pairs))


def _serial_correlation_p_value(values: Sequence[int], base: int) -> float:
    mean = (base - 1) / 2
    variance = (base**2 - 1) / 12
    lag_product_sum = sum((a - mean) * (b - mean) for a, b in pairwise(values))
    return _two_sided_p_value(
        lag_product_sum / variance / math.sqrt(max(len(values) - 1, 1))
    )
