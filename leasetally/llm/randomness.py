"""Statistical tests that distinguish random strings from ordinary ones, implemented as column expressions.

Each token is tested against the smallest encoding alphabet that contains it. Under the null hypothesis that its symbols
are independent and uniform, each test yields an approximately standard normal score, so the Euclidean norm of the four
scores stays near 2 at any length. For names, paths and words, the norm grows with the square root of the length.
"""

import math
import re
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    cbrt,
    coalesce,
    expr,
    greatest,
    instr,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

# Alphabets commonly used to encode keys, smallest first.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.digits + string.ascii_uppercase + string.ascii_lowercase + "+/",
    "base64url": string.digits + string.ascii_uppercase + string.ascii_lowercase + "-_",
}
SYMBOL_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")
# Assumed lower bound, per symbol, on the squared norm of a non-random token's test scores.
BASELINE_STRUCTURE = 1.0


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once no matter how often `func` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def detect_encoding(token: Column) -> Column:
    """Return the name of the first encoding whose alphabet contains all of the token's symbols, or null."""
    alphabet_matches = (
        token.rlike(rf"\A[{re.escape(alphabet)}]+\z") for alphabet in ENCODINGS.values()
    )
    return coalesce(
        *(when(is_match, name) for is_match, name in zip(alphabet_matches, ENCODINGS))
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a token's four test scores: symbol chi-squared, class chi-squared, runs and serial correlation."""
    map_entries = []
    for name, alphabet in ENCODINGS.items():
        class_probs = ", ".join(
            f"{len(re.findall(pattern, alphabet)) / len(alphabet)}D"
            for pattern in SYMBOL_CLASSES
        )
        map_entries.append(
            f"'{name}', struct('{alphabet}' AS alphabet, array({class_probs}) AS shares)"
        )
    return bind_once(
        struct(
            length(token).alias("n"),
            expr(f"map({', '.join(map_entries)})")[encoding].alias("code"),
        ),
        lambda params: array(
            _symbol_uniformity_score(token, params.n, params.code.alphabet),
            _class_uniformity_score(token, params.n, params.code.shares),
            _runs_test_score(token, params.n, params.code.shares),
            _serial_correlation_score(token, params.n, params.code.alphabet),
        ),
    )


def randomness_z_score(token: Column, encoding: Column) -> Column:
    """Return how many standard deviations closer to random a token is than a non-random token of the same length.

    The normal upper-tail probability at this value bounds the chance that a non-random token scores at least as high.
    """
    score_norm = sqrt(
        _array_sum(run_randomness_tests(token, encoding), lambda score: score * score)
    )
    return sqrt(length(token) * BASELINE_STRUCTURE) - score_norm


def normal_upper_tail(z_score: float) -> float:
    return math.erfc(z_score / math.sqrt(2)) / 2


def _array_sum(values: Column, func: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def _chi_squared_to_z_score(chi_squared: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (cbrt(chi_squared / degrees_of_freedom) - 1 + variance) / sqrt(variance)


def _symbol_uniformity_score(token: Column, n: Column, alphabet: Column) -> Column:
    expected = n / length(alphabet)
    sum_sq = _array_sum(
        split(alphabet, ""),
        lambda symbol: (n - octet_length(replace(token, symbol)) - expected) ** 2,
    )
    return _chi_squared_to_z_score(sum_sq / expected, length(alphabet) - 1)


def _class_uniformity_score(token: Column, n: Column, class_probs: Column) -> Column:
    """Run a chi-squared test over digits, uppercase, lowercase and punctuation. Pooling adds power on short tokens."""
    counts = array(*(regexp_count(token, lit(pattern)) for pattern in SYMBOL_CLASSES))
    chi_terms = array_compact(
        zip_with(
            counts,
            class_probs,
            lambda count, p: try_divide((count - n * p) ** 2, n * p),
        )
    )
    score = bind_once(
        chi_terms,
        lambda terms: _chi_squared_to_z_score(
            _array_sum(terms, lambda x: x), size(terms) - 1
        ),
    )
    # Clamp at zero: with so few categories, a perfect fit is common and is not evidence of structure.
    return greatest(score, lit(0))


def _runs_test_score(token: Column, n: Column, class_probs: Column) -> Column:
    """Return the z-score of the number of runs of symbols from the same class."""
    runs = regexp_count(
        token, lit("|".join(f"{pattern}+" for pattern in SYMBOL_CLASSES))
    )
    p_same_pair = _array_sum(class_probs, lambda p: p**2)
    p_same_triple = _array_sum(class_probs, lambda p: p**3)
    variance = (n - 1) * p_same_pair * (1 - p_same_pair) + 2 * (n - 2) * (
        p_same_triple - p_same_pair**2
    )
    return (runs - 1 - (n - 1) * (1 - p_same_pair)) / sqrt(variance)


def _serial_correlation_score(token: Column, n: Column, alphabet: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the symbols' alphabet indices."""
    alphabet_size = length(alphabet)

    def sum_lag_products(token_bytes: Column) -> Column:
        def centred_index(pos: Column) -> Column:
            return (
                instr(alphabet, substring(token_bytes, pos, 1).cast("string"))
                - (alphabet_size + 1) / 2
            )

        return _array_sum(
            sequence(lit(1), n - 1),
            lambda pos: centred_index(pos) * centred_index(pos + 1),
        )

    # Cast to binary for O(1) indexing; indexing a string scans it from the start.
    return bind_once(token.cast("binary"), sum_lag_products) / (
        (alphabet_size**2 - 1) / 12 * sqrt(n - 1)
    )
