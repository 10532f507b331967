"""Secret detection based on randomness tests, using only built-in Spark functions.

Keys are drawn at random from an encoding's alphabet, unlike words, paths and identifiers. The scanner infers the
encoding of each long token and checks it for structure with chi-squared, runs and serial correlation tests.
Tokens with structure are cleared as non-random; the rest are reported. Clearing a token is a statistical
discovery, and the Benjamini-Hochberg procedure bounds the fraction of cleared tokens that are truly random,
separately for each encoding and length class. Assignments, access key ids and long hexadecimal strings are base
spans, which are reported regardless of the test results.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate, chain
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    array_repeat,
    btrim,
    cbrt,
    coalesce,
    col,
    concat_ws,
    create_map,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log10,
    log2,
    nvl,
    position,
    regexp_extract_all,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from shelflife.llm import documents
from shelflife.llm.spans import (
    bind,
    make_finding,
    sort_and_prune_findings,
    concat_arrays,
    redact_spans,
    matches,
)

BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "random"]

# Below this length the tests cannot distinguish a word from a key.
MIN_TOKEN_LENGTH = 20

_KEYWORD_PATTERN = r"(?i:password|passwd|secret|token|api_?key)[\"']? *+[:=] *+[\"']?"
_VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}+"
_HEX_PATTERN = "[0-9a-f]{16,}+"
_TOKEN_PATTERN = f"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}+"

# Encoding alphabets, smallest first, each split into character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}

# p-values are binned on a log-scale grid with this many levels per decade, down to 10^-30.
_GRID_RESOLUTION = 20
_MAX_LEVEL = 30 * _GRID_RESOLUTION


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) for a standard normal Z, within 0.3% for any z (Börjesson and Sundberg, 1979)."""

    def approximate_tail(x: Column) -> Column:
        tail_probability = (
            exp(-x * x / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(x) + 0.339 * sqrt(x * x + 5.51))
        )
        return when(x < 0, 1 - tail_probability).otherwise(tail_probability)

    return bind(z, approximate_tail)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Compute the upper tail probability, using exact formulas for 1 or 2 degrees of freedom and Wilson-Hilferty otherwise."""
    variance = 2 / (9 * dof)
    wilson_hilferty_z = (cbrt(statistic / dof) - 1 + variance) / sqrt(variance)
    z = when(dof == 1, sqrt(statistic)).otherwise(wilson_hilferty_z)
    return when(dof == 2, exp(-statistic / 2)).otherwise(
        when(dof == 1, 2).otherwise(1) * _normal_tail(z)
    )


def _uniformity_test(values: Column, probabilities: Column) -> Column:
    """Return the chi-squared goodness-of-fit p-value for values 0, 1, ... against the expected probabilities."""
    expected_counts = transform(probabilities, lambda p: p * size(values))
    terms = transform(
        expected_counts,
        lambda expected, i: (size(values) - size(array_remove(values, i)) - expected)
        ** 2
        / expected,
    )
    return _chi_squared_tail(_total(terms), size(probabilities) - 1)


def _runs_test(classes: Column, probabilities: Column) -> Column:
    """Return the two-sided p-value for the number of class transitions between adjacent characters."""
    n = size(classes)
    transitions = size(
        F.filter(classes, lambda char_class, i: char_class != get(classes, i - 1))
    )
    p_same_pair = _total(transform(probabilities, lambda p: p**2))
    p_same_triple = _total(transform(probabilities, lambda p: p**3))
    variance = (n - 1) * p_same_pair * (1 - p_same_pair) + 2 * (n - 2) * (
        p_same_triple - p_same_pair**2
    )
    return 2 * _normal_tail(
        greatest(F.abs(transitions - (n - 1) * (1 - p_same_pair)) - 0.5, lit(0))
        / sqrt(variance)
    )


def _serial_correlation_test(symbols: Column, alphabet_size: Column) -> Column:
    """Return the two-sided p-value for the lag-1 autocorrelation of the symbols."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    products = transform(
        symbols,
        lambda symbol, i: (symbol - mean) * (nvl(get(symbols, i - 1), mean) - mean),
    )
    return 2 * _normal_tail(
        F.abs(_total(products)) / variance / sqrt(size(symbols) - 1)
    )


def _combine_p_values(p_values: list[Column]) -> Column:
    """Combine p-values using Fisher's method."""
    neg_log_sum = -sum(log(greatest(p_value, lit(1e-300))) for p_value in p_values)
    return bind(
        neg_log_sum,
        lambda x: exp(-x) * sum(x**i / math.factorial(i) for i in range(len(p_values))),
    )


def _detect_encoding(token: Column) -> Column:
    """Return the matching encoding with the smallest alphabet, or null. Single-case encodings require a digit."""

    def match_encoding(name: str, classes: tuple[str, ...]) -> Column:
        alphabet = "".join(classes)
        in_alphabet = length(btrim(token, lit(alphabet))) == 0
        encoding = struct(
            lit(name).alias("name"),
            lit(alphabet).alias("alphabet"),
            lit([len(char_class) / len(alphabet) for char_class in classes]).alias(
                "shares"
            ),
            lit(list(accumulate(map(len, classes)))).alias("ends"),
        )
        return when(
            in_alphabet & token.rlike("[0-9]") if len(classes) == 2 else in_alphabet,
            encoding,
        )

    return coalesce(
        *(match_encoding(name, classes) for name, classes in ENCODINGS.items())
    )


def run_randomness_tests(token: Column) -> Column:
    """Return the token's `encoding` and the combined `p_value` of its randomness tests, or null if no encoding matches."""

    def run_tests(encoding: Column, symbols: Column) -> Column:
        alphabet_size = length(encoding.alphabet)
        classes = transform(
            symbols,
            lambda symbol: size(F.filter(encoding.ends, lambda end: end <= symbol)),
        )
        p_value = bind(
            classes,
            lambda class_ids: _combine_p_values(
                [
                    _uniformity_test(
                        symbols, array_repeat(1 / alphabet_size, alphabet_size)
                    ),
                    _uniformity_test(class_ids, encoding.shares),
                    _runs_test(class_ids, encoding.shares),
                    _serial_correlation_test(symbols, alphabet_size),
                ]
            ),
        )
        return struct(encoding["name"].alias("encoding"), p_value.alias("p_value"))

    def evaluate_token(encoding: Column) -> Column:
        symbols = transform(
            split(token, ""),
            lambda character: position(character, encoding.alphabet) - 1,
        )
        return when(
            encoding.isNotNull(),
            bind(symbols, lambda symbol_ids: run_tests(encoding, symbol_ids)),
        )

    return bind(_detect_encoding(token), evaluate_token)


def _score_token(token: Column) -> Column:
    """Run the randomness tests, adding the token's log2 `length_class` and the grid `level` of its p-value."""

    def add_bins(result: Column) -> Column:
        level = least(floor(-_GRID_RESOLUTION * log10(result.p_value)), lit(_MAX_LEVEL))
        length_class = floor(log2(length(token) / MIN_TOKEN_LENGTH))
        return result.withField("length_class", length_class).withField("level", level)

    return bind(run_randomness_tests(token), add_bins)


def benjamini_hochberg_level(counts: dict[int, int], rate: float) -> int | None:
    """Apply Benjamini-Hochberg to counts by grid level and return the lowest level that clears a token, or None."""
    levels = range(_MAX_LEVEL, -1, -1)
    discoveries = accumulate(counts.get(level, 0) for level in levels)
    total = sum(counts.values())
    significant_levels = [
        level
        for level, count in zip(levels, discoveries)
        if 10 ** (-level / _GRID_RESOLUTION) <= rate * count / total
    ]
    return min(significant_levels, default=None)


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets, clearing tokens whose p-value level meets the threshold for their encoding and length class."""

    rate: float
    levels: dict[tuple[str, int], int | None]

    @classmethod
    def fit(cls, docs: DataFrame, rate: float = 0.02) -> "SecretScanner":
        """Fit the threshold levels to the p-values of all tokens in the corpus.

        `rate` is the false discovery rate for the shortest length class. Test power increases with length, so the
        rate drops tenfold with each class. It is approximate, as the tests are approximate and not fully independent.
        """
        tokens = docs.select(
            explode(regexp_extract_all(documents.text(), lit(_TOKEN_PATTERN), 0)).alias(
                "token"
            )
        )
        results = tokens.select(
            inline(array_compact(array(_score_token(col("token")))))
        )
        counts = defaultdict(dict)
        for row in (
            results.groupBy("encoding", "length_class", "level").count().collect()
        ):
            counts[row.encoding, row.length_class][row.level] = row["count"]
        return cls(
            rate,
            {
                group: benjamini_hochberg_level(level_counts, rate / 10 ** group[1])
                for group, level_counts in counts.items()
            },
        )

    def _is_cleared(self, result: Column) -> Column:
        """Check whether a token is non-random. Groups not seen during fitting get no multiple-testing correction."""
        fitted_levels = {
            f"{name} {length_class}": level or _MAX_LEVEL + 1
            for (name, length_class), level in self.levels.items()
        }
        levels = create_map(*map(lit, chain.from_iterable(fitted_levels.items()))).cast(
            "map<string, int>"
        )
        uncorrected_level = _GRID_RESOLUTION * (
            result.length_class - math.log10(self.rate)
        )
        return result.level >= nvl(
            levels[concat_ws(" ", result.encoding, result.length_class)],
            uncorrected_level,
        )

    def _spans(self, text: Column) -> Column:
        def flag_if_random(span: Column) -> Column:
            return bind(
                _score_token(span.value),
                lambda result: when(
                    ~self._is_cleared(result),
                    make_finding(span, lit(False), result.p_value),
                ),
            )

        assignments = when(
            text.contains("=") | text.contains(":"),
            matches(text, "assign", f"{_KEYWORD_PATTERN}{_VALUE_CHAR_PATTERN}++"),
        )
        long_assignments = F.filter(
            assignments,
            lambda span: span.value.rlike(
                f"^{_KEYWORD_PATTERN}{_VALUE_CHAR_PATTERN}{{12}}"
            ),
        )
        base_spans = concat_arrays(
            [
                long_assignments,
                matches(text, "access", _ACCESS_KEY_PATTERN),
                matches(text, "hex", _HEX_PATTERN),
            ]
        )
        findings = [
            transform(
                base_spans,
                lambda span: make_finding(span, lit(True), lit(None).cast("double")),
            ),
            array_compact(
                transform(matches(text, "random", _TOKEN_PATTERN), flag_if_random)
            ),
        ]
        return sort_and_prune_findings(concat_arrays(findings), KINDS)

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Add a sorted `spans` column of detected secrets, each with `start`, `end`, `kind`, `base` and `score`.

        An assignment span covers both keyword and value. A `random` span uses its p-value as the score and is dropped
        if an earlier span contains it. Spans with the same start are ordered by `KINDS`. Each row's full text is
        scanned independently, and a null or empty text has no spans. No shuffle is required. Any existing `spans`
        column is overwritten.
        """
        return docs.withColumn("spans", bind(documents.text(), self._spans))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each secret in `text` with a `<KIND>` placeholder. Nulls and texts without secrets are unchanged."""
        findings = bind(documents.text(), self._spans)
        return docs.withColumn(
            "text", bind(findings, lambda spans: redact_spans(col("text"), spans))
        )
