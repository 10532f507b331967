"""Personal data (PII) detection by weak supervision, using only built-in Spark functions.

High-recall patterns generate candidate spans. Regex, gazetteer and context labeling functions vote on each, their
accuracies are estimated from the corpus, and a classifier trained on the result makes the final decision.
Well-formed email addresses, IP addresses, card numbers and international phone numbers are base spans, which
are kept regardless of the classifier's score.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    coalesce,
    inline,
    length,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    reverse,
    split,
    struct,
    transform,
    when,
)

from shelflife.llm import documents
from shelflife.llm.gazetteer import Gazetteer
from shelflife.llm.spans import (
    bind,
    make_finding,
    sort_and_prune_findings,
    concat_arrays,
    matches,
)
from shelflife.llm.weak_supervision import SpanClassifier

BASE_KINDS = ["email", "ip", "card", "phone"]


@dataclass(frozen=True)
class _PiiKindSpec:
    """Candidate regex, preceding context keywords and expected fraction of true positives for one PII kind."""

    pattern: str
    cues: str
    expected_share: float


_EMAIL_CUES = "e?-?mail|contact|write|correo|courriel"
_PHONE_CUES = "(?:tele)?phone|tel|call|mobile|cell|fax|teléfono|téléphone|telefon"

# Possessive quantifiers and lookbehinds don't affect the matches. They keep matching linear and avoid stack overflows.
_KIND_SPECS = {
    "email": _PiiKindSpec(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_CUES,
        0.8,
    ),
    "ip": _PiiKindSpec(
        r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}", "ip|host|client|address|login", 0.5
    ),
    "card": _PiiKindSpec(
        r"[0-9](?:[ -]?[0-9]){11,}+",
        "card|visa|mastercard|amex|tarjeta|carte|kreditkarte",
        0.5,
    ),
    "phone": _PiiKindSpec(r"\+[0-9][ ().0-9-]+[0-9]", _PHONE_CUES, 0.5),
    "local_phone": _PiiKindSpec(
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b", _PHONE_CUES, 0.4
    ),
    "national_id": _PiiKindSpec(
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", "ssn|social security|tax id", 0.4
    ),
    "birth_date": _PiiKindSpec(
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        "born|birth|birthday|dob|nacid[oa]|naissance|geboren",
        0.2,
    ),
    "street_address": _PiiKindSpec(
        r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,3}",
        "address|lives?|living|resides?|ship|deliver|adresse",
        0.3,
    ),
    "spelled_email": _PiiKindSpec(
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        _EMAIL_CUES,
        0.6,
    ),
    "name": _PiiKindSpec(
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Mrs|Mr|Ms|Dr|Contact|Call) \p{Lu}\p{Ll}++(?!\p{L})",
        "mrs?|ms|dr|dear|name|signed|regards|señora?|monsieur|madame|herr|frau",
        0.2,
    ),
}
KINDS = list(_KIND_SPECS)

_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

# Strict formats for the kinds that can be validated with a regex.
_FORMAT_PATTERNS = {
    "email": "@",
    "ip": rf"^(?>{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$",
    "phone": r"^(?:[^0-9]*+[0-9]){9,15}$",
    "local_phone": r"^(?:\([2-9]..\) ?[2-9]..-|[2-9]..([.-])[2-9]..\1)",
    "national_id": r"^(?!000|666|9)...-(?!00)..-(?!0000)",
}

# Major card issuer prefixes, private and local IP ranges, and placeholder numbers.
_CARD_ISSUER_PATTERN = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
_PRIVATE_NETWORK_PATTERN = (
    r"^(?:0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168)\."
)
_PLACEHOLDER_PATTERN = r"(.)\1{6}|12345678"

# Shape and context features that no labeling function covers, as (span field, regex) pairs.
_FEATURE_PATTERNS = [
    ("value", r"^.{0,10}$"),
    ("value", r"^.{20}"),
    ("value", r" "),
    ("value", r"[(-]"),
    ("before", r"(?:^|[.!?] |\n)\z"),
    ("before", r": ?\z"),
    ("before", r"\p{Ll} \z"),
    ("after", r"^(?:[.,;\n]|\z)"),
    ("after", r"^ \p{Lu}"),
]


def _vote(positive: Column | bool, negative: Column | bool = False) -> Column:
    return when(lit(negative), -1).when(lit(positive), 1).otherwise(0)


def _dispatch_by_kind(span: Column, checks: Mapping[str, Column]) -> Column:
    """Return the result of the check for the span's kind, or null if that kind has no check."""
    return coalesce(*(when(span.kind == kind, check) for kind, check in checks.items()))


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span.value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    weighted = transform(
        split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    checksum = aggregate(
        weighted,
        lit(0),
        lambda acc, term: acc + when(term > 9, term - 9).otherwise(term),
    )
    return length(digits).between(12, 19) & (checksum % 10 == 0)


def _is_well_formed(span: Column) -> Column:
    checks = {
        kind: span.value.rlike(pattern) for kind, pattern in _FORMAT_PATTERNS.items()
    }
    return _dispatch_by_kind(
        span, {**checks, "card": bind(_extract_digits(span), _passes_luhn)}
    )


def _matches_word_list(source: Column, pattern: str, words: str) -> Column:
    return array_contains(
        split(lit(words), " "), lower(regexp_substr(source, lit(pattern)))
    )


def _label_by_format(span: Column, _: Gazetteer) -> Column:
    return bind(
        _is_well_formed(span), lambda well_formed: _vote(well_formed, ~well_formed)
    )


def _label_lookalike(span: Column, _: Gazetteer) -> Column:
    is_partial_token = span.before.rlike(r"(?:\w|[0-9][.-])\z") | span.after.rlike(
        r"^(?:\w|[.-][0-9])"
    )
    return _vote(
        False, is_partial_token | _extract_digits(span).rlike(_PLACEHOLDER_PATTERN)
    )


def _label_by_gazetteer_prefix(span: Column, lists: Gazetteer) -> Column:
    def starts_with(words: str) -> Column:
        return _matches_word_list(span.value, r"^\p{L}+", words)

    positive_checks = {
        "name": starts_with(lists.given_names),
        "card": span.value.rlike(_CARD_ISSUER_PATTERN),
    }
    negative_checks = {
        "name": starts_with(lists.openers),
        "ip": span.value.rlike(_PRIVATE_NETWORK_PATTERN),
        **dict.fromkeys(("email", "spelled_email"), starts_with(lists.role_mailboxes)),
    }
    return _vote(
        _dispatch_by_kind(span, positive_checks),
        _dispatch_by_kind(span, negative_checks),
    )


def _label_by_gazetteer_suffix(span: Column, lists: Gazetteer) -> Column:
    def ends_with(words: str) -> Column:
        return _matches_word_list(span.value, r"(?<!\p{L})\p{L}++$", words)

    positive_checks = {
        "name": ends_with(lists.surnames),
        "street_address": ends_with(lists.street_types),
        **dict.fromkeys(("email", "spelled_email"), ends_with(lists.domains)),
    }
    negative_checks = {
        "name": ends_with(f"{lists.institutions} {lists.street_types}"),
        "street_address": ends_with(lists.institutions),
        "email": ends_with(lists.file_types),
    }
    return _vote(
        _dispatch_by_kind(span, positive_checks),
        _dispatch_by_kind(span, negative_checks),
    )


def _label_by_left_context(span: Column, lists: Gazetteer) -> Column:
    cue_checks = {
        kind: span.before.rlike(rf"(?iu)\b(?:{spec.cues})\b(?:\W++\w++){{0,2}}\W*+\z")
        for kind, spec in _KIND_SPECS.items()
    }
    return _vote(
        _dispatch_by_kind(span, cue_checks),
        _matches_word_list(span.before, r"\p{L}++(?=\W*+\z)", lists.impersonal_cues),
    )


def _label_by_right_context(span: Column, lists: Gazetteer) -> Column:
    has_speech_verb, has_unit = (
        _matches_word_list(span.after, r"(?<=^ )\p{L}+", words)
        for words in (lists.speech_verbs, lists.units)
    )
    return _vote((span.kind == "name") & has_speech_verb, has_unit)


LABELING_FUNCTIONS: dict[str, Callable[[Column, Gazetteer], Column]] = {
    "regex_form": _label_by_format,
    "regex_lookalike": _label_lookalike,
    "gazetteer_start": _label_by_gazetteer_prefix,
    "gazetteer_end": _label_by_gazetteer_suffix,
    "context_before": _label_by_left_context,
    "context_after": _label_by_right_context,
}


def _votes(span: Column, lists: Gazetteer) -> Column:
    return array(
        *(labeling_fn(span, lists) for labeling_fn in LABELING_FUNCTIONS.values())
    )


def _extract_span_features(span: Column) -> Column:
    return array(
        *(
            span[field].rlike(pattern).cast("int")
            for field, pattern in _FEATURE_PATTERNS
        )
    )


def _find_candidate_spans(text: Column) -> Column:
    """Return candidate spans of all kinds. Prefilters skip a pattern when the text lacks characters it requires."""

    def match_kinds(*kinds: str) -> Column:
        return concat_arrays(
            matches(text, kind, _KIND_SPECS[kind].pattern) for kind in kinds
        )

    numeric_spans = match_kinds(
        "ip",
        "card",
        "phone",
        "local_phone",
        "national_id",
        "birth_date",
        "street_address",
    )
    return concat_arrays(
        [
            when(text.contains("@"), match_kinds("email")),
            when(
                text.contains("[at]") | text.contains("(at)"),
                match_kinds("spelled_email"),
            ),
            when(text.rlike("^[^0-9]*+[0-9]"), numeric_spans),
            match_kinds("name"),
        ]
    )


@dataclass(frozen=True)
class PersonalDataModel:
    """PII detector combining a gazetteer with a span classifier trained on labeling function votes."""

    lists: Gazetteer
    classifier: SpanClassifier

    @classmethod
    def fit(
        cls, docs: DataFrame, lists: Gazetteer = Gazetteer()
    ) -> "PersonalDataModel":
        """Fit on all candidate spans in the corpus. If there are none, the model keeps its priors."""
        labeled_spans = transform(
            bind(documents.text(), _find_candidate_spans),
            lambda span: struct(
                span.kind.alias("kind"),
                _votes(span, lists).alias("votes"),
                _extract_span_features(span).alias("traits"),
            ),
        )
        priors = {kind: spec.expected_share for kind, spec in _KIND_SPECS.items()}
        return cls(
            lists,
            SpanClassifier.fit(
                docs.select(inline(labeled_spans)),
                priors,
                len(LABELING_FUNCTIONS),
                len(_FEATURE_PATTERNS),
            ),
        )

    @property
    def reliabilities(self) -> dict[str, float]:
        """Estimated accuracy of each labeling function's votes."""
        return dict(zip(LABELING_FUNCTIONS, self.classifier.reliabilities))

    def annotate(self, docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add a `spans` column of sorted PII spans, each with `start`, `end`, `kind`, `base` and `score`.

        A non-base span is included if it has at least one positive vote, its `score` (the classifier's
        probability) is at least `min_probability`, and it is not contained in an earlier span. Ties on `start`
        follow the order of `KINDS`. Each row is scored independently on its full text; null or empty text has no
        spans. No shuffle is required, and any existing `spans` column is overwritten.
        """

        def score_span(span: Column, votes: Column) -> Column:
            is_base = span.kind.isin(BASE_KINDS)
            score = self.classifier.probability(
                span.kind, votes, _extract_span_features(span)
            )
            is_eligible = (
                when(
                    is_base, votes[list(LABELING_FUNCTIONS).index("regex_form")]
                ).otherwise(array_max(votes))
                > 0
            )
            return when(is_eligible, make_finding(span, is_base, score))

        findings = transform(
            bind(documents.text(), _find_candidate_spans),
            lambda span: bind(
                _votes(span, self.lists), lambda votes: score_span(span, votes)
            ),
        )
        accepted = F.filter(
            findings, lambda finding: finding.base | (finding.score >= min_probability)
        )
        return docs.withColumn("spans", sort_and_prune_findings(accepted, KINDS))
