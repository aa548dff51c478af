"""Detect personal data (PII) with weak supervision, using only built-in Spark functions.

High-recall regexes generate candidate spans, and three families of labeling functions (format,
gazetteer, context) vote on each. Spark counts the vote patterns across the corpus, and
expectation-maximization estimates each labeling function's accuracy from those counts. The
resulting probabilistic labels train a logistic regression span classifier, which is applied as a
Spark SQL expression. Well-formed email addresses, IP addresses, card numbers and international
phone numbers are always reported, regardless of the classifier's prediction.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from wavemart.functions.sql import is_in, literal
from wavemart.llm.label_model import estimate_reliabilities
from wavemart.llm.logistic import fit_logistic
from wavemart.llm.spans import (
    Rule,
    case_by_kind,
    find_matches,
    matches,
    group_spans_by_document,
)
from wavemart.llm.tables import ROW_KEY, TEXT, store
from wavemart.operators.bounded import collect_bounded

# Prior probability that a candidate is personal data.
BASE_RATE = 0.2

# Gazetteers: common given names, street suffixes, top-level domains and organization keywords.
GIVEN_NAMES = """
    Alice Ana Andrew Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emily
    Emma Francisco Hans James Jane Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen
    Klaus Laura Linda Luis Manuel Maria María Marie Mark Mary Michael Michel Mohammed Nathalie
    Olivia Patricia Paul Pedro Peter Petra Pierre Richard Robert Sabine Sarah Sophie Susan Thomas
    Ursula William Wolfgang
""".split()
STREET_WORDS = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Road Rd Square Street".split()
)
DOMAIN_ENDINGS = "br ca ch com de edu es eu fr gov io it net nl org uk".split()
ORGANIZATION_WORDS = """
    Bank College Commons Company Corporation Foundation General Hospital Inc Institute Licence
    License Ltd Museum National Public School Software United University
""".split()

_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_CAPITALIZED_WORD = r"\p{Lu}\p{Ll}{1,30}+"
_OCTET = "0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"
_LUHN = (
    f"aggregate(transform(split(reverse({_DIGITS}), ''), (digit, place) -> "
    "IF(place % 2 = 0, INT(digit), INT(translate(digit, '0123456789', '0246813579')))), "
    "0, (total, term) -> total + term) % 10 = 0"
)
_IBAN_CHARACTERS = (
    "split(replace(concat(substring(value, 5), left(value, 4)), ' '), '')"
)
_MOD_97 = (
    f"aggregate(transform({_IBAN_CHARACTERS}, symbol -> INT(conv(symbol, 36, 10))), 0, "
    "(rest, term) -> (rest * IF(term < 10, 10, 100) + term) % 97) = 1"
)

# Possessive quantifiers and lookbehinds keep matching linear-time and avoid JVM stack overflows.
# They produce the same matches as the unoptimized patterns.
HIGH_CONFIDENCE_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        matches(rf"^{_OCTET}(\.{_OCTET}){{3}}$"),
    ),
    Rule(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){13,}+",
        f"IF(length({_DIGITS}) <= 19, {_LUHN}, FALSE)",
    ),
    Rule(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 10 AND 15"
    ),
)

# For these rules, strict format validation counts as one vote rather than a hard filter.
CANDIDATE_RULES = (
    Rule(
        "local_phone",
        r"(?<![0-9])(?:\([0-9]{2,4}\) ?|[0-9]{3,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        matches(r"^(\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}$"),
    ),
    Rule(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        matches(r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"),
    ),
    Rule(
        "iban",
        r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        _MOD_97,
    ),
    Rule(
        "birth_date",
        r"(?<![0-9])(?:[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])",
        "NULL",
    ),
    Rule(
        "address", rf"(?<![0-9.-])[0-9]{{1,5}}(?: {_CAPITALIZED_WORD}){{2,4}}", "NULL"
    ),
    Rule(
        "spelt_email",
        r"(?<![\w.])[\w.]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,64}+"
        r"(?:(?:\.| ?[\[(]dot[\])] ?)\w{1,64}+)++",
    ),
    # Match the last two words of a capitalized sequence, so "Dear Ada Byron" yields "Ada Byron".
    Rule(
        "name",
        rf"(?<!\p{{L}}){_CAPITALIZED_WORD} {_CAPITALIZED_WORD}(?!\p{{L}}| {_CAPITALIZED_WORD})",
        "NULL",
    ),
)
HIGH_CONFIDENCE_KINDS = tuple(rule.kind for rule in HIGH_CONFIDENCE_RULES)
KINDS = HIGH_CONFIDENCE_KINDS + tuple(rule.kind for rule in CANDIDATE_RULES)


def _any_of(words) -> str:
    return f"(?:{'|'.join(words)})"


def _preceded_by(cues: str) -> str:
    """Build a SQL predicate that checks for any cue in the three words before the span."""
    return matches(rf"(?iU)\b{_any_of(cues.split())}\W+(?:\w+\W+){{0,2}}$", "before")


_PHONE_CUE = _preceded_by(
    "call cell fax mobile phone tel telefon telephone téléphone teléfono"
)
_MAIL_CUE = _preceded_by("contact email mail write courriel correo")
_DOMAIN = matches(rf"(?i)\W{_any_of(DOMAIN_ENDINGS)}$")
_CUES_BY_KIND = {
    "email": _MAIL_CUE,
    "spelt_email": _MAIL_CUE,
    "ip": _preceded_by("address client host ip login"),
    "card": _preceded_by("amex card carte karte mastercard tarjeta visa"),
    "phone": _PHONE_CUE,
    "local_phone": _PHONE_CUE,
    "national_id": _preceded_by("id security ssn taxpayer"),
    "iban": _preceded_by("account compte cuenta iban konto"),
    "birth_date": _preceded_by(
        "birth birthday born dob geboren nacido nacida naissance"
    ),
    "address": _preceded_by("address adresse dirección lives living resides"),
    "name": _preceded_by(
        "dear dr herr frau madame monsieur mr mrs ms name named señor señora"
    ),
}
_KNOWN_VALUE_CHECKS = {
    "email": _DOMAIN,
    "spelt_email": _DOMAIN,
    "card": matches("^(4|5[1-5]|2[2-7]|3[47]|6011)"),
    "address": matches(rf" {_any_of(STREET_WORDS)}\b"),
    "name": is_in("substring_index(value, ' ', 1)", GIVEN_NAMES),
}
_IS_PLACEHOLDER = matches(r"^(\S+) \1$|^\D*([0-9])(?:\D*+\2)++$")
_TECHNICAL_CUE = _preceded_by(
    "build invoice isbn order release revision serial sku version"
)

# Each labeling function votes 1 (personal data), -1 (not personal data) or 0 (abstain).
LABELERS = {
    "strict_form": "CASE WHEN is_valid THEN 1 WHEN NOT is_valid THEN -1 ELSE 0 END",
    "filler_form": f"-INT({_IS_PLACEHOLDER})",
    "gazetteer": f"INT({case_by_kind(_KNOWN_VALUE_CHECKS)})",
    "organisation": f"-INT({matches(rf'\b{_any_of(ORGANIZATION_WORDS)}\b')})",
    "cue": f"INT({case_by_kind(_CUES_BY_KIND)})",
    "possessive": f"INT({_preceded_by('her his my our their your')})",
    "technical": f"-INT({_TECHNICAL_CUE})",
}

# Binary features the classifier uses in addition to the votes and the span kind.
FEATURES = {
    "is_long": "INT(length(value) > 24)",
    "opens_sentence": f"INT({matches(r'(^|[.!?\n])\s*$', 'before')})",
    "closes_phrase": f"INT({matches(r'^([,.;:!?\n]|$)', 'after')})",
}

_MAX_PATTERNS = len(KINDS) * 3 * 2 ** (len(LABELERS) - 1 + len(FEATURES))


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeling function accuracies and span classifier weights."""

    reliabilities: dict[str, float]
    weights: dict[str, float]
    kind_offsets: dict[str, float]

    def margin(self) -> str:
        """Return a SQL expression for the log-odds that a candidate is personal data."""
        offsets = {kind: literal(offset) for kind, offset in self.kind_offsets.items()}
        terms = [f"{literal(weight)} * {name}" for name, weight in self.weights.items()]
        return " + ".join([case_by_kind(offsets, "NULL"), *terms])


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return ``doc_id`` and the personal data ``spans`` for each document.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points.
    Candidate spans contained in a high-confidence span are dropped. If no ``model`` is given, one
    is trained on ``docs``.

    Every row is returned regardless of its id, and null text has no spans. Duplicate rows get the
    same spans, and empty input produces empty output.
    """
    candidates = label_candidates(docs)
    model = model or train_span_model(candidates)
    is_high_confidence = is_in("kind", HIGH_CONFIDENCE_KINDS)
    accepted_spans = candidates.filter(
        f"IF({is_high_confidence}, strict_form = 1, {model.margin()} > 0)"
    )
    max_end_expr = f"max(IF({is_high_confidence}, end, 0)) OVER (PARTITION BY row_key ORDER BY start) AS reach"
    deduplicated_spans = accepted_spans.selectExpr("*", max_end_expr).filter(
        f"{is_high_confidence} OR end > reach"
    )
    return group_spans_by_document(docs, deduplicated_spans, KINDS)


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return all candidate spans with their votes and features, excluding the matched text."""
    texts = docs.selectExpr(ROW_KEY, TEXT).selectExpr(
        "*", f"{matches('[0-9]', 'text')} AS numeric"
    )
    prefilters = dict.fromkeys(KINDS, "numeric") | {
        "email": "contains(text, '@')",
        "spelt_email": "contains(text, 'at]') OR contains(text, 'at)')",
        "name": "TRUE",
    }
    candidates = find_matches(
        texts, HIGH_CONFIDENCE_RULES + CANDIDATE_RULES, prefilters
    )
    columns = (f"{expr} AS {name}" for name, expr in (LABELERS | FEATURES).items())
    return store(
        candidates.selectExpr("row_key", "kind", "start", "end", *columns), "candidates"
    )


def train_span_model(candidates: DataFrame) -> SpanModel:
    """Fit the label model and the classifier to the counts of all distinct vote patterns."""
    feature_names = [*LABELERS, *FEATURES]
    pattern_counts = candidates.groupBy("kind", *feature_names).count()
    patterns = sorted(
        collect_bounded(pattern_counts, _MAX_PATTERNS, "patterns of votes")
    )
    features = np.array([row[1:-1] for row in patterns], float).reshape(
        -1, len(feature_names)
    )
    kinds_one_hot = np.array(
        [[row.kind == kind for kind in KINDS] for row in patterns], float
    )
    counts = np.array([row["count"] for row in patterns], float)
    accuracies, soft_labels = estimate_reliabilities(
        features[:, : len(LABELERS)], counts, BASE_RATE
    )

    priors = np.array([*accuracies, *[0.5] * len(FEATURES), *[BASE_RATE] * len(KINDS)])
    design_matrix = np.hstack([features, kinds_one_hot.reshape(-1, len(KINDS))])
    weights = fit_logistic(
        design_matrix, soft_labels, counts, np.log(priors / (1 - priors)), pull=1.0
    ).tolist()
    return SpanModel(
        dict(zip(LABELERS, accuracies.tolist())),
        dict(zip(feature_names, weights)),
        dict(zip(KINDS, weights[len(feature_names) :])),
    )
