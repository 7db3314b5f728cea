"""Candidate PII span generation and feature extraction, implemented entirely in Spark SQL.

The patterns use possessive quantifiers and match only at the start of a character run, so very long runs of letters or
digits take linear time and cannot overflow the stack.
"""

from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    flatten,
    forall,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from claimloom.llm.expressions import bind, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone")
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 12
# Cap on count features; the decision trees do not need to distinguish larger values.
MAX_FEATURE_VALUE = 40


class CandidateGenerator(NamedTuple):
    """A regex that finds candidate spans of one PII kind. Strict matches only need to pass that kind's validation."""

    kind: str
    pattern: str
    strict: bool = False


_LOCAL_PART_CHAR = r"[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[({](?:at|AT|@)[\])}] ?| (?:at|AT|@) |@)"
_DOT = r"(?: ?[\[({](?:dot|DOT|\.)[\])}] ?| (?:dot|DOT) |\.)"
_CARD_LAYOUTS = (
    r"[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{5}"
)
_DATE_LAYOUTS = r"(?:19|20)[0-9]{2}[ ./-]|[0-3][0-9][./-][0-3][0-9][./-](?:19|20)?[0-9]{2}(?![./-]?[0-9])"
_COUNTRY_CODE = r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?"

# Generators keyed by a prefilter pattern that all their matches contain. They are skipped for texts without it.
GENERATORS = {
    r"@": [
        CandidateGenerator(
            "email",
            rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            strict=True,
        )
    ],
    r"\.[^\s]|dot|DOT": [
        CandidateGenerator(
            "email",
            rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        )
    ],
    r":": [
        CandidateGenerator(
            "ip", r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+"
        )
    ],
    r"[0-9]": [
        CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", strict=True),
        CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", strict=True),
        CandidateGenerator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", strict=True),
        CandidateGenerator(
            "ip", rf"(?<![0-9])[0-9]{{1,3}}+(?:{_DOT}[0-9]{{1,3}}+){{3}}"
        ),
        CandidateGenerator("card", rf"(?<![0-9])(?:{_CARD_LAYOUTS})(?![0-9])"),
        CandidateGenerator(
            "phone",
            _COUNTRY_CODE
            + r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        ),
        CandidateGenerator(
            "phone",
            _COUNTRY_CODE
            + r"(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]{2,4}){2,4}(?![0-9]|\.[0-9])",
        ),
    ],
}


def _context_pattern(keywords: str) -> str:
    """Build a regex that matches any of the keywords with at most three words between it and the span."""
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords.split())})(?!\p{{L}})(?:\P{{L}}++\p{{L}}++){{0,3}}\P{{L}}*+\z"


# Each feature counts the matches of a pattern in the span (`value`), or in the text `before` or `after` it.
FEATURES = {
    "digits": ("value", r"[0-9]"),
    "letters": ("value", r"[A-Za-z]"),
    "digit_groups": ("value", r"[0-9]+"),
    "groups_of_two": ("value", r"(?<![0-9])[0-9]{2}(?![0-9])"),
    "groups_of_three": ("value", r"(?<![0-9])[0-9]{3}(?![0-9])"),
    "groups_of_four": ("value", r"(?<![0-9])[0-9]{4}(?![0-9])"),
    "spaces": ("value", r" "),
    "dots": ("value", r"\."),
    "dashes": ("value", r"-"),
    "colons": ("value", r":"),
    "double_colons": ("value", r"::"),
    "brackets": ("value", r"[\[({]"),
    "leading_plus": ("value", r"\A\+"),
    "leading_zero": ("value", r"\A\(?0"),
    "at_signs": ("value", r"@"),
    "bracketed_ats": ("value", r"(?i)[\[({](?:at|@)[\])}]"),
    "spelled_dots": ("value", r"(?i)\bdot\b"),
    "common_domain": ("value", r"(?i)\b(?:com|org|net|edu|gov|info|io|de|fr|es|uk)\z"),
    "like_a_date": ("value", rf"\A(?:{_DATE_LAYOUTS})"),
    "mail_cue": (
        "before",
        _context_pattern("email mail write contact reach reply courriel correo"),
    ),
    "network_cue": (
        "before",
        _context_pattern("ip ipv6 address host client server login connected"),
    ),
    "card_cue": (
        "before",
        _context_pattern(
            "card visa mastercard amex credit debit karte kreditkarte carte tarjeta"
        ),
    ),
    "phone_cue": (
        "before",
        _context_pattern(
            "phone tel telephone call mobile cell fax whatsapp telefon téléphone teléfono"
        ),
    ),
    "reference_cue": (
        "before",
        _context_pattern(
            "order invoice isbn serial tracking version build part sku ticket doi barcode"
        ),
    ),
    "glued_before": ("before", r"(?:[\p{L}\p{N}_/]|[\p{L}\p{N}]-|[0-9][.,])\z"),
    "glued_after": ("after", r"\A(?:[\p{L}\p{N}_/]|-[\p{L}\p{N}]|[.,:][0-9])"),
    "unit_after": (
        "after",
        r"(?i)\A ?(?:€|(?:eur|usd|gbp|km|kg|bytes|people|views|units)\b)",
    ),
}


def generate_candidates(text: Column) -> Column:
    """Return all candidate spans in a non-null text. Spans from different generators may overlap.

    Each candidate has `kind` (an index into `PII_KINDS`), `strict`, `value`, the `before` and `after` context, `start`
    and `end` in code points, and `byte_start` and `byte_end`. Strict matches that fail validation are dropped.
    """

    def run_generators(text: Column) -> Column:
        matches_by_prefilter = (
            when(
                text.rlike(prefilter),
                array(*(_find_matches(text, generator) for generator in generators)),
            )
            for prefilter, generators in GENERATORS.items()
        )
        return array_compact(flatten(array_compact(array(*matches_by_prefilter))))

    candidates = flatten(transform(bind(text, run_generators), _compute_match_offsets))
    return F.filter(
        candidates, lambda candidate: ~candidate["strict"] | _passes_check(candidate)
    )


def extract_features(candidate: Column) -> Column:
    """Build the feature vector: kind, length, validation flag and `FEATURES` counts, capped at `MAX_FEATURE_VALUE`."""
    counts = (
        regexp_count(candidate[field], lit(pattern))
        for field, pattern in FEATURES.values()
    )
    values = array(
        candidate["kind"],
        length(candidate["value"]),
        _passes_check(candidate).cast("int"),
        *counts,
    )
    return transform(values, lambda value: least(value, lit(MAX_FEATURE_VALUE)))


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return a generator's matches and the gaps around them, or null if nothing matches."""
    metadata = lit(PII_KINDS.index(generator.kind)).alias("kind"), lit(
        generator.strict
    ).alias("strict")
    gaps = split(text, generator.pattern).alias("gaps")
    matches = regexp_extract_all(text, lit(generator.pattern), 0)
    return bind(
        matches,
        lambda values: when(
            size(values) > 0, struct(*metadata, values.alias("values"), gaps)
        ),
    )


def _compute_match_offsets(found: Column) -> Column:
    """Convert matches to candidate structs, deriving offsets from the cumulative lengths of gaps and matches."""
    values, gaps = found["values"], found["gaps"]

    def compute_end_offsets(length_fn) -> Column:
        return prefix_scan(
            transform(
                values, lambda value, index: length_fn(gaps[index]) + length_fn(value)
            ),
            add,
        )

    def build_candidate(end: Column, index: Column) -> Column:
        fields = {
            "kind": found["kind"],
            "strict": found["strict"],
            "value": values[index],
            "before": substring(gaps[index], -CONTEXT_BEFORE, CONTEXT_BEFORE),
            "after": substring(gaps[index + 1], 1, CONTEXT_AFTER),
            "start": end[0] - length(values[index]),
            "end": end[0],
            "byte_start": end[1] - octet_length(values[index]),
            "byte_end": end[1],
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    end_offsets = zip_with(
        compute_end_offsets(length),
        compute_end_offsets(octet_length),
        lambda char_end, byte_end: array(char_end, byte_end),
    )
    return transform(end_offsets, build_candidate)


def _passes_check(candidate: Column) -> Column:
    """Validate a candidate: IPs need octets up to 255, cards 12-19 digits passing Luhn, and phones 9-15 digits."""
    value = candidate["value"]
    kind = lit(list(PII_KINDS))[candidate["kind"]]
    digit_count = regexp_count(value, lit("[0-9]"))
    has_valid_octets = forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )
    return (
        when(kind == "ip", has_valid_octets)
        .when(kind == "card", digit_count.between(12, 19) & _passes_luhn(value))
        .when(kind == "phone", digit_count.between(9, 15))
        .otherwise(True)
    )


def _passes_luhn(value: Column) -> Column:
    digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0)).cast("array<int>")
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        digits,
        lambda digit, index: when(index % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
