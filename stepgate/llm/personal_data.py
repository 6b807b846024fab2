"""PII detection and masking using regex matching, checksum validation and context-based scoring.

All processing is row-local and uses built-in Spark functions. Patterns use possessive quantifiers
and are anchored to the start of a run of matching characters, so no input can cause catastrophic
backtracking or a stack overflow. They match the same text as their unoptimized equivalents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepgate.functions.columns import let
from stepgate.llm.documents import text
from stepgate.llm.expressions import positions, prefix_scan, prefix_sums

CONTEXT_BEFORE = 40
CONTEXT_AFTER = 16
CONTEXT_WEIGHT = 0.35

_SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
# Context keywords indicating that a number is a non-personal identifier or dummy data.
_IMPERSONAL = (
    "order|invoice|serial|sku|isbn|version|build|tracking|example|sample|dummy"
)


class Detector(NamedTuple):
    """Detection rules for one kind of PII.

    Candidates are the leftmost non-overlapping matches of `pattern`, and those that fail `confirm` are
    dropped. The base `score` is raised by a nearby `context` keyword and lowered by a nearby
    `_IMPERSONAL` keyword. If `certain` is set, matches are reported regardless of score. `clue` is a
    cheap prefilter pattern that occurs in every match; texts without it are skipped.
    """

    kind: str
    clue: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    certain: bool = False


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    def weight_digit(character: Column, index_from_right: Column) -> Column:
        digit = F.ascii(character) - ord("0")
        return (
            F.when(index_from_right % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    def is_valid(digits: Column) -> Column:
        total = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(match), is_valid)


def _passes_mod_97(match: Column) -> Column:
    """Validate an IBAN: move the first four characters to the end, map A-Z to 10-35, and check that mod 97 is 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    def is_valid(iban: Column) -> Column:
        rotated = F.split(
            F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), ""
        )
        return F.length(iban).between(15, 34) & (
            F.aggregate(rotated, F.lit(0), update_remainder) == 1
        )

    return let(F.replace(match, F.lit(" ")), is_valid)


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _always_true(match: Column) -> Column:
    return F.lit(True)


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_PHONE_WORDS = "phone|telephone|tel|mobile|cell|call|fax"
# Country codes by IBAN length, from the ISO 13616 registry.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}
_IBAN_FORMS = [
    f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES.items()
]
_IBAN_FORMS += ["[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"]

DETECTORS = (
    Detector(
        "email",
        "@",
        rf"(?:(?<!{_LOCAL_PART})|\G){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_true,
        0.85,
        "e-?mail|contact|write|reach",
        certain=True,
    ),
    Detector(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        0.6,
        "ip|host|address",
        certain=True,
    ),
    Detector(
        "card",
        "[0-9]",
        "[0-9](?:[ -]?[0-9]){12,}+",
        _passes_luhn,
        0.7,
        "card|credit|debit|visa|mastercard|amex",
        certain=True,
    ),
    Detector(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        0.65,
        _PHONE_WORDS,
        certain=True,
    ),
    Detector(
        "iban",
        "[A-Z][0-9]",
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join(_IBAN_FORMS)})\b",
        _passes_mod_97,
        0.85,
        "iban|account|bank|transfer",
    ),
    Detector(
        "ssn",
        "-[0-9]",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_valid_ssn,
        0.4,
        "ssn|social security",
    ),
    Detector(
        "local_phone",
        "[0-9]",
        r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _always_true,
        0.4,
        _PHONE_WORDS,
    ),
    Detector(
        "secret",
        "[0-9]",
        "(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+",
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        0.3,
        "token|secret|key|apikey|password|passwd|bearer",
    ),
)


def find_personal_data(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, min_score: float = 0.5
) -> DataFrame:
    """Add `pii_spans`: the `kind`, `start`, `end` and `score` of each match, ordered by detector and then by start.

    Offsets are in code points, and the end is exclusive. Spans of different kinds may overlap. Null
    and empty texts have no spans. Each text is scanned independently and in full, in linear time,
    so duplicate rows get the same result. Empty input returns an empty DataFrame.
    """
    spans = let(
        text(),
        lambda content: F.concat(
            *(_find_spans(content, detector, min_score) for detector in detectors)
        ),
    )
    return docs.withColumn("pii_spans", spans)


def mask_personal_data(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, min_score: float = 0.5
) -> DataFrame:
    """Replace each PII match in `text` with a placeholder such as `[EMAIL]`, and add the original text's `pii_spans`.

    Overlapping spans merge into one placeholder, named after the first span's kind. A null text stays null.
    """

    def replace_spans(characters: Column, spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.transform(positions(start, end), lambda i: characters[i]), ""
            )

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), placeholder),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.array_max(max_ends), F.size(characters)),
        )

    def mask(pii_spans: Column) -> Column:
        fields = ("start", "end", "kind")
        sorted_spans = F.sort_array(
            F.transform(
                pii_spans, lambda x: F.struct(*(x[name].alias(name) for name in fields))
            )
        )
        masked = let(
            sorted_spans,
            lambda spans: let(
                prefix_scan(spans["end"], F.greatest),
                lambda max_ends: let(
                    F.split(text(), ""),
                    lambda characters: replace_spans(characters, spans, max_ends),
                ),
            ),
        )
        return F.when(F.size(pii_spans) > 0, masked).otherwise(F.col("text"))

    return find_personal_data(docs, detectors, min_score).withColumn(
        "text", let(F.col("pii_spans"), mask)
    )


def _find_spans(content: Column, detector: Detector, min_score: float) -> Column:
    """Return one detector's spans, deriving context and offsets from the text segments around its matches."""

    def score_matches(matches: Column, segments: Column, ends: Column) -> Column:
        def build_span(i: Column) -> Column:
            before = F.right(segments[i], F.lit(CONTEXT_BEFORE))
            after = F.left(segments[i + 1], F.lit(CONTEXT_AFTER))
            context = F.concat_ws(" ", before, after)
            boost, penalty = (
                context.rlike(rf"(?i)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")
                for keywords in (detector.context, _IMPERSONAL)
            )
            score = F.greatest(
                F.lit(0.0),
                F.least(
                    F.lit(1.0), detector.score + CONTEXT_WEIGHT * (boost - penalty)
                ),
            )
            return F.struct(
                F.lit(detector.kind),
                ends[i] - F.length(matches[i]),
                ends[i],
                F.round(score, 6),
            )

        valid_indices = F.filter(
            positions(0, F.size(matches)), lambda i: detector.confirm(matches[i])
        )
        spans = F.transform(valid_indices, build_span).cast(_SPANS)
        return (
            spans
            if detector.certain
            else F.filter(spans, lambda x: x["score"] >= min_score)
        )

    def locate_matches(matches: Column) -> Column:
        def score_with_offsets(segments: Column) -> Column:
            lengths = F.transform(
                matches, lambda match, i: F.length(segments[i]) + F.length(match)
            )
            return let(
                prefix_sums(lengths),
                lambda ends: score_matches(matches, segments, ends),
            )

        return F.when(
            F.size(matches) > 0,
            let(F.split(content, detector.pattern), score_with_offsets),
        )

    spans = F.when(
        content.rlike(detector.clue),
        let(F.regexp_extract_all(content, F.lit(detector.pattern), 0), locate_matches),
    )
    return F.coalesce(spans, F.array().cast(_SPANS))
