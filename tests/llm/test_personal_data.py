import hashlib
import random
import re

from stepgate.llm import jobs
from stepgate.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.corpus import documents, edge_case_rows, read_table_rows
from tests.support import to_multiset, data_dir

# All numbers, addresses and keys below are synthetic or are published test values.
CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"
KEY = "0123456789abcdef0123456789abcdef"


def luhn(match):
    digits = [int(d) for d in reversed(re.sub("[^0-9]", "", match))]
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: all(int(octet) <= 255 for octet in m.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15,
    ),
}


def base_spans(text):
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]


def has_valid_iban_checksum(match):
    code = match.replace(" ", "")
    return (
        len(code) >= 15
        and int("".join(str(int(character, 36)) for character in code[4:] + code[:4]))
        % 97
        == 1
    )


def extended_spans(text):
    """Yield valid IBAN spans, plus low-confidence matches with a positive keyword and no negative keyword nearby."""
    ibans = re.finditer(r"\b[A-Z]{2}\d\d( ?[A-Z0-9]{4})+( ?[A-Z0-9]{1,3})?\b", text)
    yield from (
        ("iban", *match.span()) for match in ibans if has_valid_iban_checksum(match[0])
    )
    negative_keywords = set(
        "order invoice serial sku isbn version build tracking example sample dummy".split()
    )
    for kind, pattern, positive_keywords in [
        (
            "ssn",
            r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
            "ssn",
        ),
        (
            "local_phone",
            r"(?<![\d+(])(?<!\d[ .-])(\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
            "phone tel call",
        ),
        (
            "secret",
            r"(?a)(?<![\w-])(?=[\w-]*\d)(?=[\w-]*[A-Za-z])[\w-]{24,}",
            "token secret key password bearer",
        ),
    ]:
        for match in re.finditer(pattern, text):
            context_words = set(
                re.findall(
                    r"[^\W\d_]+",
                    f"{text[: match.start()][-40:]} {text[match.end() :][:16]}".lower(),
                )
            )
            if (
                context_words & set(positive_keywords.split())
                and not context_words & negative_keywords
            ):
                yield kind, *match.span()


def detect_pii(spark, *texts):
    rows = (
        find_personal_data(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (span.kind, row.text[span.start : span.end], span.score)
            for span in row.pii_spans
        ]
        for row in rows
    ]


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(4)
    parts = [*"a@.._- +(1😀é\n", "25", "256", "007", "x@y.z", "1.2.3.4", CARD]
    rows = [
        (i, "".join(rng.choices(parts, k=rng.randint(1, 60)))) for i in range(800)
    ] + edge_case_rows()
    rows += [
        (None, "+49 30 1234567 a@b.c_d@e.f 00000000000001.2.3.4 99999999999.1.1.1")
    ]
    actual = find_personal_data(documents(spark, rows)).collect()
    spans = [
        (
            row.doc_id,
            [span[:3] for span in row.pii_spans if span.kind in REFERENCE_PATTERNS],
        )
        for row in actual
    ]
    assert to_multiset(spans) == to_multiset(
        (doc_id, base_spans(text)) for doc_id, text in rows
    )


def test_long_inputs_avoid_overflow_and_catastrophic_backtracking(spark):
    actual = detect_pii(
        spark,
        "1 " * 200_000,
        "a" * 400_000 + " @",
        "a@b" + ".c" * 100_000,
        "a@b.c " * 20_000,
    )
    assert list(map(len, actual)) == [0, 0, 1, 20_000]


def test_cards_and_ibans_require_valid_checksums(spark):
    actual = detect_pii(spark, CARD, CARD[:-1] + "2", f"to {IBAN}.", IBAN[:-1] + "3")
    assert actual == [[("card", CARD, 0.7)], [], [("iban", IBAN, 0.85)], []]


def test_iban_span_uses_country_specific_length(spark):
    short_iban = "BE68 5390 0754 7034"
    actual = detect_pii(
        spark, f"{short_iban} BIC GKCCBEBB", f"{short_iban} {short_iban} 2024"
    )
    assert actual == [[("iban", short_iban, 0.85)], [("iban", short_iban, 0.85)] * 2]


def test_context_keywords_adjust_score(spark):
    actual = detect_pii(
        spark,
        f"Visa {CARD}",
        f"order {CARD}",
        "SSN: 123-45-6789",
        "123-45-6789",
        f"token = {KEY}",
        KEY,
    )
    assert [[(kind, score) for kind, _, score in row] for row in actual] == [
        [("card", 1.0)],
        [("card", 0.35)],
        [("ssn", 0.75)],
        [],
        [("secret", 0.65)],
        [],
    ]


def test_masking_merges_overlaps(spark):
    rows = [
        (1, f"😀 a@b.c, {CARD}!"),
        (2, "x 1.2.3.4@host.org y"),
        (3, "clean"),
        (4, None),
    ]
    masked_df = mask_personal_data(documents(spark, rows)).select("doc_id", "text")
    assert to_multiset(masked_df) == to_multiset(
        [(1, "😀 [EMAIL], [CARD]!"), (2, "x [IP] y"), (3, "clean"), (4, None)]
    )
    assert mask_personal_data(documents(spark, [])).collect() == []


def test_report_matches_reference_patterns(spark):
    expected = []
    for doc_id, text in read_table_rows("documents", "doc_id", "text"):
        spans = base_spans(text)
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        serialized_spans = ",".join(
            "%s:%d:%d" % span for span in [*spans, *extended_spans(text)]
        )
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_PATTERNS
                ),
                digest,
                serialized_spans,
            )
        )
    assert to_multiset(
        jobs.personal_data_report(spark, data_dir("sf0.01")).drop("max_score")
    ) == to_multiset(expected)
