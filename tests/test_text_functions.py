"""Test JSON and column list parsing. The malformed inputs are synthetic test data."""

import json
import random
from datetime import datetime

from pyspark.sql import functions as F

from stepgate.functions import json_values
from stepgate.functions.column_lists import parse_column_list
from stepgate.operators.payloads import parse_payloads
from tests.support import to_multiset, frame

VALID_JSON = [
    '{"a":1,"a":"last","b":[1,"2",null],"c":1e2,"d":null,"e":{"k":1,"k":2},"f":-0,"g":true}',
    ' \t{"é\\u00e9 \\"q\\"":"\\\\","":"","last":"yes","items":[],"corrupt":1,"s":"s"}\r\n',
    '{"big":99999999999999999999,"huge":1e400,"tiny":-2.5E-3,"text":"12","long":"'
    + 'ab\\"' * 20_000
    + '"}',
    "{}",
]
EDGE_CASE_JSON = [
    None,
    "",
    "null",
    "[{}]",
    '{"a":1}]}',
    '{"a":1},{"last":"yes"}]}',
    '{"a":1},{"b":2}',
    '{"a":1}],"items":[{}',
    '{},{"',
    '{"a":[1',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":1,}',
    '{"a":"tab\t"}',
    '{"a":"\\q"}',
    '{"a":1} ',
    '{"a":1}//',
]


def reference_json_members(text):
    def reject_constant(name):
        raise ValueError(name)

    try:
        parsed = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    return {
        name: (
            json_types.get(type(value), "number"),
            value if isinstance(value, str) else None,
            float(value) if type(value) in (int, float) else None,
            value if type(value) is int and -(2**63) <= value < 2**63 else None,
        )
        for name, value in parsed.items()
    }


def test_json_members_match_strict_parser_on_fuzzed_input(spark):
    rng = random.Random(3)
    texts = VALID_JSON + EDGE_CASE_JSON
    for _ in range(3000):
        text = rng.choice(VALID_JSON[:2])
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ 1.es'])
                + text[pos + rng.randint(0, 2) :]
            )
        texts.append(text)

    def describe_member(member):
        extractors = (
            json_values.json_type,
            json_values.as_string,
            json_values.as_number,
            json_values.as_integer,
        )
        return F.struct(
            member["name"], *(extract(member["value"]) for extract in extractors)
        )

    df = frame(spark, "text STRING", [(text,) for text in texts])
    members = F.transform(
        json_values.extract_all_members(F.col("text")), describe_member
    )
    for text, all_members, selected_members in df.select(
        "text", members, json_values.extract_members(F.col("text"), ["a"])
    ).collect():
        expected = reference_json_members(text)
        assert (
            None
            if all_members is None
            else {member[0]: tuple(member[1:]) for member in all_members}
        ) == expected, text
        assert (selected_members is None) == (expected is None), text


def test_payload_members_are_not_type_coerced(spark):
    cases = {
        '{"n": 1, "at": "2025-03-09T02:30:00", "n": 2}': (
            2,
            datetime(2025, 3, 9, 2, 30),
            "ok",
        ),
        '{"n": 1, "n": null}': (None, None, "incomplete"),
        '{"N": 1, "x": {"n": 1}}': (None, None, "incomplete"),
        '{"n": 1.0, "at": "2025-02-29T00:00:00"}': (None, None, "incomplete"),
        '{"n": "1", "at": "2025-01-01T24:00:00"}': (None, None, "incomplete"),
        '{"n": 9223372036854775808, "at": "2025-01-01T00:00:60"}': (
            None,
            None,
            "incomplete",
        ),
        '{"n": -9223372036854775808, "at": "2025-01-01T00:00:00\\n"}': (
            -(2**63),
            None,
            "ok",
        ),
        '{"n": 1, "at": "0000-01-01T00:00:00"}': (1, None, "ok"),
        '{"n": 1} {"n": 2}': (None, None, "malformed"),
    }
    df = frame(spark, "p STRING", [(payload,) for payload in cases])
    parsed_df = parse_payloads(df, "p", "n BIGINT NOT NULL, at TIMESTAMP_NTZ")
    assert to_multiset(parsed_df) == to_multiset(
        [(payload, *expected) for payload, expected in cases.items()]
    )


def test_column_lists_split_only_on_top_level_commas(spark):
    nested_type = "map<string, array<struct<a: decimal(9,2) COMMENT '>,'>>>"
    cases = {
        f"a {nested_type} not  null,`b``, c`INT": [
            ("a", nested_type, True, None),
            ("b`, c", "INT", False, None),
        ],
        "n DECIMAL(1,0) COMMENT 'x > 0) NOT NULL'": [
            ("n", "DECIMAL(1,0)", False, "x > 0) NOT NULL")
        ],
        "\n comment STRING comment'it\\'s' ": [("comment", "STRING", False, "it\\'s")],
        "wait INTERVAL DAY TO SECOND": [
            ("wait", "INTERVAL DAY TO SECOND", False, None)
        ],
        **dict.fromkeys(
            [
                " ",
                "a",
                "a NOT NULL",
                "a COMMENT 'x'",
                "a INT,",
                ",a INT",
                "a INT,,b INT",
                None,
            ]
        ),
        **dict.fromkeys(
            [
                "a ARRAY<INT",
                "a INT)",
                "a ARRAY<INT)",
                "`a INT",
                "a INT COMMENT 'x",
                "a INT COMMENT",
            ]
        ),
    }
    parsed_df = frame(spark, "text STRING", [(text,) for text in cases]).select(
        "text", parse_column_list(F.col("text"))
    )
    assert to_multiset(parsed_df) == to_multiset(cases.items())
