"""Parse DDL column lists using Spark column expressions.

Spark's DDL parser cannot be called per row and fails on the first unknown type. A data dictionary
must show columns as declared, so this module parses them with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepgate.functions.columns import let

STRING_LITERAL = r"'(?:[^'\\]++|\\.|'')*+'"
DOUBLE_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
QUOTED_NAME = r"`(?:[^`]++|``)*+`"
WORD = r"[\p{L}\p{M}\p{N}_]++"

_TOKEN = rf"""(?s){STRING_LITERAL}|{DOUBLE_QUOTED}|{QUOTED_NAME}|[^'"`(<>),]++|."""
_TYPE_WORD = rf"(?!(?:NOT|COMMENT)\b){WORD}"
_COLUMN_DEFINITION = (
    rf"(?is)\A\s*({QUOTED_NAME}|{WORD}(?=\s))\s*"
    rf"({_TYPE_WORD}(?:\s*[(<].*[)>])?(?:\s+{_TYPE_WORD})*)"
    rf"(\s*\bNOT\s+NULL\b)?(?:\s*\bCOMMENT\s*({STRING_LITERAL}))?\s*\z"
)


def unquote_name(name: Column) -> Column:
    return F.replace(F.regexp_replace(name, r"\A`|`\z", ""), F.lit("``"), F.lit("`"))


def parse_column_list(ddl: Column) -> Column:
    """Parse `ddl` into an array of (`name`, `type`, `not_null`, `comment`) structs, or null if it is invalid."""

    def parse_definition(definition: Column) -> Column:
        name, data_type, not_null, comment = (
            F.regexp_extract(definition, _COLUMN_DEFINITION, group)
            for group in range(1, 5)
        )
        return F.struct(
            unquote_name(name).alias("name"),
            data_type.alias("type"),
            (not_null != "").alias("not_null"),
            let(comment, _strip_quotes).alias("comment"),
        )

    columns = F.transform(_split_top_level_commas(ddl), parse_definition)
    return let(
        columns, lambda parsed: F.when(~F.array_contains(parsed["type"], ""), parsed)
    )


def _strip_quotes(quoted: Column) -> Column:
    return F.when(quoted != "", quoted.substr(F.lit(2), F.length(quoted) - 2))


def _split_top_level_commas(text: Column) -> Column:
    """Split on commas outside brackets and quotes. Return null if brackets or quotes are unbalanced."""

    def make_state(
        parts: Column, current_part: Column, bracket_stack: Column
    ) -> Column:
        return F.struct(
            parts.alias("parts"),
            current_part.alias("part"),
            bracket_stack.alias("brackets"),
        )

    def consume_token(state: Column, token: Column) -> Column:
        parts = state["parts"]
        current_part = state["part"]
        bracket_stack = state["brackets"]
        closes_bracket = F.concat(F.right(bracket_stack, F.lit(1)), token).isin(
            "()", "<>"
        )
        # An unmatched quote or closing bracket is pushed and never popped, which marks the input as unbalanced.
        next_stack = (
            F.when(closes_bracket, F.left(bracket_stack, F.length(bracket_stack) - 1))
            .when(token.isin(*"(<>)'\"`"), F.concat(bracket_stack, token))
            .otherwise(bracket_stack)
        )
        is_delimiter = (token == ",") & (bracket_stack == "")
        return F.when(
            is_delimiter,
            make_state(F.array_append(parts, current_part), F.lit(""), bracket_stack),
        ).otherwise(make_state(parts, F.concat(current_part, token), next_stack))

    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_TOKEN), 0),
        make_state(F.array().cast("array<string>"), F.lit(""), F.lit("")),
        consume_token,
        lambda state: F.when(
            state["brackets"] == "", F.array_append(state["parts"], state["part"])
        ),
    )
