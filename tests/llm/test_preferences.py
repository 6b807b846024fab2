"""All chat turns here are synthetic."""

import random
import re
from os.path import commonprefix

from pyspark.sql import functions as F

from stepgate.llm.preferences import ChatTemplate, format_preferences
from stepgate.session import session_settings
from tests.support import to_multiset, frame

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
MINIMAL_TEMPLATE = ChatTemplate("[", "]", "/", "")


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def formatted(spark, chosen, rejected, *options):
    input_dfs = (
        frame(spark, TURNS_SCHEMA, rows).withColumns(
            {"side": F.lit(9), "part": F.lit(9)}
        )
        for rows in (chosen, rejected)
    )
    return format_preferences(*input_dfs, *options)


def test_pairs_match_brute_force(spark):
    rng = random.Random(2)

    def generate_turns():
        roles = ["user", "assistant"]
        texts = ["", "😀 é", "<|im_end|>"]
        return [
            (rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(0, 3))
        ]

    pairs = {
        i: (prefix + generate_turns(), prefix + generate_turns())
        for i in range(150)
        if (prefix := generate_turns())
    }
    sides = (
        [
            (i, n, *turn)
            for i, pair in pairs.items()
            for n, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    )
    actual = formatted(spark, *sides).collect()
    assert len(actual) == len(pairs)
    for row in actual:
        prompt_turns = commonprefix(list(pairs[row.conv_id]))
        assert (row.prompt, row.n_prompt_turns) == (
            render_chatml(prompt_turns),
            len(prompt_turns),
        )
        for name, side in zip(("chosen", "rejected"), pairs[row.conv_id]):
            completion_turns = side[len(prompt_turns) :]
            assert row[name] == render_chatml(completion_turns)
            answers = [
                f"{text}<|im_end|>"
                for role, text in completion_turns
                if role == "assistant"
            ]
            assert [
                row[name][start:end] for start, end in row[f"{name}_mask"]
            ] == answers


def test_handles_edge_case_turns(spark):
    chosen = [(1, 0, "user", None), (1, 0, "user", None), (1, 1, None, "a")]
    chosen += [(2, 0, "assistant", "b"), (None, None, "user", "c")]
    rejected = [
        (1, 0, "user", ""),
        (1, 1, "user", "y"),
        (1, 1, "user", "x"),
        (None, None, "user", "c"),
    ]
    actual = formatted(spark, chosen, rejected, MINIMAL_TEMPLATE).drop(
        "part", "n_prompt_turns", "rejected_mask"
    )
    assert to_multiset(actual) == to_multiset(
        [
            (1, 1, "[user]/", "[unknown]a/", "[user]x/[user]y/", []),
            (2, 0, "", "[assistant]b/", "", [(11, 13)]),
            (None, None, "[user]c/", "", "", []),
        ]
    )
    assert formatted(spark, [], []).collect() == []


def test_gaps_in_turn_numbers_do_not_split_pair(spark):
    chosen, rejected = (
        [(1, 0, "user", "q"), (1, 5000, "assistant", answer)] for answer in "ab"
    )
    for options in ([MINIMAL_TEMPLATE], [MINIMAL_TEMPLATE, 3]):
        actual = formatted(spark, chosen, rejected, *options).select(
            "part", "prompt", "chosen", "rejected"
        )
        assert to_multiset(actual) == to_multiset(
            [(0, "[user]q/", "[assistant]a/", "[assistant]b/")]
        )


def test_long_conversation_is_split_across_rows(spark):
    chosen = [
        (1, n, "assistant", str(n) * (100_000 if n == 3 else 1)) for n in range(25)
    ]
    rejected = [
        (1, n, role, "other" if n == 12 else text) for _, n, role, text in chosen
    ]
    [unsplit] = formatted(spark, chosen, rejected).collect()
    parts = (
        formatted(spark, chosen, rejected, ChatTemplate(), 10).orderBy("part").collect()
    )
    assert [row.n_prompt_turns for row in parts] == [10, 2, 0]
    assert all(
        "".join(row[name] for row in parts) == unsplit[name]
        for name in ("prompt", "chosen", "rejected")
    )


def test_many_turns_with_same_number_are_split_across_rows(spark):
    chosen = [(None, n % 3, "assistant", f"text {n}") for n in range(300)] + [
        (1, 0, "user", "same")
    ] * 50
    rejected = [
        (conv_id, turn, role, text + "!" * turn) for conv_id, turn, role, text in chosen
    ]
    unsplit = {
        row.conv_id: row
        for row in formatted(spark, chosen, rejected, MINIMAL_TEMPLATE).collect()
    }
    [short_pair, *parts] = (
        formatted(spark, chosen, rejected, MINIMAL_TEMPLATE, 10)
        .orderBy(F.desc("conv_id"), "part")
        .collect()
    )
    assert short_pair == unsplit[1]
    assert {row.forks_at for row in parts} == {1}
    assert (
        max((row.prompt + row.chosen + row.rejected).count("/") for row in parts) <= 10
    )
    for name in ("prompt", "chosen", "rejected"):
        assert "".join(row[name] for row in parts) == unsplit[None][name]
    loss_mask_texts = [
        row.chosen[start:end] for row in parts for start, end in row.chosen_mask
    ]
    assert loss_mask_texts == [
        unsplit[None].chosen[start:end] for start, end in unsplit[None].chosen_mask
    ]


def test_texts_are_shuffled_once(spark, capsys):
    turns = [(i, n, "assistant", f"{i} {n}") for i in range(5) for n in range(3)]
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        formatted(spark, turns, turns[1:]).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        sum(
            bool(re.search(r"\b(text|buf|chosen)#", columns))
            for columns in shuffle_inputs
        )
        == 1
    )
