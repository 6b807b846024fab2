"""Check that operator output is unaffected by task retries and shuffle joins.

Every Python task fails once, after its last batch, and automatic broadcast joins are disabled.
All texts, words and chat turns here are synthetic.
"""

import random

import pytest
from pyspark import TaskContext

from stepgate.llm.jaccard import jaccard_join
from stepgate.llm.spelling import group_spellings
from stepgate.session import session_settings
from tests.llm import test_jaccard, test_prefix_trie, test_spelling
from tests.llm.corpus import documents
from tests.support import to_multiset, frame

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(autouse=True)
def first_attempts_fail(spark, monkeypatch, tmp_path):
    dataframe_class = type(spark.range(0))
    original_map_in_arrow = dataframe_class.mapInArrow

    def map_and_fail(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if not TaskContext.get().attemptNumber():
                (tmp_path / str(TaskContext.get().taskAttemptId())).touch()
                raise ConnectionError

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_class, "mapInArrow", map_and_fail)
    with session_settings(spark, LARGE_TABLE_CONF):
        yield
    assert len(list(tmp_path.iterdir())) >= 3


def test_jaccard_join_preserves_links_on_retry(spark):
    rows = test_jaccard.make_near_duplicates()
    actual = jaccard_join(documents(spark, rows), lane_shingles=9000).groups
    assert to_multiset(actual.drop("class_id")) == to_multiset(
        test_jaccard.brute_force(rows)
    )


def test_spellings_are_not_double_counted_on_retry(spark):
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("abé", k=rng.randint(5, 8))): rng.choice([1, 10, 100])
        for _ in range(1000)
    }
    actual = group_spellings(
        frame(spark, test_spelling.VOCABULARY_SCHEMA, counts.items())
    )
    assert to_multiset(actual) == to_multiset(test_spelling.brute_force(counts))


def test_trie_shards_stay_consistent_on_retry(spark):
    rng = random.Random(1)
    turns = [("user", "hi"), ("user", "hi"), ("assistant", "hello")]
    conversations = {
        conv_id: rng.choices(turns, k=rng.randint(0, 7)) for conv_id in range(200)
    }
    actual = test_prefix_trie.build_trie(
        spark, conversations, piece_turns=4, shard_turns=50
    )
    assert to_multiset(actual) == to_multiset(
        test_prefix_trie.brute_force(conversations)
    )
