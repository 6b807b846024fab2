"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
The stages read `documents`, `labels` and `benchmark` from a directory of Parquet tables. Every stage
processes text without truncation, passes other columns through regardless of name, and returns empty
output for empty input. Only existing `shard` and `slot` columns are overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepgate.llm import jobs
from stepgate.llm.decontamination import drop_contaminated
from stepgate.llm.documents import materialize
from stepgate.llm.mixing import fit_mixture, resample
from stepgate.llm.quality import drop_low_quality, learn_quality_rules
from stepgate.llm.sharding import assign_shards
from stepgate.llm.simhash import drop_near_duplicates
from stepgate.sources.files import read_table
from stepgate.sources.storage import scratch_scope

TOKEN_BUDGET = 0.85


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules learned from `labels`.

    Null and empty texts are dropped. IDs are ignored, so duplicate rows are kept or dropped together.
    """
    rules = learn_quality_rules(
        jobs.read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, rules)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near-duplicate documents, choosing the lowest ID.

    Null and empty texts form one group. Null IDs sort last, and ties are broken by a hash of the text.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with `benchmark`.

    Null texts and texts without words are kept. IDs are ignored, so duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), jobs.WINDOW_WORDS
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample up to `TOKEN_BUDGET` of the tokens without replacement, matching the target mix as closely as possible.

    An underrepresented language is kept in full without reducing the others' allocations. Texts without
    words are sampled using the language priors, and duplicate rows are kept or dropped together.
    If there are no training labels, all rows are kept.
    """
    model = jobs.language_domains(spark, sf_dir)
    budget = TOKEN_BUDGET if jobs.DOMAIN_WEIGHTS.keys() & set(model.domains) else 1.0
    return resample(
        docs, fit_mixture(docs, model, jobs.DOMAIN_WEIGHTS, budget, max_rate=1.0)
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `slot`, with shard sizes differing by at most one row.

    All rows are kept, including those with null IDs or texts. Each duplicate row gets its own slot.
    """
    return assign_shards(docs, jobs.N_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result to shared storage and deleting the previous one."""
    docs = jobs.read_documents(spark, sf_dir)
    previous_result = None
    for _, stage_fn in STAGES:
        with scratch_scope() as scratch:
            result = scratch.keep(materialize(stage_fn(spark, docs, sf_dir)))
        if previous_result:
            previous_result.folder.remove()
        docs, previous_result = result.rows, result
    return docs
