"""Predefined jobs that run each operator on a directory of Parquet tables and return per-document results.

The input tables are `documents` (`doc_id`, `text`, `lang`), `labels` (`doc_id`, `quality`, `toxic`) and
`benchmark` (`item_id`, `text`). Where an operator returns text, the job adds digests for comparing runs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.llm.decontamination import detect_contamination
from stepgate.llm.documents import repartition_small_input, text
from stepgate.llm.jaccard import jaccard_join
from stepgate.llm.language import identify_language, train_language_model
from stepgate.llm.line_chunks import remove_repeated_chunks
from stepgate.llm.mixing import DomainModel, fit_mixture, train_domain_model
from stepgate.llm.personal_data import DETECTORS, find_personal_data
from stepgate.llm.quality import BASE_COUNTS, judge_quality, learn_quality_rules
from stepgate.llm.repeats import remove_repeats
from stepgate.llm.sharding import assign_shards
from stepgate.llm.simhash import group_near_duplicates
from stepgate.llm.word_models import hash_to_uniform
from stepgate.sources.files import read_table

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
REPEAT_BYTES = 200
WINDOW_WORDS = 10
N_SHARDS = 8
DOMAIN_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}
GRADE_WEIGHTS = {"clean": 0.9, "flawed": 0.1}
MAX_EPOCHS = 4.0
MAX_DOMAIN_LABELS = 10_000

_IS_CLEAN = "quality = 1 AND toxic = 0"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on two thirds of them and holding out the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate multi-line chunks across the corpus, keeping the first occurrence of each."""
    deduplicated = remove_repeated_chunks(_read_texts(spark, data_dir))
    n_removed_chunks = F.size("removed_chunks").alias("n_removed_chunks")
    return deduplicated.select(
        "doc_id", "text", "n_lines", "n_removed_lines", n_removed_chunks
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII counts and spans per document. The base kinds are those reported regardless of score."""
    base_kinds = [detector.kind for detector in DETECTORS if detector.certain]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return find_personal_data(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
        F.array_max(F.col("pii_spans")["score"]).alias("max_score"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minimum id in each document's connected component (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(_read_texts(spark, data_dir)).groups.select(
        "doc_id", "n_shingles", "component_id"
    )


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the rest."""
    return remove_repeats(_read_texts(spark, data_dir), REPEAT_BYTES).select(
        "doc_id",
        F.octet_length(text()).cast("bigint").alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by a 10-gram shared with a benchmark item."""
    report = detect_contamination(
        _read_texts(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        WINDOW_WORDS,
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to eight shards whose row counts differ by at most one."""
    metrics = {
        "size": F.octet_length(text()).cast("bigint") + 1,
        "text_crc32": F.crc32(text()),
    }
    return assign_shards(
        read_table(spark, data_dir, "documents").withColumns(metrics), N_SHARDS
    ).select(
        "doc_id",
        *metrics,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base quality rules and the rules learned from `labels`."""
    docs = _read_texts(spark, data_dir)
    evaluated = judge_quality(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    return evaluated.select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "rejected_by"
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-document sampling rates, capped at four epochs, to reach the target mix at the same corpus size.

    Each language has a clean and a flawed domain, which overlap. `domain` is a document's most probable
    domain, with ties going to the most common one, and `shortfall` is that domain's token deficit.
    """
    grade = F.when(F.expr(_IS_CLEAN), "clean").otherwise("flawed")
    model = _train_domains(
        spark,
        data_dir,
        f"({_IS_CLEAN}) IS NOT NULL",
        F.concat("lang", F.lit("_"), grade),
    )
    weights = {
        f"{lang}_{name}": a * b
        for lang, a in DOMAIN_WEIGHTS.items()
        for name, b in GRADE_WEIGHTS.items()
    }
    mixture = fit_mixture(
        _read_texts(spark, data_dir), model, weights, max_rate=MAX_EPOCHS
    )

    def get_top_domain_value(values: Iterable, data_type: str) -> Column:
        top_index = (
            F.array_position("posterior", F.array_max("posterior")).cast("int") - 1
        )
        return F.get(
            F.array(*map(F.lit, values)).cast(f"array<{data_type}>"), top_index
        )

    return mixture.rates.select(
        "doc_id",
        "n_tokens",
        get_top_domain_value(model.domains, "string").alias("domain"),
        "rate",
        "copies",
        get_top_domain_value(mixture.shortfalls.values(), "double").alias("shortfall"),
        F.lit(mixture.converged).alias("converged"),
        *(
            F.col("posterior")[index].alias(f"p_{domain}")
            for index, domain in enumerate(model.domains)
        ),
    )


def language_domains(spark: SparkSession, data_dir: str) -> DomainModel:
    """Train a model with one domain per language on the documents labelled high-quality and non-toxic."""
    return _train_domains(spark, data_dir, _IS_CLEAN, F.col("lang"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning small inputs so that text processing uses all cores."""
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _train_domains(
    spark: SparkSession, data_dir: str, label_filter: str, domain: Column
) -> DomainModel:
    """Train a `domain` classifier on at most `MAX_DOMAIN_LABELS` rows of `labels` that match `label_filter`."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(label_filter)
        .select("doc_id", "quality", "toxic")
    )
    sampled = labels.orderBy(hash_to_uniform(F.col("doc_id")), *labels.columns).limit(
        MAX_DOMAIN_LABELS
    )
    labelled = (
        read_documents(spark, data_dir)
        .select("doc_id", "text", "lang")
        .join(F.broadcast(sampled), "doc_id")
    )
    return train_domain_model(labelled.select("text", domain.alias("domain")))
