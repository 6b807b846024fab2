from pyspark.sql import functions as F

from stepgate.llm.documents import repartition_small_input
from tests.support import to_multiset


def stored(spark, path, n_files):
    docs = spark.range(0, 200, numPartitions=n_files).select(
        F.col("id").alias("doc_id"), F.lit("a b").alias("text")
    )
    docs.write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_single_small_file_is_repartitioned_across_cores(spark, tmp_path):
    docs = stored(spark, tmp_path / "one file", 1)
    assert to_multiset(repartition_small_input(docs)) == to_multiset(docs)
    n_partitions = (
        repartition_small_input(docs).select(F.spark_partition_id()).distinct().count()
    )
    assert n_partitions >= min(2, spark.sparkContext.defaultParallelism)


def test_multi_file_and_non_file_inputs_are_not_repartitioned(spark, tmp_path):
    for docs in (stored(spark, tmp_path / "several", 3), spark.range(0)):
        assert repartition_small_input(docs) is docs
