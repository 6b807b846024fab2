"""Reconcile two tables without a key, shuffling only checksums and the rows in mismatched hash buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from stepgate.functions.columns import column
from stepgate.sources.storage import save

_HASH_BITS = 64
# Comparing up to this fraction of the rows is cheaper than scanning and hashing all rows for another level.
_SMALL_FRACTION = 1 / 4


def diff_rows(
    left: DataFrame,
    right: DataFrame,
    count_as: tuple[str, str] = ("left_rows", "right_rows"),
    **tree_options: int,
) -> DataFrame:
    """Return each row whose occurrence count differs between the two tables, with both counts.

    Columns are matched by name. Rows are equal if all values match, including nested ones: null equals
    null, NaN equals NaN and array order matters. A null array or struct differs from an empty one.
    Only rows returned by `find_rows_in_mismatched_buckets`, which receives `tree_options`, are compared.
    """
    counts = F.count_if("is_left").alias("n_left"), F.count_if(~F.col("is_left")).alias(
        "n_right"
    )
    diff_df = (
        find_rows_in_mismatched_buckets(left, right, **tree_options)
        .groupBy("row")
        .agg(*counts)
        .filter("n_left != n_right")
    )
    return diff_df.select(
        "row.*", F.col("n_left").alias(count_as[0]), F.col("n_right").alias(count_as[1])
    )


def find_rows_in_mismatched_buckets(
    left: DataFrame,
    right: DataFrame,
    bits_per_level: int = 12,
    leaf_rows: int = 256,
    max_buckets: int = 1 << 20,
) -> DataFrame:
    """Return all rows in hash buckets with mismatched checksums, as a `row` struct and an `is_left` flag.

    Each level of the hash tree takes one scan, which pre-aggregates bucket checksums before the shuffle. The
    first level uses as many buckets as `max_buckets` allows, so one level is usually enough. Each further
    level splits the mismatched buckets on `bits_per_level` more hash bits. The search stops once they are a
    small fraction of all buckets or average at most `leaf_rows` rows. To bound the broadcast size, a level
    with more than `max_buckets` mismatches is discarded and ends the search; the tables then differ widely
    and more rows are returned. A checksum is the exact sum of a second 64-bit hash, so duplicate rows do
    not cancel out.
    """
    if not 0 < bits_per_level < _HASH_BITS:
        raise ValueError(f"bits_per_level must be between 1 and {_HASH_BITS - 1}")
    # The union validates column names and coerces both sides to the same types, so equal rows hash equally.
    combined_df = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False))
    )
    rows_df = combined_df.select(
        F.struct(*map(column, left.columns)).alias("row"),
        F.col("_is_left").alias("is_left"),
    )
    encoded_row = _encode_for_hash(F.col("row"), rows_df.schema["row"].dataType)
    sign = F.when(F.col("is_left"), 1).otherwise(-1)
    checksum_diff = F.sum(
        F.xxhash64(F.lit("checksum"), encoded_row).cast("decimal(20, 0)") * sign
    ).alias("balance")
    count_diff = F.sum(sign).alias("surplus")

    candidates_df, parent_level = rows_df, None
    initial_bits = max(1, max_buckets.bit_length() - 1)
    for bits in range(initial_bits, _HASH_BITS, bits_per_level):
        bucket = F.shiftrightunsigned(F.xxhash64(encoded_row), _HASH_BITS - bits)
        checksums_df = candidates_df.groupBy(bucket.alias("bucket")).agg(
            checksum_diff, count_diff, F.count("*").alias("n")
        )
        mismatched_buckets = save(
            checksums_df.filter("balance != 0 OR surplus != 0").select("bucket", "n"),
            n_held=F.sum("n"),
        )
        if mismatched_buckets.n_rows > max_buckets:
            mismatched_buckets.folder.remove()
            break
        if parent_level:
            parent_level.folder.remove()
        parent_level = mismatched_buckets
        candidates_df = rows_df.join(
            F.broadcast(mismatched_buckets.rows), bucket == F.col("bucket"), "left_semi"
        )
        has_few_mismatches = mismatched_buckets.n_rows <= _SMALL_FRACTION * 2**bits
        if (
            has_few_mismatches
            or mismatched_buckets.figures["n_held"]
            <= leaf_rows * mismatched_buckets.n_rows
        ):
            break
    return candidates_df


def _encode_for_hash(value: Column, data_type: DataType) -> Column:
    """Encode a value with null flags and collection sizes, since Spark's hash ignores nulls and array boundaries."""
    if isinstance(data_type, StructType):
        parts = [
            _encode_for_hash(value[field.name], field.dataType) for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        parts = [
            F.size(value),
            F.transform(
                value, lambda element: _encode_for_hash(element, data_type.elementType)
            ),
        ]
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        parts = [
            F.size(value),
            F.sort_array(
                F.transform(
                    F.map_entries(value),
                    lambda entry: _encode_for_hash(entry, entry_type),
                )
            ),
        ]
    else:
        parts = [value]
    return F.struct(value.isNull(), *parts)
