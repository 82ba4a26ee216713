"""Skew-resistant join and partitioning helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

MAX_BROADCAST_BYTES_KEY = "spark.spanloom.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT_BUCKET = 5_000
MAX_HOT_KEYS = 10_000
MAX_INLINE_VALUES = 1_000

_MIN_ROW_BYTES = 16


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has fewer partitions; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def can_broadcast(df: DataFrame) -> bool:
    """Whether the table's measured size, not its estimated one, is within ``spark.spanloom.maxBroadcastBytes``."""
    max_bytes = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    row_bytes = greatest(octet_length(to_json(struct("*"))), lit(_MIN_ROW_BYTES))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join between two tables that grow with the input and have no hot keys.

    By default Spark broadcasts a side whose files are small, which is unsafe because repetitive text compresses 100x.
    """
    return left.join(right.hint("merge"), on, how)


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that is unique on ``key``, using a broadcast join if it fits, else a salted join."""
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), key, how)
    return salted_join(df, lookup, key, salt_by, how)


def _max_salt_buckets(df: DataFrame) -> int:
    """Return the salt bucket limit. Buckets are hash-partitioned, so an even load needs several per partition."""
    return 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the hot keys of ``df`` to avoid skew.

    Rows with a hot key are assigned to salt buckets by the hash of ``salt_by``, a column that must vary within a key.
    Only those keys' lookup rows are replicated, once per bucket. The hot key list is capped so it can be broadcast;
    any key beyond the cap holds under 0.01% of the rows and is joined in a single bucket like a regular key.
    """
    # Null keys can be hot too, so wrap the key in a struct, where nulls compare equal.
    null_safe_key = struct(key).alias("_key")
    required_buckets = least(
        ceil(count("*") / rows_per_lane), lit(_max_salt_buckets(df))
    )
    buckets_per_key = df.groupBy(null_safe_key).agg(required_buckets.alias("_lanes"))
    hot_keys = broadcast(
        buckets_per_key.where(col("_lanes") > 1)
        .orderBy(desc("_lanes"), "_key")
        .limit(MAX_HOT_KEYS)
    )
    num_buckets = coalesce("_lanes", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.select("*", null_safe_key)
            .join(hot_keys, "_key", "left")
            .select(*side.columns, salt.alias("_lane"))
        )

    salted_df = add_salt(df, pmod(xxhash64(salt_by), num_buckets))
    replicated_df = add_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return shuffle_join(salted_df, replicated_df, [key, "_lane"], how).drop("_lane")


def cross_join_values(
    df: DataFrame,
    values: DataFrame,
    row_key: str,
    inline_limit: int = MAX_INLINE_VALUES,
) -> DataFrame:
    """Cross join ``df`` with the distinct values of a single-column table, such as the models under test.

    Up to ``inline_limit`` values are inlined as an array literal, which avoids shuffling ``df``. Larger sets stay
    distributed: rows are salted by ``row_key``, and the values are replicated to every salt bucket.
    """
    (field,) = values.schema
    values = values.distinct()
    collected_values = [row[0] for row in values.limit(inline_limit + 1).collect()]
    if len(collected_values) <= inline_limit:
        return df.withColumn(
            field.name,
            explode(
                lit(collected_values).cast(f"array<{field.dataType.simpleString()}>")
            ),
        )
    num_buckets = _max_salt_buckets(df)
    salted_df = df.withColumn("_lane", pmod(F.hash(row_key), lit(num_buckets)))
    replicated_df = values.withColumn(
        "_lane", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return shuffle_join(salted_df, replicated_df, "_lane").drop("_lane")
