"""Repeatable splits that depend only on row content and seed, never on partitioning.

A row's bucket is the first 8 hex digits of ``md5(seed|key...)`` as an integer,
modulo 10,000. Unlike ``randomSplit``, which samples after a per-partition sort,
this needs no sort and gives the same split on any number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000


def hash_bucket(seed: int, *keys: str, buckets: int = BUCKETS) -> Column:
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def md5_fraction(seed: int, *keys: str) -> Column:
    """Pseudo-uniform value in [0, 1): the first 8 hex digits of ``md5(seed|key...)`` over 2**32."""
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(float(1 << 32))


def hash_fraction(seed: int, *keys: str) -> Column:
    """Pseudo-uniform value in [0, 1) from the full 64 bits of ``xxhash64``."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))


def with_holdout_label(
    df: DataFrame,
    seed: int = 42,
    test_fraction: float = 0.2,
    keys=("station", "date"),
    column: str = "dataset_split",
) -> DataFrame:
    """Label each row 'train' or 'test'; rows with equal keys land on one side."""
    cut = int(round((1.0 - test_fraction) * BUCKETS))
    return df.withColumn(
        column,
        F.when(hash_bucket(seed, *keys) < F.lit(cut), F.lit("train")).otherwise(F.lit("test")),
    )


def with_fold(df: DataFrame, folds: int, seed: int = 42, keys=("station", "date"), column: str = "fold") -> DataFrame:
    return df.withColumn(column, (hash_bucket(seed, *keys) % F.lit(folds)).cast("int"))


def random_holdout(df: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """(train, test) from Spark's ``randomSplit``, for callers that want its sampling.

    Unlike :func:`with_holdout_label`, which rows land where depends on how the
    input is partitioned, so the same seed can give different splits.
    """
    train, test = df.randomSplit([1.0 - test_fraction, test_fraction], seed=seed)
    return train, test
