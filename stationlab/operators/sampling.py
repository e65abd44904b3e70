"""Repeatable stratified sampling of station-days.

Each row gets a pseudo-uniform value from a hash of seed and key, so the
sample depends only on content and seed, never on partitioning. A stratum of
n rows yields exactly round(p * n) rows: the ones with the smallest values.
Finding that cut never sorts a whole stratum: rows are counted per stratum and
value bucket (a small aggregate), the cumulative counts locate the bucket
holding the cut, and only that one bucket per stratum is ranked row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.models.split import hash_fraction

VALUE_BUCKETS = 20_000


def stratified_sample(
    df: DataFrame,
    strata,
    fraction: float,
    seed: int = 42,
    keys=("station", "date"),
    buckets: int = VALUE_BUCKETS,
    score=None,
) -> DataFrame:
    """Exactly round(fraction * n) rows of each stratum: those with the smallest scores.

    ``score`` is a column of pseudo-uniform values in [0, 1) (default: a hash of
    seed and keys); ties are broken by the keys. With no strata the whole input
    is one stratum.
    """
    strata = list(strata)
    scored = df.withColumn("_u", score if score is not None else hash_fraction(seed, *keys)).withColumn(
        "_bucket", F.floor(F.col("_u") * buckets).cast("int")
    )
    counts = scored.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_cum = Window.partitionBy(*strata).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*strata).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cut = (
        counts.withColumn("_cum", F.sum("_n").over(w_cum))
        .withColumn("_target", F.round(F.sum("_n").over(w_all) * F.lit(fraction)).cast("long"))
        .where((F.col("_cum") >= F.col("_target")) & (F.col("_cum") - F.col("_n") < F.col("_target")))
        .select(*strata, F.col("_bucket").alias("_cut"), (F.col("_target") - (F.col("_cum") - F.col("_n"))).alias("_need"))
    )
    cols = df.columns
    if not strata:
        # One stratum: its cut is a single row, read as two numbers.
        row = cut.first()
        if row is None:
            return df.limit(0)
        below = scored.where(F.col("_bucket") < F.lit(row["_cut"]))
        edge = scored.where(F.col("_bucket") == F.lit(row["_cut"]))
        ranked = edge.withColumn("_r", F.row_number().over(Window.orderBy("_u", *keys))).where(
            F.col("_r") <= F.lit(row["_need"])
        )
        return below.select(*cols).unionByName(ranked.select(*cols))
    # Strata may be null (for instance an unregistered station's country), so match null-safely.
    cut = cut.select(*[F.col(s).alias(f"_k_{s}") for s in strata], "_cut", "_need")
    on = [scored[s].eqNullSafe(cut[f"_k_{s}"]) for s in strata]
    candidates = scored.join(cut, on, "left").where(F.col("_bucket") <= F.col("_cut"))
    # Ranks only matter in the boundary bucket; ranking within (stratum, bucket)
    # keeps every window partition as small as one bucket.
    rank = F.row_number().over(Window.partitionBy(*strata, "_bucket").orderBy("_u", *keys))
    keep = (F.col("_bucket") < F.col("_cut")) | (F.col("_r") <= F.col("_need"))
    return candidates.withColumn("_r", rank).where(keep).select(*cols)
