"""Prefix sums over offset positions, for range questions without range joins.

"How many ranges cover offset x" and "how many records lie in [from, until)"
are both prefix sums along a partition's offsets: the first sums +1/-1 events at
range ends up to x, the second counts records below two ends.  A range join
would pair every record with every range of its partition; a window over a
whole partition would put a whole topic partition in one task.

Instead positions are cut into fixed-width buckets.  The sum carried into a
bucket comes from a running sum over per-bucket totals (one row per bucket, a
small table), and the sum inside a bucket from a window over that bucket only,
which holds at most ``bucket_size`` offsets of one partition.  Work is linear
in points plus queries and no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 16


def prefix_sum_at(
    points: DataFrame,
    queries: DataFrame,
    keys: Sequence[str] = ("topic", "partition"),
    inclusive: bool = True,
    bucket_size: int = DEFAULT_BUCKET,
    out: str = "prefix",
) -> DataFrame:
    """For every query row, the sum of point weights ``w`` at positions up to its ``pos``.

    ``points`` has ``keys``, ``pos`` and ``w``; ``queries`` has ``keys``, ``pos``
    and any other columns, which are returned unchanged with the sum in ``out``.
    With ``inclusive`` a point at the query's own position counts, else only
    points strictly below it.
    """
    keys = list(keys)
    payload = [c for c in queries.columns if c not in keys and c != "pos"]
    bucket = F.floor(F.col("pos") / F.lit(bucket_size)).cast("long")

    pts = points.select(*keys, "pos", F.col("w").cast("long").alias("w")).withColumn("_b", bucket)
    qs = queries.withColumn("_b", bucket)

    # Sum carried into each bucket from all lower buckets of the same key.
    totals = pts.groupBy(*keys, "_b").agg(F.sum("w").alias("_bw"))
    query_buckets = qs.select(*keys, "_b").distinct().withColumn("_bw", F.lit(0).cast("long"))
    per_bucket = totals.unionByName(query_buckets).groupBy(*keys, "_b").agg(F.sum("_bw").alias("_bw"))
    lower = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *keys, "_b", F.coalesce(F.sum("_bw").over(lower), F.lit(0)).alias("_carry")
    )

    # Sum inside the bucket, up to the query position.
    marked = pts.select(*keys, "_b", "pos", "w", F.lit(None).cast("int").alias("_q")).unionByName(
        qs.select(
            *keys,
            "_b",
            "pos",
            F.lit(0).cast("long").alias("w"),
            F.lit(1).alias("_q"),
            *payload,
        ),
        allowMissingColumns=True,
    )
    upper = 0 if inclusive else -1
    inside = Window.partitionBy(*keys, "_b").orderBy("pos").rangeBetween(Window.unboundedPreceding, upper)
    within = marked.withColumn("_in", F.coalesce(F.sum("w").over(inside), F.lit(0))).where(
        F.col("_q").isNotNull()
    )
    return within.join(carry, [*keys, "_b"]).select(
        *keys, "pos", *payload, (F.col("_carry") + F.col("_in")).alias(out)
    )
