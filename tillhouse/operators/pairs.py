"""Salted joins for generating pairs without sending a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = "_tiles"
SALT_BUCKET_SIZE = 256


def salt_bucket_count(
    group_size: Column, bucket_size: int = SALT_BUCKET_SIZE
) -> Column:
    """Return the number of salt buckets for a group of the given size."""
    return F.ceil(group_size / bucket_size).cast("int").alias(SALT_BUCKETS)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner join, salting left rows by the hash of ``spread_by`` and replicating right rows.

    Both sides must include the key's :func:`salt_bucket_count`. The salt is added to the join key.
    """
    salted_df = left.withColumn(
        "_tile", F.pmod(F.xxhash64(spread_by), F.col(SALT_BUCKETS)).cast("int")
    )
    replicated_df = right.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), F.col(SALT_BUCKETS) - 1))
    )
    return salted_df.join(replicated_df.drop(SALT_BUCKETS), [*keys, "_tile"]).drop(
        "_tile"
    )
