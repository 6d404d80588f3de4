"""Skew detection and handling, so only groups too large for one task use a more expensive plan."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.operators.joins import prepare_lookup_if_nonempty

GROUP_LIMIT_SETTING = "spark.coinstrata.maxGroupRows"
_DEFAULT_GROUP_LIMIT = "100000"

Transform = Callable[[DataFrame], DataFrame]


def group_limit(spark: SparkSession) -> int:
    """Return the maximum rows per group that a window or median may send to a single task."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, _DEFAULT_GROUP_LIMIT))


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return a lookup of the non-null ``keys`` over the group limit, or ``None`` if there are none.

    Counting reads only the key columns and shuffles one row per key and task.
    """
    is_skewed = F.col("count") > group_limit(rows.sparkSession)
    return prepare_lookup_if_nonempty(
        rows.groupBy(*keys).count().filter(is_skewed).select(*keys).dropna()
    )


def transform_by_group_size(
    rows: DataFrame, keys: Sequence[str], ordinary: Transform, large: Transform
) -> DataFrame:
    """Apply ``large`` to groups that exceed the group limit and ``ordinary`` to all others.

    ``ordinary`` receives rows partitioned by the non-null ``keys``, so all its aggregates and
    windows share one shuffle. ``large`` must distribute each group across tasks itself.
    """
    skewed_keys = find_skewed_keys(rows, keys)
    if skewed_keys is None:
        return ordinary(rows.repartition(*keys))
    non_skewed_result = ordinary(
        rows.join(skewed_keys, list(keys), "left_anti").repartition(*keys)
    )
    return non_skewed_result.unionByName(
        large(rows.join(skewed_keys, list(keys), "left_semi"))
    )


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    fan_out: int = 1,
) -> DataFrame:
    """Run a salted inner or left join that caps one key's ``rows`` per task at the group limit.

    Rows with a skewed key are salted by a hash of their content, and the key's rows in ``other``
    are replicated for each salt. ``fan_out`` is the number of ``other`` rows one row can match.
    """
    keys = list(keys)
    rows_per_salt = max(1, group_limit(rows.sparkSession) // max(1, fan_out))
    required_salts = F.ceil(F.count("*") / rows_per_salt).alias("_pieces")
    skewed_keys = prepare_lookup_if_nonempty(
        rows.groupBy(*keys).agg(required_salts).filter(F.col("_pieces") > 1).dropna()
    )
    if skewed_keys is None:
        return rows.join(other, keys, how)
    num_salts = F.coalesce("_pieces", F.lit(1))
    salted = rows.join(skewed_keys, keys, "left").withColumn(
        "_piece", F.pmod(F.xxhash64(*rows.columns), num_salts)
    )
    replicated = other.join(skewed_keys, keys, "left").withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = salted.drop("_pieces").join(
        replicated.drop("_pieces"), [*keys, "_piece"], how
    )
    return joined.drop("_piece")
