"""Find the first trade that reaches each price rule's threshold.

Joining rules to trades on asset alone would pair every rule for a popular asset with all its trades.
Instead, trades are numbered in time order and aggregated into a hierarchical min/max block index.
The search descends from the top level to individual trades, keeping two candidate blocks per rule
at each level: the first matching block may reach the threshold only before the rule was created,
but the second cannot. The work per rule is logarithmic in the number of trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstrata.functions.numbers import is_finite
from coinstrata.operators.joins import MAX_BROADCAST_BYTES, prepare_lookup_with_metrics
from coinstrata.operators.ordered import top_n_per_group
from coinstrata.operators.skew import join_salted
from coinstrata.operators.ticks import deduplicate_ticks, filter_valid_ticks
from coinstrata.runtime import as_table, materialize

# Each block has up to 2^7 child blocks.
BLOCK_BITS = 7


def _active_rules(rules: DataFrame) -> DataFrame:
    direction = F.lower("direction")
    return rules.filter(
        direction.isin("above", "below") & is_finite(F.col("threshold"))
    ).select(
        "rule_id",
        "user_id",
        "asset_id",
        "threshold",
        "created_at",
        "expires_at",
        (direction == "above").alias("is_above"),
    )


def _build_leaf_blocks(ticks: DataFrame) -> DataFrame:
    """Build the leaf level of the index: one block per valid trade, numbered in time order."""
    order_by = ["asset_id", "traded_at", "tick_id"]
    trades = deduplicate_ticks(
        filter_valid_ticks(ticks), "asset_id", "venue", "traded_at", "price"
    )
    indexed_trades = materialize(
        trades.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("block", F.monotonically_increasing_id())
    )
    traded_at = F.col("traded_at")
    price = F.col("price")
    return indexed_trades.withColumns(
        {"first_at": traded_at, "last_at": traded_at, "low": price, "high": price}
    )


def _build_parent_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("asset_id", F.col("parent").alias("block")).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )


def _max_blocks_per_asset(blocks: DataFrame) -> int:
    return blocks.groupBy("asset_id").count().agg(F.max("count")).first()[0] or 0


def _may_trigger() -> Column:
    """Return a predicate for blocks that overlap a rule's active period and reach its threshold."""
    threshold = F.col("threshold")
    expires_at = F.col("expires_at")
    high, low = F.col("high"), F.col("low")
    reaches_threshold = F.when(F.col("is_above"), high >= threshold).otherwise(
        low <= threshold
    )
    not_expired = expires_at.isNull() | (F.col("first_at") < expires_at)
    return reaches_threshold & (F.col("last_at") >= F.col("created_at")) & not_expired


def earliest_per_rule(alerts: DataFrame) -> DataFrame:
    """Return each rule's earliest alert by ``triggered_at``, breaking ties by ``tick_id``."""
    return top_n_per_group(alerts, ["rule_id"], ["triggered_at", "tick_id"], 1).drop(
        "list_position"
    )


def find_first_crossings(
    ticks: DataFrame, rules: DataFrame, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return the earliest valid tick, if any, that triggers each rule during its active period."""
    parent = F.shiftright("block", block_bits)
    trades = _build_leaf_blocks(ticks).withColumn("parent", parent)
    blocks, levels = trades, []
    while not levels or _max_blocks_per_asset(blocks) > 2**block_bits:
        blocks, metrics = prepare_lookup_with_metrics(
            _build_parent_blocks(blocks).withColumn("parent", parent)
        )
        levels.append((blocks, metrics["bytes"] <= MAX_BROADCAST_BYTES))

    def match_blocks(
        candidates: DataFrame,
        join_keys: list[str],
        blocks: DataFrame,
        is_broadcast: bool,
    ) -> DataFrame:
        if is_broadcast:
            return candidates.join(blocks, join_keys).filter(_may_trigger())
        # Salt the join to avoid skew when many rules map to the same block of a popular asset.
        joined = join_salted(
            as_table(candidates), blocks, join_keys, fan_out=2**block_bits
        )
        return joined.filter(_may_trigger())

    # Rules are small but expensive to evaluate, so repartition to get at least one task per core.
    rules = _active_rules(rules)
    candidates = rules.repartition(
        rules.sparkSession.sparkContext.defaultParallelism, "rule_id"
    )
    join_keys = ["asset_id"]
    for level in reversed(levels):
        earliest_blocks = top_n_per_group(
            match_blocks(candidates, join_keys, *level), ["rule_id"], ["block"], 2
        )
        candidates = earliest_blocks.select(
            *rules.columns, F.col("block").alias("parent")
        )
        join_keys = ["asset_id", "parent"]

    matches = match_blocks(candidates, join_keys, trades, False)
    return earliest_per_rule(
        matches.select(
            "rule_id",
            "user_id",
            "asset_id",
            "threshold",
            F.col("traded_at").alias("triggered_at"),
            "tick_id",
            "venue",
            "price",
        )
    )
