"""User-defined price alerts, triggered by the live trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.operators.crossings import earliest_per_rule, find_first_crossings
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.operators.ticks import filter_valid_ticks
from coinstrata.runtime import materialize_with_metrics
from coinstrata.sources.tables import read_table
from coinstrata.sources.warehouse import Warehouse
from coinstrata.streaming.runner import MicroBatchJob

_ALERT_SCHEMA = (
    "rule_id bigint, user_id bigint, asset_id string, threshold double, "
    "triggered_at timestamp_ntz, tick_id bigint, venue string, price double"
)


class AlertStream(MicroBatchJob):
    """Maintain one alert per triggered rule, replacing it if a late tick triggered it earlier.

    Each micro-batch evaluates only the rules for its assets that had not fired before the asset's
    first tick in the batch, and writes only new alerts or those with an earlier trigger.
    """

    name = "price_alerts"
    table = "exchange_ticks"

    def __init__(self, warehouse: Warehouse, rules: DataFrame):
        super().__init__(warehouse)
        self._rules = rules
        self._alerts = self.batch_log("alerts", _ALERT_SCHEMA, earliest_per_rule)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_assets_df = (
            filter_valid_ticks(batch_df)
            .groupBy("asset_id")
            .agg(F.min("traded_at").alias("first_at"))
        )
        batch_assets_df = broadcast_if_small(batch_assets_df)
        trigger = F.struct("triggered_at", "tick_id")
        existing_alerts_df = self._alerts.merged(of=batch_assets_df.select("asset_id"))
        existing_trigger = F.col("known")
        candidate_rules_df, metrics = materialize_with_metrics(
            self._rules.join(batch_assets_df, "asset_id")
            .join(
                existing_alerts_df.select("rule_id", trigger.alias("known")),
                "rule_id",
                "left",
            )
            .filter(
                existing_trigger.isNull()
                | (existing_trigger["triggered_at"] >= F.col("first_at"))
            ),
            rules=F.count("*"),
        )
        if metrics["rules"]:
            alerts_df = find_first_crossings(batch_df, candidate_rules_df)
            alerts_df = alerts_df.join(
                candidate_rules_df.select("rule_id", existing_trigger), "rule_id"
            )
            upserts_df = alerts_df.filter(
                existing_trigger.isNull() | (trigger < existing_trigger)
            ).drop("known")
            self._alerts.append(upserts_df, batch_id)

    def result(self) -> DataFrame:
        """Return the earliest stored alert for each rule."""
        return self._alerts.merged()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate alert rules on the tick stream and return the trade that first triggered each."""
    rules = read_table(spark, data_dir, "alert_rules")
    return AlertStream(Warehouse.scratch(spark), rules).run_on_files(data_dir)
