"""Load the history and validate the declared staging constraints, which Parquet cannot enforce."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.operators.cleaning import overflow_conditions, clean, to_staging
from coinstrata.operators.joins import broadcast_if_small
from coinstrata.plans.stages import StageTimer, StageResult
from coinstrata.settings import DEFAULT_RULES, DEFAULT_RUN_TIME, MarketRules
from coinstrata.sources.tables import read_snapshots
from coinstrata.sources.warehouse import TableSpec, Warehouse

ACCEPTED_VERDICT = "accepted"

# Both outputs are partitions of one table, so they are written in one pass and published together.
VALIDATED = TableSpec(
    "judged_history",
    "Every cleaned row with its verdict",
    partition_by=("destination",),
)
ACCEPTED = TableSpec(
    "accepted_history", "Cleaned rows that meet every constraint of staging"
)
QUARANTINE = TableSpec(
    "quarantine",
    "Rows that break a constraint of staging",
    column_notes={
        "verdict": "The first constraint broken",
        "raw": "The row as it was sent",
    },
)


def validate_rows(
    raw: DataFrame, run_time: datetime, rules: MarketRules = DEFAULT_RULES
) -> DataFrame:
    """Clean each row and add its ``verdict``. Rejected rows keep the original record in ``raw``."""
    key = ["fetched_at", "id"]
    duplicate_keys = (
        raw.groupBy(*key).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)
    )
    flagged = raw.withColumn("raw", F.struct("*")).join(
        broadcast_if_small(duplicate_keys), key, "left"
    )
    staging = to_staging(clean(flagged, run_time, rules), "fetched_at", "raw", "copies")
    verdict = (
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("copies").isNotNull(), "repeated_id")
        .when(F.col("symbol").isNull() | F.col("name").isNull(), "missing_required")
        .when(F.col("market_cap_rank") <= 0, "invalid_rank")
        .when(
            F.exists(F.array(*overflow_conditions(staging).values()), lambda x: x),
            "out_of_bounds",
        )
        .otherwise(ACCEPTED_VERDICT)
    )
    validated = staging.withColumn("verdict", verdict).drop("copies")
    return validated.withColumn(
        "raw", F.when(F.col("verdict") != ACCEPTED_VERDICT, F.col("raw"))
    )


def load_with_quarantine(
    warehouse: Warehouse,
    raw: DataFrame,
    run_time: datetime,
    rules: MarketRules = DEFAULT_RULES,
) -> StageResult:
    """Replace the accepted history and the quarantine, routing each row to exactly one of them."""
    timer = StageTimer("quarantine")
    is_accepted = F.col("verdict") == ACCEPTED_VERDICT
    destination = F.when(is_accepted, ACCEPTED.name).otherwise(QUARANTINE.name)
    validated = validate_rows(raw, run_time, rules).withColumn(
        "destination", destination
    )
    record_count = warehouse.publish(VALIDATED, validated)
    define_quarantine_views(warehouse)
    return timer.succeeded(record_count, targets=[ACCEPTED.name, QUARANTINE.name])


def define_quarantine_views(warehouse: Warehouse) -> None:
    """Define a view over each of the accepted and quarantine partitions."""
    for view, excluded in (
        (ACCEPTED, "destination, raw, verdict"),
        (QUARANTINE, "destination"),
    ):
        source_sql = (
            f"{warehouse.sql_name(VALIDATED)} WHERE destination = '{view.name}'"
        )
        warehouse.define_view(view, f"SELECT * EXCEPT ({excluded}) FROM {source_sql}")


def staging_quarantine(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Validate and load the history, then aggregate the stored rows by snapshot and verdict."""
    warehouse = Warehouse.scratch(spark)
    load_with_quarantine(warehouse, read_snapshots(spark, data_dir), run_time)
    return (
        warehouse.read(VALIDATED)
        .groupBy("fetched_at", "verdict")
        .agg(
            F.count("*").alias("records"), F.sum("market_cap").alias("total_market_cap")
        )
    )
