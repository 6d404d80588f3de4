"""All single-snapshot data quality checks, as a scorecard and as a pipeline validation stage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.operators.cleaning import clean
from coinstrata.operators.snapshots import read_latest_snapshot
from coinstrata.plans.stages import StageTimer, StageResult
from coinstrata.quality import consistency, constraints, plausibility
from coinstrata.sources.tables import read_table

ERROR, WARNING = "error", "warning"


class ConstraintViolationError(ValueError):
    """Raised when a snapshot violates the staging table's constraints."""


def score_snapshot(raw: DataFrame, tracked_assets: DataFrame) -> DataFrame:
    """Return one row per check with its number of findings.

    Constraint violations have severity ``error`` and implausible values have severity ``warning``.
    Run the query named after a check to see its individual findings.
    """
    cleaned, row_count = clean(raw), F.count("*")
    key_violations = constraints.find_key_violations(cleaned).filter(
        F.col("table_name") == "staging"
    )
    null_counts = constraints.null_counts(cleaned, "staging", ["symbol", "name"])
    freshness_failures = F.sum(
        F.col("stale_rows") + F.col("future_rows") + F.col("unknown_rows")
    )
    inconsistencies = consistency.count_inconsistencies(raw)
    checks = [
        ("check_primary_key", ERROR, key_violations, row_count),
        ("check_not_null", ERROR, null_counts, F.sum("null_count")),
        ("check_rank_valid", ERROR, constraints.find_invalid_ranks(raw), row_count),
        (
            "check_type_bounds",
            ERROR,
            constraints.find_oversized_values(cleaned),
            row_count,
        ),
        (
            "numeric_coercion",
            WARNING,
            constraints.profile_numeric_columns(raw),
            F.sum("rejected_values"),
        ),
        (
            "check_freshness",
            WARNING,
            plausibility.measure_freshness(raw),
            freshness_failures,
        ),
        (
            "check_price_range",
            WARNING,
            plausibility.find_implausible_prices(raw, tracked_assets),
            row_count,
        ),
        ("check_field_consistency", WARNING, inconsistencies, F.sum("violations")),
    ]
    summaries = [
        report.agg(
            F.lit(name).alias("check_name"),
            F.lit(severity).alias("severity"),
            F.coalesce(finding_count, F.lit(0)).alias("findings"),
        )
        for name, severity, report, finding_count in checks
    ]
    return reduce(DataFrame.unionByName, summaries).withColumn(
        "passed", F.col("findings") == 0
    )


def check_snapshot(
    raw: DataFrame, tracked_assets: DataFrame, source: str
) -> StageResult:
    """Run the checks as a pipeline stage, reporting all findings and raising if any is an error."""
    timer = StageTimer("check")
    results = score_snapshot(raw, tracked_assets).collect()
    findings = {
        result.check_name: result.findings for result in results if not result.passed
    }
    if any(result.severity == ERROR and not result.passed for result in results):
        raise ConstraintViolationError(f"{source} has these findings: {findings}")
    return timer.succeeded(raw.count(), source=source, findings=findings)


def snapshot_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of findings per data quality check for the latest snapshot."""
    snapshot = read_latest_snapshot(spark, data_dir)
    return score_snapshot(snapshot, read_table(spark, data_dir, "tracked_assets"))
