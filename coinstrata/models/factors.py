"""Common factors of daily returns, computed by singular value decomposition.

The returns matrix is tall and skinny: one row per asset and one column per date. Its date-by-date
Gram matrix, whose size depends only on the number of dates, is therefore summed across tasks, and
only that matrix is decomposed on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstrata.models.fitting import clip
from coinstrata.operators.correlation import build_return_series, to_matrix
from coinstrata.operators.prices import daily_returns
from coinstrata.runtime import materialize, empty_dataframe
from coinstrata.sources.tables import read_prices

MAX_ABS_RETURN = 0.5

_EXPOSURES_SCHEMA = (
    "id string, factor_number int, exposure double, explained_share double"
)


def _gram_matrix(series: DataFrame, calendar: np.ndarray) -> np.ndarray:
    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((len(calendar), len(calendar)))
        for batch in batches:
            returns = np.nan_to_num(to_matrix(batch, calendar))
            gram += returns.T @ returns
        yield pa.record_batch({"row": np.arange(len(gram)), "cells": list(gram)})

    gram_rows = (
        series.mapInArrow(compute_partial_gram, "row bigint, cells array<double>")
        .groupBy("row")
        .agg(Summarizer.sum(array_to_vector("cells")).alias("cells"))
    )
    return np.array([row.cells.toArray() for row in sorted(gram_rows.collect())])


def _leading_factors(gram: np.ndarray, n_factors: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading eigenvectors as columns, and each eigenvalue's share of the trace.

    Signs are chosen so that each vector's largest-magnitude entry is positive.
    """
    eigvals, eigvecs = np.linalg.eigh(gram)
    eigvals = eigvals[::-1][:n_factors]
    eigvecs = eigvecs[:, ::-1][:, :n_factors]
    above_tolerance = eigvals > eigvals[0] * len(gram) * np.finfo(float).eps
    eigvals = eigvals[above_tolerance]
    eigvecs = eigvecs[:, above_tolerance]
    magnitudes = np.abs(eigvecs)
    max_rows = np.isclose(
        magnitudes, magnitudes.max(axis=0), rtol=1e-12, atol=0
    ).argmax(axis=0)
    return eigvecs * np.sign(
        eigvecs[max_rows, np.arange(len(eigvals))]
    ), eigvals / np.trace(gram)


def factor_exposures(raw: DataFrame, n_factors: int = 3) -> DataFrame:
    """Compute each asset's exposure to the leading return factors, with their explained shares.

    Assets need at least 20 daily returns. Returns are clipped to +/-50%, missing returns are filled
    with 0, and the data is not centred.
    """
    clipped = clip(F.col("daily_return"), -MAX_ABS_RETURN, MAX_ABS_RETURN)
    returns = daily_returns(raw).withColumn("daily_return", clipped)
    series = materialize(build_return_series(returns))
    days = series.select(F.explode("days")).distinct().collect()
    if not days:
        return empty_dataframe(raw.sparkSession, _EXPOSURES_SCHEMA)
    calendar = np.sort([day for (day,) in days])
    factors, explained_shares = _leading_factors(
        _gram_matrix(series, calendar), n_factors
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exposures = np.nan_to_num(to_matrix(batch, calendar)) @ factors
            for i, share in enumerate(explained_shares):
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "factor_number": np.full(len(batch), i + 1, dtype=np.int32),
                        "exposure": exposures[:, i],
                        "explained_share": np.full(len(batch), share),
                    }
                )

    return series.mapInArrow(project, _EXPOSURES_SCHEMA)


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's exposure to the top three factors of daily returns."""
    return factor_exposures(read_prices(spark, data_dir))
