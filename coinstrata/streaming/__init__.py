"""Streaming versions of the pipeline layers and live reports on the trade feed.

The layer, candle, spike, gap and alert streams must accept arbitrarily late data. That rules out
watermarks, and without one the state store would grow unbounded. These streams keep their state in
Parquet instead, where each micro-batch appends rows only for the keys it affects. Writes are
idempotent, so replaying a batch after a restart creates no duplicates.

The streams in ``signals`` favor latency over completeness: emitted results are final.
"""
