"""Helpers for building small input tables. All test assets, venues and users are synthetic."""

import io
import json
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coinstrata.schemas import INPUT_SCHEMAS

START = datetime(2025, 1, 27, 9)


def at(days=0, **offset):
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(days=days, **offset)


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using an input table's schema. Missing fields are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    )


def make_df(spark, table_name, rows):
    """Build a DataFrame from dicts using an input table's schema. See ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_table(data_dir, table_name, rows):
    """Append ``rows`` to an input table as one Parquet file and return the data directory."""
    path = Path(data_dir, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), path / f"{uuid.uuid4().hex}.parquet"
    )
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def record(asset, rank=1, price=10, cap=1000, **attributes):
    """Build a raw listing record for one asset, with numeric fields as strings."""
    numeric_fields = {
        "market_cap_rank": rank,
        "current_price": price,
        "market_cap": cap,
    }
    return {
        "id": asset,
        "symbol": (asset or "nil")[:3],
        "name": f" {asset} ",
        **{
            name: None if value is None else str(value)
            for name, value in numeric_fields.items()
        },
        **attributes,
    }


def make_snapshot(fetched_at, *records):
    """Build the raw rows for one snapshot."""
    return [{"fetched_at": fetched_at, **attributes} for attributes in records]


def day(day_offset):
    """Return the date ``day_offset`` days after ``START``."""
    return at(day_offset).date()


def make_daily_snapshots(**prices_by_asset):
    """Build one snapshot per day, omitting an asset on days when its price is ``None``."""
    return [
        row
        for asset, prices in prices_by_asset.items()
        for day_offset, price in enumerate(prices)
        if price is not None
        for row in make_snapshot(at(day_offset), record(asset, price=price))
    ]


def make_response(
    request_id, fetched_at, body, page=1, status=200, currency="usd", per_page=2
):
    """Build an API response row. A list body is serialized to JSON; others are left unchanged."""
    return {
        "request_id": request_id,
        "fetched_at": fetched_at,
        "vs_currency": currency,
        "page": page,
        "per_page": per_page,
        "received_at": fetched_at,
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, list) else body,
    }


def make_raw_file(path, content, modified_at=START):
    """Build a raw file row. Records are serialized by file extension; text and bytes are stored as is."""
    if isinstance(content, list) and path.endswith(".json"):
        content = json.dumps(content, indent=2)
    elif isinstance(content, list | pa.Table):
        table = (
            content if isinstance(content, pa.Table) else pa.Table.from_pylist(content)
        )
        pq.write_table(table, buffer := io.BytesIO(), row_group_size=2)
        content = buffer.getvalue()
    return {
        "file_path": path,
        "landing_root": path.partition("/")[0],
        "modified_at": modified_at,
        "content": content.encode() if isinstance(content, str) else content,
    }


def make_tick(
    tick_id, traded_at, price=10.0, quantity=1.0, asset="alpha", venue="north"
):
    """Build an exchange tick with zero ingestion latency."""
    return {
        "tick_id": tick_id,
        "asset_id": asset,
        "venue": venue,
        "traded_at": traded_at,
        "received_at": traded_at,
        "price": price,
        "quantity": quantity,
    }


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of values for a single column."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_nulls_first_key)
    return [value for (value,) in rows] if len(columns) == 1 else rows


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]
