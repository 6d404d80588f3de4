"""Generate a small, seeded market dataset covering edge cases and data quality issues. All data is
synthetic, including the malformed numbers, timestamps and JSON."""

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from coinstrata.schemas import NUMERIC_TEXT_COLUMNS
from tests.tables import (
    at,
    make_raw_file,
    record,
    make_response,
    make_snapshot,
    make_tick,
    write_table,
)

# Includes IDs that differ only in case or whitespace, and two whose code point and UTF-16 sort orders differ.
ASSETS = ["alpha", "Alpha", "alpha ", "", "\uff5e", "\U0001f680", "x" * 101] + [
    f"coin-{i:02d}" for i in range(17)
]
EDGE_CASE_NUMBERS = [
    *(None, "", " ", "n/a", "NaN", "inf", "Infinity"),
    *("1,000", "1d", "0x1p3", "1e", ".", "+", "1 2"),
    *(
        "1e999",
        "\u0663",
        "7\u00a0",
        "5\x0b",
        "\t12.5\r\n",
        "+.5",
        "5.",
        "1E3",
        "0",
        "-3",
        "1e-2",
    ),
]
HUGE_NUMBERS = [
    "2e23",
    "2.82879384806159e17",
    "9.999999999999999e27",
    "1e28",
    "1e300",
    "0.005",
]
EDGE_CASE_RANKS = [
    None,
    "0",
    "-4",
    "10",
    "10.0",
    "1e1",
    "10.5",
    "50",
    "51",
    "998",
    "999",
    "1000",
    "3e9",
]
EDGE_CASE_CHANGES = ["10", "-10", "0", "999999.99994", "999999.99995", "0.00005"]
EDGE_CASE_NAMES = [
    None,
    "",
    " \t",
    "\u00a0Wide\u3000Name\x1c\u2028",
    "n" * 256,
    'a "b"\n\\c',
    "\u200bz",
]
EDGE_CASE_SYMBOLS = [None, "", "dup", "DUP", "dup ", "s" * 21, "éω", "\U0001f680" * 20]
EDGE_CASE_TIMESTAMPS = [
    *(None, "", "2025-02-30T00:00:00Z", "2025-02-03T24:00:00Z", "2025-02-03T23:59:60Z"),
    *("2025-02-03 09:00:00Z", "2025-02-03T09:00:00", "2025-02-03T09:00:00.1234567Z"),
    *("2025-02-03T09:00:00Z\n", "0000-01-01T00:00:00Z", "2031-01-01T00:00:00.5Z"),
]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
INVALID_RESPONSE_BODIES = [
    *(
        None,
        "",
        "<html>busy</html>",
        '{"error":"busy"}',
        '[{"id":"cut',
        "null",
        "[1]",
        "[null]",
    ),
    *(
        '[{"id":"a"}] trailing',
        '[{"id":"a"}],[{"id":"b"}]',
        '["{}"]',
        "[[{}]]",
        "[{'id':'a'}]",
    ),
]

# This wall-clock time does not exist in the time zone of the test session.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 250)


def _maybe_edge_case(rng, rate, edge_cases, default):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _generate_listing_record(rng, asset, rank, price, fetched_at):
    market_cap = rng.choice([3e6, 3e6, round(price * 1e9 / rank**2)])
    row = record(asset, rank, f"{price:.6g}", market_cap)
    row |= {
        "total_volume": str(market_cap * rng.choice([0.1, 0.5, rng.random()])),
        "high_24h": str(price * rng.uniform(1, 1.1)),
        "low_24h": str(price * rng.uniform(0.9, 1.001)),
        "ath": f"{price * rng.uniform(0.9, 1.02):.6g}",
        "price_change_percentage_24h": _maybe_edge_case(
            rng, 0.1, EDGE_CASE_CHANGES, str(rng.gauss(0, 8))
        ),
        "total_supply": _maybe_edge_case(rng, 0.1, HUGE_NUMBERS, "21000000"),
        "ath_change_percentage": _maybe_edge_case(
            rng, 0.1, EDGE_CASE_DOUBLES, -12.34565
        ),
        "roi": rng.choice(
            [None, {}, {"times": 1.5, "currency": "usd", "percentage": 150.0}]
        ),
    }
    for column in NUMERIC_TEXT_COLUMNS:
        row[column] = _maybe_edge_case(rng, 0.03, EDGE_CASE_NUMBERS, row.get(column))
    updated_at = fetched_at - timedelta(
        seconds=rng.choice([0, 30.5, 3600, 3600.000001, -1])
    )
    return row | {
        "id": _maybe_edge_case(rng, 0.005, [None], asset),
        "symbol": _maybe_edge_case(rng, 0.1, EDGE_CASE_SYMBOLS, asset[-3:]),
        "name": _maybe_edge_case(rng, 0.1, EDGE_CASE_NAMES, row["name"]),
        "market_cap_rank": _maybe_edge_case(
            rng, 0.1, EDGE_CASE_RANKS, row["market_cap_rank"]
        ),
        "last_updated": _maybe_edge_case(
            rng, 0.1, EDGE_CASE_TIMESTAMPS, f"{updated_at.isoformat()}Z"
        ),
    }


def _generate_snapshots(rng):
    # The base time is 09:00, so a 15-hour offset falls exactly on midnight.
    fetch_times = [
        at(day, hours=hour)
        for day in range(41)
        for hour in rng.sample([0, 3.1, 9, 15], 2)
    ]
    fetch_times = sorted(
        time for time in fetch_times if time.date() != at(12).date()
    ) + [DST_GAP_TIMESTAMP]
    prices = {asset: rng.uniform(0.5, 90) for asset in ASSETS}
    rows = []
    for fetched_at in fetch_times:
        sector_returns = [rng.gauss(0, 0.06) for _ in range(4)]
        for i, asset in enumerate(ASSETS):
            if i != 8:
                prices[asset] *= math.exp(
                    sector_returns[i % 4] + rng.gauss(0, 0.002 * i)
                )
            for _ in range(rng.choices([0, 1, 2], [4, 94, 2])[0]):
                listing = _generate_listing_record(
                    rng, asset, 1 + 3 * i, prices[asset], fetched_at
                )
                rows += make_snapshot(
                    fetched_at, *[listing] * rng.choices([1, 3], [99, 1])[0]
                )
    rows += make_snapshot(at(5, minutes=1), record(None), record(None))
    rows += make_snapshot(
        at(6, minutes=1), record("alpha", rank=None), record("fleeting", 999, 1e-9)
    )
    rows += make_snapshot(
        at(7, minutes=1), record("alpha", cap=0), record("Alpha", cap=0)
    )
    rows += make_snapshot(at(8, minutes=1), *(record(f"even-{i}") for i in range(10)))
    rows += make_snapshot(
        at(9, minutes=1), *(record(f"w{n}", cap=n or 1e30) for n in range(14))
    )
    return rows + make_snapshot(DST_GAP_TIMESTAMP, record("newcomer", rank=70))


def _generate_responses(rng):
    rows = []

    def add_response(fetched_at, body, **kwargs):
        rows.append(make_response(100 + 3 * len(rows), fetched_at, body, **kwargs))

    def generate_body(fetched_at, page):
        records = []
        for i in range(6 * page - 6, 6 * page):
            listing = _generate_listing_record(
                rng, ASSETS[i], 1 + 4 * i, rng.uniform(1, 9), fetched_at
            )
            listing |= {
                "ath_change_percentage": "-5",
                "atl": 4.1e-7,
                "max_supply": 10**25,
            }
            listing |= rng.choice(
                [{}, {}, {"ID": True}, {"tags": [1, {"a": None}]}, {"roi": 7}]
            )
            records.append(
                {
                    k: v
                    for k, v in listing.items()
                    if v is not None or rng.random() < 0.5
                }
            )
        return json.dumps(records, indent=rng.choice([None, 2]))

    for i, invalid_body in enumerate(INVALID_RESPONSE_BODIES):
        fetched_at = at(i // 2, microseconds=i)
        for currency in rng.choice([["usd"], ["usd", "eur"], ["USD", "usd", "a/b =%"]]):
            for page in (1, 2, 3):
                attempts = [
                    (200, generate_body(fetched_at, page))
                    for _ in range(rng.choice([1, 1, 2]))
                ]
                if page == 2:
                    attempts = attempts * (i % 4 > 0) + [
                        (200, invalid_body),
                        (None, None),
                        (500, "[]"),
                    ]
                for status, body in rng.sample(attempts, len(attempts)):
                    add_response(
                        fetched_at,
                        body,
                        page=page,
                        status=status,
                        currency=currency,
                        per_page=6,
                    )
    add_response(at(-1), [record("twin"), record("twin"), {}])
    add_response(at(-2), [record("tail", rank=2000)])
    add_response(at(20), [])
    add_response(DST_GAP_TIMESTAMP, [record("alpha")], currency="eur")
    add_response(at(42), [record("alpha")])
    add_response(at(42), None, page=2, status=None)
    return rows


def _generate_landed_files(rng):
    suffixes_by_root = {
        "north": [".json", ".parquet", ".PARQUET", ".parquet.tmp"],
        "json_only": [".json", ".csv"],
        "strays": [".csv"],
    }
    partitions = [
        "2025-02-03",
        "2025-02-04",
        "2025-04-01",
        "2025-02-30",
        "2025-2-3",
        "2025-01-01/old",
    ]
    return [
        {
            "file_path": f"{root}/raw/{partition}/listing_{i}{suffix}",
            "landing_root": root,
            "size_bytes": rng.choice([0, -1, 10, 500, 2**40]),
            "modified_at": at(rng.randrange(4 if suffix == ".parquet" else 6)),
        }
        for root in suffixes_by_root
        for partition in partitions[: 1 if root == "strays" else None]
        for i in range(4)
        for suffix in suffixes_by_root[root]
        if rng.random() < 0.8
    ]


def _generate_stage_entry(rng):
    files = [
        {"format": "json", "path": "a", "size_kb": 1.5},
        {"format": 1, "size_kb": "2"},
        3,
        None,
    ]
    metadata = [
        None,
        "{}",
        "[]",
        "7",
        '"text"',
        '{"files": {"format": "json"}}',
        '{"files": [',
        "",
    ]
    metadata += ['{"files": [{}]} trailing', '{"Files": [{}]}', '[{"files": [{}]}]']
    metadata += [
        json.dumps({"records_count": n, "files": files})
        for n in (5, -5, 5.0, "5", 2**70)
    ]
    return {
        "stage": rng.choice(["bronze", "Bronze", "gold"]),
        "status": rng.choice(["success", "Success", "failed", "FAILED", "running"]),
        "records_processed": rng.choice([None, 0, 100, 2**31 - 1]),
        "duration_seconds": rng.choice(
            [None, Decimal(0), Decimal(rng.randrange(-99, 999)) / 100]
        ),
        "error_message": rng.choice([None, "", "made-up error"]),
        "metadata": rng.choice(metadata),
    }


def _generate_run_log(rng):
    return [
        {
            "run_id": run_id,
            "run_timestamp": at(hours=rng.randrange(150) * 0.7),
            **_generate_stage_entry(rng),
        }
        for run_id in rng.sample(range(-20, 2000), 400)
    ]


def _generate_stage_reports(rng):
    durations = ["0.005", "-0.005", "99999999.994", "99999999.995", "-99999999.995"]
    rows = []
    for report_id in rng.sample(range(-50, 10**12), 150):
        row = {
            "report_id": report_id,
            "reported_at": rng.choice([None, at()]),
            **_generate_stage_entry(rng),
        }
        row["stage"] = _maybe_edge_case(
            rng, 0.2, [None, "", "\U0001f680" * 50, "s" * 51], "silver"
        )
        row["status"] = _maybe_edge_case(
            rng, 0.2, [None, "s" * 20, "s" * 20 + " "], "success"
        )
        row["duration_seconds"] = rng.choice([None, *map(Decimal, durations)])
        rows += [row] * rng.choice([1, 1, 3])
    return rows


def _ticks(rng):
    rows = []
    for tick_id in rng.sample(range(10**6), 1500):
        # Use 10-minute intervals to produce tied timestamps and gaps of exactly one hour.
        traded_at = at(
            rng.choice([33, 36, 37, 38, 40, 41, 42]), minutes=10 * rng.randrange(144)
        )
        traded_at += timedelta(microseconds=rng.choice([0, 0, 0, 1, 299_999_999]))
        row = make_tick(
            tick_id,
            traded_at,
            _maybe_edge_case(
                rng, 0.05, EDGE_CASE_DOUBLES, float(rng.randrange(90, 111))
            ),
            _maybe_edge_case(rng, 0.05, EDGE_CASE_DOUBLES, rng.lognormvariate(0, 1.5)),
            rng.choices(
                ["alpha", "Alpha", "coin-01", "unlisted", None], [70, 15, 9, 3, 3]
            )[0],
            rng.choice(["north", "North", "\uff5e", "\U0001f680"]),
        )
        row["received_at"] += timedelta(
            seconds=rng.choice([-1, 5, rng.expovariate(0.3)])
        )
        rows += [row] * rng.choice([1] * 9 + [3])
    return rows


def _generate_alert_rules(rng):
    return [
        {
            "rule_id": rule_id,
            "user_id": rule_id % 7,
            "asset_id": rng.choice(["alpha", "alpha", "Alpha", "unknown"]),
            "direction": rng.choice(["above", "ABOVE", "below", "Below", "sideways"]),
            "threshold": _maybe_edge_case(
                rng, 0.1, EDGE_CASE_DOUBLES, float(rng.randrange(88, 113))
            ),
            "created_at": (created_at := at(35, minutes=10 * rng.randrange(1100))),
            "expires_at": rng.choice(
                [None, created_at + timedelta(minutes=10 * rng.randint(-1, 9))]
            ),
        }
        for rule_id in range(300)
    ]


def _generate_trades(rng):
    rows = []
    for trade_id in range(200):
        traded_at = at(rng.randint(-3, 45), hours=rng.choice([0, 15]))
        row = {
            "trade_id": trade_id,
            "portfolio_id": rng.choice([1, 1, rng.randrange(60)]),
            "asset_id": rng.choice(["alpha", "coin-03", "fleeting", "unlisted"]),
            "traded_at": traded_at,
            "booked_at": traded_at + timedelta(days=2),
            "quantity": Decimal(
                rng.choice(["0.1", "0.2", "-0.3", "-0.1", "0", "0.00000001"])
            ),
            "price": _maybe_edge_case(rng, 0.1, EDGE_CASE_DOUBLES, rng.uniform(1, 90)),
            "fee": _maybe_edge_case(rng, 0.2, EDGE_CASE_DOUBLES, rng.random()),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_tracked_assets(rng):
    categories = [
        None,
        [],
        [None, " "],
        ["Gaming", " gaming ", "lending"],
        ["\tlending", "Uncategorized"],
    ]
    return [
        {
            "asset_id": asset,
            "categories": rng.choice(categories),
            "min_price": rng.choice([*EDGE_CASE_DOUBLES, 20.0]),
            "max_price": rng.choice([*EDGE_CASE_DOUBLES, 50.0]),
        }
        for asset in [*ASSETS[:18], "unlisted"]
    ]


def _generate_raw_files(rng):
    contents = [[record("alpha"), record(None)], [record("alpha")], b""]
    return [
        make_raw_file(
            f"north/raw/{at(day):%Y-%m-%d/crypto_raw_%Y%m%d_%H%M%S}.{suffix}", content
        )
        for day in range(0, 40, 4)
        for suffix, content in zip(("json", "parquet"), rng.choices(contents, k=2))
    ]


def write_edge_case_tables(data_dir, seed=1):
    """Write each input table as two Parquet files, with rows in random order."""
    rng = random.Random(seed)
    generators = {
        "market_snapshots": _generate_snapshots,
        "api_pages": _generate_responses,
        "landed_files": _generate_landed_files,
        "run_log": _generate_run_log,
        "stage_reports": _generate_stage_reports,
        "exchange_ticks": _ticks,
        "alert_rules": _generate_alert_rules,
        "portfolio_trades": _generate_trades,
        "tracked_assets": _generate_tracked_assets,
        "raw_files": _generate_raw_files,
    }
    for table_name, generate_rows in generators.items():
        rows = generate_rows(rng)
        rng.shuffle(rows)
        write_table(data_dir, table_name, rows[::2])
        write_table(data_dir, table_name, rows[1::2])
