"""A small synthetic test dataset of edge cases: ties, boundary values, gaps, nulls and malformed text."""

import json
import random
from datetime import datetime, time, timedelta

from quotemill.functions.times import HOUR_MS
from tests.support import (
    make_api_asset,
    day,
    make_response_body,
    make_quote,
    responses,
    make_snapshot,
)

QUOTE_ASSET_IDS = ["asset-0"] * 6 + [
    "asset-1",
    "asset-5",
    "ASSET-1",
    "frozen",
    "frozen",
    "spiky",
    "",
    None,
]
SYMBOLS = [
    "BTC",
    "BTC",
    "ETH",
    "ETH",
    "btc",
    "ETH ",
    "ВTC",
    "\U0001d401TC",
    "ＢTC",
    "ß",
    "",
    " ",
    None,
]
NAMES = [
    "Alpha",
    " alpha ",
    "ALPHA",
    "Beta",
    "Ärger",
    "ärger",
    'Tab\t"quoted"',
    "x" * 1200,
    "",
    None,
]
RANKS = [None, -1, 0, 1, 1, 1, 10, 11, 50, 51, 100, 101]
PRICES = [
    "0.00000001",
    "0.1",
    "0.2",
    "0.3",
    "0.6",
    "1",
    "1",
    "1.01",
    "2",
    "49.99999999",
    "12345678901.12345678",
]
MARKET_CAPS = [
    "0.01",
    "100",
    "100",
    "100",
    "250",
    "333.33",
    "1000",
    "99999999999999999.98",
    "99999999999999999.99",
]
CHANGES = [
    None,
    "0",
    "0",
    "10",
    "-10",
    "10.00000001",
    "-9.99999999",
    "1",
    "-1",
    "0.01",
    "2.5",
    "-35.12345678",
]

EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "1,5",
        "5%",
        "\t1",
        "1\n",
        "١",
        "1_0",
        "0x10",
        "1d",
        "1e",
        ".",
    ),
    *(
        "0",
        "-1",
        " 7 ",
        "+3",
        "4.",
        ".5",
        "1.5E+1",
        "25e-3",
        "0.000000004",
        "0.000000005",
        "0.004",
        "0.005",
        "9" * 41,
    ),
]

EDGE_CASE_BODIES = [
    *(
        None,
        "",
        "  ",
        "null",
        "42",
        '"text"',
        "[]",
        "{}",
        "<html></html>",
        "[" + make_response_body(make_api_asset("a")) + "]",
    ),
    *(
        make_response_body(make_api_asset("a"))[:-1],
        make_response_body(make_api_asset("a")) + "x",
        make_response_body(make_api_asset("a")) * 2,
        make_response_body(make_api_asset("a")).replace('"', "'"),
    ),
    *(
        make_response_body(),
        make_response_body(1),
        make_response_body(make_api_asset("a"), None),
        make_response_body([make_api_asset("a")]),
        make_response_body({}),
        make_response_body(make_api_asset("a"), make_api_asset("a")),
    ),
    *(
        make_response_body(make_api_asset("a"), timestamp=value)
        for value in (None, "17", 1.5, 1e3, 2**63, -(2**31), True)
    ),
    *(
        json.dumps({"timestamp": 1, "data": value})
        for value in (
            None,
            "down",
            make_api_asset("a"),
            json.dumps([make_api_asset("a")]),
        )
    ),
    json.dumps({"Timestamp": 1, "data": [make_api_asset("a")]}),
    json.dumps({"data": [], "timestamp": "soon"}),
    json.dumps(
        {
            "data": [make_api_asset("b", tokens={"1": [2]}, live=True, tags=[])],
            "timestamp": 5,
        },
        indent=2,
    ),
    make_response_body(make_api_asset("d", name='1 "é" \\ 2')),
    '{"timestamp": 7, "data": [{"id": "c", "rank": 3, "priceUsd": 12345678901.12345678900, "marketCapUsd": 1.50E+3}]}',
]


def _generate_history_rows(rng):
    rows = []
    for asset_index in range(24):
        attributes = {"symbol": rng.choice(SYMBOLS), "name": rng.choice(NAMES)}
        first_offset = rng.choice([-40, -40, -25, 10])
        last_offset = rng.choice([55, 55, 55, 30])
        for offset in range(first_offset, last_offset + 1):
            if offset in (3, 4) or rng.random() < (0.7 if offset == 20 else 0.1):
                continue
            if rng.random() < 0.02:
                attributes = {"symbol": rng.choice(SYMBOLS), "name": rng.choice(NAMES)}
            for _ in range(rng.choice([1, 1, 1, 2, 4])):
                row = make_snapshot(
                    f"asset-{asset_index}",
                    on=day(offset),
                    price=rng.choice(PRICES + ["0", "-1"] * (asset_index == 5)),
                    cap=rng.choice(
                        MARKET_CAPS[: 7 + 2 * (offset % 9 == 0)]
                        + ["0", "-50"] * (asset_index == 6)
                    ),
                    change="0.1" if asset_index == 7 else rng.choice(CHANGES),
                    rank=rng.choice(RANKS),
                    at=datetime.combine(day(offset), time(11))
                    + timedelta(minutes=rng.choice([0, 1, 2, 1440, 9000])),
                    **attributes,
                )
                rows += [row] * rng.choice([1, 1, 1, 2])
    zero_sum_rows = [
        make_snapshot("asset-0", day(-45), cap=5, change=None, symbol="BTC"),
        make_snapshot("lone", day(-45), cap=-5),
    ]
    btc_eth_rows = [
        make_snapshot(f"lead-{n}", day(55), cap=40 + n, symbol=symbol)
        for n, symbol in enumerate(SYMBOLS[:4])
    ]
    return rows + zero_sum_rows + btc_eth_rows


def _generate_core_rows(rng, history):
    rows_by_key = {
        (row["asset_id"], row["load_date"]): row
        for row in history
        if row["load_date"] in (day(0), day(54))
    }
    overrides = [{}, {}, {"rank": 77}, {"load_datetime": datetime(2024, 4, 1)}]
    rows = [row | rng.choice(overrides) for row in rows_by_key.values()]
    late_load_time = datetime(2024, 3, 10, 2, 30, 0, 250)
    return rows[3:] + [
        make_snapshot(asset_id, day(60), name=NAMES[7], at=late_load_time)
        for asset_id in ("asset-1", "newcomer", None)
    ]


def _generate_raw_rows(rng):
    def sample_number(typical_values):
        return rng.choice(EDGE_CASE_NUMBERS if rng.random() < 0.1 else typical_values)

    rows = []
    for _ in range(2500):
        asset_id = rng.choice(QUOTE_ASSET_IDS)
        if rng.random() < 0.05:
            asset_id = f"rare-{rng.randrange(4)}"
        offset_ms = rng.randrange(58 * 48, 62 * 48) * HOUR_MS // 2 + rng.choice(
            [0, 0, 0, -1, 1]
        )
        prices_by_asset = {
            "frozen": ["1", "1.0", "1e0"] * 15 + ["1.1"],
            "spiky": ["10", "10.1", "9.9"] * 8 + ["12", "30"],
        }
        loaded_at = datetime.combine(day(0), time()) + timedelta(
            seconds=offset_ms // 1000 + rng.choice([60, 3600, 3601])
        )
        row = make_quote(
            asset_id,
            price=sample_number(prices_by_asset.get(asset_id, PRICES)),
            cap=sample_number(MARKET_CAPS),
            change=sample_number(CHANGES),
            rank=sample_number([str(rank) for rank in RANKS]),
            symbol=rng.choice(SYMBOLS[1:]),
            ms=offset_ms,
            on=day(rng.choice([54, 58, 59, 60])),
            at=loaded_at,
            volumeusd24hr=sample_number(MARKET_CAPS),
            supply=sample_number(MARKET_CAPS),
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return [
        *rows,
        make_quote("asset-0", price="n/a", on=day(10)),
        make_quote("asset-0", cap="0", on=day(70)),
    ]


def _generate_responses():
    run_time = datetime(2024, 3, 10, 2, 30)
    valid_body = make_response_body(
        make_api_asset("asset-0", "2"), make_api_asset("btc", "3")
    )
    invalid_body = make_response_body(make_api_asset("asset-1", cap=None))
    return [
        *responses(*EDGE_CASE_BODIES, valid_body, valid_body, on=day(58), at=run_time),
        *responses(
            make_response_body(make_api_asset("replaced")),
            on=day(58),
            at=run_time - timedelta(hours=1),
            first_id=100,
        ),
        *responses("", on=day(58), at=run_time + timedelta(hours=1), first_id=101),
        *responses(invalid_body, on=day(59), at=run_time, first_id=102),
        *responses("{}", on=day(60), at=run_time, first_id=103),
        *responses(valid_body, on=day(0), at=run_time, first_id=104),
    ]


def _generate_rules():
    rule_specs = [
        ("not_null", ["symbol"], {}),
        ("not_null", ["Symbol"], {}),
        ("not_null", ["symbol", "rank"], {}),
        ("not_null", [None], {}),
        ("unique", [], {}),
        ("unique", ["symbol", "rank"], {}),
        ("unique", ["rank", "rank"], {}),
        ("accepted_values", ["symbol"], {"allowed_values": ["BTC", None, ""]}),
        ("accepted_values", ["symbol"], {}),
        ("accepted_values", ["rank"], {"allowed_values": ["1"]}),
        ("accepted_range", ["change_24h"], {"min_value": -10, "max_value": 10}),
        (
            "accepted_range",
            ["rank"],
            {"min_value": 1, "max_value": 100, "is_inclusive": False},
        ),
        ("accepted_range", ["market_cap"], {}),
        ("accepted_range", ["load_date"], {"min_value": 0}),
        ("Unique", ["rank"], {}),
    ]
    rules = [
        {"target_table": table, "rule_kind": kind, "target_columns": columns, **params}
        for table in ("asset_history", "core_assets", "elsewhere")
        for kind, columns, params in rule_specs
    ]
    return [rule | {"rule_id": index << 28} for index, rule in enumerate(rules)]


def _generate_refreshes():
    refreshes = [
        (day(0), 2, 5),
        (day(0), 2, None),
        (day(0), 1, 7),
        (day(1), 1, 3),
        (day(-9), 1, 0),
    ]
    return [
        {
            "refresh_id": refresh_id,
            "load_date": load_date,
            "load_datetime": datetime(2024, 3, 10, hour),
            "total_assets": total_assets,
        }
        for refresh_id, (load_date, hour, total_assets) in enumerate(refreshes)
    ]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    history = _generate_history_rows(rng)
    return {
        "asset_history": rng.sample(history, len(history)),
        "core_assets": _generate_core_rows(rng, history),
        "raw_assets": _generate_raw_rows(rng),
        "api_responses": _generate_responses(),
        "quality_rules": _generate_rules(),
        "archive_history": history,
        "archive_summary": _generate_refreshes(),
    }
