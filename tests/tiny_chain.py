"""Generate a tiny retail dataset covering edge cases. All ids, replies and malformed text are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillcast.columns import ARCHETYPES, MODEL_FEATURES
from tillcast.sources.schemas import COLUMN_TYPES, NODES_TYPE

FIRST_DAY, LAST_DAY, CALENDAR_DAYS = 3, 160, 200
ITEMS = [
    "A",
    "a",
    "A ",
    'B,"x"',
    "Å",
    "～",
    "\U0001f4e6",
    *(f"ITEM_{n}" for n in range(50)),
]
STORES = ["N_1", "N_2", "S 1"]
STAPLE, HIGH_TICKET, VOLATILE, SLOW_MOVING = ARCHETYPES

_STRING_LIST = pa.list_(pa.string())
_NODE_FIELDS = {
    "tree": pa.int32(),
    "node": pa.int32(),
    "feature": pa.string(),
    "threshold": pa.float64(),
    "categories": _STRING_LIST,
    "left_node": pa.int32(),
    "right_node": pa.int32(),
    "leaf_value": pa.float64(),
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": _STRING_LIST,
    NODES_TYPE: pa.list_(pa.struct(_NODE_FIELDS)),
}


def date_of(d: int) -> date:
    return date(2023, 10, 6) + timedelta(days=d)


def week_of(d: int) -> int:
    week = (d - 1) // 7
    return 12340 + week if week < 13 else 12388 + week


def _timestamp_of(d: int, minutes: int = 0) -> datetime:
    return datetime.fromordinal(date_of(d).toordinal()) + timedelta(minutes=minutes)


def write_table(
    folder: Path, name: str, rows: list[tuple], days: list[int] = ()
) -> None:
    types = COLUMN_TYPES[name] | {f"d_{d}": "int" for d in days}
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in types.items()})
    records = [dict(zip(types, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")


def _generate_histories(rng: random.Random) -> dict[tuple, dict[int, int | None]]:
    days = range(FIRST_DAY, LAST_DAY + 1)

    def generate_sales(scale: float) -> dict[int, int]:
        return {
            d: int(rng.expovariate(1) * scale * (2 if d % 7 < 2 else 1)) for d in days
        }

    histories = {
        (item, store): generate_sales(rng.choice([0.4, 6]))
        for item in ITEMS[:7]
        for store in STORES
    }
    histories |= {
        (item, STORES[0]): generate_sales(rng.choice([0.3, 1.5, 6]))
        for item in ITEMS[7:]
    }
    edge_cases = {
        "all_null": dict.fromkeys(days),
        "all_zero": dict.fromkeys(days, 0),
        "one_value": dict.fromkeys(days) | {40: 3},
        "gap": generate_sales(2) | dict.fromkeys([70, 71, 150]),
        "huge": generate_sales(1) | {5: 2**31 - 1, 6: 2**31 - 1},
        "sold_out": generate_sales(9)
        | dict.fromkeys([*range(60, 80), *range(145, LAST_DAY + 1)], 0),
        "never_priced": generate_sales(2),
        "null_priced": generate_sales(2),
        "free": generate_sales(2),
    }
    late_launch = {("late", "new store"): generate_sales(3)}
    return (
        histories
        | {(item, STORES[1]): history for item, history in edge_cases.items()}
        | late_launch
    )


def _prices(rng: random.Random, series: list[tuple]) -> list[tuple]:
    first_priced_day = {"never_priced": CALENDAR_DAYS + 1, "late": 148, "huge": 50}
    fixed_prices = {"null_priced": None, "free": 0.0, "gap": 4.0, "late": 2.5}
    rows = []
    for item, store in [*series, ("never_sold", STORES[0])]:
        base_price = rng.choice([1.25, 4.0, 19.99])
        for d in range(first_priced_day.get(item, 1), CALENDAR_DAYS - 20, 7):
            price = rng.choice(
                [base_price] * 24
                + [base_price * 0.7, base_price * 0.9, base_price * 1.2, 0.0, None]
            )
            n_copies = rng.choice([1] * 20 + [0, 3]) or int(item in fixed_prices)
            rows += [
                (store, item, week_of(d), fixed_prices.get(item, price))
            ] * n_copies
    return [*rows, (STORES[0], "A", 99999, 2.0)]


def _generate_sales_feed(rng: random.Random, series: list[tuple]) -> list[tuple]:
    reports = [
        (
            _timestamp_of(d + rng.choice([0, 1, 1, 20])),
            item,
            store,
            f"d_{d}",
            rng.randrange(6),
        )
        for item, store in [
            *series[:25],
            ("late", "new store"),
            ("NEW_1", "N_1"),
            ("NEW_2", "N_1"),
        ]
        for d in range(LAST_DAY - 3, LAST_DAY + rng.choice([5, 36]))
        for _ in range(rng.choice([1] * 30 + [0, 2, 3]))
    ]
    invalid_reports = [
        (None, "N_1", "d_161", 1),
        ("A", None, "nonsense", None),
        ("A", "N_1", None, 1),
        ("A", "N_1", "d_0161", 1),
        ("A", "N_1", "D_161", 1),
        ("A", "N_1", "d_999", -1),
        ("A", "N_1", "d_161", -1),
        ("A", "N_1", "d_161", None),
    ]
    edge_cases = [
        ("A", "N_1", "d_1", 4),
        ("a", "N_1", "d_2", 4),
        ("gap", "N_2", "d_150", 2),
        ("", "", "d_9", 2**31 - 1),
    ]
    reports += [
        (_timestamp_of(199), *report) for report in invalid_reports + edge_cases
    ]
    rng.shuffle(reports)
    return list(_add_ids_and_duplicates(reports))


def _add_ids_and_duplicates(rows: list[tuple]):
    """Prepend a sequential id to each row and duplicate every seventh row."""
    for row_id, row in enumerate(rows):
        yield from [(row_id, *row)] * (2 if row_id % 7 == 0 else 1)


def _generate_price_lines(rng: random.Random) -> list[tuple]:
    lines = [
        f'{rng.choice(STORES)},"{rng.choice(ITEMS[:3])}",{week_of(rng.randrange(150, 195))},{price}'
        for price in rng.choices(["4", "1.25", "19.99", "0", "007.50"], k=80)
    ]
    lines += [
        "store_id,item_id,wm_yr_wk,sell_price",
        '"store_id",item_id,"wm_yr_wk",sell_price',
    ]
    lines += [
        '"N,1"," A ","000000001","1.0"',
        "N_1,A,1,1\n",
        'N_1,"A\nB",1,1',
        "Store_id,item_id,wm_yr_wk,sell_price",
    ]
    lines += [
        None,
        "",
        "# note " * 5000,
        "N_1;A;1;1",
        "N_1,A,1",
        "N_1,A,1,1,",
        'N_1,"",1,1',
        'N_1,"A""B",1,1',
    ]
    lines += ['N_1,A"B,1,1', 'N_1,"A" ,1,1', "N_1,A,1234567890,1", "N_1,A,١,1"]
    lines += [
        f"N_1,A,1,{price}"
        for price in ("-1", "+1", "NaN", "1.", ".5", "1e3", " 1", '"1,5"', "1234567890")
    ]
    days = rng.choices([170, 171, 172], k=len(lines))
    return list(
        _add_ids_and_duplicates(
            [
                (_timestamp_of(d), f"prices-{d}.csv", line)
                for d, line in zip(days, lines, strict=True)
            ]
        )
    )


def _generate_label_replies(rng: random.Random) -> list[tuple]:
    calls = []
    for _ in range(40):
        item_ids = rng.sample(ITEMS[:20], 4)
        values = [
            *ARCHETYPES,
            *ARCHETYPES,
            "highly volatile",
            "Unknown",
            None,
            3,
            [STAPLE],
            {"a": STAPLE},
        ]
        text = json.dumps(
            {item: rng.choice(values) for item in [*item_ids[1:], "extra"]},
            indent=rng.choice([None, 2]),
        )
        duplicate_key_json = f'{text[:-1]}, {json.dumps(item_ids[1])}: "{VOLATILE}"}}'
        malformed = [
            None,
            "",
            text[:-2],
            f"```json\n{text}\n```",
            f"{text} Done!",
            f"[{text}]",
            text * 2,
            "null",
        ]
        reply = rng.choice(
            [text, f"\n {text}\t", duplicate_key_json, "{}"] * 4 + malformed
        )
        calls.append(
            (
                _timestamp_of(165, rng.randrange(3)),
                [*item_ids, item_ids[0], None],
                reply,
            )
        )
    return list(_add_ids_and_duplicates([*calls, (_timestamp_of(165), [], "{}")]))


def _generate_requests(rng: random.Random, series: list[tuple]) -> list[tuple]:
    contexts = [None, 7, 0, 1, 30, 2**31 - 1, -1]
    requests = [
        (
            *rng.choice(series),
            str(date_of(rng.randrange(25, 165))),
            rng.choice(contexts),
        )
        for _ in range(300)
    ]
    requests += [
        ("A", "N_1", str(date_of(d)), context)
        for d in (31, 32, 150, 150, 150)
        for context in contexts
    ]
    dates = [
        "",
        "today",
        "2024-02-30",
        "2024-1-05",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-05T00:00",
        "0001-01-01",
    ]
    requests += [
        ("A", "N_1", text, 7) for text in [*dates, "9999-12-31", "２024-01-05", None]
    ]
    requests += [
        (item, store, "2024-01-05", 7)
        for item, store in [(None, "N_1"), ("A", None), ("x" * 9000, "N_1")]
    ]
    return list(
        _add_ids_and_duplicates(
            [
                (_timestamp_of(165, minute), *request)
                for minute, request in enumerate(requests)
            ]
        )
    )


def _generate_forecast_replies(rng: random.Random, series: list[tuple]) -> list[tuple]:
    texts = [
        "0",
        "2",
        "007",
        "about -3.7",
        "1,200",
        "no idea",
        "",
        None,
        "9" * 19,
        "0" * 30 + "4",
        "٣",
    ]
    replies = [
        (
            _timestamp_of(d, rng.choice([0, 59, 60, 400])),
            item,
            store,
            date_of(d),
            rng.choice(texts),
        )
        for item, store in series[:25]
        for d in range(140, 170)
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    max_bigint_reply = (_timestamp_of(190), "a", "N_2", date_of(159), str(2**63 - 1))
    return list(_add_ids_and_duplicates([*replies, max_bigint_reply]))


def _generate_model_runs(rng: random.Random) -> list[tuple]:
    split_conditions = [
        ("item_id", None, ["A ", "Å", "late"]),
        ("store_id", None, ["N_1", "closed"]),
        ("store_id", None, []),
        ("llm_archetype", None, ["Unknown", STAPLE]),
        ("lag_7", 1.0, None),
        ("year", 2023.0, None),
        ("sell_price", 4.0, None),
        *((name, 0.8371, None) for name in MODEL_FEATURES[2:-1]),
    ]

    def grow_tree(
        tree: int, node: int, depth: int, leaf_range: tuple[float, float]
    ) -> list[tuple]:
        if depth == 0:
            return [
                (tree, node, None, None, None, None, None, rng.uniform(*leaf_range))
            ]
        left, right = 3 * node + 2, 3 * node + 1
        children = grow_tree(tree, left, depth - 1, leaf_range) + grow_tree(
            tree, right, rng.randrange(depth), leaf_range
        )
        return [
            *children,
            (tree, node, *rng.choice(split_conditions), left, right, None),
        ]

    def build_nodes(tree_specs: list[tuple]) -> list[tuple]:
        return [
            node
            for tree, spec in enumerate(tree_specs, start=1)
            for node in grow_tree(tree, 0, *spec)
        ]

    mixed_depth_specs = [(depth, (-0.4, 0.4)) for depth in (3, 0, 1, 5, 2)]
    plateau_specs = (
        [(1, (-0.3, -0.2)), (0, (0, 0))] + [(1, (0.001, 0.002))] * 52 + [(0, (-1, -1))]
    )
    return [
        (4, _timestamp_of(150), 1.0, MODEL_FEATURES, 2.5, build_nodes(plateau_specs)),
        (
            2,
            _timestamp_of(161),
            0.12345678,
            MODEL_FEATURES,
            0.3,
            build_nodes(mixed_depth_specs),
        ),
        (
            1,
            _timestamp_of(161),
            None,
            MODEL_FEATURES[::-1],
            0.1,
            build_nodes(mixed_depth_specs),
        ),
        (3, _timestamp_of(100), 2.0, ["year"], 0.0, build_nodes([(0, (0.1, 0.2))])),
    ]


def write_tiny_chain(folder: Path) -> Path:
    rng = random.Random(7)
    histories = _generate_histories(rng)
    series = list(histories)
    days = rng.sample(range(FIRST_DAY, LAST_DAY + 1), LAST_DAY - FIRST_DAY + 1)
    export = [
        (
            f"{item}|{store}",
            item,
            f"D{len(item) % 3}",
            f"C{len(item) % 2}",
            store,
            store[0],
            *map(history.get, days),
        )
        for (item, store), history in histories.items()
    ]
    events = {0: "Fête, d'été", 3: "none", 5: "None", 7: "", 9: " "}
    calendar = [
        (
            f"d_{d}",
            str(date_of(d)),
            week_of(d),
            (d - 1) % 7 + 1,
            events.get(d % 15),
            None,
        )
        for d in range(1, CALENDAR_DAYS + 1)
    ]
    listings = [
        (1, "NEW_1", "D1", "C1", "N_1", date_of(163), 2.0),
        (2, "NEW_1", None, "C1", "N_1", date_of(161), None),
        (3, "NEW_2", "other", None, "N_1", date_of(161), 25.0),
        (4, "NEW_3", None, None, "unopened", date_of(300), None),
    ]
    labels = [
        (item, [STAPLE, VOLATILE, SLOW_MOVING, "Unknown"][n % 4])
        for n, item in enumerate(ITEMS[::5])
    ]

    write_table(folder, "sales_wide", export, days)
    write_table(folder, "retail_calendar", calendar[::-1])
    write_table(folder, "sell_prices", _prices(rng, series))
    write_table(folder, "sales_feed", _generate_sales_feed(rng, series))
    write_table(folder, "price_lines", _generate_price_lines(rng))
    write_table(folder, "new_listings", listings)
    write_table(
        folder,
        "item_archetypes",
        [*labels, ("NEW_2", HIGH_TICKET), ("delisted", STAPLE)],
    )
    write_table(folder, "label_replies", _generate_label_replies(rng))
    write_table(folder, "forecast_requests", _generate_requests(rng, series))
    write_table(folder, "forecast_replies", _generate_forecast_replies(rng, series))
    write_table(folder, "model_runs", _generate_model_runs(rng))
    return folder
