"""Generate a small test dataset covering edge cases. All data is synthetic."""

import math
import random
from datetime import date, datetime, timedelta

from shelfcast.feature_names import HISTORY_FEATURES
from shelfcast.sources import schemas
from tests.support import make_calendar_row, date_at_offset, make_model_row, write_table

FIRST_DAY = date(2015, 9, 20)
N_DAYS = 103

EVENTS = [
    "Fair",
    "fair",
    "Fair ",
    " St. Ode's",
    'Say "hi"; go, now',
    "祭🎉",
    "～",
    "a\\b",
    "",
]
PRICES = [1.5, 1.5, 2.25, 0.1 + 0.2, 0.0, None, math.nan]

SERIES = [
    ("AA_000001", "STAPLE_1"),
    ("aa_000001", "STAPLE_1"),
    ("AA_000002 ", "STAPLE_1"),
    ("AA_000001", "SLOW_1"),
    ("AA_000001", "UNPRICED_1"),
    ("AA_000003", "UNSOLD_1"),
    ("AA_000003", "UNKNOWN_1"),
    ("AA_000003", "SINGLE_1"),
    ("B", "LATE_1"),
    ("B", "NO_MODEL_1"),
]


def _random_sales(rng, item):
    if item == "UNKNOWN_1" or rng.random() < 0.01:
        return None
    if item == "UNSOLD_1" or (item == "SLOW_1" and rng.random() < 0.85):
        return 0
    return 900 if rng.random() < 0.01 else rng.randint(-1, 9)


def _random_price(rng, item):
    return rng.choice([None, math.nan] if item == "UNPRICED_1" else PRICES)


def _make_calendar(rng):
    rows = []
    for offset in range(N_DAYS + 40):
        events = {}
        for slot, probability in ((1, 0.3), (2, 0.3)):
            if rng.random() < probability:
                events[f"event_name_{slot}"] = rng.choice([*EVENTS, "two\nlines"])
                events[f"event_type_{slot}"] = rng.choice(["Civic", "civic", None])
        rows.append(make_calendar_row(date_at_offset(offset, FIRST_DAY), **events))
    rows[90]["event_name_1"] = "Only in December"
    return rows


def _make_panel(rng, calendar):
    rows = []
    for store, item in SERIES:
        days = {"SINGLE_1": calendar[40:41], "LATE_1": calendar[78:N_DAYS]}.get(item)
        for day in days or [row for row in calendar[:N_DAYS] if rng.random() > 0.04]:
            department = rng.choice(["D1", "D1", "D1", None, "unknown"])
            row = {**day, "store_id": store, "item_id": item, "dept_id": department}
            row |= {"state_id": store[:2], "sales": _random_sales(rng, item)}
            rows += [{**row, "sell_price": _random_price(rng, item)}] * rng.choice(
                [1] * 20 + [2, 3]
            )
    return rows + rows[5:6] * (len(rows) // 2)


def _make_wide_sales(rng, calendar):
    rows = [
        {
            "id": store + item,
            "store_id": store,
            "item_id": item,
            "index": index,
            "d_x": 5,
        }
        | {day["d"]: _random_sales(rng, item) for day in calendar[:N_DAYS]}
        for index, (store, item) in enumerate(SERIES)
    ]
    day_schema = {day["d"]: "bigint" for day in reversed(calendar[:N_DAYS])}
    extra_schema = {"id": "string", "index": "bigint", "d_x": "bigint"}
    return rows + rows[:2], {**day_schema, **schemas.SERIES_ATTRIBUTES, **extra_schema}


def _make_weekly_prices(rng, calendar):
    weeks = [*sorted({day["wm_yr_wk"] for day in calendar}), None, 99999]
    series_keys = [
        *SERIES[:6],
        (None, "SLOW_1"),
        ("AA_000001", None),
        ("ZZ", "STAPLE_1"),
    ]
    rows = []
    for index in range(300):
        store, item = rng.choice(series_keys)
        key = {"store_id": store, "item_id": item, "wm_yr_wk": rng.choice(weeks)}
        rows.append({**key, "index": index, "sell_price": _random_price(rng, item)})
    return rows


def _make_reports(rng):
    rows = []
    for report_id in range(600):
        store, item = rng.choice([*SERIES, (None, "SLOW_1"), ("NEW", "STAPLE_1")])
        sales_date = date_at_offset(rng.randrange(N_DAYS - 10, N_DAYS + 25), FIRST_DAY)
        delay = timedelta(
            days=rng.choice([0, 0, 1, 2, 30]), seconds=rng.choice([0, 86399])
        )
        rows.append(
            {
                "report_id": report_id,
                "received_at": datetime.combine(sales_date, datetime.min.time())
                + delay,
                "store_id": store,
                "item_id": item,
                "date": None if report_id % 97 == 0 else sales_date,
                "sales": _random_sales(rng, item),
                "sell_price": _random_price(rng, item),
                "note": "x" * 30_000 if report_id % 150 == 0 else None,
            }
        )
    return rows + rows[:60]


def _make_forecast_log(rng):
    labels = [*(f"{store}_{item}" for store, item in SERIES[:-1]), "AA_000001_", "AA"]
    rows = [
        {
            "series": label,
            "date": date_at_offset(issue_day + step, FIRST_DAY),
            "issued_at": datetime.combine(
                date_at_offset(issue_day, FIRST_DAY), datetime.min.time()
            ),
            "step": step,
            "prediction": rng.choice(
                [2.7, -1.7, -0.2, 6.0, 0.0, None, math.nan, -math.inf]
            ),
        }
        for label in labels
        for issue_day in range(N_DAYS - 15, N_DAYS + 10, 3)
        for step in range(1, 9)
    ]
    return rows + rows[:50]


def _make_tree(rng, tree, node=1):
    if node > 31 or rng.random() < 0.25:
        return [{"tree": tree, "node": node, "value": rng.randint(-400, 400) / 256}]
    calendar_features = ["month_te", "wday_te", "weekday_te", "event_name_1_No_event"]
    event_features = [f"event_name_1_{name}" for name in EVENTS]
    candidates = rng.choice(
        [HISTORY_FEATURES, HISTORY_FEATURES, calendar_features, event_features]
    )
    feature = rng.choice(candidates)
    is_flag = feature.startswith(("event", "stock"))
    threshold = 0.0 if is_flag else rng.choice([0.0, 1.5, 3.0, 13 / 3])
    split = {"tree": tree, "node": node, "feature": feature, "threshold": threshold}
    return [
        *_make_tree(rng, tree, 2 * node + 1),
        split,
        *_make_tree(rng, tree, 2 * node),
    ]


def _make_models(rng):
    categories = [
        ("month", "1"),
        ("month", "12"),
        ("wday", "1"),
        ("wday", "7"),
        ("weekday", "Friday"),
    ]
    return [
        make_model_row(
            [
                node
                for tree in rng.sample(range(50), 12)
                for node in _make_tree(rng, tree)
            ],
            base=rng.randint(0, 1000) / 256,
            encodings=[(*category, rng.uniform(-1, 6)) for category in categories],
            store=store,
            item=item,
        )
        for store, item in SERIES[:-1]
    ]


def _make_line(rng, day, store, item):
    event = (day.get("event_name_1") or "").replace("\n", " ").replace('"', '""')
    price = rng.choice(["1.5", "2", "-3.25", "", '""', '"007.50"'])
    sales = _random_sales(rng, item)
    month = rng.choice([day["month"], f"0{day['month']}", ""])
    fields = [day["date"], store, item, f'"{event}"', month, price, day["wday"]]
    return ";".join(map(str, [*fields, day["weekday"], "" if sales is None else sales]))


def _make_input_lines(rng, calendar):
    header = ";".join(schemas.MODEL_INPUT)
    valid = "2015-11-01;X;Y;;11;1.5;7;Sunday;3"
    # Synthetic lines that are deliberately malformed.
    malformed = ["", " ", header, valid + ";", valid[:-2], valid.replace(";", ","), '"']
    malformed += [valid + "x" * 9000]
    malformed += [
        valid.replace("11-01", text) for text in ("02-30", "1-01", "11-01 ", "11-01T0")
    ]
    malformed += [
        valid.replace("1.5", text) for text in ("1,5", "1.", ".5", "1e3", "NaN", "+1")
    ]
    malformed += [
        valid.replace(";X;", text) for text in (";;", ';"X"x;', ';X"X;', ';"X;', ';"";')
    ]
    malformed += [
        valid[:-1] + text for text in ("3.0", "٣", "1234567890", "three", " 3")
    ]
    rows = []
    for name, series in (
        ("b.csv", SERIES),
        ("_A [1]+%.csv", SERIES[:2]),
        ("empty.csv", []),
    ):
        days = calendar[60:86] + calendar[70:78]
        lines = [_make_line(rng, day, *key) for key in series for day in days]
        lines += malformed if series else []
        rng.shuffle(lines)
        numbered = enumerate([header, *lines], start=1)
        rows += [
            {"file_name": name, "line_no": number, "line": line}
            for number, line in numbered
        ]
    return rows


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    calendar = _make_calendar(rng)
    raw_calendar = [
        {**day, "date": day["date"].isoformat(), "index": index}
        for index, day in enumerate(calendar)
        if index != 30
    ]
    calendar_schema = {**schemas.CALENDAR, "date": "string", "index": "bigint"}
    tables = {
        "calendar_days": (raw_calendar, calendar_schema),
        "daily_panel": (_make_panel(rng, calendar), schemas.PANEL),
        "training_history": (_make_panel(rng, calendar), schemas.RESEARCH_INPUT),
        "sales_wide": _make_wide_sales(rng, calendar),
        "sell_prices": (_make_weekly_prices(rng, calendar), schemas.PRICES),
        "sales_feed": (_make_reports(rng), schemas.SALES_REPORTS),
        "forecast_log": (_make_forecast_log(rng), schemas.FORECAST_LOG),
        "series_models": (_make_models(rng), schemas.MODELS),
        "forecast_lines": (_make_input_lines(rng, calendar), schemas.TEXT_LINES),
    }
    for name, (rows, schema) in tables.items():
        write_table(folder / f"{name}.parquet", rng.sample(rows, len(rows)), schema)
