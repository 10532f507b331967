"""Generate a month of synthetic marketplace test data with deliberately corrupted values."""

import random
from datetime import date, timedelta

from tests.support import write_input

BRANDS = ["big"] * 6 + [
    "Big",
    "small",
    "a_1",
    "U",
    "é",
    "\U0001f600",
    "～",
    '"quoted"',
    None,
    "-",
]
ATTRIBUTES = ["1", "2", "10"] * 8 + [
    "-",
    None,
    "2.7",
    " 1.0\t",
    "-0.5",
    "-1",
    "2147483648",
    "1e1",
    "+2",
    "٣",
    "1\n",
]
INVALID_DATES = [
    "2023-02-30",
    "0000-00-00",
    "0000-01-01",
    "2023-3-5",
    "14/03/2023",
    "2023-03-05 10:00:00",
    "2023-03-05\n",
]
EDGE_CASE_DATES = [" 2023-04-02\t", "2023-02-27", "1969-12-31", "2024-02-29"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "U",
    "2023-03-14",
    "2023-03-14 24:00:00",
    "2023-03-14T09:30:00",
    "2023-02-30 10:00:00",
]
INVALID_TIMESTAMPS += [
    "2023-03-14 09:30:60",
    "2023-03-14 09:30:00.",
    "2023-03-14 09:30:00Z",
    "2023-03-14 09:30:00\n",
]
EDGE_CASE_TIMESTAMPS = [
    "\t2023-04-01 00:00:00.123456789012 ",
    "1969-12-31 23:59:59.9",
    "2023-03-12 02:30:00",
]
EDGE_CASE_NOTES = [None] * 6 + [
    'say "hi", then',
    "two\nlines",
    "dos\r\nline",
    "mac\rline",
    "back\\slash\\",
    "#1",
    "好",
    " NA ",
]


def _date(rng, valid_fraction):
    if rng.random() >= valid_fraction:
        return rng.choice(["-", "-", None, "NA", ""] + INVALID_DATES)
    return (
        rng.choice(EDGE_CASE_DATES)
        if rng.random() < 0.1
        else f"2023-03-{rng.randint(1, 31):02d}"
    )


def _generate_time_and_load_date(rng):
    day = date(2023, 3, rng.randint(1, 31))
    event_time = f"{day} {rng.choice([0, 9, 23]):02d}:{rng.choice([0, 59]):02d}:{rng.choice([0, 7]):02d}"
    if rng.random() < 0.1:
        event_time = rng.choice(INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS)
    return event_time, day + timedelta(days=rng.choice([0] * 6 + [-1, 1, 9]))


def _generate_listing(rng, sku_id):
    """Generate a listing row. Most grade 10 listings are delisted and few others are, giving the models a signal."""
    seller_type = (
        2
        if sku_id in ("s000", "s001", None)
        else rng.choice([2] * 16 + [1] * 3 + [None, 3])
    )
    grade = rng.choice(ATTRIBUTES)
    size = rng.choice(ATTRIBUTES)
    dates = _date(rng, 0.4), _date(rng, 0.85 if grade == "10" else 0.08)
    return sku_id, seller_type, rng.choice(BRANDS), grade, size, *dates


def _generate_catalogue(rng):
    ids = [f"s{i:03d}" for i in range(260)] + [
        "S001",
        "U",
        "007",
        "\U0001f600",
        "\uff5e",
        None,
    ]
    rows = [_generate_listing(rng, sku_id) for sku_id in ids]
    duplicates = [rows[1]] * 130 + [rows[0], (" NA ", *rows[-1][1:])]
    date_variants = [
        (*row[:5], _date(rng, 0.5), _date(rng, 0.5)) for row in rows[10:25]
    ]
    conflicting = [
        (*row[:column], None, *row[column + 1 :])
        for column, row in zip([1, 2, 3, 4] * 3, rows[30:])
    ]
    late_entry_rows = [
        ("new1", 1, "late", "1", "1", "2023-03-10", "-"),
        ("old1", 2, "late", "1", "1", "-", "2023-03-20"),
    ]
    return rows + duplicates + date_variants + conflicting + late_entry_rows


def _pick_sku(rng, catalogue):
    sku_id, seller_type = rng.choice(
        [catalogue[0], rng.choice(catalogue[:266]), rng.choice(catalogue[:266])]
    )[:2]
    if rng.random() < 0.05:
        sku_id = rng.choice([None, "-", "unknown", f" {sku_id}\t"])
    return sku_id, seller_type


def _pick_user(rng):
    return rng.choice(["crawler"] * 3 + [None, "U"] + [f"u{rng.randint(0, 40)}"] * 4)


def _generate_orders(rng, catalogue):
    rows = []
    for i in range(900):
        sku_id, seller_type = _pick_sku(rng, catalogue)
        event_time, load_date = _generate_time_and_load_date(rng)
        seller_type = rng.choice([seller_type] * 15 + [-1, 1])
        quantity = rng.choice([1] * 8 + [2, 2, 0, -1, -2, None, 2_000_000_000])
        price = rng.choice(
            [rng.randint(1, 40) / 4] * 12
            + [0.0, -1.0, -2.5, None, float("nan"), float("-inf")]
        )
        buyer = _pick_user(rng)
        note = rng.choice(EDGE_CASE_NOTES)
        rows.append(
            (
                f"{i // 2:04d}",
                buyer,
                sku_id,
                event_time,
                seller_type,
                quantity,
                price,
                note,
                load_date,
            )
        )
    return rows + rows[:20]


def _generate_clicks(rng, catalogue):
    rows = []
    for _ in range(2_000):
        event_time, load_date = _generate_time_and_load_date(rng)
        channel = rng.choice(["app", "App", " web ", "U", None])
        rows.append(
            (
                _pick_sku(rng, catalogue)[0],
                _pick_user(rng),
                event_time,
                channel,
                rng.choice(EDGE_CASE_NOTES),
                load_date,
            )
        )
    return (
        rows
        + [("s000", "crawler", "2023-03-26 09:00:00", "web", None, date(2023, 3, 26))]
        * 1_000
    )


def _format_csv_field(rng, value):
    text = "" if value is None else str(value).replace("\n", " ").replace("\r", " ")
    if rng.random() < 0.03:
        text = rng.choice(["two", "12,50", "1234567890", " 7 ", "1.", "NA"])
    return (
        '"' + text.replace('"', '""') + '"'
        if '"' in text or "," in text or rng.random() < 0.1
        else text
    )


def _generate_raw_lines(rng, feeds):
    rows = []
    for feed, records in feeds.items():
        lines = [
            ",".join(_format_csv_field(rng, value) for value in record)
            for record in records
        ]
        lines += [
            "",
            " ",
            lines[0] + ",x",
            lines[1][:9],
            'a"b' + lines[2],
            ' "a"' + lines[3],
            '"a" ,b,c,d,e',
            '",,,,',
        ]
        lines.append('"' + 'long "" text, ' * 3_000 + '"' + "," * (len(records[0]) - 1))
        for line_no, line in enumerate(["\ufeffheader", *lines], start=1):
            rows.append((len(rows) + 1, feed, f"{feed}_0.csv", line_no, line))
    return rows


def _generate_scores(rng):
    rows = []
    for case_id in range(300):
        label = rng.choice(["active"] * 12 + ["exited"] * 4 + [None, "Exited"])
        fold = case_id % 5 + 1
        score = round(rng.random() ** (1 if label == "exited" else 3), 2)
        score = rng.choice([score] * 20 + [None, -1.0, float("nan"), 1.5])
        rows += [
            (case_id, "wf_a", config, fold, label, score)
            for config in ("cfg_1", "cfg_2")
        ]
        rows += [
            (case_id, "wf_b", "cfg_1", fold, label, score),
            (case_id, "wf_b", "flat", fold, label, 0.5),
        ]
        rows += [(case_id, "wf_c", "crowded", fold, label, rng.random() * 1e-12)] * 2
        rows.append(
            (case_id, "wf_d", "one_class", 1, "active", rng.choice([0.0, -0.0, 1.0]))
        )
        rows.append((case_id, "wf_d", "other_class", fold, "exited", rng.random()))
    return rows


def write_edge_case_month(data_dir, seed=7):
    """Write all five input tables to the data directory and return its path."""
    rng = random.Random(seed)
    catalogue = _generate_catalogue(rng)
    orders = _generate_orders(rng, catalogue)
    clicks = _generate_clicks(rng, catalogue)
    sku_updates = [
        (rng.choice([row[0], f"added{rng.randint(0, 9)}"]), *rng.choice(catalogue)[1:])
        for row in catalogue[::7]
    ]
    feeds = {
        "sku": sku_updates + catalogue[264:268],
        "order": [row[:-1] for row in orders[:120]],
        "click": [row[:-1] for row in clicks[:120]],
        "returns": [("a", "b")] * 4,
    }
    write_input(data_dir, "sku_raw", catalogue)
    write_input(data_dir, "order_raw", orders)
    write_input(data_dir, "click_raw", clicks)
    write_input(data_dir, "csv_lines", _generate_raw_lines(rng, feeds))
    write_input(data_dir, "past_scores", _generate_scores(rng))
    return str(data_dir)
