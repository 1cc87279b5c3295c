"""Edge-case rows to append to a test warehouse. All rows, including the malformed JSON, are synthetic."""

import json
import shutil
from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import NAN, at, day, field, make_numeric_stats, record, saved, stats

TEXTS = [
    "",
    " ",
    "null",
    "\\N",
    "\\\\N",
    "a\r\nb",
    '"',
    'a\\"b',
    "x,y",
    "é",
    "é",
    "\U0001f9fa",
    "～",
    "z" * 300,
]
DATASETS = ["", "007", "a/b=c*", "Ecommerce", "größe"]

EXTRAS = [
    '{"late": 1} trailing',
    '{"late": 1}{"later": 2}',
    "{'quoted': 1}",
    '{"twice": 1, "twice": 2}',
    '{"\\u0064evice": "escaped"}',
    '{"": null}',
    "null",
    '"text"',
]
DETAILS = [
    "[{}]",
    '[{"type": null, "col": null, "desc": null, "severity": null}]',
    '[{"type": "x", "col": "c", "desc": "a\\n\\"b\\" \\ud83e\\uddfa", "severity": "Critical", "extra": [1]}]',
    '[{"type": "x", "col": "c", "severity": "low"}, {"type": "x", "col": "c", "severity": "critical"}]',
    ' [{"type": "x"}] \n',
    '[{"type": "x"}] trailing',
    '[{"type": "x"}, null]',
    '[{"type": "x"}, 2]',
    '[[{"type": "x"}]]',
    "[{'type': 'x'}]",
    "null",
]
REQUEST_MEMBERS = [
    '"lookback_days": 0, "lookback_days": 90',
    '"lookback_days": 7, "lookback_days": 91',
    '"lookback_days": true',
    '"lookback_days": "21.0"',
    '"lookback_days": " 7"',
    '"lookback_days": "1e1"',
    '"lookback_days": 1e1',
    '"lookback_days": 1e30',
    '"lookback_days": [7]',
    '"lookback_days": {"a": 1, "a": 2}',
    '"null_rate_threshold": "NaN"',
    '"null_rate_threshold": 1.0000001',
    '"null_rate_threshold": -0.0',
    '"Lookback_days": 500',
    '"table": 5',
    '"table": "shop_orders "',
    '"dataset": "d", "table": "t"',
]


def build(source_dir: Path, target_dir: Path) -> str:
    """Copy a warehouse directory, appending the edge-case rows."""
    rows_by_table = {
        "shop_orders": _build_order_rows(),
        "shop_customers": [
            {},
            {"address": {}},
            {"customer_id": 1, "address": {"city": ""}},
        ],
        "shop_products": _build_product_rows(),
        "saved_profiles": _build_profile_rows(),
        "table_loads": _build_load_rows(),
        "dq_audit_log": _build_record_rows(),
        "monitor_requests": _build_request_rows(),
        "monitors": _build_monitor_rows(),
        "table_lineage": _build_lineage_rows(),
        "alert_settings": [
            {"dataset": "d", "chat_webhook": " ", "email_to": "team@example.invalid"}
        ],
    }
    for path in source_dir.glob("*.parquet"):
        if path.stem in rows_by_table:
            table = pq.read_table(path)
            pq.write_table(
                pa.concat_tables(
                    [
                        table,
                        pa.Table.from_pylist(rows_by_table[path.stem], table.schema),
                    ]
                ),
                target_dir / path.name,
            )
        else:
            shutil.copyfile(path, target_dir / path.name)
    return str(target_dir)


def _build_order_rows() -> list[dict]:
    base_row = {
        "order_id": 1,
        "customer_id": 1,
        "product_id": 1,
        "sales_channel": "Web",
        "quantity": 1,
        "amount": 0.1,
        "discount": Decimal("0.50"),
        "created_at": at(8, hours=10, microseconds=1),
        "loaded_at": at(9, hours=6, minutes=30),
    }
    overrides = [
        *({"note": text, "status": text, "order_id": 2} for text in TEXTS),
        *({"extras": text, "order_id": 3 + index} for index, text in enumerate(EXTRAS)),
        *(
            {"amount": amount, "order_id": 20, "sales_channel": ""}
            for amount in (0.0, -0.0, NAN, NAN, None)
        ),
        {"loaded_at": at(9, hours=6, minutes=30, microseconds=1)},
        {
            "created_at": datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc),
            "extras": "{}",
        },
        {"created_at": datetime(1, 1, 1, 12, tzinfo=timezone.utc)},
        {"created_at": datetime(9999, 12, 31, tzinfo=timezone.utc)},
        {"created_at": at(12), "quantity": 2**31 - 1},
        *[{}] * 200,
    ]
    return [{"loaded_at": at(3)}, *(base_row | override for override in overrides)]


def _build_product_rows() -> list[dict]:
    tags = [[], [None], [None, "a"], ["a", None], ["a, b"], ["a", "b"], [""]]
    box_sizes = [{}, {"width_cm": NAN}, {"height_cm": NAN}]
    return [
        *({"product_id": 1, "tags": value} for value in tags),
        *({"product_id": 2, "box_size": value} for value in box_sizes * 2),
        *(
            {"product_id": 3, "barcode": 2**53 + offset, "image_hash": bytes(offset)}
            for offset in (0, 1)
        ),
    ]


def _build_profile_rows() -> list[dict]:
    edge_case_stats = [
        stats("unknown", None),
        stats("empty", NAN),
        *(stats(f"rate {rate}", rate) for rate in (0.0499, 0.05, 0.1999, 0.2, 1.5)),
        *(
            make_numeric_stats(f"no {name}", **{"max_val": 500.0, name: NAN})
            for name in ("mean", "std", "min_val", "max_val", "p25")
        ),
        *(
            make_numeric_stats(
                f"mean {mean}, endless", mean=mean, std=float("inf"), max_val=500.0
            )
            for mean in (None, NAN)
        ),
        make_numeric_stats("no minimum", min_val=None, max_val=500.0),
        make_numeric_stats("on fences", min_val=10.0, max_val=90.0),
        make_numeric_stats(
            "both", min_val=-100.0, null_rate=0.1, top_values=["a", None]
        ),
    ]
    drifted_stats = [
        make_numeric_stats("both", mean=500.0, top_values=["A", "A", None, "b"]),
        make_numeric_stats("on fences", top_values=["a"]),
    ]
    return [
        saved(1, at(-3), ["a", "b"], edge_case_stats),
        saved(2, at(2), [field("a", None, None), "B"], drifted_stats),
        saved(
            3,
            at(2),
            [field("a", None, None), field("B", mode="REQUIRED")],
            edge_case_stats,
        ),
        saved(4, at(2, microseconds=5), []),
        saved(5, at(1), ["b", "a"], edge_case_stats),
        saved(6, at(40), ["a"], edge_case_stats),
        saved(7, at(5), ["a"], edge_case_stats, name="emptied"),
        saved(8, at(6), [], name="emptied"),
        *(
            saved(10 + index, at(3), ["a"], edge_case_stats, dataset=name)
            for index, name in enumerate(DATASETS)
        ),
    ]


def _build_load_rows() -> list[dict]:
    load_events = [
        ("undated", None, 5, at(1)),
        ("failed", day(1), None, at(2)),
        *(("t", day(offset), 100, at(offset + 1)) for offset in range(-64, -59)),
        *(
            (name, day(offset), 100, at(offset + 1))
            for name in ("t", "zero", "back", "long")
            for offset in range(20, 30)
        ),
        ("t", day(30), 70, at(31)),
        ("t", day(30), -50, at(31)),
        ("t", day(25), 900, at(26, hours=6, minutes=30)),
        ("t", date(2026, 1, 1), 5, at(3)),
        ("back", day(30), 7, at(31, hours=6, minutes=30)),
    ]
    columns = ("table_name", "dt", "rows_added", "loaded_at")
    rows = [
        {"load_id": index, "dataset": "d", **dict(zip(columns, event))}
        for index, event in enumerate(load_events)
    ]
    return rows + rows[-6:]


def _build_record_rows() -> list[dict]:
    valid_details = (
        '[{"type": "null_rate", "col": "a", "desc": "text", "severity": "critical"}]'
    )
    return [
        *(
            record(at(-20, hours=24 * index), text)
            for index, text in enumerate(DETAILS * 2)
        ),
        *(record(at(-2), valid_details, (1, 1), dataset=name) for name in DATASETS * 2),
        *(
            record(at(-1), valid_details, (1, 1), name=f"chain {step}")
            for step in range(12)
        ),
        *(
            record(at(-2), valid_details, (1, 1), name=f"chain {step}")
            for step in range(8, 12)
        ),
        record(at(-90), valid_details, (0, 0), run_id="qc_20250302_000000"),
        record(
            at(-5, seconds=1),
            valid_details,
            (1, 0),
            run_id="qc_20250302_000000",
            llm_explanation="\U0001f9fa" * 3000,
        ),
        record(at(20), valid_details, (2, 1), run_id="qc_20250302_000000"),
    ]


def _build_request_rows() -> list[dict]:
    base_body = json.dumps(
        {"project_id": "", "dataset": "ecommerce", "table": "shop_orders"}
    )
    bodies = [
        *(f"{base_body[:-1]}, {members}}}" for members in REQUEST_MEMBERS),
        f"{base_body} x",
        f"{base_body},{base_body}",
        "{}",
        "7",
    ]
    return [
        {"request_id": index, "received_at": at(2), "body": body}
        for index, body in enumerate(bodies)
    ] * 2


def _build_monitor_rows() -> list[dict]:
    limits_by_table = {
        "t": {
            "null_warning": NAN,
            "null_critical": 0.0499,
            "drop_fraction": NAN,
            "spike_ratio": NAN,
        },
        "emptied": {"null_warning": 0.0},
        "zero": {"lookback_days": 0},
        "back": {"lookback_days": -5},
        "long": {"lookback_days": 2**31 - 1},
        "undated": {},
    }
    return [
        {"monitor_id": index, "dataset": "d", "table_name": name, **overrides}
        for index, (name, overrides) in enumerate(limits_by_table.items())
    ]


def _build_lineage_rows() -> list[dict]:
    chain = ["t", *(f"chain {step}" for step in range(12)), "chain 8"]
    edges = [
        *pairwise(chain),
        ("chain 11", "t"),
        ("t", "t"),
        (None, "t"),
        ("emptied", "chain 5"),
    ]
    return [
        {
            "dataset": "d",
            "table_name": target,
            "source_dataset": "d",
            "source_table": source,
            "seen_at": at(),
        }
        for source, target in edges
    ]
