"""Generate a small synthetic warehouse made up mostly of edge cases.

Values are sampled from short lists to produce frequent ties, duplicates, conflicts and nulls. Pages are
deliberately corrupted. Timestamps cover cursor and month boundaries and New York's daylight saving time gap.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.building import cursor, page, make_staged_courier, write_export

FACT_CURSOR = "2024-03-01 23:58:41.250317"
TIMES = [
    "2023-01-15 08:00:00",
    "2023-11-30 23:59:59.999999",
    "2023-12-22 00:00:00",
    "2023-12-31 23:59:59.999999",
    "2024-01-01 00:00:00",
    "2024-01-01 02:00:00",
    "2024-01-01 04:00:00.000001",
    "2024-01-31 00:00:00",
    "2024-02-09 02:30:00",
    "2024-02-29 23:30:00.5",
    FACT_CURSOR,
    "2024-03-01 23:58:41.250318",
    "2024-03-10 01:45:00",
    "2024-03-10 02:30:00",
    "2024-03-10 02:30:00.25",
    "2024-03-10 03:10:00",
    "2024-03-24 00:00:00",
    "2024-03-27 18:05:00",
    "2024-03-30 23:59:59.999999",
    "2024-03-31 00:00:00",
    "2024-04-02 10:00:00",
    None,
]
TEXTS = [
    "Hill, 1",
    "hill, 1",
    "Hill, 1 ",
    "",
    "Café",
    "Café",
    'a "b"\n\\c',
    "Улица \U0001f6b2",
    "null",
    None,
]
AMOUNTS = [
    "0",
    "0.01",
    "-15.50",
    "999.99",
    "2000.10",
    "2000.10",
    "3333.33",
    "98765432.10",
    None,
]
RATES = [5, 5, 5, 5, 4, 4, 3, 0, -1, 10, None]
COURIERS = ["fleet"] * 6 + [
    "Fleet",
    "fleet ",
    "",
    "c1",
    "c2",
    "c3",
    "c4",
    "～",
    "\U0001f6b2" * 30,
    "new",
    None,
]
BAD_FIELDS = [
    ("order_id", "x" * 31),
    ("courier_id", "\U0001f6b2" * 31),
    ("order_ts", "2024-02-30 10:00:00"),
    ("order_ts", "2024-03-27T18:05:00"),
    ("order_ts", "2024-03-27 18:05:00\n"),
    ("delivery_ts", "2024-03-27 18:05:00.1234567"),
    ("delivery_ts", "2024-03-27 24:00:00"),
    ("delivery_ts", "2024-03-27"),
    ("rate", "4"),
    ("rate", 4.5),
    ("rate", True),
    ("rate", 2**31),
    ("rate", -(2**31)),
    ("sum", "12,50"),
    ("sum", " 12"),
    ("sum", "NaN"),
    ("sum", "-310.125"),
    ("sum", 1e20),
    ("sum", [1]),
    ("tip_sum", 8.345),
    ("tip_sum", 999999999999.995),
    ("tip_sum", ""),
    ("Sum", 7),
    ("promo", {"sum": 150, "tags": ["a"]}),
]
BAD_BODIES = [
    None,
    "",
    "<html>",
    '[{"order_id": "cut',
    '{"error": "busy"}',
    "[{}] junk",
    "[{'a': 1}]",
    "null",
    "[1,]",
]
NON_OBJECTS = [None, 7, "text", '{"order_id": "in a string"}', [], {}]


class _RandomDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def name(self, prefix: str, count: int) -> str | None:
        return (
            self.pick([None, "hot", "hot"])
            if self.sometimes(0.15)
            else f"{prefix}{self.random.randrange(count)}"
        )

    def load_date(self) -> date:
        return date(2024, 3, 1) + timedelta(days=self.random.randrange(12))

    def handover(self) -> dict:
        order_ts = self.pick(TIMES)
        duration_minutes = self.pick([-5, 0, 0.001, 20, 45, 45, 120, 1500])
        delivery_ts = datetime.fromisoformat(order_ts or TIMES[0]) + timedelta(
            minutes=duration_minutes
        )
        return {
            "order_ts": order_ts,
            "address": (
                self.pick(TEXTS)
                if self.sometimes(0.5)
                else f"Dale, {self.random.randrange(25)}"
            ),
            "delivery_ts": None if self.sometimes(0.1) else delivery_ts.isoformat(" "),
            "rate": self.pick(RATES),
            "tip_sum": self.pick(AMOUNTS),
        }

    def deliveries(self, count: int, prefix: str = "o") -> list[dict]:
        rows = []
        for _ in range(count):
            row = {
                "order_id": self.name(prefix, 900),
                "delivery_id": self.name(self.pick("od"), 300),
                "courier_id": self.pick(COURIERS),
                "order_sum": self.pick(AMOUNTS),
                **self.handover(),
            }
            if rows and self.sometimes(0.35):
                changed_fields = self.pick(
                    [(), (), ("order_sum",), ("courier_id",), ("rate", "address")]
                )
                row = {
                    **self.pick(rows),
                    **{name: row[name] for name in changed_fields},
                }
            rows.append(row)
        return rows

    def damaged(self, fields: dict, bad_fields: list) -> object:
        if self.sometimes(0.05):
            return self.pick(NON_OBJECTS)
        items = list(fields.items())
        if self.sometimes(0.1):
            items = self.random.sample(items, len(items) - self.pick([0, 1]))
        return dict(items + ([self.pick(bad_fields)] if self.sometimes(0.3) else []))

    def pages(self, elements: list) -> list[dict]:
        pages = []
        for start in range(0, len(elements), 8):
            fetch_id, offset = start // 64, start % 64
            body = json.dumps(
                elements[start : start + 8], ensure_ascii=self.sometimes(0.5)
            )
            pages += [page(body, offset, fetch=fetch_id)] * self.pick(
                [0, 1, 1, 1, 1, 1, 2]
            )
            if self.sometimes(0.4):
                pages.append(page(self.pick(BAD_BODIES), offset, fetch=fetch_id))
            if self.sometimes(0.2):
                pages.append(
                    page(
                        self.pick([body, "[]"]),
                        offset,
                        self.pick([None, 500]),
                        fetch_id,
                    )
                )
            if offset >= 40 and self.sometimes(0.4):
                pages.append(page(" [ ]\n", offset, self.pick([200, 400]), fetch_id))
        self.random.shuffle(pages)
        return pages


def write_edge_case_export(
    output_dir: Path, seed: int = 0, with_cursors: bool = True
) -> str:
    gen = _RandomDataGenerator(seed)
    choice = gen.pick
    delivery_records = [
        {"sum" if name == "order_sum" else name: value for name, value in row.items()}
        for row in gen.deliveries(400)
    ]
    courier_records = [
        {"_id": choice([*COURIERS, "listed"]), "name": choice(TEXTS)}
        for _ in range(150)
    ]
    existing_courier_ids = ["fleet", "Fleet", "", "c1", "c2", None, None, "gone"]
    cursors = [
        cursor("stg_couriers", "20", "last_courier_id"),
        cursor("stg_deliveries", "2024-03-10 02:30:00.5"),
        cursor("dds_dm_orders", "2024-03-10 01:45:00"),
        cursor("dds_dm_deliveries", "2024-03-10 02:30:00"),
        cursor("dds_dm_couriers", "9", "last_load_id"),
        cursor("dds_fct_deliveries", FACT_CURSOR),
    ]
    malformed_cursors = [
        cursor("stg_couriers", "many", "last_courier_id"),
        cursor("dds_dm_orders", "2024-02-30 00:00:00"),
        cursor("dds_dm_deliveries", FACT_CURSOR, "other_field"),
        {
            "workflow_key": "dds_fct_deliveries",
            "workflow_settings": '{"last_load_date": "2024-',
        },
        cursor("STG_other", "1"),
    ]
    staged_couriers = [
        (choice(COURIERS[:-4] + [None]), choice(TEXTS[:2] + [None]), gen.load_date())
        for _ in range(60)
    ]
    return write_export(
        output_dir,
        delivery_pages=gen.pages(
            [gen.damaged(fields, BAD_FIELDS) for fields in delivery_records]
        ),
        courier_pages=gen.pages(
            [
                gen.damaged(fields, [("_id", "x" * 31), ("ID", "a")])
                for fields in courier_records
            ]
        ),
        stg_deliveries=[
            {**row, "load_date": gen.load_date()} for row in gen.deliveries(900)
        ],
        stg_couriers=[make_staged_courier(*row) for row in staged_couriers],
        srv_wf_settings=cursors if with_cursors else malformed_cursors,
        dm_orders=[
            {"order_id_dwh": key, "order_id_source": f"o{key}"}
            for key in range(1, 480)
            if key % 17
        ],
        dm_deliveries=[
            {"delivery_id_source": f"d{key}" if key % 40 else None}
            for key in range(1, 200)
        ],
        dm_couriers=[
            {"courier_id_source": source_id, "name": choice(TEXTS)}
            for source_id in existing_courier_ids
        ],
        fct_deliveries=[
            {
                "order_id_dwh": key,
                "delivery_id_dwh": choice([None, 7, 7, key // 2]),
                "courier_id_dwh": choice([1, 1, 1, 2, 3, 6, 9, None, 10 + key // 6]),
                "total_sum": choice(AMOUNTS),
                **gen.handover(),
            }
            for key in range(1, 500)
            if key % 11
        ],
        dm_courier_ledger=[
            {
                "courier_id": choice([1, 2, 99, None]),
                "courier_name": choice(TEXTS),
                "settlement_year": choice([2023, 2024, 2024, None]),
                "settlement_month": choice([1, 3, 5, 12, 0, 101, None]),
                "orders_count": choice([1, 2, None]),
                "courier_reward_sum": choice(AMOUNTS),
            }
            for _ in range(120)
        ],
    )
