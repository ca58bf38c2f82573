"""Generate small synthetic input tables with dirty data and edge cases.

The data is skewed: one product, one keyword and one list each account for a third of the rows. It includes
tied timestamps, prices that are null, zero, negative or very large, and occasional nulls in every nullable column.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from itertools import count
from random import Random

# The European daylight saving time transition falls on the second day of this range.
_START = datetime(2025, 3, 29)
_HOURS = 80

_KEYWORDS = ["제습기", "선풍기", "히터", "Fan", "fan", "fan ", "", "😀", "￮"]
_TYPES = ["여름", "겨울", ""]
_WORDS = [
    "소형",
    "대용량",
    "Pro",
    "MAX",
    "20L",
    "eco",
    "무선",
    "a",
    "type_c",
    "Café",
    "&amp;",
    "1<2",
]
_OFFER_TEXT_FIELDS = ["brand", "maker", "image"]
_ITEM_TEXT_FIELDS = [
    *_OFFER_TEXT_FIELDS,
    "link",
    "mallName",
    "category1",
    "category2",
    "category3",
    "category4",
]
_EDGE_CASE_NUMBER_STRINGS = [
    "",
    " ",
    " 12 ",
    "\t7\n",
    "+5",
    "-5",
    "007",
    "1,200",
    "12.5",
    "문의",
    "1" * 19,
    "１２",
    None,
]


class _DirtyDataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.titles = [self.fresh_title() for _ in range(25)]

    def fresh_title(self) -> str:
        words = [
            f"모델{self.random.randrange(40)}" for _ in range(3)
        ] + self.random.choices(_WORDS, k=4)
        return "<b>" + "</b> ".join(words)

    def maybe(self, value, null_probability: float = 0.03):
        return None if self.random.random() < null_probability else value

    def skewed(self, values):
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def price(self, product_id: int, hour: int) -> int | None:
        if self.random.random() < 0.04 and product_id % 3 == 0:
            return self.random.choice([0, 0, None, -700, 90, 9_999_999_990])
        return (
            1000
            * (1 + product_id % 4)
            * (
                100
                if product_id % 7 == 6
                else [100, 95, 80, 76][(hour + product_id) // 9 % 4]
            )
            // 100
        )

    def title(self, product_id: int) -> str | None:
        suffix = self.random.choice([""] * 12 + [" 특가", ' "인기"\n\t'])
        return self.maybe(
            "!"
            if product_id % 17 == 0
            else self.titles[product_id % 25] + " 정품" * (product_id % 2) + suffix
        )

    def offer(self, product_ids=range(1, 45), hours=range(_HOURS)) -> dict:
        product_id = self.skewed(product_ids)
        hour = self.random.choice([hour for hour in hours if hour not in (30, 31)])
        delay = self.random.choice(
            [timedelta(0)] * 9 + [timedelta(minutes=20, microseconds=1234)]
        )
        keyword = (
            self.skewed(_KEYWORDS[:4])
            if product_id == 1
            else _KEYWORDS[product_id % len(_KEYWORDS)]
        )
        return {
            "dt": _START + timedelta(hours=hour) + delay,
            "keyword": self.maybe(keyword),
            "keyword_type": self.maybe(_TYPES[product_id % 3]),
            **{
                f"category{level}": self.maybe(
                    ["", "가", "나"][product_id // level % 3]
                )
                for level in (1, 2, 3, 4)
            },
            "hprice": self.random.choice([0, 0, None, 500]),
            **{
                name: f"{name} {product_id % 5}" if (product_id + hour) % 19 else None
                for name in _OFFER_TEXT_FIELDS
            },
            "link": self.maybe(f"https://shop.example/{product_id}"),
            "lprice": self.price(product_id, hour),
            "title": self.title(product_id),
            "mall_name": self.maybe(self.skewed("ABC")),
            "mallname": self.maybe("A"),
            "product_id": self.maybe(product_id),
            "productid": self.maybe(
                self.random.choice([str(product_id)] * 30 + [f"0{product_id}", ""])
            ),
            "producttype": self.maybe(1),
            "product_type": str(2 + product_id % 2),
        }

    def item(self, corruption_rate: float, product_id: int) -> dict | int | None:
        if self.random.random() < corruption_rate / 4:
            return self.random.choice([None, 3, {}])
        fields = {
            "productId": str(product_id),
            "lprice": self.random.choice(["500", 700, "1000"]),
            "hprice": "",
            "productType": "2",
        }
        for name in fields:
            if self.random.random() < corruption_rate:
                fields[name] = self.random.choice(_EDGE_CASE_NUMBER_STRINGS)
        fields |= {
            name: f"{name} {product_id % 5}"
            for name in _ITEM_TEXT_FIELDS
            if (product_id + len(name)) % 11
        }
        return {
            **fields,
            "title": self.title(product_id),
            "Title": "other",
            "badge": {"new": True},
        }

    def body(self, hour: int, product_ids: list[int]) -> str | None:
        build_time = _START + timedelta(
            hours=hour + 9, seconds=self.random.randrange(4000)
        )
        last_build_date = self.random.choice(
            [f"{build_time:%a, %d %b %Y %H:%M:%S} +0900"] * 8
            + ["Mon, 31 Feb 2025 10:00:00 GMT", None]
        )
        payload = json.dumps(
            {
                "lastBuildDate": last_build_date,
                "items": [self.item(0.04, product_id) for product_id in product_ids],
            }
        )
        malformed_payloads = [
            None,
            "",
            "<html>",
            "[]",
            "{}",
            '{"items": {"title": "x"}}',
            payload[:-2],
            payload + " junk",
        ]
        return (
            self.random.choice(malformed_payloads)
            if self.random.random() < 0.08
            else payload
        )

    def responses(self) -> list[dict]:
        rows, response_ids = [], count(1)
        for run_id in range(1, 60):
            hour = _HOURS - 3 + run_id // 4
            list_id = self.skewed(range(1, 6))
            product_ids = self.random.sample(range(1, 50), 27)
            for keyword_pos, keyword in enumerate(
                self.random.sample([*_KEYWORDS[:4], None], 3)
            ):
                for attempt in self.random.choice([(1, 2, 3)] * 8 + [(2,), (1, 1)]):
                    status = self.random.choice([200] * 8 + [429, None])
                    page = product_ids[
                        9 * keyword_pos : 9 * keyword_pos
                        + 9
                        + (self.random.random() < 0.05)
                    ]
                    row = {
                        "response_id": next(response_ids),
                        "run_id": run_id,
                        "list_id": list_id,
                        "keyword": keyword,
                    }
                    row |= {
                        "run_at": _START + timedelta(hours=hour),
                        "attempt": attempt,
                        "status": status,
                    }
                    row["fetched_at"] = row["run_at"] + timedelta(
                        microseconds=self.random.randrange(2 * 10**8)
                    )
                    rows += [
                        row | {"body": self.body(hour, page)}
                    ] * self.random.choice([1] * 9 + [3])
                    if status == 200:
                        break
        return rows


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _DirtyDataGenerator(seed)
    rng = generator.random
    observations = [generator.offer() | {"id": f"o{index}"} for index in range(4000)]
    history = [generator.offer() for _ in range(1500)]
    history += rng.sample(history, 100)
    # Add warehouse history within the two-hour gap in the observations, and from ten days earlier.
    history += [
        row | {"dt": _START + timedelta(hours=30, minutes=3 * n)}
        for n, row in enumerate(history[:40])
    ]
    history += [row | {"dt": row["dt"] - timedelta(days=10)} for row in history[40:60]]
    staged = [generator.offer(range(1, 70), range(50, _HOURS + 2)) for _ in range(150)]
    return {
        "price_observations": observations,
        "observation_batches": [
            generator.offer(hours=range(60, _HOURS + 30))
            | {
                "arrival_id": index,
                "batch_id": generator.skewed(range(60)),
                "id": f"o{rng.randrange(3950, 4050)}",
            }
            for index in range(300)
        ],
        "offer_history": [
            row
            | {
                "id": 3 * index,
                "inserted_at": row["dt"]
                + timedelta(hours=rng.choice([0, 0, 3, 4, 40])),
            }
            for index, row in enumerate(history)
        ],
        "staged_offers": staged + staged[:20],
        "search_responses": generator.responses(),
        "watch_lists": [
            {
                "list_id": 1,
                "groups_json": '{"여름":["히터"],"겨울":[null,"히터","Fan","Fan"],\n"여름":["제습기",""]}',
                "map_json": '{"제습기":"겨울","히터":null,"\\u0046an":"","제습기":"여름"}',
            },
            {
                "list_id": 2,
                "groups_json": '{"a":null,"b":[],"c":["제습기","fan "]}',
                "map_json": '{"히터":["겨울"]}',
            },
            {
                "list_id": 3,
                "groups_json": '{"여름":["선풍기"',
                "map_json": '{"선풍기":"여름"} junk',
            },
            {"list_id": 4, "groups_json": '{"여름":"선풍기"}', "map_json": "[]"},
            {"list_id": 6, "groups_json": None, "map_json": ""},
        ],
    }
