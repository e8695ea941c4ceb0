"""Generate small edge-case tables with frequent key collisions, duplicates and missing values.

All data, including the malformed response bodies and records, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone

from marquee import schema
from marquee.schema import Field, Table
from marquee.sources.layouts import LAYOUTS

MOVIE_IDS = [-3, 0, *range(1, 28), 2**40]
RUN_DATES = [date(2019, 6, 29), date(2019, 6, 30), date(2019, 7, 1)]
FETCH_DATES = [date(2019, 6, 3), date(2019, 6, 5), *RUN_DATES, *RUN_DATES]
SNAPSHOT_DATES = [
    *(date(2019, 5, 30) + timedelta(days=n) for n in (0, 1, 2, 6, 7, 8, 13, 14)),
    RUN_DATES[0],
    RUN_DATES[2],
]
TEXTS = [
    "",
    " ",
    "None",
    "NULL",
    r"\N",
    "a",
    "A",
    "a ",
    'say "a"',
    "a|b~c,d",
    "a\r\nb",
    "é🎬",
    "ﬀ",
]
VALUES_BY_COLUMN = {
    "movie_id": MOVIE_IDS,
    "country_id": [1, 2, 3, 4, 9],
    "now_playing_date": SNAPSHOT_DATES,
    "release_date": [date(2019, 5, 20), date(2019, 5, 30), date(1500, 1, 1)],
    "person_id": list(range(9)),
    "title": ["Ombrelith", "Ombrelith ", "Vantigors II", " Vantigors", *TEXTS[:4]],
    "name": ["Ann Velmoro", "McVelmoro", "Velmoro ", *TEXTS],
    "department": ["Directing", "Directing", "Directing", "directing", "Acting", ""],
    "job": ["Director", "Director", "Director", "Writer"],
    "genre_name": ["Science Fiction", "Science Fiction", "Farce", ""],
    "origin_country": ["GB", "US", "FR", "gb", ""],
    "credit_id": ["c1", "c2", "c3", "c4", "c5", ""],
    "review_id": ["r1", "r2", "r3", "r4", "r5", "R1"],
    "string": TEXTS,
    "bigint": [-1, 0, 1, 2, 3, 4, 5_000_000_000],
    "int": [0, 1, 2, 3],
    "double": [0.0, 1.5, 7.0, 10.0, 12.25],
    "boolean": [True, False],
}
REGIONS = ["GB", "GB", "US", "FR", "NZ", "nz", "KE\n", None]
BAD_BODIES = [
    None,
    "",
    "<html></html>",
    "[]",
    "null",
    '{"results": [',
    '{"id": 1, "cast": [], "results": [], "genres": []} {}',
    '{"status_code": 429}',
    '{"status_code": "429"}',
    '{"id": 1.5, "cast": {}, "results": [1], "genres": "none"}',
]
BAD_FIELDS = [
    "",
    "None",
    "NULL",
    "007",
    " 1",
    "+1",
    "1e2",
    "9" * 20,
    "2019",
    "2019-02-30",
    "tRUE",
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)

    def make_value(field: Field, nullable: bool = True) -> object:
        if nullable and rng.random() < 0.12:
            return None
        return rng.choice(
            VALUES_BY_COLUMN.get(field.name) or VALUES_BY_COLUMN[field.type]
        )

    def make_rows(table: Table, max_rows: int) -> list[dict]:
        rows = (
            {
                field.name: make_value(field, field.name not in table.key)
                for field in table.fields
            }
            for _ in range(max_rows)
        )
        return list(
            {tuple(row[name] for name in table.key): row for row in rows}.values()
        )

    def make_raw_value(field: Field) -> object:
        """Generate a raw input value that is occasionally padded, too long or an invalid date."""
        value, roll = make_value(field), rng.random()
        if field.type == "date":
            return (
                rng.choice(["", "2019", None])
                if roll < 0.3 or not value
                else f"{value}"
            )
        if field.width and roll < 0.06:
            return "🎬" * (field.width + (roll < 0.03))
        if field.width and value is not None and roll < 0.12:
            return value + " " * field.width
        return value

    def make_entry(table: Table, **renames: str) -> dict:
        entry = {
            renames.get(field.name, field.name): make_raw_value(field)
            for field in table.fields
        }
        return {name: value for name, value in entry.items() if rng.random() > 0.03}

    def make_entries(table: Table, **renames: str) -> list:
        invalid_entries = rng.choice([[], [], [], [{}], [None]])
        return [
            *invalid_entries,
            *(make_entry(table, **renames) for _ in range(rng.randrange(6))),
        ]

    def make_listings() -> list:
        listings = make_entries(schema.LISTING, movie_id="id")
        for listing in filter(None, listings):
            listing["genre_ids"] = rng.choice(
                [None, [], [1, 1, 2], [None, 3], [0], [4, 77]]
            )
        return listings

    body_factories = {
        "genre_list": lambda: {
            "genres": make_entries(schema.GENRE_TYPE, genre_id="id", genre_name="name")
            + [{"id": 1, "name": 7}]
        },
        "now_playing": lambda: {"results": make_listings()},
        "details": lambda: make_entry(schema.MOVIE, movie_id="id")
        | {
            "production_companies": make_entries(
                schema.PRODUCTION_COMPANY, company_id="id"
            )
        },
        "credits": lambda: {
            "cast": make_entries(
                schema.MOVIE_CAST,
                person_id="id",
                cast_order="order",
                character_name="character",
            ),
            "crew": make_entries(schema.CREW, person_id="id") or None,
        },
        "reviews": lambda: {
            "total_results": rng.choice([None, 0, 1, 9, 9, 9]),
            "results": make_entries(
                schema.REVIEWS, review_id="id", review_text="content"
            ),
        },
        "trailers": lambda: {"results": []},
        "": lambda: {"id": 1},
    }

    def make_response(response_id: int) -> tuple:
        (endpoint,) = rng.choices(list(body_factories), [2, 20, 25, 25, 20, 1, 1])
        day = rng.choice(FETCH_DATES)
        is_listing = endpoint == "now_playing"
        midnight = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        delay = timedelta(
            hours=rng.choice([1, 3, 23, 25]), microseconds=rng.randrange(2)
        )
        return (
            response_id,
            endpoint,
            day,
            (
                None
                if is_listing or endpoint == "genre_list"
                else rng.choice([None, *MOVIE_IDS])
            ),
            rng.choice(REGIONS) if is_listing else None,
            "en-US",
            rng.choice([1, 1, 1, 3]),
            midnight + delay,
            (
                rng.choice(BAD_BODIES)
                if rng.random() < 0.2
                else json.dumps(body_factories[endpoint]())
            ),
        )

    def make_record(record_id: int) -> tuple:
        layout = rng.choice(LAYOUTS)

        def make_csv_field(field: Field) -> str:
            value = (
                rng.choice(BAD_FIELDS) if rng.random() < 0.06 else make_raw_value(field)
            )
            text = "" if value is None else str(value)
            needs_quotes = (
                set(text) & set(layout.separator + '"\r\n') or rng.random() < 0.05
            )
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        corrupt_suffix = (
            rng.choice(["", layout.separator, '"', "\n"]) if rng.random() < 0.1 else ""
        )
        return (
            record_id,
            rng.randrange(40),
            layout.table.name if rng.random() > 0.02 else "posters",
            rng.choice(SNAPSHOT_DATES[:2] + RUN_DATES[1:2]),
            rng.choice([1, 1, 1, 1, 2, 2, 9, 9, None]),
            layout.separator.join(map(make_csv_field, layout.table.fields))
            + corrupt_suffix,
        )

    responses = [make_response(response_id) for response_id in range(600)]
    return {
        "tracked_country_list": [
            (1, "GB", date(2019, 5, 25)),
            (2, "GB", None),
            (3, "US", date(2019, 6, 6)),
            (4, "FR", date(2020, 1, 1)),
            (5, "IE", date(2019, 6, 1)),
        ],
        "genre_type": make_rows(schema.GENRE_TYPE, 9),
        "now_playing": make_rows(schema.NOW_PLAYING, 900),
        "movie": make_rows(schema.MOVIE, 26),
        "genre": make_rows(schema.GENRE, 50),
        "production_company": make_rows(schema.PRODUCTION_COMPANY, 60),
        "movie_cast": [
            row for row in make_rows(schema.MOVIE_CAST, 200) if row["movie_id"] % 4
        ],
        "crew": [row for row in make_rows(schema.CREW, 120) if row["movie_id"] % 4],
        "reviews": make_rows(schema.REVIEWS, 150),
        "api_responses": responses + rng.sample(responses, 60),
        "staged_records": [make_record(record_id) for record_id in range(700)],
    }
