"""Small edge-case input tables with nulls, duplicates, skewed keys and malformed text.

All names, comments and corrupted bodies here are synthetic test data.
"""

import hashlib
import json
from datetime import datetime
from random import Random

HOT_PLACE = "P0"
PLACES = [
    *(f"P{number}" for number in range(14)),
    *("p1", "P1 ", "", 'P"2,\n', "Pé", "P\U0001f600", "PＡ"),
    hashlib.md5(b"P3").hexdigest(),
]
BANKS = [
    "Crédit Lune",
    "CRÉDIT LUNE!",
    "Credit Lune",
    "Crédit Lune ",
    "B.Q. Orme",
    "بنك قمر",
    "?!",
]
BRANCH_NAMES = [
    "Centre",
    "centre.",
    "L'Étoile",
    "وكالة",
    "--",
    "",
    "Gare\u00a0Nord",
    None,
]
ADDRESSES = ["1 Rue Haute, Orme", "2 RUE BASSE,\nLune", '"Le Port"', " ", "", None]
AUTHORS = ["Ana", "ana", "Ana ", "", "علي", None]
SENTIMENTS = [
    "Positive",
    "Negative",
    "Neutral",
    "NEGATIVE",
    " positive",
    "Mixed",
    "",
    None,
]
LANGUAGES = ["en", "fr", "ar", "EN", "unknown", "", None]
TOPICS = ["Topic 0", "Topic 1", "Topic 2", "Topic 4", "topic 0", "Inconnu", "", None]

COMMENTS = [
    *(
        None,
        "",
        " ",
        "\u00a0\t\u2028\x1c\x85",
        "?!",
        "None",
        "NA",
        "null",
        "#x",
        "\ufeffbom",
    ),
    *('"', '""', '"good"', 'a "b", c', "back\\slash\\", '\\"', " edges ", "nul\x00l"),
    *("a\rb", "a\nb", "a\r\nb", "\r", "end\n", "e\u0301té été", "👍 x² ½ ٣ snake_case"),
    *("L'agence, l’agence", "خدمة سيئة جدا", "pas très bon mais BON", "good " * 9_000),
]
WORDS = "good GOOD bad, (BAD) very slightly not isn't but a so !?".split()
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2021, 1, 3, 23, 59, 59),
    datetime(2023, 12, 12),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(2024, 3, 11),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 23, 0),
]
EPOCH_SECONDS = [None, -1, 0, 1_710_037_800, 1_710_115_200, 2**32]
COORDINATES = [
    *((33.5 + step / 3_000, -7.6) for step in range(6)),
    *(
        (33.507, -7.6),
        (33.52, -7.6),
        (-33.5, -7.6),
        (-0.1, -0.1),
        (0.0, 0.0),
        (90.0, 10.0),
    ),
    *(
        (90.0, -170.0),
        (-16.6, 179.9999),
        (-16.6, -180.0),
        (91.0, 0.0),
        (None, 1.0),
        (1.0, None),
    ),
]
MALFORMED_BODIES = [
    *(
        None,
        "",
        " ",
        "<html>",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        "{} {}",
        "[] x",
        "{},{}",
    ),
    *("{'result': {}}", '{"results": [{"place_id": "P1"}', '[{"note": 1}, {"note"'),
    *('{"result": null, "results": null}', ' {"result": {}, "results": []}\n'),
]
CSV_NUMBERS = [
    "",
    '""',
    "0",
    "4",
    '"5"',
    "-3",
    "2147483648",
    "253402300800",
    "4.5",
    '"4,5"',
    "x",
]
MALFORMED_CSV_FIELDS = ['a"b', '"a"b', '"open', "a,b", "line\nbreak"]

LEXICON = [
    ("good", "en", "word", 1.9),
    ("bad", "en", "word", -1.9),
    ("so", "en", "word", 0.0),
    ("very", "en", "booster", 0.0),
    ("slightly", "en", "dampener", 0.0),
    ("not", "en", "negation", 0.0),
    ("isn't", "en", "negation", 0.0),
    ("but", "en", "contrast", 0.0),
    ("but", "fr", "word", 0.4),
    ("bon", "fr", "word", 2.0),
    ("très", "fr", "booster", 0.0),
    ("pas", "fr", "negation", 0.0),
    ("mais", "fr", "contrast", 0.0),
    ("سيئة", "ar", "word", -2.5),
]
QUERY_TEXTS = [
    None,
    "",
    "?",
    "lune",
    "LUNE, crédit lune",
    "létoile orme",
    "nord gare",
    "nowhere",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, in arbitrary order."""
    rng = Random(seed)
    choice = rng.choice
    fetched_at = datetime(2025, 3, 9, 2, 30, 0, 500)
    return {
        "reviews": _assign_ids(rng, _generate_reviews(rng)),
        "enriched_reviews": _assign_ids(
            rng,
            [
                (*row, choice(LANGUAGES), choice(SENTIMENTS), choice(TOPICS))
                for row in _generate_reviews(rng)
            ],
        ),
        "branches": _generate_branches(rng),
        "places": [
            (place_id, choice(BRANCH_NAMES), choice(ADDRESSES))
            for place_id in PLACES[::3]
        ],
        "banks": [(7, BANKS[0]), (3, BANKS[0]), (12, BANKS[4])],
        "search_responses": _assign_ids(
            rng,
            [
                (choice([1, 2, 5]), choice(BANKS), fetched_at, body)
                for body in _searches(rng)
            ],
        )
        + [(10**6, 9, BANKS[0], fetched_at, None)],
        "detail_responses": _assign_ids(
            rng,
            [
                (choice([1, 2, 6]), _generate_place_id(rng), fetched_at, body)
                for body in _lookups(rng)
            ],
        ),
        "history_files": _assign_ids(
            rng, [(body,) for body in _generate_history_bodies(rng)]
        ),
        "csv_records": _assign_ids(rng, _generate_csv_records(rng)),
        "lexicon": LEXICON,
        "topic_labels": [
            ("Topic 0", "Queues"),
            ("Topic 1", "Staff"),
            ("Topic 2", "Staff"),
        ],
        "place_queries": _assign_ids(
            rng,
            [
                (choice(QUERY_TEXTS), *coords, radius_m)
                for coords in COORDINATES
                for radius_m in (None, -1, 1, 100, 5_000, 2**31 - 1)
            ],
        ),
    }


def _assign_ids(rng: Random, rows: list[tuple]) -> list[tuple]:
    ids = rng.sample(range(-100, 10_000), len(rows))
    return [(row_id, *row) for row_id, row in zip(ids, rows)]


def _generate_place_id(rng: Random) -> str:
    return HOT_PLACE if rng.random() < 1 / 3 else rng.choice(PLACES)


def _generate_rating(rng: Random) -> int | None:
    return rng.choice([None, 0, 1, 2, 3, 4, 5, 5])


def _generate_reviews(rng: Random) -> list[tuple]:
    choice = rng.choice
    texts = COMMENTS * 3 + [
        " ".join(rng.choices(WORDS, k=1 + n % 12)) for n in range(200)
    ]
    base_rows = [
        (_generate_place_id(rng), choice(TIMESTAMPS), choice(AUTHORS), text)
        for text in texts
    ]
    rows = base_rows + rng.choices(base_rows, k=100) + base_rows[-1:] * 200
    rows += [(HOT_PLACE, None, None, None)] * 2
    return [(place_id, _generate_rating(rng), *rest) for place_id, *rest in rows]


def _generate_branches(rng: Random) -> list[tuple]:
    choice = rng.choice
    rows = [
        (
            place_id,
            choice([*BANKS, None]),
            choice(BRANCH_NAMES),
            choice(ADDRESSES),
            *choice(COORDINATES),
        )
        for place_id in [None, *PLACES[:11], *PLACES[13:]] * 2
    ]
    same_name_rows = [
        (f"C{n}", BANKS[0], "Centre", None, *coords)
        for n, coords in enumerate(COORDINATES)
    ]
    return rows + rows[:4] + same_name_rows + [("P11", None, "Centre", None, 1.0, 1.0)]


def _serialize_json(rng: Random, value: object) -> str:
    return json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 4])
    )


def _generate_sparse_record(rng: Random, **fields: object) -> dict | None:
    """Build a record with an extra unknown field, randomly dropping fields or returning None."""
    fields["damage"] = {"other": [1, {"text": 2}]}
    record = {name: value for name, value in fields.items() if rng.random() < 0.9}
    return record if rng.random() < 0.95 else None


def _searches(rng: Random) -> list[str | None]:
    def generate_hit() -> dict | None:
        name = rng.choice(BRANCH_NAMES)
        address = rng.choice(ADDRESSES)
        return _generate_sparse_record(
            rng, place_id=_generate_place_id(rng), name=name, formatted_address=address
        )

    valid_bodies = [
        {"results": [generate_hit() for _ in range(n % 9)]} for n in range(36)
    ]
    return MALFORMED_BODIES + [_serialize_json(rng, body) for body in valid_bodies]


def _generate_json_review(rng: Random, *field_names: str) -> dict | None:
    choice = rng.choice
    values = (
        _generate_rating(rng),
        choice(EPOCH_SECONDS),
        choice(AUTHORS),
        choice(COMMENTS[:-1]),
        _generate_place_id(rng),
    )
    return _generate_sparse_record(rng, **dict(zip(field_names, values)))


def _lookups(rng: Random) -> list[str | None]:
    def generate_result(n_reviews: int) -> dict | None:
        reviews = [
            _generate_json_review(rng, "rating", "time", "author_name", "text")
            for _ in range(n_reviews)
        ]
        name = rng.choice(BRANCH_NAMES)
        address = rng.choice(ADDRESSES)
        return _generate_sparse_record(
            rng, name=name, formatted_address=address, reviews=reviews
        )

    return MALFORMED_BODIES + [
        _serialize_json(rng, {"result": generate_result(n % 6)}) for n in range(70)
    ]


def _generate_history_bodies(rng: Random) -> list[str | None]:
    field_names = ("note", "date_review", "auteur", "commentaire", "banque_id")
    valid_bodies = [
        [_generate_json_review(rng, *field_names) for _ in range(n)] for n in range(10)
    ]
    return MALFORMED_BODIES + [_serialize_json(rng, body) for body in valid_bodies]


def _generate_csv_records(rng: Random) -> list[tuple]:
    def generate_field(field_type: str) -> str:
        if rng.random() < 0.02:
            return rng.choice(MALFORMED_CSV_FIELDS)
        if field_type == "number":
            return rng.choice(CSV_NUMBERS)
        value = rng.choice(PLACES if field_type == "place" else COMMENTS[1:-1] + BANKS)
        is_unquoted = not set(value) & set('",\r\n') and rng.random() < 0.7
        return value if is_unquoted else '"' + value.replace('"', '""') + '"'

    layouts = {
        "directory": ("text", "text", "place", "text"),
        "ratings": ("text", "text", "place", "number", "number"),
        "reviews": ("text", "text", "text", "text", "number", "number"),
    }
    return [
        (f"{layout}.csv", layout, record_number, record)
        for layout, field_types in layouts.items()
        for record_number, record in enumerate(
            [",".join(map(generate_field, field_types)) for _ in range(150)]
            + ["", "too,few"],
            start=1,
        )
    ]
