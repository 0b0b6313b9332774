"""Small synthetic test inputs. Malformed values are intentional."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from facetrank.sources.inputs import TABLE_SCHEMAS
from tests.support import append_input_file

MOVIES_CSV = """\
id,title,release_date,genres,vote_average,vote_count
1,Harbor Lights,1990-05-01,"[{'id': 1, 'name': 'drama'}, {'id': 2, 'name': 'ROMANCE'}]",8.0,100
2,Night Ferry,2000-01-15,"[{'id': 1, 'name': 'Drama'}, {'id': 1, 'name': 'Drama'}]",6.0,50.0
3,"Paper, Moons",2010-07-04,"[{'id': 3, 'name': 'Comedy'}, {'id': 2, 'name': 'Romance'}]",4.0,20
4,Untitled Reel,unknown,[],6.0,
5,Static,2020,"[{'id': 4, 'name': 'TV Movie'}]",10.0,1
6,Blank Slate,1980-12-31,junk,0.0,0
7,Second Wind,1980-01-01,"[{'id': 3, 'name': 'Comedy'}]",6.0,5
8,Too Good,1999-01-01,[],10.5,5
9,Unrated,1999-01-01,[],,5
1997-08-20,Shifted,1900-01-01,[],1.0,5
"""


def person(person_id: object, name: str | None, **fields: object) -> dict:
    return {"id": person_id, "name": name, "profile_path": None, **fields}


def list_cell(*records: dict | None) -> str:
    return repr(list(records))


def genres(*names: str | None) -> str:
    return list_cell(*[{"id": len(name or ""), "name": name} for name in names])


def timestamp_at(minutes: float) -> datetime:
    return datetime(2024, 12, 1, tzinfo=UTC) + timedelta(minutes=minutes)


CREDITS = [
    (
        "1",
        list_cell(
            person(10, "Ada Stone", character="Mara"),
            person(11, "Ben Cole", character="Eli"),
        ),
        list_cell(
            person(20, "Cy Park", job="Writer", department="Writing"),
            person(20, "Cy Park", job="Director", department="Directing"),
        ),
    ),
    (
        "2",
        list_cell(
            person(10, " ada stone ", character="Twin A"),
            *[person(10, "Ada Stone", character="Twin B")] * 2,
        ),
        list_cell(person(10, "Ada Stone", job="Producer", department="Production")),
    ),
    (
        "3",
        "junk",
        list_cell(person(11, "Ben Cole", job="Director", department="Directing")),
    ),
    ("4", list_cell({"name": "No Id"}, {"id": 12}), "[]"),
    ("99", list_cell(person(10, "Ada Stone", character="Orphan")), "[]"),
    ("x", list_cell(person(10, "Ada Stone", character="Bad Id")), "[]"),
]
CREDITS_CSV = "cast,crew,id\n" + "".join(
    f'"{cast}","{crew}",{movie_id}\n' for movie_id, cast, crew in CREDITS
)

_NAMES = [
    "Ilvane Quarrowen",
    "tavrek\xa0 DUNMORREL",
    "Ada Stone",
    "Ada Stones",
    "Åda Stone",
    "O'None: None",
    "",
    None,
]
_GENRES = [
    "Drama",
    "drama ",
    "ROMANCE",
    "Comedy",
    "035",
    "Road/Travel: 100%",
    "ciné-Roman",
    "",
    None,
]
_IDS = [
    *map(str, range(-1, 25)),
    "3.0",
    " 4 ",
    "+5",
    "0006",
    str(2**63 - 1),
    str(2**63),
    "1e3",
    "x",
    None,
]


def edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate a small dataset for each input table, with many nulls, duplicates, ties and malformed values."""
    rng = random.Random(seed)

    def sample_with_replacement(population: list, max_size: int) -> list:
        return rng.choices(population, k=rng.randint(0, max_size))

    def maybe_corrupt(text: str) -> str | None:
        return rng.choices([text, text[:-3], None, " ", "see notes"], [16, 1, 1, 1, 1])[
            0
        ]

    def make_movie() -> tuple:
        return (
            rng.choice(_IDS),
            rng.choice(["Alpha", " ALPHA\t", 'Be,"ta"\r\n', "Ω", None]),
            rng.choice(["1990-01-01", "1990", "2020-13-45", "0000", " 2001", None]),
            maybe_corrupt(genres(*sample_with_replacement(_GENRES, 4))),
            rng.choice(
                [
                    "6.35",
                    "7",
                    "7.0",
                    " 8.5e0 ",
                    "0",
                    "10",
                    "5.5",
                    "2.25",
                    "10.1",
                    "NaN",
                    "6,5",
                    None,
                ]
            ),
            rng.choice(["50", "50.9", "9", "-3", "1,204", None]),
        )

    def make_person() -> dict | None:
        person_id = rng.randrange(14)
        fields = {
            "character": rng.choice(["None", "", None, 'Ol\' "Tin"\\']),
            "job": rng.choice(["Director", "Writer", None]),
            "department": rng.choice(["Directing", None]),
            "order": rng.choice([0, 1, 2, None, "first"]),
        }
        name = rng.choices(
            [_NAMES[person_id % len(_NAMES)], rng.choice(_NAMES)], [9, 1]
        )[0]
        return rng.choices(
            [person(person_id, name, **fields), person("7", name), None], [18, 1, 1]
        )[0]

    def make_credit() -> tuple:
        return rng.choice(_IDS), *[
            maybe_corrupt(list_cell(*[make_person() for _ in range(rng.randrange(5))]))
            for _ in range(2)
        ]

    def make_search() -> tuple:
        name_terms = ",".join(
            sample_with_replacement(
                [*filter(None, _NAMES), "ada ston", "ILVANE QUARROWEN ", " "], 3
            )
        )
        genre_terms = " , ".join(
            sample_with_replacement([*filter(None, _GENRES), "Heist"], 3)
        )
        return name_terms or None, genre_terms, rng.choice([None, 1, 3, 50, 0, -1])

    def make_rating() -> tuple:
        return (
            rng.choice([*map(str, range(12)), "3.0", "guest", None]),
            rng.choice([*_IDS, "777"]),
            rng.choice(["0.5", "3", "4", "4.0", "4.5", "5", "5.5", "NaN", "3,5", None]),
            rng.choice(
                [
                    "1700000000",
                    "1700000000.75",
                    "1704067199",
                    "1730000000",
                    "-5",
                    "1700000000000",
                    None,
                ]
            ),
        )

    def make_timestamp() -> datetime:
        return timestamp_at(rng.choice([0, 0, 29.999, 30, 30.001, 1439, 1440]))

    tables = {
        "raw_movies": [make_movie() for _ in range(60)],
        "raw_credits": [make_credit() for _ in range(50)],
        "raw_ratings": [make_rating() for _ in range(500)],
        "movie_updates": [
            (update_id, make_timestamp(), rng.random() < 0.2, *make_movie())
            for update_id in range(20)
        ],
        "credit_updates": [
            (update_id, make_timestamp(), *make_credit()) for update_id in range(20)
        ],
        "search_requests": [
            (query_id, make_timestamp(), *make_search()) for query_id in range(60)
        ],
        "search_feedback": [
            (
                rng.randrange(65),
                rng.choice(_IDS),
                make_timestamp(),
                rng.choice([True, False, None]),
            )
            for _ in range(400)
        ],
    }
    return {
        **{name: rows + rng.sample(rows, 5) for name, rows in tables.items()},
        "saved_searches": [(search_id, *make_search()) for search_id in range(25)],
        "export_files": [
            ("a b+c%.csv", "movies", "\ufeff" + MOVIES_CSV.replace("\n", "\r\n\r\n")),
            ("_short.csv", "movies", "ID,title\n1\n2,b,c\n"),
            ("2024/credits.csv.gz", "credits", CREDITS_CSV),
            (
                "ratings.csv",
                "ratings",
                '\n"RATING",timestamp,userId,movieId\n4,0,1,2\n4,0,1,2\n,\n \nx,1,2,3,4',
            ),
            ("empty.csv", "ratings", ""),
            ("notes.csv", "notes", 'a,"b\nc"\n"1\n\n2",3\n'),
        ],
    }


def write_data_folder(
    spark: SparkSession, data_dir: Path, tables: dict[str, list[tuple]]
) -> str:
    """Write the given tables to a data directory and return its path. All other input tables are written empty."""
    for name in TABLE_SCHEMAS:
        append_input_file(spark, data_dir, name, tables.get(name, []))
    return str(data_dir)
