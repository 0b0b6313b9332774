"""Tests for cell parsing and key normalisation. The malformed values are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import Column, SparkSession

from facetrank.functions import cells, keys
from facetrank.functions.record_lists import parse_record_list
from facetrank.sources.literals import literal_table
from tests.support import assert_same_rows, settings

FIELDS = {"id": "bigint", "name": "string"}


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_parses_to(spark: SparkSession, expression: Column, expected: dict) -> None:
    input_df = literal_table(
        spark, [(text,) for text in expected], "cell string"
    ).repartition(1)
    assert_same_rows(
        input_df.select("cell", expression.alias("value")), expected.items()
    )


def test_parse_integer(spark):
    valid = {
        "17": 17,
        "17.9": 17,
        "+17": 17,
        "0017": 17,
        " \t17\r\n": 17,
        "-3.7": -3,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "1e3",
        "1997-08-20",
        ".5",
        "",
        "1,204",
        "1 7",
        "\xa017",
        "17\x01",
        "١٧",
        str(2**63),
        "17L",
        None,
    ]
    assert_parses_to(spark, cells.parse_integer("cell"), valid | dict.fromkeys(invalid))


def test_parse_double(spark):
    valid = {
        "6.5": 6.5,
        " 6.5e0 ": 6.5,
        ".5": 0.5,
        "7.": 7.0,
        "1e1": 10.0,
        "NaN": math.nan,
        "-Infinity": -math.inf,
    }
    invalid = ["6,5", "n/a", "", "6d", "6.5f", "0x1p3", "1e", ".", None]
    assert_parses_to(spark, cells.parse_double("cell"), valid | dict.fromkeys(invalid))


def test_parse_year_extracts_leading_digits(spark):
    years = {
        "1990-05-01": 1990,
        "20160701": 2016,
        "0000-99": 0,
        " 1990": None,
        "10/10/1912": None,
        None: None,
    }
    assert_parses_to(spark, cells.parse_year("cell"), years)


def test_epoch_conversion_ignores_session_time_zone(spark):
    timestamps = {
        "1636266600.75": datetime(2021, 11, 7, 6, 30),
        "-62135596800": datetime(1, 1, 1),
        "253402300799": datetime(9999, 12, 31, 23, 59, 59),
        **dict.fromkeys(["253402300800", "-62135596801", str(2**63 - 1), "yesterday"]),
    }
    timestamp_col = cells.epoch_to_timestamp(cells.parse_integer("cell"))
    assert_parses_to(spark, timestamp_col, timestamps)
    assert_parses_to(
        spark,
        cells.to_utc_date(timestamp_col),
        {"0": date(1970, 1, 1), "-1": date(1969, 12, 31)},
    )


def test_display_names_and_keys_are_normalised(spark):
    assert_parses_to(
        spark,
        keys.capitalised("cell"),
        {" o'VARR-mcKel  jr": "O'varr-mckel  Jr", "é\tÉ": "É\té", "": ""},
    )
    assert_parses_to(
        spark,
        keys.name_key("cell"),
        {"\tÉva\xa0\u2003 LIND\n": "éva lind", " ": "", None: None},
    )


def test_search_term_lists_preserve_order_and_duplicates(spark):
    assert_parses_to(
        spark,
        keys.name_keys("cell"),
        {" b\t c,, \xa0,A,a,": ["b c", "a", "a"], "": [], None: []},
    )
    assert_parses_to(
        spark,
        keys.genre_keys("cell"),
        {"\xa0tv  MOVIE\t,NEO-NOIR": ["Tv  Movie", "Neo-noir"]},
    )


def test_parse_record_list(spark):
    expected = {
        "[]": [],
        "{'id': 1}": [{"id": 1, "name": None}],
        "[None,\n {'id':None, 'name': 'None'}]": [None, {"id": None, "name": "None"}],
        "[{'name': ': None', 'id': None}]": [{"id": None, "name": ": None"}],
        "[{'name': \"x': None\", 'id': 2}]": [{"id": 2, "name": "x': None"}],
        r"[{'name': 'x\': None'}]": [{"id": None, "name": "x': None"}],
        r"[{'name': 'a\xa0\\xa0é'}]": [{"id": None, "name": "a\xa0\\xa0é"}],
        r"[{'name': '\a\v\101\q\U0001f3ac'}]": [{"id": None, "name": "\a\vA\\q🎬"}],
        "[{'id': '12'}, {'id': 1.0}, {'id': True}, {'id': [1]},]": [
            {"id": None, "name": None}
        ]
        * 4,
        **dict.fromkeys(
            [
                "[{'id': 1}, {'id': 2, 'na",
                "[{'id': 1}, ",
                "[,]",
                "not listed",
                "56",
                "None",
                "",
                None,
            ]
        ),
    }
    assert_parses_to(spark, parse_record_list("cell", FIELDS), expected)


def test_python_and_json_literals_round_trip(spark):
    rng = random.Random(1)
    tokens = [
        *"'\"\\{}[],: xN\n\t\xa0\x00é🎬\U000e0001",
        "None",
        "True",
        "': None",
        "\\x41",
    ]

    def generate_record() -> dict:
        return {
            "id": rng.choice([None, -7, 2**40]),
            "name": "".join(rng.choices(tokens, k=rng.randrange(6))),
        }

    record_lists = [
        [generate_record() for _ in range(size)] for size in [1, 2, 3] * 150 + [5000]
    ]
    assert_parses_to(
        spark,
        parse_record_list("cell", FIELDS),
        {
            dump(records): records
            for records in record_lists
            for dump in (repr, json.dumps)
        },
    )
