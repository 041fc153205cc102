"""Tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from matchmart.functions.football import split_score
from matchmart.functions.keys import Sites, appearance_key, name_key
from matchmart.functions.parsing import to_day, to_integer, to_number, to_utc_time
from matchmart.functions.text import fold_name

EVENING = datetime(2022, 8, 5, 19)

CASES = {
    to_integer: {
        "7": 7,
        "-3": -3,
        "1.0": None,
        "?": None,
        "": None,
        "99999999999": None,
        None: None,
    },
    to_number: {
        **{"0.5": 0.5, "-.5": -0.5, "1e2": 100.0, "3": 3.0},
        **dict.fromkeys(
            ["NaN", "Infinity", "1e999", "n/a", "", "1.5f", "0x1p3", "1,5", None]
        ),
    },
    to_day: {
        "2022-08-05": date(2022, 8, 5),
        **dict.fromkeys(["2022-02-30", "2022-8-5", "2022", "Date", None]),
    },
    to_utc_time: {
        **dict.fromkeys(
            [
                "2022-08-05T19:00:00Z",
                "2022-08-06T04:00:00+09:00",
                "2022-08-05T15:30:00-0330",
            ],
            EVENING,
        ),
        **dict.fromkeys(
            ["2022-08-05T19:00Z", "2022-08-05T19:00:00", "2022-08-05T20:00:00.000+01"],
            EVENING,
        ),
        "2022-08-05": datetime(2022, 8, 5),
        **dict.fromkeys(["2022-13-05T19:00:00Z", "T19:00:00Z", "2022", "soon", None]),
    },
    fold_name: {
        " Zoë  MÜLLER ": "zoe muller",
        "Zoe\u0308": "zoe",
        "Йона\xa0Ø": "иона ø",
        None: "",
    },
}


def apply_to_texts(spark, function, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", function(F.col("text"))).collect())


@pytest.mark.parametrize("function", CASES)
def test_converts_text_or_returns_null(spark, function):
    assert apply_to_texts(spark, function, CASES[function]) == CASES[function]


def test_split_score_requires_two_dash_separated_integers(spark):
    expected = {"2–1": [2, 1], "2-1": [2, 1], "2 – 1": [2, 1], "10–2": [10, 2]}
    expected |= dict.fromkeys(
        ["abandoned", "(4) 1–1 (3)", "2:1", "99999999999–1", None], [None, None]
    )
    assert (
        apply_to_texts(spark, lambda score: F.array(*split_score(score)), expected)
        == expected
    )


def test_keys_use_plain_integers_and_propagate_nulls(spark):
    df = spark.createDataFrame(
        [("Ann O'Lee", 4, 15, 1, 7), ("Ann O'Lee", None, None, 1, 7)],
        "player string, team_id bigint, player_id bigint, gw int, opponent_id bigint",
    )
    url = Sites(player_endpoint="https://api.example/p/").player_url(F.col("player_id"))
    assert df.select(name_key(), appearance_key(), url).collect() == [
        ("Ann O'Lee_4", "15_1_7", "https://api.example/p/15/"),
        (None, None, None),
    ]
