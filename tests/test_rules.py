"""Row rules, exact percentages and colours on small hand-made values."""

from decimal import Decimal

from pyspark.sql import functions as F

from eventlytics.functions.numeric import pct
from eventlytics.functions.rules import uuid_text
from eventlytics.functions.time import status_colour


def test_uuid_spellings(spark):
    cases = [
        ("81d3116e-b235-4c7a-bb8d-73d147aaaaaa", True),
        ("{81D3116E-B235-4C7A-BB8D-73D147AAAAAA}", True),
        ("81d3116eb2354c7abb8d73d147aaaaaa", True),
        ("81d3-116e-b235-4c7a-bb8d-73d1-47aa-aaaa", True),
        ("81d3116e-b235-4c7a-bb8d-73d147aaaaaa\n", False),
        (" 81d3116e-b235-4c7a-bb8d-73d147aaaaaa", False),
        ("81d3116e-b235-4c7a-bb8d-73d147aaaaa-a", False),
        ("81d3116e-b235-4c7a-bb8d-73d147aaaaa", False),
        ("81d3116e--b235-4c7a-bb8d-73d147aaaaaa", False),
        ("{81d3116e-b235-4c7a-bb8d-73d147aaaaaa", False),
        ("81d3116e-b235-4c7a-bb8d-73d147aaaaag", False),
        ("81d3116e-b235-4c7a-bb8d-73d147aaaaaa-", False),
        ("", False),
    ]
    df = spark.createDataFrame(cases, "id string, expected boolean")
    got = df.select("id", "expected", uuid_text(F.col("id")).alias("got")).collect()
    assert [(r.id, r.got) for r in got] == [(r.id, r.expected) for r in got]


def test_percentages_round_half_up_exactly(spark):
    df = spark.createDataFrame([(23, 80), (201, 20000), (1, 16), (2, 3), (0, 5), (5, 0)], "n long, d long")
    one = [r[0] for r in df.select(pct(F.col("n"), F.col("d"), 1, 4)).collect()]
    two = [r[0] for r in df.select(pct(F.col("n"), F.col("d"), 2, 5)).collect()]
    assert one == [Decimal("28.8"), Decimal("1.0"), Decimal("6.3"), Decimal("66.7"), Decimal("0.0"), None]
    assert two == [Decimal("28.75"), Decimal("1.01"), Decimal("6.25"), Decimal("66.67"), Decimal("0.00"), None]


def test_status_thresholds(spark):
    df = spark.createDataFrame([(Decimal("1.99"),), (Decimal("2.00"),), (Decimal("4.99"),), (Decimal("5.00"),), (None,)],
                               "r decimal(5,2)")
    got = [r[0] for r in df.select(status_colour(F.col("r"))).collect()]
    assert got == ["green", "yellow", "yellow", "red", None]
