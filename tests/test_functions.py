"""Column expressions on hand-made rows, boundaries and odd values included."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from dimfold.functions import (
    PLAYER_TIERS,
    activity_flags,
    classify_referrer,
    classify_tiers,
    datelist_bits,
    decimal_minutes,
    json_object,
    parse_strict_instant,
)


def test_tiers_use_strict_thresholds(spark):
    df = spark.createDataFrame([(20.0,), (20.01,), (15.0,), (10.5,), (None,), (0.0,)], "pts double")
    got = [r[0] for r in df.select(classify_tiers(F.col("pts"), PLAYER_TIERS, "bad")).collect()]
    assert got == ["good", "star", "average", "average", "bad", "bad"]


def test_referrer_rules_first_match_case_sensitive(spark):
    rows = [("https://www.linkedin.com/x",), ("https://reddit.com/t.co/x",), ("https://t.co/abc",),
            ("LINKEDIN.COM",), ("https://lnkd.in/q",), ("https://app.kestrelworks.example/",), (None,), ("",)]
    df = spark.createDataFrame(rows, "r string")
    got = [x[0] for x in df.select(classify_referrer(F.col("r"))).collect()]
    assert got == ["Linkedin", "Twitter", "Twitter", "LINKEDIN.COM", "Linkedin", "On Site", None, ""]


def test_decimal_minutes(spark):
    rows = [("12:30",), ("7",), ("12:30:00",), ("--",), (None,), ("",), ("12:",), ("5:06",)]
    df = spark.createDataFrame(rows, "m string")
    got = [x[0] for x in df.select(decimal_minutes(F.col("m"))).collect()]
    assert got == [12.5, 7.0, 12.5, None, None, None, None, 5.1]


def test_strict_instants(spark):
    rows = [("2023-03-27T14:03:22.123Z",), ("2023-03-27T14:03:22.123",), ("2023-03-27 14:03:22.123Z",),
            ("2023-03-27",), ("1679925802",), ("",), ("junk",), (None,), ("2023-13-27T14:03:22.123Z",)]
    df = spark.createDataFrame(rows, "t string")
    got = [x[0] for x in df.select(parse_strict_instant(F.col("t"))).collect()]
    assert got[0] == datetime.datetime(2023, 3, 27, 14, 3, 22, 123000)
    assert got[1:] == [None] * 8


def test_bitmask_bits_and_flags(spark):
    as_of = datetime.date(2023, 3, 31)

    def days(*ks):
        return [as_of - datetime.timedelta(days=k) for k in ks]

    rows = [(days(0),), (days(31),), (days(32),), (days(1, 1),), (days(0, 1, 7),), ([],), (days(-1),),
            (days(8, 14),), (days(15),)]
    df = spark.createDataFrame(rows, "d array<date>").withColumn("bits", datelist_bits(F.col("d"), F.lit(as_of)))
    bits = [r.bits for r in df.collect()]
    assert bits == [2**32, 2, 0, 2**31, 2**32 + 2**31 + 2**25, 0, 0, 2**24 + 2**18, 2**17]
    flags = df.select(*[c.alias(n) for n, c in activity_flags(F.col("bits")).items()]).collect()
    assert flags[0].l32 == 0 and not flags[0].monthly_active
    assert flags[4].l7 == 2 and flags[4].weekly_active
    assert flags[7].weekly_active_previous_week and not flags[7].weekly_active
    assert not flags[8].weekly_active_previous_week and flags[8].monthly_active


def test_json_object_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    assert df.select(json_object(("a", F.col("a")), ("b", F.col("b")))).first()[0] == '{"a":1,"b":null}'
