"""Edge values of the Column helpers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dabba.functions import (
    city_of,
    is_weekend,
    lower_status,
    mask_name,
    order_date,
    order_hour,
    parse_order_time,
    phone_token,
    price_bucket,
    rounded_mean,
    rounded_pct,
    standard_name,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_price_bands_are_right_closed(spark):
    prices = [0.0, -0.01, None, float("nan"), 0.01, 200.0, 200.01, 500.0, 500.01, 800.0, 800.01, 99999.99]
    got = one_col(spark, prices, price_bucket, "double")
    assert got == [None, None, None, None, "budget", "budget", "mid", "mid", "premium", "premium", "luxury", "luxury"]


def test_title_case_capitalises_after_any_non_letter(spark):
    names = ["  o'hara-2go \t", "WOK8", "café ÉTOILE", "nana's", "the 3am", " Bowl-o-rama ", "", "   ", None]
    got = one_col(spark, names, standard_name)
    assert got == ["O'Hara-2Go", "Wok8", "Café Étoile", "Nana'S", "The 3Am", "Bowl-O-Rama", "", "", None]


def test_title_case_is_idempotent_and_ignores_case_and_padding(spark):
    names = ["o'hara tandoor", "O'HARA TANDOOR", " O'Hara Tandoor\t"]
    once = one_col(spark, names, standard_name)
    twice = one_col(spark, once, standard_name)
    assert len(set(once)) == 1 and once == twice


def test_status_is_stripped_and_lower_cased(spark):
    assert one_col(spark, [" Completed ", "REFUNDED", None], lower_status) == ["completed", "refunded", None]


def test_name_mask_keeps_first_token(spark):
    got = one_col(spark, ["  Ana  Roy", "Ana", "   ", None, "Émile Zola"], mask_name)
    assert got == ["Ana ***", "Ana ***", " ***", None, "Émile ***"]


def test_phone_token_is_stable_and_text_exact(spark):
    got = one_col(spark, ["9000000001", "9000000001.0", None], phone_token)
    assert got[0] == "5d1ce093d11f0937"
    assert got[1] != got[0] and len(got[1]) == 16
    assert got[2] is None


def test_city_is_text_after_last_comma(spark):
    got = one_col(spark, ["1, Elm Road, pune", "No Comma 5", "1, Elm Road,", " 4, X ,\tGoa ", None], city_of)
    assert got == ["pune", "No Comma 5", "", "Goa", "Unknown"]


def test_time_features(spark):
    texts = ["2024-01-05 23:59:00", "2024-01-06 00:00:00", "2024-01-07 23:59:00", "2024-01-08 00:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_order_time("t").alias("ts")
    )
    rows = df.select(order_hour("ts"), order_date("ts"), is_weekend("ts")).collect()
    assert [r[2] for r in rows] == [False, True, True, False, False]
    assert rows[0][0] == 23 and rows[0][1] == dt.date(2024, 1, 5)
    assert rows[4][0] is None and rows[4][1] is None


def test_bad_timestamp_fails_the_job(spark):
    df = spark.createDataFrame([("nope",)], "t string").select(parse_order_time("t"))
    with pytest.raises(Exception):
        df.collect()


def test_rounding_is_exact_and_half_away_from_zero(spark):
    # 1.005 as a double is below 1.005; exact unit arithmetic still rounds the half up.
    df = spark.createDataFrame([(201, 2), (-201, 2), (1, 3), (2, 3), (5, 0)], "s long, n long")
    got = [tuple(r) for r in df.select(
        rounded_mean("s", "n", 2), rounded_pct("s", "n")
    ).collect()]
    assert got[0] == (1.01, 10050.0)
    assert got[1][0] == -1.01
    assert got[2] == (0.0, 33.33)
    assert got[3] == (0.01, 66.67)
    assert got[4] == (None, None)


def test_bad_timestamp_fails_without_ansi_too(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("2024-01-01 10:00:00",), ("nope",)], "t string").select(parse_order_time("t"))
        with pytest.raises(Exception):
            df.collect()
        ok = spark.createDataFrame([("2024-01-01 10:00:00",), (None,)], "t string").select(parse_order_time("t").alias("x"))
        assert [r["x"] for r in ok.collect()] == [dt.datetime(2024, 1, 1, 10, 0), None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_title_case_is_stable_for_letters_with_long_capitals(spark):
    values = ["ßtraße", "ǆem", "ﬁsh", "o'hara-2go", "İstanbul kebap", "ΟΔΟΣ ΟΣ"]
    once = one_col(spark, values, standard_name)
    assert once == [v.title() for v in values]
    assert one_col(spark, ["KİRAZ"], standard_name) == ["KİRAZ".title()]
    assert one_col(spark, once, standard_name) == once
