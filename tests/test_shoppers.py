"""Packing shopper columns into nested values (rows made up for the tests)."""

import datetime as dt

from loadlens.plans import shoppers


def test_pack_shopper_profile_types_and_values(spark):
    ts = dt.datetime(2024, 5, 1, 12, 0)
    rows = [(1, "Иван", "Иванов", "42", "Москва", ts), (2, None, "Lee", None, "Oslo", ts), (3, "Ann", "Ann", " 7", "Rome", ts)]
    df = spark.createDataFrame(
        rows, "customer_id bigint, first_name string, last_name string, age_text string, city string, signup_ts timestamp_ntz")
    out = shoppers.pack_shopper_profile(df)
    assert out.schema.simpleString() == (
        "struct<customer_id:bigint,names:array<string>,tags:map<string,string>,"
        "person:struct<customer_id:bigint,first_name:string,last_name:string,signup_ts:timestamp_ntz>,"
        "name_bytes:binary,name_set:array<string>>"
    )
    got = {r.customer_id: r for r in out.collect()}
    assert got[1].names == ["Иван", "Иванов"]
    assert got[1].tags == {"city": "Москва", "age_text": "42"}
    assert tuple(got[1].person) == (1, "Иван", "Иванов", ts)
    assert bytes(got[1].name_bytes) == "Иванов".encode("utf-8")
    assert got[1].name_set == ["Иван", "Иванов"]
    assert got[2].names == [None, "Lee"] and got[2].tags == {"city": "Oslo", "age_text": None}
    assert got[2].name_set == ["Lee"]
    assert got[3].name_set == ["Ann"]


def test_age_bands_cover_the_gaps(spark):
    ages = list(range(-1, 72))
    df = spark.createDataFrame([(a, str(a)) for a in ages] + [(100, "4 5"), (101, None), (102, "45.5")],
                               "customer_id bigint, age_text string")
    got = {r.customer_id: r.band for r in shoppers.age_band(df).collect()}

    def band(a):
        for lo, hi, label in shoppers.AGE_BANDS:
            if lo < a < hi:
                return label
        return shoppers.AGE_DEFAULT

    assert all(got[a] == band(a) for a in ages)
    assert got[10] == got[11] == got[19] == got[0] == got[70] == "retirement"
    assert got[100] is None and got[101] is None and got[102] is None
