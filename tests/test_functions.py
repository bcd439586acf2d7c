"""Creation-time parsing, strftime checks and matching keys on hand-made values."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions import conforms_exact_layout, creation_day, matches_strftime, name_key, phone_key

CREATION_CASES = {
    "2023-05-01 10:00:00": "2023-05-01",
    "2023-5-7 09:55:13": "2023-05-07",
    "2023-05-19T05:31:39": "2023-05-19",
    " 2023-05-18 23:38:08": "2023-05-18",
    "2023-05-26 22:06:34.711": "2023-05-26",
    "2023-05-31 23:30:00-03:00": "2023-06-01",  # the offset moves it past midnight UTC
    "2023-05-01 01:00:00+03:00": "2023-04-30",
    "2023-05-01T10:00:00Z": "2023-05-01",
    "2023-05-10": "2023-05-10",
    "2024-02-29 00:00:00": "2024-02-29",
    "2023-02-30 10:00:00": None,
    "2023-02-29": None,
    "01/05/2023 17:54:01": None,
    "NaN": None,
    "": None,
    "   ": None,
    "junk": None,
    "0000-01-01": None,
    "2023-05-01 24:00:00": None,
    "2023-05-01 10:60:00": None,
    "20230-05-01": None,
    "2023-05-01 10:00": None,
    None: None,
}


def test_creation_day_cases(spark):
    df = spark.createDataFrame([(k,) for k in CREATION_CASES], "v string")
    got = {r["v"]: r["d"] for r in df.select("v", creation_day("v").alias("d")).collect()}
    assert got == CREATION_CASES


def test_creation_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2023-05-01 23:30:00",), ("2023-05-01 00:10:00-03:00",)], "v string")
    before = [r[0] for r in df.select(creation_day("v")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        after = [r[0] for r in df.select(creation_day("v")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == ["2023-05-01", "2023-05-01"]


VALID_DAYS = ["2023-05-01", "2023-5-1", "2024-02-29", None]
INVALID_DAYS = ["2023-02-30", "2023-05-01 10:00:00", "01/05/2023", "23-05-01", "0000-01-01", "", " 2023-05-01"]


def test_strftime_day_cases(spark):
    df = spark.createDataFrame([(v,) for v in VALID_DAYS + INVALID_DAYS], "v string")
    got = {r["v"]: r["ok"] for r in df.select("v", matches_strftime("v", "%Y-%m-%d").alias("ok")).collect()}
    for v in VALID_DAYS:
        assert got[v] is (None if v is None else True), v
    for v in INVALID_DAYS:
        assert got[v] is False, v


def _python_strftime(value: str) -> bool:
    """strptime's reading of '%Y-%m-%d %H:%M:%S' with one space between date and time."""
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})", value)
    if not m:
        return False
    y, mo, d, h, mi, s = (int(x) for x in m.groups())
    if not (y >= 1 and 1 <= mo <= 12 and h <= 23 and mi <= 59 and s <= 61):
        return False
    try:
        dt.date(y, mo, d)
    except ValueError:
        return False
    return True


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.text(alphabet="0123456789-: T/", max_size=22),
            st.builds(
                lambda y, mo, d, h, mi, s: f"{y}-{mo}-{d} {h}:{mi}:{s}",
                st.integers(0, 2100),
                st.integers(0, 13),
                st.integers(0, 32),
                st.integers(0, 25),
                st.integers(0, 61),
                st.integers(0, 62),
            ),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_strftime_agrees_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["ok"] for r in df.select(matches_strftime("v", "%Y-%m-%d %H:%M:%S").alias("ok")).collect()]
    assert got == [_python_strftime(v) for v in values]


def test_exact_layout(spark):
    cases = {
        "2023-05-01 10:00:00": True,
        "2023-5-01 10:00:00": False,
        "2023-05-01T10:00:00": False,
        "2023-02-30 10:00:00": False,
        "2023-05-01 10:00:60": False,
        None: False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["ok"] for r in df.select("v", conforms_exact_layout("v").alias("ok")).collect()}
    assert got == cases


def test_name_and_phone_keys(spark):
    rows = [
        ("  Ana   SOUZA ", "+55 (11) 91234-5678"),
        ("ana souza", "011 91234 5678"),
        ("Ána Souza", "11912345678"),
        ("   ", "n/a"),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "n string, p string")
    got = [(r[0], r[1]) for r in df.select(name_key("n"), phone_key("p")).collect()]
    assert got == [
        ("ana souza", "11912345678"),
        ("ana souza", "11912345678"),
        ("ána souza", "11912345678"),
        (None, None),
        (None, None),
    ]


def test_short_phone_keeps_country_like_prefix(spark):
    # eleven digits or fewer are never treated as carrying the +55 country code
    df = spark.createDataFrame([("5511234567",), ("0800 123",)], "p string")
    assert [r[0] for r in df.select(phone_key("p")).collect()] == ["5511234567", "800123"]


def test_keys_are_null_safe(spark):
    df = spark.createDataFrame([(None,)], "p string")
    assert df.select(phone_key(F.col("p")), name_key(F.col("p"))).first() == (None, None)


def test_flatten_and_nest_round_trip(spark):
    from builders import landing_df, order
    from orderlake.operators.records import flatten_record, nest_record
    from orderlake.schemas import RECORD_FIELDS

    df = landing_df(spark, [order("o-1"), order("o-2", customer=("c-2", None, "0"), created=None)])
    flat = flatten_record(df)
    assert len(flat.columns) == 19
    back = nest_record(flat)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.select(*RECORD_FIELDS).collect()))


def test_select_fields_and_product_lookup(spark):
    from builders import landing_df, order
    from orderlake.operators.records import attach_products, select_fields

    df = landing_df(spark, [order("o-1"), order("o-2", customer=None)])
    lifted = select_fields(df, ["order_id", "customer_info.customer_name"])
    assert lifted.columns == ["order_id", "customer_name"]
    assert sorted(lifted.collect(), key=str) == sorted([("o-1", "Ana Souza"), ("o-2", None)], key=str)
    orders = spark.createDataFrame([(1, 0), (2, 1), (3, 5)], "o int, product_index bigint")
    catalog = spark.createDataFrame([(0, "p-0", "Zero", 10), (1, "p-1", "Um", 20)], "product_index bigint, product_id string, product_description string, price bigint")
    got = sorted((r["o"], r["product_id"], r["price"]) for r in attach_products(orders, catalog).collect())
    assert got == [(1, "p-0", 10), (2, "p-1", 20)]
