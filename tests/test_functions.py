"""Column expressions on small made-up rows, including malformed values."""

import datetime as dt

from pyspark.sql import functions as F

from fretewise.functions import (
    billing_weekday,
    format_business_key,
    late_flag,
    month_label,
    normalize_text,
    null_if_missing,
    order_number,
    parse_iso_date,
    round_half_even,
)


def test_parse_iso_date_accepts_only_valid_calendar_dates(spark):
    rows = [("2024-02-29",), ("2024-02-30",), ("2024-3-1",), ("2024-03-01 10:00:00",), ("2024-03-01 ",),
            ("02/03/2024",), (None,), ("2024-03-01x",), ("aguardando baixa",), ("",), ("2025-01-09 15:24:36",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_iso_date("s")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None, None,
                   None, None, dt.date(2025, 1, 9)]


def test_missing_tokens_become_null_and_other_text_is_kept(spark):
    rows = [("N/A",), ("n/a",), ("",), ("NaN",), ("None",), (" N/A",), ("São Paulo",), ("NA ",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(null_if_missing("s")).collect()]
    assert got == [None, None, None, None, None, " N/A", "São Paulo", "NA ", None]


def test_late_flag_is_strictly_above_the_sla_and_null_is_on_time(spark):
    rows = [(4,), (5,), (6,), (-3,), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "d int").select(late_flag("d")).collect()]
    assert got == [0, 0, 1, 0, 0]


def test_business_key_is_padded_but_never_truncated(spark):
    df = spark.createDataFrame([(17,), (123456,)], "n bigint")
    assert [r[0] for r in df.select(format_business_key("n")).collect()] == ["PED-00017", "PED-123456"]


def test_order_number_only_for_prefix_and_ascii_digits(spark):
    rows = [("PED-00017",), ("PED-123456",), ("ped-00017",), ("PED-TESTE",), ("PED-12a",), ("PED-",), (" PED-1",)]
    got = [r[0] for r in spark.createDataFrame(rows, "k string").select(order_number("k")).collect()]
    assert got == [17, 123456, None, None, None, None, None]


def test_weekday_month_and_rounding(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 4), 166.5, 2.25), (dt.date(2024, 3, 10), 167.5, 2.35)],
                               "d date, q double, x double")
    got = df.select(billing_weekday("d"), month_label("d"), round_half_even("q", 0), round_half_even("x", 1)).collect()
    assert [tuple(r) for r in got] == [(0, "Mar", 166.0, 2.2), (6, "Mar", 168.0, 2.4)]


def test_normalize_text_trims_collapses_and_lowercases(spark):
    df = spark.createDataFrame([("  CARACOL   Expresso LOGÍSTICA ME ",)], "s string")
    assert df.select(normalize_text("s")).first()[0] == "caracol expresso logística me"
    assert df.select(F.lit(1)).count() == 1


def test_state_to_region_ignores_case_and_padding(spark):
    from fretewise.functions import state_to_region

    mapping = {"RS": 0, "SP": 1, "AM": 2, "PE": 3}
    df = spark.createDataFrame([(" sp ",), ("RS",), ("pe",), ("GO",), (None,)], "s string")
    assert [r[0] for r in df.select(state_to_region("s", mapping)).collect()] == [1, 0, 3, None, None]


def test_percentages_round_from_the_exact_ratio(spark):
    from fretewise.functions.columns import percent_of_flags

    for late, total, expected in ((23, 80, 28.8), (49, 80, 61.2), (0, 3, 0.0), (2, 3, 66.7), (1, 1, 100.0)):
        rows = spark.range(total).selectExpr(f"cast(id < {late} as int) as flag")
        assert rows.agg(percent_of_flags("flag").alias("p")).first().p == expected
    assert spark.range(0).selectExpr("1 as flag").agg(percent_of_flags("flag").alias("p")).first().p is None


def test_line_breaks_and_other_white_space(spark):
    from fretewise.functions.columns import normalize_text, order_number, parse_iso_date

    row = spark.createDataFrame([("2024-05-01\n", "PED-00001\n", "\u00a0Rota\u00a0 Sul\t")], "d string, k string, n string")
    got = row.select(parse_iso_date("d").alias("d"), order_number("k").alias("k"), normalize_text("n").alias("n")).first()
    assert (got.d, got.k, got.n) == (None, None, "rota sul")


def test_exactly_n_duplicates_among_null_and_empty_text(spark):
    from fretewise.operators.faults import inject_duplicates

    rows = spark.createDataFrame([("a", None), ("a", ""), ("b", None), ("b", "")], "x string, y string")
    for n in range(5):
        assert inject_duplicates(rows, n).where("copy_no = 2").count() == n
