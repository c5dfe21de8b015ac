"""Edge rules of the column expressions and frame operators, on small frames."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import exprs as X
from cohortlens.operators import frames


def col_values(spark, values, expr, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_cluster_bucket(spark):
    got = col_values(spark, [0.0, 3.9, 4.0, 11.9, 12.0, None], X.bucket, "double")
    assert got == [0, 0, 1, 1, 2, None]


def test_growth_cohort(spark):
    pairs = [(0, 0), (0, 5), (5, 5), (10, 5), (1, 1000), (10, 20)]
    df = spark.createDataFrame(pairs, "p long, a long")
    got = [r[0] for r in df.select(X.growth_cohort(X.growth_pct("p", "a"))).collect()]
    assert got == ["never had at all", "1st time", "no change", "decreasing", None, "increasing"]


def test_entry_cohort(spark):
    dates = [None, dt.date(2020, 3, 1), dt.date(2020, 7, 1), dt.date(2020, 10, 1), dt.date(2019, 1, 1)]
    assert col_values(spark, dates, X.cohort, "date") == [
        "undefined", "Cohort 2", "Cohort 3", "Cohort 4", "Cohort 1"]


def test_month_lookback_clamps_month_end(spark):
    got = col_values(spark, [dt.date(2021, 3, 31), dt.date(2021, 2, 28)],
                     lambda c: X.months_before(c, 1), "date")
    assert got == [dt.date(2021, 2, 28), dt.date(2021, 1, 28)]


def test_title_case(spark):
    got = col_values(spark, ["o'brien smith-JONES x1y", "ÉLODIE d'arc", None], X.title_case, "string")
    assert got == ["O'Brien Smith-Jones X1Y", "Élodie D'Arc", None]


def test_wave_label_parsing(spark):
    df = spark.createDataFrame([("AB-1-wave 1 - 2021", "wave 1 - 2021"),
                                ("broken", "wave x - 20a1")], "cwy string, wy string")
    got = df.select(X.contact_key_of("cwy"), X.wave_of("wy"), X.fiscal_year_of("wy")).collect()
    assert [tuple(r) for r in got] == [("AB-1", 1, 2021), (None, None, None)]


def test_promoter_categories_and_lights(spark):
    assert col_values(spark, [100, 0, -100, None, 50], X.nps_category, "int") == [
        "Promoter", "Passive", "Detractor", None, None]
    assert col_values(spark, ["Red", None, "Zzz", "Green"], X.light_id, "string") == [1, -1, None, 3]


def test_live_status_drops_null_and_any_spelling(spark):
    got = col_values(spark, ["Agreed", None, " Withdrawn", "on hold", "On Hold"], X.is_live_status, "string")
    assert got == [True, False, False, False, False]


def test_fiscal_year_from_july(spark):
    got = col_values(spark, [dt.date(2020, 6, 30), dt.date(2020, 7, 1)], X.fiscal_year_july, "date")
    assert got == [2020, 2021]


def test_pct_rank_average_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 1, 4, 2, 9])], "id int, v int")
    got = {r.id: r.p for r in frames.pct_rank_average(df, "v", "p").collect()}
    assert [round(got[i], 6) for i in range(5)] == [30.0, 30.0, 80.0, 60.0, 100.0]


def test_first_present_per_column(spark):
    df = spark.createDataFrame([("k", 1, None, "a"), ("k", 2, 3, None), ("k", 3, 4, "b")],
                               "k string, o int, x int, y string")
    row = frames.first_present_per_key(df, "k", "o", ["x", "y"]).collect()[0]
    assert (row.x, row.y) == (3, "a")


def test_latest_per_key_prefers_latest_order(spark):
    df = spark.createDataFrame([("k", 1, "old"), ("k", 2, "new"), ("j", 5, "only")],
                               "k string, t int, v string")
    got = {r.k: r.v for r in frames.latest_per_key(df, ["k"], ["t"]).collect()}
    assert got == {"k": "new", "j": "only"}


def test_pivot_unique_fails_on_clash_but_not_on_copies(spark):
    ok = spark.createDataFrame([("a", "Pre", 1), ("a", "Pre", 1), ("a", "Post", 2)],
                               "k string, s string, v int")
    row = frames.pivot_unique(ok, ["k"], "s", "v", ["Pre", "Post"]).collect()[0]
    assert (row.Pre, row.Post) == (1, 2)
    bad = spark.createDataFrame([("a", "Pre", 1), ("a", "Pre", 2)], "k string, s string, v int")
    with pytest.raises(ValueError):
        frames.pivot_unique(bad, ["k"], "s", "v", ["Pre", "Post"])


def test_pct_change_after_zero_is_null(spark):
    df = spark.createDataFrame([(1, 2), (2, 3), (3, 0), (4, 1)], "t int, x int")
    got = [r.c for r in frames.pct_change(df, [], "t", "x", "c").orderBy("t").collect()]
    assert got[0] is None and got[1] == 0.5 and got[2] == -1.0 and got[3] is None


def test_positions_within_strata(spark):
    rows = [(s, f"k{i:04d}") for s in ("a", "b", "c") for i in range(0, 300 if s == "a" else 7)]
    df = spark.createDataFrame(rows, "s string, k string")
    got = frames.positions_within(df, ["s"], "k", "pos", partitions=5).collect()
    by = {}
    for r in got:
        by.setdefault(r.s, []).append((r.k, r.pos))
    for s, items in by.items():
        items.sort()
        assert [p for _, p in items] == list(range(1, len(items) + 1)), s


def test_category_values_bound(spark):
    df = spark.createDataFrame([(str(i),) for i in range(5)], "c string")
    assert frames.category_values(df, "c") == ["0", "1", "2", "3", "4"]
    with pytest.raises(ValueError):
        frames.category_values(df, "c", limit=3)


def test_blank_text_is_null(spark):
    from cohortlens.functions.exprs import blank_to_null
    df = spark.createDataFrame([("",), ("  ",), ("\t\n",), (None,), (" a ",), ("a\n",)], "s string")
    got = [r.v for r in df.select(blank_to_null("s").alias("v")).collect()]
    assert got == [None, None, None, None, " a ", "a\n"]


def test_trimmed_removes_all_white_space_at_the_ends(spark):
    df = spark.createDataFrame([("\t Ann\tLee \r\n",), ("\n",), ("",), (None,)], "v string")
    assert [r[0] for r in df.select(X.trimmed("v")).collect()] == ["Ann\tLee", "", "", None]
    assert [r[0] for r in df.select(X.norm_text("v")).collect()] == ["ann\tlee", "", "", None]
