"""Generic table operators on small frames built here, odd rows included."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import cleaning as C
from cohortlens.operators import reshape as R
from cohortlens.sources.csv_export import write_csv
from cohortlens.sources.sheets import dated_path, read_dated_csv, read_sheet
from cohortlens.sources.sql import run_sql
from tests.conftest import data_root


def test_scrub_text_columns_only_touches_text(spark):
    df = spark.createDataFrame([("a\nb", 1, "c\r\nd"), (None, None, "x")], "s string, n int, t string")
    got = C.scrub_text_columns(df).collect()
    assert [tuple(r) for r in got] == [("a b", 1, "c d"), (None, None, "x")]
    assert C.scrub_text_columns(df).dtypes == df.dtypes


def test_prefix_selection_is_exact(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "svc_a int, svc_b int, service int, x_svc_c int")
    assert C.columns_with_prefix(df, "svc_") == ["svc_a", "svc_b"]
    assert C.columns_containing(df, "svc") == ["svc_a", "svc_b", "x_svc_c"]
    renamed = C.add_prefix(df, ["service"], "p_")
    assert renamed.columns == ["svc_a", "svc_b", "p_service", "x_svc_c"]
    assert C.strip_prefix(df, "svc_").columns == ["a", "b", "service", "x_svc_c"]


def test_map_values_unmapped_and_null_key(spark):
    df = spark.createDataFrame([("Green",), ("Blue",), (None,)], "light string")
    plain = df.select(C.map_values("light", {"Green": 3, "Red": 1}).alias("v")).collect()
    assert [r.v for r in plain] == [3, None, None]
    with_null = df.select(C.map_values("light", {"Green": 3, None: -1}).alias("v")).collect()
    assert [r.v for r in with_null] == [3, None, -1]
    with_default = df.select(C.map_values("light", {"Green": 3}, default=0).alias("v")).collect()
    assert [r.v for r in with_default] == [3, 0, 0]
    replaced = df.select(C.replace_value("light", "Blue", "Green").alias("v")).collect()
    assert [r.v for r in replaced] == ["Green", "Green", None]


def test_fill_nulls_keeps_types(spark):
    df = spark.createDataFrame([(None, None, None), (2, "b", 1.5)], "n int, s string, x double")
    got = C.fill_nulls(df, 0, "undefined").collect()
    assert tuple(got[0]) == (0, "undefined", 0.0)
    assert C.fill_nulls(df, 0, "undefined").dtypes == df.dtypes
    only_numbers = C.fill_nulls(df, 0).collect()
    assert tuple(only_numbers[0]) == (0, None, 0.0)


def test_drop_empty_rows_and_present(spark):
    df = spark.createDataFrame([(None, None), (1, None), (2, 3.0), (None, float("nan"))],
                               "a int, b double")
    # NaN counts as missing, as in table libraries outside SQL.
    assert C.drop_empty_rows(df).count() == 2
    assert C.drop_empty_rows(df, how="any").count() == 1
    flags = [r.p for r in df.select(C.present("b").alias("p")).collect()]
    assert flags == [False, False, True, False]


def test_to_number_gives_null_for_text(spark):
    df = spark.createDataFrame([("12",), ("",), ("x",), (None,), ("3.5",)], "s string")
    got = [r.v for r in df.select(C.to_number("s").alias("v")).collect()]
    assert got == [12.0, None, None, None, 3.5]
    ints = [r.v for r in df.select(C.to_number("s", "int").alias("v")).collect()]
    assert ints[0] == 12 and ints[1] is None


def test_join_null_safe_pairs_null_keys(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), ("c", 3)], "k string, l int")
    right = spark.createDataFrame([("a", 10), (None, 20)], "k string, r int")
    got = sorted((r.k or "", r.l, r.r) for r in R.join_null_safe(left, right, ["k"]).collect())
    assert got == [("", 2, 20), ("a", 1, 10), ("c", 3, None)]
    plain = sorted((r.k or "", r.l, r.r) for r in left.join(right, ["k"], "left").collect())
    assert plain == [("", 2, None), ("a", 1, 10), ("c", 3, None)]
    full = R.join_null_safe(left, spark.createDataFrame([("z", 9)], "k string, r int"), ["k"], "full")
    assert sorted(r.k or "" for r in full.collect()) == ["", "a", "c", "z"]


def test_group_nunique_and_group_max_keep_ties(spark):
    df = spark.createDataFrame(
        [("o1", "m1", 1), ("o1", "m1", 3), ("o1", "m2", 3), ("o2", None, 5), ("o2", "m3", None)],
        "org string, market string, wave int")
    n = {r.org: r.n for r in R.group_nunique(df, ["org"], "market", "n").collect()}
    assert n == {"o1": 2, "o2": 1}
    top = sorted((r.org, r.market) for r in R.keep_group_max(df, ["org"], "wave").collect())
    assert top == [("o1", "m1"), ("o1", "m2"), ("o2", None)]


def test_union_all_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([(1, 2.0), (1, 2.0)], "id int, v double")
    u = R.union_all([a, b])
    assert u.columns == ["id", "s", "v"] and u.count() == 3
    assert sorted((r.id, r.s or "", r.v or 0.0) for r in u.collect()) == [
        (1, "", 2.0), (1, "", 2.0), (1, "x", 0.0)]


def test_pivots_and_totals(spark):
    df = spark.createDataFrame(
        [("o1", "Pre", "c1", 1.0), ("o1", "Pre", "c1", 3.0), ("o1", "Post", "c2", None),
         ("o2", "Post", "c3", 4.0), ("o2", None, "c4", 9.0)],
        "org string, state string, contact string, x double")
    counts = {r.org: (r.Pre, r.Post) for r in R.pivot_counts(df, ["org"], "state", ["Pre", "Post"]).collect()}
    assert counts == {"o1": (2, 1), "o2": (0, 1)}
    distinct = {r.org: (r.Pre, r.Post)
                for r in R.pivot_counts(df, ["org"], "state", ["Pre", "Post"], "contact").collect()}
    assert distinct == {"o1": (1, 1), "o2": (0, 1)}
    means = {r.org: (r.Pre, r.Post) for r in R.pivot_means(df, ["org"], "state", "x", ["Pre", "Post"]).collect()}
    assert means == {"o1": (2.0, None), "o2": (None, 4.0)}
    totals = R.with_row_total(R.pivot_counts(df, ["org"], "state", ["Pre", "Post"]), ["Pre", "Post"])
    assert {r.org: r.total for r in totals.collect()} == {"o1": 3, "o2": 1}


def test_zero_matrix(spark):
    df = spark.createDataFrame([("o1", 0, 2), ("o2", 0, 0), ("o3", None, 1)], "org string, a int, b int")
    got = {r.org: (r.a, r.b, r.zeros) for r in R.zero_matrix(df, ["org"], ["a", "b"]).collect()}
    assert got == {"o1": (True, False, 1), "o2": (True, True, 2), "o3": (None, False, 0)}


def test_top_k_against_brute_force(spark):
    rows = [(i, (i * 37) % 11, f"k{i % 3}") for i in range(60)] + [(None, 5, "k0")]
    df = spark.createDataFrame(rows, "id int, v int, g string")
    got = [r.id for r in R.top_k(df, 5, [F.desc("v"), F.asc_nulls_last("id")]).collect()]
    expect = [r[0] for r in sorted(rows, key=lambda r: (-r[1], r[0] if r[0] is not None else math.inf))][:5]
    assert got == expect
    per = R.top_k_per_group(df, ["g"], 2, [F.desc("v"), F.asc_nulls_last("id")])
    got_per = sorted((r.g, r.rank, r.id if r.id is not None else -1) for r in per.collect())
    expect_per = []
    for g in ("k0", "k1", "k2"):
        mine = sorted([r for r in rows if r[2] == g],
                      key=lambda r: (-r[1], r[0] if r[0] is not None else math.inf))[:2]
        expect_per += [(g, i + 1, r[0] if r[0] is not None else -1) for i, r in enumerate(mine)]
    assert got_per == sorted(expect_per)


def test_sheet_round_trip_drops_empty_rows(spark, scratch_dir):
    df = spark.createDataFrame(
        [("a", 1, dt.date(2021, 5, 2)), (None, None, None), ("line\nbreak", None, None)],
        "name string, n int, d date")
    write_csv(df, f"{scratch_dir}/sheet")
    back = read_sheet(spark, f"{scratch_dir}/sheet", df.schema)
    assert sorted((r.name, r.n, r.d) for r in back.collect()) == [
        ("a", 1, dt.date(2021, 5, 2)), ("line break", None, None)]


def test_sheets_are_read_by_header(spark, scratch_dir):
    """Columns in another order, one more than declared, a bad number and a cell of two lines."""
    with open(f"{scratch_dir}/sheet.csv", "w", encoding="utf-8") as sheet:
        sheet.write('note,n,name\r\n"two\nlines, ""quoted""",1, Zoë \r\n,n/a,Ann\r\n,,\r\nx,3\r\n\\,4,"\\"\r\n')
    schema = spark.createDataFrame([], "name string, n int, note string").schema
    rows = read_sheet(spark, f"{scratch_dir}/sheet.csv", schema)
    assert rows.columns == ["name", "n", "note", "rejected_record"]
    good = rows.where("rejected_record is null")
    assert good.count() == 2
    assert sorted(tuple(r)[:3] for r in good.collect()) == [(" Zoë ", 1, 'two\nlines, "quoted"'), ("\\", 4, "\\")]
    assert sorted(r[0] for r in rows.where("rejected_record is not null").select("rejected_record").collect()) == [
        ",n/a,Ann", "x,3"]
    with pytest.raises(ValueError, match="no column other"):
        read_sheet(spark, f"{scratch_dir}/sheet.csv", schema.add("other", "string"))


def test_run_sql_binds_parameters(spark):
    d = f"{data_root()}/sf0.001"
    text = ("select count(*) as n from organisation "
            "where snapshot_date = :snapshot and segment = :segment")
    got = run_sql(spark, d, text, {"snapshot": dt.date(2021, 5, 2), "segment": "Focus"},
                  ["organisation"]).collect()[0].n
    expect = (spark.read.parquet(f"{d}/organisation.parquet")
              .where((F.col("snapshot_date") == dt.date(2021, 5, 2)) & (F.col("segment") == "Focus"))
              .count())
    assert got == expect
    # A value that looks like SQL stays a value.
    odd = run_sql(spark, d, text, {"snapshot": dt.date(2021, 5, 2), "segment": "x' or '1'='1"},
                  ["organisation"]).collect()[0].n
    assert odd == 0


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_null_safe_matches_plain_join_without_nulls(spark, how):
    left = spark.createDataFrame([(i % 7, i) for i in range(30)], "k int, l int")
    right = spark.createDataFrame([(i, i * 10) for i in range(5)], "k int, r int")
    a = sorted(map(tuple, R.join_null_safe(left, right, ["k"], how).collect()))
    b = sorted(map(tuple, left.join(right, ["k"], how).select("k", "l", "r").collect()))
    assert a == b


def test_dated_csv_by_template(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1), ("b", None)], "name string, n int")
    day = dt.date(2021, 5, 2)
    template = scratch_dir + "/extract_{date:%Y%m%d}.csv"
    assert dated_path(template, day).endswith("/extract_20210502.csv")
    write_csv(df, dated_path(template, day))
    back = read_dated_csv(spark, template, day, df.schema)
    assert sorted((r.name, r.n) for r in back.collect()) == [("a", 1), ("b", None)]
