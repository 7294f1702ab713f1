"""Edge cases of parsing, deduplication, fitting, filling, bands, rates and empty input."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ratecraft.functions.columns import band_column, days_to_years, percentage
from ratecraft.operators import clean as cleaning
from ratecraft.operators import dedup, fits, outcomes, profile
from ratecraft.plans import loans
from ratecraft.sources.csv_files import read_csv
from ratecraft.sources.csv_lines import parse_lines, split_good_bad
from ratecraft.spec import TableSpec

# Deliberately malformed CSV lines, made up for the test.
DIRTY_LINES = ["z,y,x", "1,a,1.5", "2.0,b,2", "3,,NaN", '4,"",oops', "5,NA", "6,c,1,extra", "", "7, ,3"]
DIRTY_EXPECTED = [
    (1, "a", 1.5),
    (None, "b", 2.0),
    (3, None, float("nan")),
    (4, None, None),
    (5, "NA", None),
    (6, "c", 1.0),
    (7, " ", 3.0),
]


def _same(rows, expected):
    def key(r):
        return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r)

    assert sorted(map(key, rows), key=str) == sorted(map(key, expected), key=str)


def _small_spec(columns, cat=(), num=(), label="y"):
    return TableSpec(columns=tuple(columns), id_column=None, label=label, categorical=tuple(cat), numeric=tuple(num))


def test_csv_file_parsing(spark, tmp_path):
    path = tmp_path / "drop" / "file.csv"
    path.parent.mkdir()
    path.write_text("\n".join(DIRTY_LINES) + "\n")
    spec = _small_spec([("i", "int"), ("s", "string"), ("v", "double")])
    rows = [tuple(r) for r in read_csv(spark, f"file://{tmp_path}", spec.schema()).collect()]
    _same(rows, DIRTY_EXPECTED)


def test_csv_line_parsing_matches_file_parsing(spark):
    spec = _small_spec([("i", "int"), ("s", "string"), ("v", "double")])
    lines = spark.createDataFrame(
        [(i, "f.csv", None, i + 1, line + ("\r" if i % 2 else "")) for i, line in enumerate(DIRTY_LINES)],
        "line_id bigint, file_name string, arrived_at timestamp, line_no int, line string",
    )
    rows = [tuple(r) for r in parse_lines(lines, spec.schema()).collect()]
    _same(rows, DIRTY_EXPECTED)


def test_quarantine_reasons(spark):
    spec = _small_spec([("i", "int"), ("s", "string"), ("v", "double")])
    lines = spark.createDataFrame(
        [(i, "f.csv", None, i + 1, line) for i, line in enumerate(DIRTY_LINES + ["99999999999,x,1", '8,"p, q",1e3'])],
        "line_id bigint, file_name string, arrived_at timestamp, line_no int, line string",
    )
    good, bad = split_good_bad(lines, spec)
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons == {3: "bad_value", 5: "bad_value", 6: "field_count", 7: "field_count", 10: "bad_value"}
    assert sorted(r["i"] for r in good.collect()) == [1, 3, 7, 8]


def test_dedup_special_values(spark):
    df = spark.createDataFrame([(float("nan"),), (float("nan"),), (None,), (None,), (0.0,), (-0.0,)], "v double")
    assert dedup.deduplicate(df).count() == 3
    assert dedup.distinct_row_count(df).first()["distinct_rows"] == 3
    assert tuple(dedup.duplicate_audit(df).first()) == (6, 3, 3)


def test_dedup_keeps_rows_sharing_an_id(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b")], "id int, s string")
    assert dedup.deduplicate(df).count() == 2


def test_filling_can_make_equal_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, None)], "y int, s string")
    spec = _small_spec([("y", "int"), ("s", "string")], cat=["s"])
    rows = [tuple(r) for r in cleaning.clean(df, spec, 0.0).collect()]
    assert rows == [(1, "a"), (1, "a")]


def test_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (float("nan"),), (None,)], "v double")
    assert profile.null_counts(df, ["v"]).first()["v"] == 1
    assert fits.medians(df, ["v"], 0.0).first()["median_value"] == 1.0
    filled = cleaning.apply_fills(df, cleaning.Fills({}, cleaning.fit_medians(df, ["v"], 0.0)))
    assert sorted(r["v"] for r in filled.collect()) == [1.0, 1.0, 1.0, 2.0]


@pytest.mark.parametrize(
    "values,expected",
    [([None, None, None, "b", "b", "a"], ("b", 2)), (["b", "b", "a", "a"], ("a", 2)), ([None, None], (None, 0))],
)
def test_modes(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    row = fits.modes(df, ["s"]).first()
    assert (row["mode_value"], row["mode_count"]) == expected


def test_all_null_columns_stay(spark):
    df = spark.createDataFrame([(None, None, 1)] * 3, "s string, v double, y int")
    spec = _small_spec([("s", "string"), ("v", "double"), ("y", "int")], cat=["s"], num=["v"])
    out = cleaning.clean(df, spec, 0.0)
    assert [tuple(r) for r in out.collect()] == [(None, None, 1)]
    assert fits.medians(df, ["v"], 0.0).first()["median_value"] is None


def test_even_count_median_is_lower_and_keeps_type(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "n int")
    spec = _small_spec([("n", "int")], num=["n"])
    out = cleaning.clean(df, spec, 0.0)
    assert dict(out.dtypes)["n"] == "int"
    assert sorted(r["n"] for r in out.collect()) == [1, 2, 2, 3, 4]


def test_days_to_years(spark):
    days = [-364, -365, -7664, -7665, -25184, -25185, 364, 365, 365243, None]
    df = spark.createDataFrame([(d,) for d in days], "d int")
    got = [r[0] for r in df.select(days_to_years("d")).collect()]
    assert got == [0, 1, 20, 21, 68, 69, 0, -1, -1000, None]


@pytest.mark.parametrize(
    "band,values,labels",
    [
        ("income_category", [49999.99, 50000, 100000, 100000.01, 500000, 500000.01, None],
         ["Low", "Medium", "Medium", "High", "High", "Very High", "Very High"]),
        ("credit_category", [499999, 500000, 1000000, 1000001, 2000000, 2000001],
         ["Low", "Medium", "Medium", "High", "High", "Very High"]),
        ("annuity_range", [9999, 10000, 50000, 150000], ["Low", "Medium", "High", "Very High"]),
        ("goods_price_category", [99999, 100000, 500000, 1000000], ["Low", "Medium", "High", "Very High"]),
        ("age_group", [20, 21, 35, 36, 55, 56, 68, 69],
         ["Undefined", "Young Adult", "Young Adult", "Adult", "Adult", "Senior", "Senior", "Undefined"]),
        ("employment_category", [-1000, -1, 0, 1, 2, 3, 5, 6, 10, 11],
         ["Unknown", "Experienced", "Fresh", "Junior", "Junior", "Mid-level", "Mid-level", "Senior", "Senior",
          "Experienced"]),
    ],
)
def test_band_edges(spark, sf001, band, values, labels):
    rules = loans.load_spec(spark, sf001).band(band).rules
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "x double")
    got = [r[0] for r in df.select(band_column("x", rules)).collect()]
    if band == "income_category":
        labels = [f"{x} Income" for x in labels]
    assert got == labels


def test_odd_labels_enter_only_the_total(spark):
    df = spark.createDataFrame([("g", 0), ("g", 1), ("g", None), ("g", 2)], "k string, y int")
    row = outcomes.breakdown(df, "k", "y").first()
    assert tuple(row) == ("g", 1, 1, 4, 25.0, 25.0)


def test_rounding(spark):
    df = spark.createDataFrame([(23, 160), (31, 32), (1, 32)], "n long, t long")
    got = [r[0] for r in df.select(percentage("n", "t")).collect()]
    assert got == [14.37, 96.88, 3.13]


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string, y int, x double")
    assert outcomes.breakdown(df, "k", "y").count() == 0
    assert tuple(outcomes.ranges(df, [("x", "x")]).first()) == (None, None)
    assert tuple(dedup.duplicate_audit(df).first()) == (0, 0, 0)


def test_ordered_breakdowns(spark, sf001):
    children = [r["CNT_CHILDREN"] for r in loans.rate_by_children(spark, sf001).collect()]
    assert children == sorted(children)
    bands = [r["income_category"] for r in loans.rate_by_income_band(spark, sf001).collect()]
    assert bands == sorted(bands)


def test_data_folder_is_given(spark):
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])


def test_csv_round_trip(spark, odd, tmp_path):
    from ratecraft.sources.csv_files import write_csv

    spec = loans.load_spec(spark, odd)
    cleaned = loans.cleaned(spark, odd)
    target = f"file://{tmp_path}/cleaned-csv"
    write_csv(cleaned, target)
    back = read_csv(spark, target, spec.schema())
    assert back.dtypes == cleaned.dtypes
    assert back.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(back).count() == 0


def test_ranges_skip_nan_unless_alone(spark):
    import math

    nan = float("nan")
    df = spark.createDataFrame([(nan, nan, None), (2.0, nan, None), (5.0, None, None)], "a double, b double, c double")
    row = outcomes.ranges(df, [("a", "a"), ("b", "b"), ("c", "c")]).first()
    assert (row["min_a"], row["max_a"], row["min_c"], row["max_c"]) == (2.0, 5.0, None, None)
    assert math.isnan(row["min_b"]) and math.isnan(row["max_b"])


def test_segments_with_one_outcome_carry_information(spark):
    rows = [("d", "a", 28, 0), ("d", "b", 10, 10)]
    report = spark.createDataFrame(rows, "dimension string, value string, target_0_count long, target_1_count long")
    got = {r["value"]: r["woe"] for r in outcomes.information_value(report).collect()}
    assert got["a"] > 0 > got["b"]


def test_lines_of_white_space_are_no_rows(spark):
    from pyspark.sql import types as T

    from ratecraft.sources.csv_lines import parse_lines

    lines = spark.createDataFrame([(1, "a,b"), (2, "   "), (3, "1,x"), (4, "\t\r")], "line_no int, line string")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    assert [tuple(r) for r in parse_lines(lines, schema).collect()] == [(1, "x")]


def test_spec_follows_the_tables(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from ratecraft.plans import loans

    folder = str(tmp_path)
    spark.read.parquet(f"{sf001}/column_roles.parquet").write.parquet(f"{folder}/column_roles.parquet")
    rules = spark.read.parquet(f"{sf001}/band_rules.parquet")
    for mark in ("one ", "two "):
        rules.withColumn("label", F.concat(F.lit(mark), "label")).write.mode("overwrite").parquet(f"{folder}/band_rules.parquet")
        assert all(r.label.startswith(mark) for r in loans.load_spec(spark, folder).bands[0].rules)


def test_breakdown_stores_only_its_columns(spark, sf001):
    from ratecraft.plans import loans

    spec = loans.load_spec(spark, sf001)
    assert loans.cleaned(spark, sf001, columns=["CODE_GENDER", spec.label]).columns == ["TARGET", "CODE_GENDER"]
