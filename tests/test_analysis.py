"""The one-pass analysis against the single jobs, and the dependence test against its definition."""

import math

import pytest

from ratecraft.operators import outcomes
from ratecraft.plans import loans


def test_session_figures_equal_those_of_the_single_jobs(spark, odd):
    expected = {}
    for m, n in loans.duplicate_audit(spark, odd).first().asDict().items():
        expected["duplicates", "rows", None, m] = n
    for m, job in (("before", loans.null_counts), ("after", loans.null_counts_after_impute)):
        for c, n in job(spark, odd).first().asDict().items():
            expected["missing", c, None, m] = n
    for c, n in loans.all_ranges(spark, odd).first().asDict().items():
        expected["range", c[4:], None, c[:3]] = n
    for r in loans.full_report(spark, odd).collect():
        for m in outcomes.MEASURES:
            expected["rate", r["dimension"], r["value"], m] = r[m]
    rows = loans.credit_analysis_session(spark, odd).collect()
    assert len(rows) == len(expected)
    assert {tuple(r[:4]): r["number"] for r in rows} == expected
    assert {"AGE_YEARS", "YEARS_EMPLOYED"} <= set(spark.table(loans.VIEW_NAME).columns)


@pytest.mark.parametrize("x, degrees, p", [(3.841459, 1, 0.05), (5.991465, 2, 0.05), (7.814728, 3, 0.05),
                                           (18.307038, 10, 0.05), (124.342113, 100, 0.05), (0.0, 4, 1.0)])
def test_chi_square_tail_matches_printed_tables(x, degrees, p):
    assert math.isclose(outcomes.chi_square_tail(x, degrees), p, abs_tol=1e-6)


def test_dependence_of_made_up_counts(spark):
    report = spark.createDataFrame(
        [("a", "x", 10, 20, 31), ("a", None, 30, 40, 70), ("a", "unlabelled", 0, 0, 5),
         ("one value", "x", 40, 60, 100), ("one class", "x", 4, 0, 4), ("one class", "y", 5, 0, 5),
         ("nothing", "x", 0, 0, 3)],
        "dimension string, value string, target_0_count bigint, target_1_count bigint, total_count bigint",
    )
    got = {r["dimension"]: r for r in outcomes.dependence(report).collect()}
    assert set(got) == {"a", "one value", "one class"}
    cells = [(10, 12), (20, 18), (30, 28), (40, 42)]  # counts and expected counts by hand
    chi = sum((o - e) ** 2 / e for o, e in cells)
    a = got["a"]
    assert (a["tested_rows"], a["value_count"], a["smallest_expected"], a["degrees_of_freedom"]) == (100, 2, 12.0, 1)
    assert math.isclose(a["chi_square"], chi) and math.isclose(a["cramers_v"], math.sqrt(chi / 100))
    assert a["p_value"] == round(math.erfc(math.sqrt(chi / 2)), 6)
    assert got["one class"]["smallest_expected"] == 4.0
    for d in ("one value", "one class"):
        assert [got[d][c] for c in ("chi_square", "degrees_of_freedom", "p_value", "cramers_v")] == [None, 0, None, None]


def test_statistics_of_made_up_segments(spark):
    rows = [("a", "x", 8, 2, 10), ("a", None, 27, 3, 31), ("b", "only", 0, 0, 4)]
    report = spark.createDataFrame(rows, "dimension string, value string, target_0_count bigint, target_1_count bigint, total_count bigint")
    lift = {(r.dimension, r.value): (r.default_rate, r.lift) for r in outcomes.rate_lift(report).collect()}
    assert lift["a", "x"] == pytest.approx((0.2, 0.2 / (5 / 41))) and lift["b", "only"] == (0, None)
    shares = [(8.5 / 36, 2.5 / 6), (27.5 / 36, 3.5 / 6)]  # half a row added to each count
    value = sum((a - b) * math.log(a / b) for a, b in shares)
    got = {(r.dimension, r.value): r for r in outcomes.information_value(report).collect()}
    assert got["a", "x"].woe == pytest.approx(math.log(shares[0][0] / shares[0][1]))
    assert got["a", "x"].information_value == got["a", None].information_value == pytest.approx(value)


@pytest.mark.parametrize("statistic", [outcomes.information_value, outcomes.rate_lift, outcomes.dependence])
def test_values_of_a_dimension_do_not_meet_in_one_task(spark, odd, statistic):
    plan = statistic(loans.full_report(spark, odd))._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
