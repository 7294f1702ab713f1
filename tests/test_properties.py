"""Properties of the operators and of their physical plans."""

import math

from pyspark.sql import functions as F

from ratecraft.operators import clean as cleaning
from ratecraft.operators import dedup, fits, outcomes
from ratecraft.operators.rollup import report_from_counts, value_class_counts
from ratecraft.plans import loans

BREAKDOWN_JOBS = {
    "NAME_CONTRACT_TYPE": loans.rate_by_contract_type,
    "CODE_GENDER": loans.rate_by_gender,
    "FLAG_OWN_CAR": loans.rate_by_car,
    "FLAG_OWN_REALTY": loans.rate_by_realty,
    "NAME_TYPE_SUITE": loans.rate_by_suite,
    "NAME_INCOME_TYPE": loans.rate_by_income_type,
    "NAME_EDUCATION_TYPE": loans.rate_by_education,
    "NAME_FAMILY_STATUS": loans.rate_by_family_status,
    "NAME_HOUSING_TYPE": loans.rate_by_housing,
    "OCCUPATION_TYPE": loans.rate_by_occupation,
    "CNT_CHILDREN": loans.rate_by_children,
    "CNT_FAM_MEMBERS": loans.rate_by_family_size,
    "REGION_RATING_CLIENT": loans.rate_by_region_rating,
    "income_category": loans.rate_by_income_band,
    "credit_category": loans.rate_by_credit_band,
    "annuity_range": loans.rate_by_annuity_band,
    "goods_price_category": loans.rate_by_goods_price_band,
    "age_group": loans.rate_by_age_band,
    "employment_category": loans.rate_by_tenure_band,
}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_dedup_is_idempotent(spark, odd):
    once = dedup.deduplicate(loans.load_applications(spark, odd))
    assert once.count() == dedup.deduplicate(once).count()


def test_filling_keeps_rows_types_and_present_values(spark, odd):
    spec = loans.load_spec(spark, odd)
    raw = loans.load_applications(spark, odd)
    unique = dedup.deduplicate(raw)
    out = loans.cleaned(spark, odd)
    assert out.dtypes == raw.dtypes
    assert out.count() == unique.count()
    # Rows with no gaps come through unchanged.
    complete = unique.dropna()
    for c, t in unique.dtypes:
        if t == "double":
            complete = complete.where(~F.isnan(c))
    assert complete.exceptAll(out).count() == 0
    nulls = out.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.features]).first()
    assert all(v == 0 for v in nulls)


def test_report_equals_the_separate_breakdowns(spark, odd):
    report = loans.full_report(spark, odd)
    for dim, job in BREAKDOWN_JOBS.items():
        separate = job(spark, odd).select(F.col(dim).cast("string").alias("value"), *outcomes.MEASURES)
        mine = report.where(F.col("dimension") == dim).drop("dimension")
        assert _rows(mine) == _rows(separate), dim


def test_group_totals_sum_to_row_count(spark, odd):
    n = loans.cleaned(spark, odd).count()
    totals = loans.full_report(spark, odd).groupBy("dimension").agg(F.sum("total_count").alias("t")).collect()
    assert len(totals) == 19
    assert all(r["t"] == n for r in totals)


def test_report_from_counts_equals_row_report(spark, odd):
    spec = loans.load_spec(spark, odd)
    unique = dedup.deduplicate(loans.load_applications(spark, odd))
    assert _rows(report_from_counts(value_class_counts(unique, spec), spec)) == _rows(loans.full_report(spark, odd))


def test_approx_median_rank_bound(spark, sf001):
    spec = loans.load_spec(spark, sf001)
    unique = dedup.deduplicate(loans.load_applications(spark, sf001))
    approx = {r["column_name"]: r["median_value"] for r in fits.medians(unique, spec.numeric, 0.01).collect()}
    long = fits.numeric_long(unique, spec.numeric)
    for c, v in approx.items():
        stats = long.where(F.col("column_name") == c).agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("v") < v).alias("below"),
            F.count_if(F.col("v") <= v).alias("upto"),
        ).first()
        target = math.ceil(stats["n"] / 2)
        slack = math.floor(0.01 * stats["n"])
        # Some position r in [below + 1, upto] taken by the value lies within the bound.
        assert stats["below"] + 1 <= target + slack and stats["upto"] >= target - slack, c


def test_exact_medians_agree_with_percentile_disc(spark, odd):
    spec = loans.load_spec(spark, odd)
    unique = dedup.deduplicate(loans.load_applications(spark, odd))
    mine = {r["column_name"]: r["median_value"] for r in fits.medians(unique, spec.numeric, 0.0).collect()}
    long = fits.numeric_long(unique, spec.numeric)
    theirs = {
        r["column_name"]: r["m"]
        for r in long.groupBy("column_name")
        .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY v)").alias("m"))
        .collect()
    }
    assert mine == theirs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark, sf001):
    for job in (loans.full_report, loans.rate_by_age_band, loans.summary_stats, loans.value_counts):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_reads_the_table_once(spark, sf001):
    plan = loans.full_report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1


def test_profiles_scan_once(spark, sf001):
    for job in (loans.summary_stats, loans.schema_profile, loans.null_counts):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation") == 1


def test_clean_without_storage_is_lazy_and_equal(spark, odd):
    spec = loans.load_spec(spark, odd)
    raw = loans.load_applications(spark, odd)
    stored = loans.cleaned(spark, odd)
    in_memory = cleaning.clean(raw, spec, 0.0)
    assert _rows(stored) == _rows(in_memory)


def test_approx_report_within_its_allowance(spark, odd):
    spec = loans.load_spec(spark, odd)
    exact = {(r["dimension"], r["value"]): r for r in loans.full_report(spark, odd).collect()}
    approx = {(r["dimension"], r["value"]): r for r in loans.full_report_approx(spark, odd).collect()}
    unique = dedup.deduplicate(loans.load_applications(spark, odd))
    n = unique.count()
    missing = unique.agg(
        *[
            F.count_if(F.col(c).isNull() | (F.isnan(c) if t == "double" else F.lit(False))).alias(c)
            for c, t in unique.dtypes
        ]
    ).first()
    sources = {"income_category": "AMT_INCOME_TOTAL", "credit_category": "AMT_CREDIT",
               "annuity_range": "AMT_ANNUITY", "goods_price_category": "AMT_GOODS_PRICE",
               "age_group": "DAYS_BIRTH", "employment_category": "DAYS_EMPLOYED"}
    for dim in spec.report_dimensions():
        mine = {k: v for k, v in approx.items() if k[0] == dim}
        theirs = {k: v for k, v in exact.items() if k[0] == dim}
        assert sum(r["total_count"] for r in mine.values()) == n
        if dim in spec.categorical:
            assert mine == theirs
            continue
        allowance = missing[sources.get(dim, dim)]
        for key in set(mine) | set(theirs):
            a, b = mine.get(key), theirs.get(key)
            for m in ("target_0_count", "target_1_count", "total_count"):
                assert abs((a[m] if a else 0) - (b[m] if b else 0)) <= allowance, (key, m)


def test_approx_clean_keeps_everything_but_numeric_fills(spark, odd):
    spec = loans.load_spec(spark, odd)
    exact = loans.clean_table(spark, odd)
    approx = loans.clean_table_approx(spark, odd)
    keep = [spec.id_column, spec.label, *spec.categorical]
    assert _rows(exact.select(*keep)) == _rows(approx.select(*keep))
    assert approx.count() == exact.count()


def test_lower_medians_match_brute_force(spark):
    import random

    from ratecraft.operators.fits import lower_medians

    rng = random.Random(7)
    rows, values = [], {}
    makers = {
        "small_ints": lambda: float(rng.randint(0, 5)),
        "extremes": lambda: rng.choice([1e308, -1e308, 0.0, 1.5, -2.5, float("inf"), float("-inf")]),
        "wide": lambda: rng.gauss(0, 1) * 10 ** rng.randint(0, 12),
        "only_infinite": lambda: rng.choice([float("inf"), float("-inf")]),
        "unit": lambda: rng.random(),
        "one_value": lambda: 42.0,
    }
    for name, make in makers.items():
        vals = []
        for _ in range(rng.randint(1, 2000)):
            v, w = make(), rng.randint(1, 3)
            rows.append((name, v, w))
            vals += [v] * w
        values[name] = sorted(vals)
    long = spark.createDataFrame(rows, "column_name string, v double, w bigint")
    expected = {c: (vals[(len(vals) + 1) // 2 - 1], len(vals)) for c, vals in values.items()}
    # Few buckets force many cuts.
    for buckets in (8, 4096):
        got = lower_medians(long, buckets=buckets).collect()
        assert {r["column_name"]: (r["median_value"], r["value_count"]) for r in got} == expected


def test_far_outliers_do_not_slow_the_median(spark):
    outliers = [10.0**e for e in range(20, 300, 10)]
    values = spark.range(1, 200_001).select(F.col("id").cast("double").alias("v"))
    long = values.union(spark.createDataFrame([(v,) for v in outliers], "v double")).select(
        F.lit("amount").alias("column_name"), "v", F.lit(1).cast("bigint").alias("w")
    )
    left = [long.count()]
    cut = fits.median_magnitudes(long)
    for _ in range(2):
        r = cut.first()
        left.append(long.where(F.col("v").between(r["lo"], r["hi"])).count())
        cut = fits.narrow(long, cut.drop("n"))
    assert left[1] < left[0] / 10 and left[2] < left[1] / 1000
    assert fits.lower_medians(long).first()["median_value"] == 100_014.0
