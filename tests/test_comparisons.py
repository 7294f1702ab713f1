"""Balanced groups, drift between periods and stored summaries, against their definitions."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.operators.balance import balance
from ratecraft.operators.drift import stability
from ratecraft.plans import intake, loans, segments
from ratecraft.sources.csv_lines import drop_date, parse_lines

MONTHS = [date(2026, 1, 1), date(2026, 2, 1), None]


def test_weighted_applicants_resemble_car_owners(spark, sf001, tmp_path):
    spec = loans.load_spec(spark, sf001)
    rows = segments.car_owner_comparison(spark, sf001, f"{tmp_path}/rates").toPandas()
    assert list(rows.columns) == [*spec.names, "comparison_weight"]
    owners, others = rows[rows.FLAG_OWN_CAR == "Y"], rows[rows.FLAG_OWN_CAR == "N"]
    weight = others.comparison_weight
    assert (owners.comparison_weight == 1).all() and (weight >= 0).all() and len(owners) + len(others) == len(rows)
    for c in spec.numeric:
        assert abs(np.average(others[c], weights=weight) - owners[c].mean()) <= 0.03 * owners[c].std(), c
    for c in set(spec.categorical) - {"FLAG_OWN_CAR"}:
        for value in set(rows[c]):
            assert abs(weight[others[c] == value].sum() / weight.sum() - (owners[c] == value).mean()) <= 0.01, (c, value)
    assert weight.sum() ** 2 / (weight**2).sum() >= min(len(owners), len(others)) / 3
    rates = spark.read.parquet(f"{tmp_path}/rates").first()
    assert rates.owner_default_rate == pytest.approx(owners.TARGET.mean())
    assert rates.comparable_default_rate == pytest.approx(np.average(others.TARGET, weights=weight))
    assert rates.difference == pytest.approx(rates.owner_default_rate - rates.comparable_default_rate)


def test_one_group_alone_keeps_its_weights(spark):
    rows = spark.createDataFrame([("a", 1.0), (None, None)], "kind string, n double")
    for target in (True, False):
        assert {r.w for r in balance(rows, F.lit(target), ["kind"], ["n"], "w").collect()} == {1.0}


def test_drift_of_made_up_rows(spark):
    rng = random.Random(7)
    history = [(rng.choice("aab"), rng.choice([1, 2, None])) for _ in range(90)]
    arrived = [(rng.choice(MONTHS), rng.choice(["a", "b", "new", None]), rng.choice([1, 3])) for _ in range(70)]
    found = stability(
        spark.createDataFrame(history, "kind string, n int"), spark.createDataFrame(arrived, "month date, kind string, n int"), "month", ["kind", "n"]
    ).collect()
    assert len(found) == 6
    for r in found:
        at = ["kind", "n"].index(r.dimension)
        h, m = Counter(x[at] for x in history), Counter(x[at + 1] for x in arrived if x[0] == r.month)
        k, total = len(set(h) | set(m)), sum(m.values())
        shares = [((m[v] + 0.5) / (total + 0.5 * k), (h[v] + 0.5) / (90 + 0.5 * k)) for v in set(h) | set(m)]
        assert (r.new_rows, r.unseen_rows) == (total, sum(n for v, n in m.items() if v not in h))
        assert r.stability_index == pytest.approx(sum((a - b) * math.log(a / b) for a, b in shares))


def test_drift_ignores_redeliveries(spark, odd, tmp_path):
    found = segments.population_drift(spark, odd).collect()
    for name in ("applications", "column_roles", "band_rules"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    lines = spark.read.parquet(f"{odd}/application_csv.parquet")
    lines.union(lines).write.parquet(f"{tmp_path}/application_csv.parquet")
    key = lambda r: (str(r.drop_month), r.dimension)
    again = sorted(segments.population_drift(spark, str(tmp_path)).collect(), key=key)
    assert [r[:4] for r in sorted(found, key=key)] == [r[:4] for r in again]
    assert [r[4] for r in sorted(found, key=key)] == pytest.approx([r[4] for r in again])


def test_stored_summaries_answer_for_all_rows(spark, odd):
    spec = loans.load_spec(spark, odd)
    lines = spark.read.parquet(f"{odd}/application_csv.parquet")
    rows = parse_lines(lines, spec.schema(), keep=("file_name",)).withColumn("month", F.trunc(drop_date("file_name"), "month"))
    values = defaultdict(list)
    for r in rows.collect():
        for c in spec.names:
            for month in {r.month, None}:
                values[month, c].append(r[c])
    found = intake.intake_profile_by_period(spark, odd).collect()
    assert len(found) == len(values)
    for r in found:
        all_values = values[r.drop_month, r.column_name]
        present = ["NaN" if v != v else v for v in all_values if v is not None]
        assert (r.row_count, r.null_count) == (len(all_values), len(all_values) - len(present))
        distinct = len(set(present))
        assert abs(r.distinct_count - distinct) <= max(2, 0.05 * distinct)
        numbers = sorted(v for v in present if not isinstance(v, str))
        if not numbers:
            assert r.median is None
            continue
        places = [i for i, v in enumerate(numbers, 1) if v == r.median]
        assert min(abs(i - len(numbers) / 2) for i in places) <= max(1, 0.01 * len(numbers))
