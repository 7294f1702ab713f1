"""Shapes of the physical plans that the library relies on at scale."""

import os
import re

from ratecraft.operators import dedup
from ratecraft.plans import loans

PACKAGE = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "ratecraft")


def _executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_aggregates_before_its_one_shuffle(spark, sf001):
    plan = _executed(dedup.deduplicate(loans.load_applications(spark, sf001)))
    assert plan.count("Exchange") == 1
    assert plan.count("HashAggregate") == 2


def test_ranges_read_only_their_column(spark, sf001):
    plan = _executed(loans.range_income(spark, sf001))
    assert "ReadSchema: struct<AMT_INCOME_TOTAL:double>" in plan


def test_top_values_limit_each_group_before_the_shuffle(spark, sf001):
    plan = _executed(loans.top_values(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_library_stands_alone():
    for folder, _, files in os.walk(PACKAGE):
        for name in files:
            if name.endswith(".py"):
                text = open(os.path.join(folder, name)).read()
                assert not re.search(r"^\s*(from|import)\s+(_checks|__spark_entry__)", text, re.M), name
