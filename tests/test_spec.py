"""Building specs from config tables, and checking a table against its declared schema."""

import pytest
from pyspark.sql import functions as F

from ratecraft.operators import profile
from ratecraft.plans import loans
from ratecraft.sources.tables import read_table
from ratecraft.spec import spec_from_tables


def test_loan_spec_from_tables(spark, sf001):
    spec = loans.load_spec(spark, sf001)
    assert len(spec.columns) == 24 and spec.label == "TARGET" and spec.id_column == "SK_ID_CURR"
    assert len(spec.categorical) == 10 and len(spec.numeric) == 12
    assert [b.name for b in spec.bands] == [
        "income_category", "credit_category", "annuity_range", "goods_price_category", "age_group",
        "employment_category",
    ]
    assert len(spec.report_dimensions()) == 19
    assert all(sum(r.is_fallback for r in b.rules) == 1 for b in spec.bands)


def test_band_reading_two_columns_is_rejected(spark, sf001):
    rules = read_table(spark, sf001, "band_rules")
    broken = rules.withColumn(
        "source_column", F.when(F.col("rule_order") == 1, F.lit("AMT_CREDIT")).otherwise(F.col("source_column"))
    ).where(F.col("band_name") == "income_category")
    with pytest.raises(ValueError):
        spec_from_tables(read_table(spark, sf001, "column_roles"), broken)


def test_schema_conformance_flags_renamed_retyped_and_missing_columns(spark, sf001):
    apps = loans.load_applications(spark, sf001)
    changed = apps.withColumnRenamed("TARGET", "target").withColumn(
        "CNT_CHILDREN", F.col("CNT_CHILDREN").cast("double")
    ).drop("EXT_SOURCE_3")
    rows = {r["position"]: r for r in profile.schema_conformance(changed, read_table(spark, sf001, "column_roles")).collect()}
    assert rows[2]["conforms"] is True  # names compare ignoring case
    assert rows[24]["conforms"] is False and rows[24]["actual_name"] is None
    moved = [r for r in rows.values() if r["declared_name"] == "CNT_CHILDREN"][0]
    assert moved["conforms"] is False
    assert sum(r["conforms"] for r in rows.values()) < 24
