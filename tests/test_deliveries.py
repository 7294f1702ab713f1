"""Jobs over delivered lines against plain Python over the same typed rows."""

import math
import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ratecraft.functions.columns import band_column
from ratecraft.operators import history
from ratecraft.plans import intake, loans, model
from ratecraft.sources.csv_lines import drop_date, parse_lines, validate_lines
from ratecraft.sources.tables import read_table
from ratecraft.streaming import intake as streaming

PLACE = ("file_name", "arrived_at", "line_no", "line_id")


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _value(values):
    """Typed values as a key: NaN equals NaN and -0.0 equals 0.0."""
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in values)


def test_reconciliation_follows_every_line(spark, folder):
    spec = loans.load_spec(spark, folder)
    lines = read_table(spark, folder, "application_csv")
    bad = {r["line_id"] for r in intake.csv_validate_quarantine(spark, folder).collect()}
    totals, deliveries = Counter(), defaultdict(list)
    for r in lines.collect():
        key = (r["arrived_at"], r["file_name"])
        totals[key, "total_lines"] += 1
        if r["line_no"] == 1:
            totals[key, "header_lines"] += 1
        elif not r["line"].strip(" \t\r"):
            totals[key, "blank_lines"] += 1
    for r in parse_lines(lines, spec.schema(), keep=PLACE).collect():
        deliveries[r["arrived_at"], r["file_name"]].append((_value(r[len(PLACE):]), r["line_id"]))
    files_with = defaultdict(set)
    for key in sorted({k for k, _ in totals}):
        here = set()
        for value, line_id in deliveries[key]:
            earlier = files_with[value]
            kind = (
                "redelivered_rows" if key[1] in earlier else "other_file_rows" if earlier
                else "repeated_rows" if value in here else "new_rows"
            )
            here.add(value)
            for name in (kind, "loaded_rows", *(["bad_rows"] if line_id in bad else [])):
                totals[key, name] += 1
        for value in here:
            files_with[value].add(key[1])
    rows = intake.load_reconciliation(spark, folder).collect()
    assert len(rows) == len({k for k, _ in totals})
    for r in rows:
        key = (r["arrived_at"], r["file_name"])
        assert {c: r[c] for c in r.asDict() if c not in PLACE} == {
            c: totals[key, c] for c in r.asDict() if c not in PLACE
        }


def _expected_history(spark, folder, spec):
    good = validate_lines(read_table(spark, folder, "application_csv"), spec).where("reason IS NULL")
    dated = parse_lines(good.withColumn("day", drop_date()), spec.schema(), keep=(*PLACE, "day"))
    states = {}
    for r in sorted(dated.where("SK_ID_CURR IS NOT NULL").collect(), key=lambda r: r[: len(PLACE)]):
        states[r["SK_ID_CURR"], r["day"]] = _value(r[len(PLACE) + 1:])
    out = []
    for (ident, day), value in sorted(states.items()):
        if out and out[-1][0][0] == ident:
            if out[-1][0] == value:
                continue
            out[-1][2] = day
        out.append([value, day, None])
    return sorted((str(v), a, str(b)) for v, a, b in out)


def test_history_is_the_same_in_any_order_of_arrival(spark, folder):
    spec = loans.load_spec(spark, folder)
    expected = _expected_history(spark, folder, spec)

    def plain(df):
        return sorted((str(_value(r[:-2])), r["valid_from"], str(r["valid_to"])) for r in df.collect())

    assert plain(intake.applicant_history(spark, folder)) == expected
    lines = read_table(spark, folder, "application_csv")
    late_first = history.daily_states(lines.where(F.month(drop_date()) >= 3), spec)
    states = history.daily_states(lines, spec, late_first)  # the first half is delivered twice
    assert plain(history.versions(states, spec)) == expected


def test_drift_counts_rows_once_a_month_and_survives_restarts(spark, sf001):
    spec = loans.load_spec(spark, sf001)
    lines = read_table(spark, sf001, "application_csv")
    root = tempfile.mkdtemp(prefix="drift-test-")
    early = F.month("arrived_at") < 4
    for i, part in enumerate((lines.where(~early), lines.where(early), lines.where(early).limit(500))):
        part.write.parquet(f"{root}/in/{i}")
        query = streaming.start_band_rate_by_month(
            streaming.line_stream(spark, f"{root}/in/*"), spec, "income_category", f"{root}/out", f"{root}/chk"
        )
        query.awaitTermination()
        assert query.exception() is None
    rows = parse_lines(lines.withColumn("month", F.trunc(drop_date(), "month")), spec.schema(), keep=("month",))
    income = F.nanvl("AMT_INCOME_TOTAL", F.lit(None).cast("double"))
    median = rows.drop("month").distinct().agg(F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY nanvl(AMT_INCOME_TOTAL, CAST(NULL AS DOUBLE)))"
    )).first()[0]
    label = band_column(F.coalesce(income, F.lit(median)), spec.band("income_category").rules)
    expected = rows.distinct().groupBy("month", label.alias("band")).agg(
        F.count_if(F.col("TARGET") == 0), F.count_if(F.col("TARGET") == 1), F.count(F.lit(1))
    )
    got = streaming.read_result(spark, f"{root}/out")
    assert sorted(tuple(r)[:5] for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_new_applications_are_scored_whatever_they_hold(spark, sf001):
    scores = model.score_new_applications(spark, sf001).cache()
    spec = loans.load_spec(spark, sf001)
    assert scores.count() == parse_lines(read_table(spark, sf001, "application_csv"), spec.schema()).distinct().count()
    assert scores.where("default_probability IS NULL OR NOT default_probability BETWEEN 0 AND 1").count() == 0
    known = scores.where("TARGET IN (0, 1)").agg(F.avg("default_probability"), F.avg("TARGET")).first()
    assert abs(known[0] - known[1]) <= 0.02
