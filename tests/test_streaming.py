"""Streaming jobs: restarts neither lose nor double-count deliveries, and late files update groups."""

import os
import tempfile

from pyspark.sql import functions as F

from ratecraft.operators import dedup, outcomes
from ratecraft.plans import loans
from ratecraft.sources.csv_lines import parse_lines
from ratecraft.streaming import intake as streaming

HEADER = ",".join(
    ["SK_ID_CURR", "TARGET", "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY",
     "CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "NAME_TYPE_SUITE",
     "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "DAYS_BIRTH",
     "DAYS_EMPLOYED", "OCCUPATION_TYPE", "CNT_FAM_MEMBERS", "REGION_RATING_CLIENT", "EXT_SOURCE_1",
     "EXT_SOURCE_2", "EXT_SOURCE_3"]
)


def _body(i, contract, target):
    # Made-up applicant rows for the test.
    return (
        f"{1000 + i},{target},{contract},F,N,Y,0,{100000 + i}.0,500000.0,,450000.0,Unaccompanied,Working,"
        f"Higher education,Married,House / apartment,-{12000 + i},-{1000 + i},,2,2,0.5,NaN,0.4"
    )


def _delivery(spark, name, arrived, bodies, start_id):
    lines = [HEADER] + bodies + [""]
    rows = [(start_id + n, name, arrived, n + 1, line) for n, line in enumerate(lines)]
    schema = "line_id bigint, file_name string, arrived_at string, line_no int, line string"
    return spark.createDataFrame(rows, schema).withColumn("arrived_at", F.to_timestamp("arrived_at")).coalesce(1)


def _run(start, spark, landing, out, checkpoint):
    query = start(streaming.line_stream(spark, f"{landing}/*", 1), out, checkpoint)
    query.awaitTermination()
    assert query.exception() is None


def test_restart_replays_without_double_counting(spark, sf001):
    spec = loans.load_spec(spark, sf001)
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, out, checkpoint = f"{root}/landing", f"{root}/out", f"{root}/checkpoint"
    first = _delivery(spark, "intake/2026-02-01/a.csv", "2026-02-01 10:00:00",
                      [_body(i, "Cash loans", i % 2) for i in range(6)], 0)
    again = _delivery(spark, "intake/2026-02-01/a.csv", "2026-02-05 10:00:00",
                      [_body(i, "Cash loans", i % 2) for i in range(6)], 100)
    late = _delivery(spark, "intake/2026-01-20/b.csv", "2026-02-06 09:00:00",
                     [_body(i, "Revolving loans", 1) for i in range(10, 13)], 200)

    def start(s, o, c):
        return streaming.start_rate_by(s, spec, "NAME_CONTRACT_TYPE", o, c)

    first.write.parquet(f"{landing}/w1")
    _run(start, spark, landing, out, checkpoint)
    again.write.parquet(f"{landing}/w2")
    late.write.parquet(f"{landing}/w3")
    _run(start, spark, landing, out, checkpoint)
    # A stop after the result was written but before the batch was committed:
    # the batch runs again on restart and must give the same result.
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    _run(start, spark, landing, out, checkpoint)
    got = sorted(tuple(r) for r in streaming.read_result(spark, out).collect())
    everything = first.unionByName(again).unionByName(late)
    expected = outcomes.breakdown(
        dedup.deduplicate(parse_lines(everything, spec.schema())), "NAME_CONTRACT_TYPE", spec.label
    )
    assert got == sorted(tuple(r) for r in expected.collect())
    assert dict((r[0], r[3]) for r in got) == {"Cash loans": 6, "Revolving loans": 3}


def test_intake_counts_late_and_repeated_deliveries(spark):
    root = tempfile.mkdtemp(prefix="intake-test-")
    landing, out, checkpoint = f"{root}/landing", f"{root}/out", f"{root}/checkpoint"
    a = _delivery(spark, "intake/2026-02-01/a.csv", "2026-02-01 10:00:00", [_body(0, "Cash loans", 0)] * 2, 0)
    a2 = _delivery(spark, "intake/2026-02-01/a.csv", "2026-02-03 00:00:00", [_body(0, "Cash loans", 0)] * 2, 10)
    b = _delivery(spark, "intake/2026-02-01/b.csv", "2026-02-02 23:59:59", [_body(1, "Cash loans", 1)], 20)
    a.write.parquet(f"{landing}/w1")
    _run(streaming.start_intake_by_drop_date, spark, landing, out, checkpoint)
    a2.unionByName(b).write.parquet(f"{landing}/w2")
    _run(streaming.start_intake_by_drop_date, spark, landing, out, checkpoint)
    rows = [tuple(r) for r in streaming.read_result(spark, out).collect()]
    # Three deliveries of two files; a2 arrives exactly two days after the drop date began.
    assert [r[1:] for r in rows] == [(3, 2, 5, 1)]


def test_alarms_are_raised_once_and_late_files_correct_months(spark, sf001):
    spec = loans.load_spec(spark, sf001)
    root = tempfile.mkdtemp(prefix="alarm-test-")
    landing, out, checkpoint = f"{root}/landing", f"{root}/out", f"{root}/checkpoint"
    rates = {"01": 10, "02": 10, "03": 2}  # every 10th applicant defaults, from March on every 2nd

    def start(s, o, c):
        return streaming.start_rate_alarms(s, spec, o, c)

    def month(name, first, step):
        bodies = [_body(first + i, "Cash loans", int(i % step == 0)) for i in range(200)]
        return _delivery(spark, f"intake/2026-{name}-05/a.csv", f"2026-{name}-05 10:00:00", bodies, first)

    for name in ("01", "03"):
        month(name, 1000 * int(name), rates[name]).write.parquet(f"{landing}/{name}")
        _run(start, spark, landing, out, checkpoint)
    first = sorted(map(tuple, streaming.read_alarms(spark, out).collect()), key=str)
    month("02", 2000, rates["02"]).write.parquet(f"{landing}/late")
    month("03", 3000, rates["03"]).write.parquet(f"{landing}/twice")
    _run(start, spark, landing, out, checkpoint)
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):  # as if stopped before the last trigger was committed
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    _run(start, spark, landing, out, checkpoint)
    assert sorted(map(tuple, streaming.read_alarms(spark, out).collect()), key=str) == first
    assert len(first) == len(spec.categorical) and {r[2].month for r in first} == {3}
    found = {r.drop_month.month: r for r in streaming.read_result(spark, out).where("column_name = 'CODE_GENDER'").collect()}
    assert [found[m].row_count for m in (1, 2, 3)] == [200, 200, 200] and found[1].shift is None
    assert found[2].shift == 0 and not found[2].alarm and found[3].alarm
    pooled = (100 + 40) / 600
    assert abs(found[3].shift - (0.5 - 0.1) / (pooled * (1 - pooled) * (1 / 200 + 1 / 400)) ** 0.5) < 1e-9
