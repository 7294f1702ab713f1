"""Learned bands, risky combinations, rate intervals, linked records and spellings against brute force."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.functions.columns import band_column
from ratecraft.operators import linkage
from ratecraft.operators.combinations import frequent_risks
from ratecraft.operators.intervals import drawn_bounds, rate_intervals
from ratecraft.operators.linkage import near_copies
from ratecraft.operators.monotone import RULES, Block, as_rules, best_cut, monotone_bands, pool
from ratecraft.operators.spellings import plain_spelling, spellings, with_preferred
from ratecraft.plans import loans, segments
from ratecraft.session import materialize
from ratecraft.spec import spec_from_tables

NAN = float("nan")


def best_by_hand(values, most):
    """The cut with strictly rising or falling rates and the least squared error, out of all cuts."""
    counts = defaultdict(lambda: [0, 0])
    for value, label in values:
        counts[value][0] += 1
        counts[value][1] += label
    known = sorted(counts)
    best = None
    for bands in range(1, min(most, len(known)) + 1):
        for inner in combinations(range(1, len(known)), bands - 1):
            edges = [0, *inner, len(known)]
            cut = [known[a:b] for a, b in zip(edges, edges[1:])]
            sums = [tuple(sum(counts[v][i] for v in band) for i in (0, 1)) for band in cut]
            rates = [Fraction(ones, n) for n, ones in sums]
            steps = [b - a for a, b in zip(rates, rates[1:])]
            if all(s > 0 for s in steps) or all(s < 0 for s in steps):
                error = sum(ones - Fraction(ones * ones, n) for n, ones in sums)
                candidate = error, bands, [band[-1] for band in cut], [(band[0], band[-1], *s) for band, s in zip(cut, sums)]
                best = candidate if best is None else min(best, candidate)
    return best[3] if best else []


def test_best_bands_equal_those_of_trying_all_cuts():
    rng = random.Random(1)
    for _ in range(400):
        values = [(rng.randrange(8), rng.randrange(2)) for _ in range(rng.randrange(1, 25))]
        most = rng.randrange(1, 6)
        blocks = [Block(v, v, len(x), sum(x)) for v in sorted({v for v, _ in values}) for x in [[y for w, y in values if w == v]]]
        cuts = [best_cut(pool(blocks, falling), most) for falling in (False, True)]
        got = min(cuts, key=lambda c: (-c[0], len(c[1]), [b.upper for b in c[1]]))[1]
        assert [(b.lower, b.upper, b.n, b.ones) for b in got] == best_by_hand(values, most), (values, most)


def test_bands_of_a_table_and_their_rules(spark):
    rng = random.Random(2)
    columns = {"a": [(rng.randrange(12) - 5.0, rng.randrange(2)) for _ in range(300)], "b": [(float(i), i % 2) for i in range(9)]}
    odd = [("a", None, 1), ("a", NAN, 1), ("a", 1.0, None), ("a", 1.0, 2), ("none", None, 0)]
    rows = [(c, v, y) for c, values in columns.items() for v, y in values] + odd
    values = spark.createDataFrame(rows, "source_column string, value double, label int").repartition(5)
    bands = monotone_bands(values, {"a": 4, "b": 3, "none": 2})
    for column, most in (("a", 4), ("b", 3)):
        assert [(b.lower, b.upper, b.n, b.ones) for b in bands[column]] == best_by_hand(columns[column], most)
    assert bands["none"] == []

    roles = spark.createDataFrame([(1, "y", "int", "label"), (2, "a", "double", "num")], "position int, column_name string, data_type string, role string")
    table = spark.createDataFrame(as_rules({"a": bands["a"]}, {"a": "a_band"}, {"a": (-99.0, "Apart")}), RULES)
    band = spec_from_tables(roles, table).band("a_band")
    labelled = values.where("source_column = 'a' and label in (0, 1) and value is not null and not isnan(value)")
    counts = dict(labelled.groupBy(band_column("value", band.rules).alias("band")).count().collect())
    assert counts == {f"{i}: {b.lower:.12g} to {b.upper:.12g}": b.n for i, b in enumerate(bands["a"], 1)}
    special = spark.createDataFrame([(-99.0,), (None,)], "value double").select(band_column("value", band.rules)).collect()
    assert [r[0] for r in special] == ["Apart", "Unknown"]


def test_risky_combinations_equal_those_of_counting_all(spark):
    rng = random.Random(3)
    dims = ["d", "b", "c", "a", "e"]
    rows = []
    for _ in range(900):
        traits = [rng.choice(["x", "y", "Y", None]) for _ in dims]
        risk = 0.08 + 0.5 * (traits[0] == "x" and traits[1] is None) + 0.3 * (traits[2] == traits[3] == traits[4] == "y")
        rows.append((*traits, rng.choice([None, 2]) if rng.random() < 0.03 else int(rng.random() < risk)))
    df = spark.createDataFrame(rows, ", ".join(f"{d} string" for d in dims) + ", label int").repartition(4)
    rows = [r for r in rows if r[-1] in (0, 1)]
    counts = defaultdict(lambda: [0, 0])
    for r in rows:
        traits = sorted(zip(dims, r))
        for size in range(5):
            for c in combinations(traits, size):
                counts[c][0] += 1
                counts[c][1] += r[-1]
    rate = {c: Fraction(ones, n) for c, (n, ones) in counts.items()}
    wanted = {
        (c, *counts[c], float(rate[c] / rate[()])) for c in counts
        if len(c) > 1 and counts[c][0] * 100 >= len(rows) and rate[c] >= 2 * rate[()]
        and all(rate[c] > rate[part] for part in combinations(c, len(c) - 1))
    }
    found = frequent_risks(df, dims, "label").collect()
    named = {(tuple((r[2 * i], r[2 * i + 1]) for i in range(4) if r[2 * i]), r.row_count, r.default_count) for r in found}
    assert len(found) == len(wanted) > 20
    assert named == {w[:3] for w in wanted}
    assert sorted(r.lift for r in found) == pytest.approx(sorted(w[3] for w in wanted))
    assert frequent_risks(df.limit(0), dims, "label").count() == 0


def test_intervals_equal_those_of_drawing_applicants_one_by_one(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice("uv"), int(rng.random() < 0.3)) for i in range(300) for _ in range(rng.choice([1, 1, 1, 2, 5]))]
    rows += [(7, "u", int(i % 3 == 0)) for i in range(60)] + [(None, "v", 1), (None, "v", 0), (5, "rare", 1), (6, None, None)]
    df = spark.createDataFrame(rows, "id int, part string, label int")
    found = {r.value: r for r in rate_intervals(df, ["part"], "label", "id").collect()}
    groups = defaultdict(lambda: defaultdict(lambda: np.zeros(2)))
    for i, (who, part, label) in enumerate(rows):
        groups[part][who if who is not None else f"own {i}"] += (1, label == 1)
    everyone = sorted({w for g in groups.values() for w in g}, key=str)
    picks = np.random.default_rng(5).multinomial(len(everyone), np.full(len(everyone), 1 / len(everyone)), 4000)
    for part in "uv":
        held = np.array([groups[part].get(w, np.zeros(2)) for w in everyone])
        n, ones = (picks @ held).T
        low, high = 100 * np.quantile(ones / n, [0.025, 0.975])
        assert abs(found[part].lower_percentage - low) < 0.1 * (high - low)
        assert abs(found[part].upper_percentage - high) < 0.1 * (high - low)
        assert found[part].total_count == sum(r[1] == part for r in rows)
    assert (found["rare"].target_1_percentage, found["rare"].lower_percentage, found[None].upper_percentage) == (100, 100, 0)
    assert rate_intervals(df.limit(0), ["part"], "label", "id").count() == 0


def shuffled_rows(df):
    """Runs ``df`` and counts the rows that its shuffles wrote."""
    query = df._jdf.queryExecution()
    query.executedPlan().executeCollect()
    plans, written = [query.executedPlan()], 0
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        if kind == "ShuffleExchangeExec":
            written += plan.metrics().apply("shuffleRecordsWritten").value()
        children = plan.children()
        plans += [children.apply(i) for i in range(children.size())]
    return written


def test_applicants_with_one_row_are_counted_where_they_stand(spark, tmp_path):
    rows = [(i, "uv"[i % 2], "xyz"[i % 3], i % 2) for i in range(3000)] + [(0, "u", "y", 1), (None, "v", "x", 0)]
    spark.createDataFrame(rows, "id int, part string, kind string, label int").write.parquet(f"{tmp_path}/rows")
    intervals = rate_intervals(spark.read.parquet(f"{tmp_path}/rows"), ["part", "kind"], "label", "id")
    assert 0 < shuffled_rows(intervals) < 1000


def test_a_group_that_no_draw_holds_keeps_its_own_rate():
    assert drawn_bounds(np.array([2]), np.array([1]), np.array([1]), 10**15, 1, 0.95) == [50, 50]


def test_linked_rows_equal_those_of_comparing_all_pairs(spark):
    rng = random.Random(6)
    columns = [f"c{i}" for i in range(9)]
    kinds = ["double" if i % 3 else "string" for i in range(9)]
    base = [[rng.choice([None, NAN, 0.0, *map(float, range(30))]) if k == "double" else rng.choice([None, "", "a", "A", *map(str, range(30))]) for k in kinds] for _ in range(150)]
    for i in range(120):  # chains of changed copies
        row = list(rng.choice(base))
        for at in rng.sample(range(9), rng.choice([0, 1, 2, 2, 3])):
            row[at] = None if rng.random() < 0.3 else (-0.0 if kinds[at] == "double" else "new")
        base.append(row)
    same = lambda a, b: a == b or (a != a and b != b)
    group = list(range(len(base)))
    for i, j in combinations(range(len(base)), 2):
        if sum(not same(a, b) for a, b in zip(base[i], base[j])) <= 2:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    wanted = {i: g for i, g in enumerate(group) if group.count(g) > 1}
    schema = "n long, " + ", ".join(f"{c} {k}" for c, k in zip(columns, kinds))
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(base)], schema)
    assert {r.row: r.component for r in near_copies(df, "n", columns).collect()} == wanted
    assert near_copies(df.limit(0), "n", columns).count() == 0


def test_links_within_crowds_of_rows_that_agree_in_part(spark):
    rng = random.Random(8)
    columns = [f"c{i}" for i in range(12)]
    rows = [[rng.choice(["x", "y", "z", None]) for _ in columns[:6]] + [rng.randrange(2) for _ in columns[6:]] for _ in range(400)]
    rows += [[*rng.choice(rows)[:11], rng.randrange(2)] for _ in range(100)]
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if group[i] != group[j] and sum(a != b for a, b in zip(rows[i], rows[j])) <= 2:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    wanted = {i: g for i, g in enumerate(group) if group.count(g) > 1}
    schema = "n long, " + ", ".join(f"{c} {'string' if i < 6 else 'int'}" for i, c in enumerate(columns))
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)
    assert len(set(wanted.values())) > 5
    assert {r.row: r.component for r in near_copies(df, "n", columns).collect()} == wanted


def test_linking_stores_only_rows_that_may_have_links(spark, monkeypatch):
    stored = []

    def store(df, purpose):
        stored.append(materialize(df, purpose))
        return stored[-1]

    monkeypatch.setattr(linkage, "materialize", store)
    columns = [f"c{i}" for i in range(6)]
    df = spark.range(3000).select(F.col("id").alias("n"), *[F.when(F.col("id") < 2, 0).otherwise(F.col("id")).alias(c) for c in columns])
    assert {r.row: r.component for r in near_copies(df, "n", columns).collect()} == {0: 0, 1: 0}
    assert 0 < sum(table.count() for table in stored) < 100


def test_rows_in_crowds_are_filed_by_one_shuffle(spark, tmp_path, monkeypatch):
    moved = []

    def store(df, purpose):
        moved.append(shuffled_rows(df))
        return materialize(df, purpose)

    monkeypatch.setattr(linkage, "materialize", store)
    columns = [f"c{i}" for i in range(6)]
    rows = spark.range(400).select(F.col("id").alias("row"), *[(F.col("id") + i).alias(c) for i, c in enumerate(columns)])
    rows.union(rows.where("row < 9").withColumn("row", F.col("row") + 1000).withColumn("c2", F.lit(-1))).write.parquet(f"{tmp_path}/rows")
    links = linkage.link_files(spark.read.parquet(f"{tmp_path}/rows"))
    assert {(r.a, r.b) for r in links.collect()} == {(i, i + 1000) for i in range(9)}
    filings = 409 * 15  # each row under every choice of four of the six columns
    assert filings <= sum(moved) + shuffled_rows(links) < 1.1 * filings


def test_spellings_merge_and_categories_stay(spark):
    rows = ["cash loans"] * 3 + ["Cash loans "] * 2 + ["CASH\u00a0 LOANS", "cashloans", "Other_A", "Other_B", "Cafe\u0301", "Caf\u00e9", "Cafe", None]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(rows)], "kind string, preferred int")
    known = spellings(df, ["kind"])
    got = {r.value: (r.preferred, r.row_count) for r in known.collect()}
    cash = "cash loans"
    assert got == {
        cash: (cash, 3), "Cash loans ": (cash, 2), "CASH\u00a0 LOANS": (cash, 1), "cashloans": ("cashloans", 1),
        "Other_A": ("Other_A", 1), "Other_B": ("Other_B", 1), "Cafe\u0301": ("Cafe\u0301", 1), "Caf\u00e9": ("Cafe\u0301", 1), "Cafe": ("Cafe", 1),
    }
    merged = {r.preferred: r.kind for r in with_preferred(df, known, ["kind"]).collect()}
    assert merged == {i: v if v is None else got[v][0] for i, v in enumerate(rows)}
    assert plain_spelling("ΟΔΟΣ") == plain_spelling("οδοσ")


def test_segment_jobs_on_odd_applications(spark, odd, tmp_path):
    report = {(r.dimension, r.value): r for r in loans.full_report(spark, odd).collect()}
    intervals = segments.default_rate_intervals(spark, odd).collect()
    assert {(r.dimension, r.value): (r.total_count, r.target_1_percentage) for r in intervals} == {
        k: (r.total_count, r.target_1_percentage) for k, r in report.items()
    }
    assert all(0 <= r.lower_percentage <= r.upper_percentage <= 100 for r in intervals)
    bands = segments.learned_bands(spark, odd, f"{tmp_path}/rules").collect()
    rules = spark.read.parquet(f"{tmp_path}/rules")
    assert rules.dtypes == spark.read.parquet(f"{odd}/band_rules.parquet").dtypes
    assert rules.where("not is_fallback and label != 'Not employed'").count() == len(bands)
    known = segments.merge_spellings(spark, odd, f"{tmp_path}/merged").collect()
    left = spark.read.parquet(f"{tmp_path}/merged")
    assert left.count() == loans.drop_duplicates(spark, odd).count()
    assert {r[0] for r in left.select("NAME_CONTRACT_TYPE").distinct().collect()} - {None} == {
        r.preferred for r in known if r.column_name == "NAME_CONTRACT_TYPE"
    }
    linked = segments.linked_applications(spark, odd).collect()
    assert linked and all(r.row_count >= 2 and r.ids == sorted(set(r.ids)) for r in linked)
    assert segments.risky_combinations(spark, odd).count() > 0
