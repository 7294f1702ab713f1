"""The scorecard ranks rows it never saw, and each value falls under one of its rows."""

import numpy as np
import pytest

from ratecraft.operators.scorecard import fit_scorecard, score
from ratecraft.plans import loans, model


def points_of(card, feature, value):
    """The points of the one row of the card that a value falls under."""
    if value is None:
        return 0
    rows = card[card.feature == feature]
    if rows.value.notna().any() or (rows.lower.isna() & rows.upper.isna()).all() and isinstance(value, str):
        found = rows[rows.value == value] if (rows.value == value).any() else rows[rows.value.isna()]
    else:
        found = rows[~(rows.lower > value) & ~(rows.upper <= value)]
    assert len(found) == 1, (feature, value)
    return int(found.points.iloc[0])


def test_scorecard_ranks_applicants_held_out(spark, sf001, tmp_path):
    spec = loans.load_spec(spark, sf001)
    card = model.credit_scorecard(spark, sf001, f"{tmp_path}/scores").toPandas()
    assert set(card.feature) == set(spec.features)
    assert card[card.feature.isin(spec.numeric)].groupby("feature").size().max() <= 10
    scores = spark.read.parquet(f"{tmp_path}/scores").toPandas()
    held_out = scores[scores.SK_ID_CURR.notna() & (scores.SK_ID_CURR % 5 == 0) & scores.TARGET.isin([0, 1])]
    good, bad = (np.sort(held_out.score[held_out.TARGET == t]) for t in (0, 1))
    wins = (np.searchsorted(bad, good, "left") + np.searchsorted(bad, good, "right")).sum() / 2
    assert wins / (len(good) * len(bad)) >= 0.62


def test_scores_are_sums_of_the_card(spark):
    rows = [(v, n, int(v == "x" or n > 30)) for v in ("x", "y", "y ", "z") for n in (-5.0, 0.0, 7.5, 40.0, 41.0) for _ in range(20)]
    train = spark.createDataFrame(rows, "kind string, n double, label int")
    features = fit_scorecard(train, ["kind"], ["n"], "label")
    card = spark.createDataFrame(
        [(g.feature, g.value, g.lower, g.upper, g.points) for f in features for g in f],
        "feature string, value string, lower double, upper double, points int",
    ).toPandas()
    asked = [("x", 40.0), ("y", 7.5), ("never seen", -1e9), (None, 1e9), ("z", None), (None, None)]
    got = spark.createDataFrame(asked, "kind string, n double").select(score(features)).collect()
    assert [r[0] for r in got] == [points_of(card, "kind", v) + points_of(card, "n", n) for v, n in asked]
    assert got[0][0] < got[1][0]


@pytest.mark.parametrize("rows", [[], [("x", 1.0, 0)]])
def test_without_both_outcomes_all_points_are_zero(spark, rows):
    features = fit_scorecard(spark.createDataFrame(rows, "kind string, n double, label int"), ["kind"], ["n"], "label")
    assert {g.points for groups in features for g in groups} == {0}
