"""Learned buy/sell recommendations on made-up prices and on the sample tables."""

import math

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from quantlake.operators.feed import subscribed_ticks, subscription_grid
from quantlake.operators.recommend import FEATURES, recommend, train_recommender, with_features
from quantlake.plans import streams, ticks
from tests.builders import records, subscriptions


def made_up(spark, closes):
    grid = subscription_grid(subscriptions(spark, [("p", ["A/B"], True)]))
    return subscribed_ticks(records(spark, [("p_AB", i, i, {"symbol": "A/B", "close": c}) for i, c in enumerate(closes)]), grid)


def test_features_know_neither_blocks_nor_the_future(spark):
    closes = [100 + (i * 37) % 11 for i in range(90)] + [1e300, 0, -5, -5]
    features = lambda values, **options: [tuple(r) for r in with_features(made_up(spark, values), **options).orderBy("offset").select(*FEATURES).collect()]
    whole = features(closes)
    assert features(closes, block_ticks=25) == whole and features(closes[:50]) == whole[:50]
    assert all(math.isfinite(v) for row in whole for v in row)


def test_each_window_takes_few_steps_a_tick(spark):
    # A frame that ends with its block is read to the end again for every tick.
    plan = with_features(made_up(spark, [1, 2]))._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "next_step" in plan and "unboundedfollowing" not in plan


def test_learns_a_pattern(spark, workdir):
    zigzag = made_up(spark, [100 + i % 2 for i in range(200)])
    assert train_recommender(zigzag, f"{workdir}/model")
    rated = recommend(zigzag, LogisticRegressionModel.load(f"{workdir}/model")).where("offset > 20").collect()
    assert {(r.close, r.recommendation) for r in rated} == {(100.0, "B"), (101.0, "S")}


def test_without_changes_every_chance_is_even(spark, workdir):
    flat = made_up(spark, [5, 5, 5])
    assert not train_recommender(flat, f"{workdir}/model")
    assert {(r.up_probability, r.recommendation) for r in recommend(flat, None).collect()} == {(0.5, "S")}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_live_ticks_are_rated_no_worse_than_by_chance(spark, data_root, folder):
    rated = streams.live_recommendations(spark, f"{data_root}/{folder}").toPandas()
    live = with_features(ticks.ticks(spark, f"{data_root}/{folder}").where(F.col("ts") >= F.lit("2024-03-11T06:00:00Z").cast("timestamp")))
    known = live.select("topic", "partition", "offset", "next_step").toPandas()
    assert len(rated) == len(known) and rated["up_probability"].between(0, 1).all()
    both = rated.drop_duplicates(["topic", "partition", "offset"]).merge(known.dropna(), on=["topic", "partition", "offset"])
    right = both["up_probability"].where(both["next_step"] > 0, 1 - both["up_probability"])
    assert -right.map(math.log).mean() < (0.70 if len(both) >= 1000 else 1)
