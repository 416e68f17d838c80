"""A learned recommendation: is a market's price more likely to rise or to fall next?"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions.time import bucket_start

FEATURES = ["change", "longer_change", "volatility", "distance"]
DIRECTION_SCHEMA = "market string, bar timestamp, close double, rise_probability double, recommendation string, later_bars long, accuracy double, base_rate double"
# Bars that the longer change and the averages look back on.
LONGER, RECENT = 6, 24


def price_bars(prices: DataFrame, bar_seconds: int = 3600) -> DataFrame:
    """Mean close per market and bar from rows with ``market``, ``ts`` and ``close``. Closes of
    0 or below are left out."""
    bar = bucket_start(F.col("ts"), bar_seconds).alias("bar")
    return prices.where("close > 0 and ts is not null").groupBy("market", bar).agg(F.avg("close").alias("close"))


def with_features(bars: DataFrame) -> DataFrame:
    """Add what is known at the end of each bar: the change from the bar before and from
    ``LONGER`` bars before, and over the last ``RECENT`` bars the deviation of the changes and
    the distance from the mean close. ``rises`` tells whether the next bar is higher and
    ``known_from`` when it came; both are NULL for a market's last bar."""
    order = Window.partitionBy("market").orderBy("bar")
    recent = order.rowsBetween(1 - RECENT, 0)
    change = lambda back: F.coalesce(F.col("close") / F.lag("close", back).over(order) - 1, F.lit(0.0))
    return bars.select("*", change(1).alias("change"), change(LONGER).alias("longer_change")).select(
        "*",
        F.stddev_pop("change").over(recent).alias("volatility"),
        (F.col("close") / F.avg("close").over(recent) - 1).alias("distance"),
        (F.lead("close").over(order) > F.col("close")).cast("double").alias("rises"),
        F.lead("bar").over(order).alias("known_from"),
    )


def price_directions(bars: DataFrame, later_share: float = 0.2) -> DataFrame:
    """For each market's last bar: the probability that the next one is higher, and ``up`` or
    ``down`` as the recommendation.

    The model behind it learns from all bars. To tell what it is worth, another one learns from
    the earlier bars alone and predicts the last ``later_share`` of the time: ``accuracy`` is
    its share of right answers in ``later_bars`` of the market, ``base_rate`` what always naming
    the more frequent direction gives. ``bars`` come from ``with_features`` and should be a
    stored table, since they are read several times. At least two bars of one market are needed;
    no bars at all give no rows.
    """
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(bars)
    known = rows.where("rises is not null")
    cut = known.agg(F.percentile_approx("known_from", 1 - later_share)).first()[0]
    if cut is None and bars.isEmpty():
        return bars.sparkSession.createDataFrame([], DIRECTION_SCHEMA)
    if cut is None:
        raise ValueError("no market has two bars to learn from")
    learner = LogisticRegression(labelCol="rises", regParam=0.001)
    later = learner.fit(known.where(F.col("known_from") <= cut)).transform(known.where(F.col("bar") >= cut))
    up = F.avg("rises")
    quality = later.groupBy("market").agg(
        F.count("*").alias("later_bars"), F.avg((F.col("prediction") == F.col("rises")).cast("double")).alias("accuracy"), F.greatest(up, 1 - up).alias("base_rate")
    )
    last = learner.fit(known).transform(rows.where("rises is null"))
    probability = vector_to_array("probability")[1]
    return last.join(quality, "market", "left").select(
        "market", "bar", "close", probability.alias("rise_probability"), F.when(probability > 0.5, "up").otherwise("down").alias("recommendation"),
        F.coalesce("later_bars", F.lit(0)).alias("later_bars"), "accuracy", "base_rate",
    )
