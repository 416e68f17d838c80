"""Buy or sell, learned from past ticks: will a market's next different price be higher?"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quantlake.operators.signals import BLOCK_TICKS, KEY, with_context_blocks, with_positions

FEATURES = ["last_step", "trend", "distance"]
#: Ticks before a tick that its features look back on.
LOOK_BACK = 20


def with_features(ticks: DataFrame, block_ticks: int = BLOCK_TICKS) -> DataFrame:
    """Add what is known at each tick, free of the market's price level: the direction of the
    last change, rises less falls as a share of the recent ticks, and the distance from their
    mean in standard deviations, at most 3. ``next_step`` is the direction of the next change, if
    the same block of positions has one; only training may use it."""
    t = with_context_blocks(with_positions(ticks), block_ticks, LOOK_BACK)
    order = Window.partitionBy(*KEY, "_blk").orderBy("_g")
    recent = order.rowsBetween(1 - LOOK_BACK, 0)
    # What follows a tick is found from the block's end: a window that grows takes one step a tick.
    ahead = Window.partitionBy(*KEY, "_blk").orderBy(F.desc("_g")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.lag("close").over(order)
    t = t.withColumn("_step", F.when(F.col("close") > before, 1.0).when(F.col("close") < before, -1.0))
    distance = F.try_divide(F.col("close") - F.avg("close").over(recent), F.stddev_pop("close").over(recent))
    finite = F.when(~F.isnan(distance), F.greatest(F.lit(-3.0), F.least(F.lit(3.0), distance)))
    return t.select(
        *ticks.columns, "_ctx",
        F.coalesce(F.last("_step", ignorenulls=True).over(recent), F.lit(0.0)).alias("last_step"),
        (F.coalesce(F.sum("_step").over(recent), F.lit(0.0)) / LOOK_BACK).alias("trend"),
        F.coalesce(finite, F.lit(0.0)).alias("distance"),
        F.last("_step", ignorenulls=True).over(ahead).alias("next_step"),
    ).where(~F.col("_ctx")).drop("_ctx")


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def train_recommender(ticks: DataFrame, folder: str) -> bool:
    """Learn from ``ticks`` (a stored table: it is read several times) and save the model under
    ``folder``. False, and nothing saved, if no price ever changes."""
    known = with_features(ticks).where("next_step is not null").withColumn("rises", (F.col("next_step") > 0).cast("double"))
    if known.isEmpty():
        return False
    LogisticRegression(labelCol="rises", regParam=0.1).fit(_vectors(known)).write().overwrite().save(folder)
    return True


def recommend(ticks: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """``up_probability``, the chance that the next different close is higher, and ``B`` where it
    is above one half, else ``S``. Without a model every chance is one half."""
    if model is None:
        rated = ticks.withColumn("up_probability", F.lit(0.5))
    else:
        rated = model.transform(_vectors(with_features(ticks))).withColumn("up_probability", vector_to_array("probability")[1])
    return rated.select(*KEY, "topic", "partition", "offset", "ts", "close", "up_probability", F.when(F.col("up_probability") > 0.5, "B").otherwise("S").alias("recommendation"))
