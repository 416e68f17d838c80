"""Arbitrage between providers: a market that sells for more at one than it costs at another.

Each quote is compared with every other provider's latest one of the same market, if that is
recent. Time is cut into chunks as long as the greatest age, and quotes are copied into the
next chunk, so two neighbouring chunks of a market are all that a comparison ever needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlake.functions.ticker import is_number, is_string, with_parsed_json
from quantlake.operators.feed import sized_broadcast, subscribe

QUOTE_FIELDS = {"ask": "ask", "bid": "bid", "ask_volume": "askVolume", "bid_volume": "bidVolume"}


def market_quotes(records: DataFrame, grid: DataFrame) -> DataFrame:
    """Bid and ask of every message about a market that its topic carries and the provider
    subscribes to. Fields that aren't JSON numbers are NULL."""
    parsed = with_parsed_json(subscribe(records, grid), "value").where("_is_obj and _v is not null")
    field = lambda name: F.try_variant_get("_v", f"$.{name}", "variant")
    number = lambda name: F.when(is_number(field(name)), F.try_variant_get("_v", f"$.{name}", "double"))
    quotes = parsed.where(is_string(field("symbol"))).select(
        "provider", "topic", "partition", "offset", F.col("timestamp").alias("ts"),
        F.try_variant_get("_v", "$.symbol", "string").alias("symbol"), *(number(name).alias(column) for column, name in QUOTE_FIELDS.items()),
    )
    return quotes.join(sized_broadcast(grid.select("provider", "symbol", "topic").distinct(), bound_by=grid), ["provider", "symbol", "topic"])


def _trade(buy_provider: Column, ask: Column, ask_volume: Column, sell_provider: Column, bid: Column, bid_volume: Column, fee: float) -> Column:
    """Buying at one provider's ask and selling at the other's bid."""
    profit = 100 * (F.try_divide(bid * (1 - fee), F.when(ask > 0, ask * (1 + fee))) - 1)
    quantity = F.when(ask_volume.isNotNull() & bid_volume.isNotNull(), F.least(ask_volume, bid_volume))
    return F.struct(
        buy_provider.alias("buy_provider"), sell_provider.alias("sell_provider"), ask.alias("ask"), bid.alias("bid"), quantity.alias("quantity"), profit.alias("profit_pct")
    )


def arbitrage_opportunities(quotes: DataFrame, grid: DataFrame, fee: float = 0.0005, max_age_seconds: int = 60) -> DataFrame:
    """One row per quote, other provider and direction that makes a profit after a ``fee``
    per trade, against the other provider's latest quote of at most ``max_age_seconds``."""
    width = max_age_seconds * 1_000_000
    chunk = F.floor(F.unix_micros("ts") / F.lit(width)).cast("long")
    values = ["ts", *QUOTE_FIELDS]
    others = sized_broadcast(grid.select("symbol", F.col("provider").alias("other_provider")).distinct(), bound_by=grid)
    probes = quotes.join(others, "symbol").where("other_provider <> provider").withColumn("chunk", chunk).withColumn("quote", F.lit(None).cast("struct<ts:timestamp,ask:double,bid:double,ask_volume:double,bid_volume:double>"))
    known = quotes.withColumn("other_provider", F.col("provider")).withColumn("chunk", F.explode(F.array(chunk, chunk + 1))).withColumn("quote", F.struct(*values))
    order = Window.partitionBy("symbol", "other_provider", "chunk").orderBy("ts", "provider", "partition", "offset", "topic").rowsBetween(Window.unboundedPreceding, 0)
    pairs = (
        probes.unionByName(known)
        .withColumn("latest", F.last("quote", ignorenulls=True).over(order))
        .where((F.col("other_provider") != F.col("provider")) & (F.unix_micros("ts") - F.unix_micros("latest.ts") <= width))
    )
    own = lambda side: [F.col("provider"), F.col(side), F.col(f"{side}_volume")]
    other = lambda side: [F.col("other_provider"), F.col(f"latest.{side}"), F.col(f"latest.{side}_volume")]
    trades = F.array(_trade(*own("ask"), *other("bid"), fee), _trade(*other("ask"), *own("bid"), fee))
    return pairs.select("symbol", "topic", "partition", "offset", "ts", F.inline(trades)).where("profit_pct > 0").select(
        "symbol", "topic", "partition", "offset", "ts", "buy_provider", "sell_provider", "ask", "bid", "quantity", "profit_pct"
    )


def arbitrage_alerts(opportunities: DataFrame, quiet_seconds: int = 60) -> DataFrame:
    """One row per spell of opportunities to buy a market at one provider and sell it at
    another. A spell ends when none comes for ``quiet_seconds``; one that still goes on is
    shown as far as it is known."""
    # Sessions that only touch are merged, so each lasts a microsecond less.
    spell = F.session_window("ts", f"{quiet_seconds * 1_000_000 - 1} microseconds")
    return opportunities.groupBy("symbol", "buy_provider", "sell_provider", spell).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("opportunities"), F.max("profit_pct").alias("best_profit_pct")
    ).drop("session_window")


def arbitrage_backtest(alerts: DataFrame, quotes: DataFrame, delay_seconds: int = 5, fee: float = 0.0005, max_age_seconds: int = 60) -> DataFrame:
    """What acting once on every alert would have earned, per market and pair of providers.

    Orders arrive ``delay_seconds`` after the alert starts and trade what both providers' latest
    quotes then offer. An attempt fails if a price or volume is missing or not above 0. An alert
    starts with quotes of at most ``max_age_seconds``, so the latest ones are never much older,
    and two neighbouring chunks of time hold them.
    """
    width = (delay_seconds + max_age_seconds) * 1_000_000
    chunk = lambda ts: F.floor(F.unix_micros(ts) / F.lit(width)).cast("long")
    key = ["symbol", "buy_provider", "sell_provider", "at"]
    at = F.timestamp_micros(F.unix_micros("start_ts") + delay_seconds * 1_000_000)
    attempts = alerts.select("symbol", "buy_provider", "sell_provider", at.alias("at"))
    needed = attempts.select("*", F.explode(F.array("buy_provider", "sell_provider")).alias("provider")).select(
        "*", F.explode(F.array(chunk("at") - 1, chunk("at"))).alias("chunk")
    )
    offered = needed.join(quotes.withColumn("chunk", chunk("ts")), ["symbol", "provider", "chunk"]).where("ts <= at")
    latest = lambda side, values: F.max_by(F.struct(*values), F.when(F.col("provider") == F.col(side), F.struct("ts", "partition", "offset"))).alias(side[:-9])
    trades = attempts.join(
        offered.groupBy(*key).agg(latest("buy_provider", ["ask", "ask_volume"]), latest("sell_provider", ["bid", "bid_volume"])), key, "left"
    )
    quantity = F.least("buy.ask_volume", "sell.bid_volume")
    cost = quantity * F.col("buy.ask") * (1 + fee)
    done = F.coalesce(F.expr("buy.ask > 0 and buy.ask_volume > 0 and sell.bid > 0 and sell.bid_volume > 0"), F.lit(False))
    trades = trades.select(*key, done.alias("done"), cost.alias("cost"), (quantity * F.col("sell.bid") * (1 - fee) - cost).alias("profit"))
    total = lambda c: F.coalesce(F.sum(F.when(F.col("done"), F.col(c))), F.lit(0.0))
    return trades.groupBy("symbol", "buy_provider", "sell_provider").agg(
        F.count("*").alias("alerts"), F.count_if("done").alias("trades"), F.count_if(F.col("done") & (F.col("profit") < 0)).alias("losses"),
        total("cost").alias("turnover"), total("profit").alias("profit"),
    )
