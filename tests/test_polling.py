"""The live producer against a made-up exchange, across a restart."""

import json

from quantlake.streaming.polling import Feed, failed_polls, poll_stream, published_records, start_producer

START = 1_700_000_000_000
FEEDS = [Feed("orbix", ("BTC/USDT", "ETH/USDT"), 5), Feed("vantex", ("BTC/USDT",), 10)]


def exchange(provider, symbols, at):
    """Prices that change every 20 seconds; every seventh poll of one exchange fails."""
    if provider == "vantex" and at // 10_000 % 7 == 0:
        raise TimeoutError("no answer")
    return {s: json.dumps({"symbol": s, "last": (at - START) // 20_000}) for s in symbols if s != "ETH/USDT" or at >= START + 60_000}


def direct(until):
    rows = []
    for feed in FEEDS:
        last = {}
        for at in range(START, until, feed.seconds * 1000):
            try:
                answer = exchange(feed.provider, feed.symbols, at)
            except TimeoutError:
                continue
            for symbol, line in answer.items():
                if last.get(symbol) != line:
                    rows.append((f"{feed.provider}_{symbol.replace('/', '')}", symbol, at, line))
                last[symbol] = line
    return sorted(rows)


def run(spark, folder, until):
    query = start_producer(poll_stream(spark, exchange, FEEDS, START, lambda: until), f"{folder}/feed", f"{folder}/checkpoint", trigger_seconds=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def test_a_restart_neither_repeats_nor_loses_a_ticker(spark, workdir):
    for until in (START + 50_000, START + 50_000, START + 300_000):
        run(spark, workdir, until)
        rows = published_records(spark, f"{workdir}/feed").collect()
        assert sorted((r.topic, r.key.decode(), round(r.poll_ts.timestamp() * 1000), r.value.decode()) for r in rows) == direct(until)
    failed = failed_polls(spark, f"{workdir}/feed").collect()
    assert len(failed) == sum(at // 10_000 % 7 == 0 for at in range(START, START + 300_000, 10_000))
    assert {r.error for r in failed} == {"TimeoutError: no answer"}
