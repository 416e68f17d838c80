"""Lake scan and ticker-feed jobs against their reference SQL."""

import os

import pytest

from quantlake.plans import lake, lake_sql, streams, streams_sql
from tests.compare import check_against_sql

CASES = {
    "scan_coin_year": (lake.scan_coin_year, lake_sql.SCAN_COIN_YEAR_SQL),
    "ingest_tick_feed": (streams.ingest_tick_feed, streams_sql.INGEST_TICK_FEED_SQL),
    "repair_candle_lake": (lake.repair_candle_lake, lake_sql.REPAIR_CANDLE_LAKE_SQL),
    "publish_ticks": (streams.publish_ticks, streams_sql.PUBLISH_TICKS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, query = CASES[name]
    data_dir = os.path.join(data_root, folder)
    check_against_sql(job(spark, data_dir), data_dir, query)
