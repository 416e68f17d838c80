"""The batch commands on a small lake, and their refusal of bad arguments."""

import pytest

from quantlake.commands import run_command
from quantlake.sources.files import write_csv_per_key
from tests.builders import landed_candles


def printed(spark, text, lake=None):
    return [r.line for r in run_command(spark, text.split(), lake).orderBy("line_no").collect()]


def test_commands_print_what_the_jobs_find(spark, workdir):
    # Made-up prices; BBB moves as AAA does.
    days = [(f"2020-01-0{d}", price) for d, price in ((1, 10.0), (2, 20.0), (3, 21.0))]
    rows = [(f"landing/candles/{coin}/{coin}USDT_2020.csv", f"{day} 00:00", price * times) for coin, times in (("AAA", 1), ("BBB", 3)) for day, price in days]
    write_csv_per_key(landed_candles(spark, rows), "file_path", f"{workdir}/files")
    lake = f"{workdir}/lake"
    assert printed(spark, f"ingest {workdir}/files {lake} AAA BBB") == ["AAA 2020: 3 candles", "BBB 2020: 3 candles"]
    assert len(printed(spark, "preview AAA 2020", lake)) == 3
    assert printed(spark, f"analytics AAA 2020 --lake {lake}") == [
        "Maximum Price in the Year: 2020-01-03 with $21.0", "Minimum Price in the Year: 2020-01-01 with $10.0",
        "Maximum Daily Change: 2020-01-02 with a change of $10.0", "Highest Volatility Day: 2020-01-01 with a volatility of 0.0",
    ]
    assert printed(spark, "anomaly_detection BBB 2020 6 1d", lake) == ["Number of anomalies detected: 1"]
    assert printed(spark, "anomaly_detection BBB 2021 6 1d", lake) == printed(spark, "analytics XYZ 2020", lake) == []
    assert printed(spark, f"correlation 2020 {lake} BBB AAA XYZ") == ["Correlation between AAA and BBB: 1.0"]


@pytest.mark.parametrize("text", ["", "analytics", "analytics BTC", "analytics BTC 20x0", "anomaly_detection BTC 2020 much 1d", "anomaly_detection BTC 2020 1 2d", "correlation 2022 lake", "trade BTC"])
def test_bad_arguments_get_a_usage_message(spark, capsys, text):
    with pytest.raises(SystemExit):
        run_command(spark, text.split(), "lake")
    assert "usage: quantlake" in capsys.readouterr().err
