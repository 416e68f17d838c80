"""Partitions are replaced at once: readers see all old or all new ones."""

import pytest

from quantlake.sources import snapshots, versions

SCHEMA = "coin string, year int, price double"


def rows_of(spark, root):
    return sorted(tuple(r) for r in snapshots.read_partitions(spark, root, spark.createDataFrame([], SCHEMA).schema, ["coin", "year"]).collect())


def test_a_write_counts_as_a_whole_or_not_at_all(spark, workdir, monkeypatch):
    put = lambda *rows: snapshots.replace_partitions(spark.createDataFrame(rows, SCHEMA), workdir, ["coin", "year"])
    assert rows_of(spark, workdir) == []
    first = [("A/B", 2020, 1.0), ("AAA", 2020, 1.0), ("AAA", 2021, 1.0)]
    put(*first)
    reader = snapshots.read_partitions(spark, workdir, spark.createDataFrame([], SCHEMA).schema, ["coin", "year"])
    with monkeypatch.context() as crash:
        crash.setattr(versions, "finish_version", lambda *_: (_ for _ in ()).throw(OSError("made up: the job dies here")))
        with pytest.raises(OSError):
            put(("AAA", 2020, 5.0))
    assert rows_of(spark, workdir) == first
    put(("AAA", 2020, 2.0), ("AAA", 2020, 3.0))
    assert rows_of(spark, workdir) == [first[0], ("AAA", 2020, 2.0), ("AAA", 2020, 3.0), first[2]]
    assert sorted(tuple(r) for r in reader.collect()) == first
