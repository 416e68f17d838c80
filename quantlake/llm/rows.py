"""Running Python over Arrow batches of selected columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quantlake.session import ship_package


def map_batches(df: DataFrame, work: Callable[[dict[str, list]], dict[str, list]], schema: str) -> DataFrame:
    """Apply ``work`` to each Arrow batch of ``df``, given and returning lists by column.

    Spark bounds a batch by rows and bytes, so a task never holds more than one batch.
    """
    ship_package(df.sparkSession)
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(work(batch.to_pydict()), schema=target)

    return df.mapInArrow(run, schema)


def rewrite_column(df: DataFrame, column: str, work: Callable[..., list], *inputs: str) -> DataFrame:
    """``df`` with ``column`` replaced by what ``work`` makes of each batch of the ``inputs``."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            values = pa.array(work(*(batch.column(batch.schema.get_field_index(i)).to_pylist() for i in inputs)), batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), values)

    return df.mapInArrow(run, df.schema)


def filter_by_text(df: DataFrame, keep: Callable[[list[str | None]], Sequence[bool]]) -> DataFrame:
    """The rows of ``df`` for which ``keep``, given each batch of texts, is true."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            yield batch.filter(pa.array(keep(texts), pa.bool_()))

    return df.mapInArrow(run, df.schema)
