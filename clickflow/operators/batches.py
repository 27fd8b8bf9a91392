"""Running a user function over record batches of a table scan."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame

DEFAULT_BATCH_ROWS = 10_000


def map_batches(df: DataFrame, fn: Callable, schema, where: Column | None = None,
                limit: int | None = None, batch_rows: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """Apply ``fn`` to Arrow record batches of at most ``batch_rows`` rows.

    The filter and the column selection reach the scan; ``limit`` (exact;
    only ``None`` means none) is applied before the batches are formed.
    ``fn`` takes one ``pyarrow.RecordBatch`` and returns a ``RecordBatch``
    (or ``None``) matching ``schema``; it runs on the executors.
    """
    if where is not None:
        df = df.where(where)
    if limit is not None:
        df = df.limit(int(limit))

    def run(batches: Iterator) -> Iterator:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_rows):
                out = fn(batch.slice(start, batch_rows))
                if out is not None and out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)


def batch_summary(batch):
    """One row per batch: its rows, labelled rows and clicks."""
    import pyarrow as pa
    import pyarrow.compute as pc

    label = batch.column(batch.schema.names.index("label"))
    clicks = pc.sum(pc.equal(label, 1)).as_py() or 0
    return pa.RecordBatch.from_pydict(
        {"batch_rows": [batch.num_rows], "labelled": [batch.num_rows - label.null_count],
         "clicks": [clicks]},
        schema=pa.schema([("batch_rows", pa.int64()), ("labelled", pa.int64()),
                          ("clicks", pa.int64())]))
