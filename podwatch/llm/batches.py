"""Run NumPy or plain Python code over Arrow batches of a DataFrame, in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from .._shipping import ship_by_value

ship_by_value(__name__)

PIECE_BYTES = 4 << 20


def pieces(batch: pa.RecordBatch, column: int, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that one column holds about ``limit`` bytes in each piece (one row at least)."""
    if not batch.num_rows:
        return
    lengths = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    ends = np.cumsum([0, *np.diff(np.frombuffer(lengths.buffers()[1], np.int64, len(lengths) + 1, lengths.offset * 8))])
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(df: DataFrame, column: str, added: str, compute: Callable[[list], list],
                keep: list[str] | None = None) -> DataFrame:
    """Append the columns that ``compute`` derives from the values of ``column``.

    ``added`` is a schema in DDL form; columns of ``df`` with those names are
    replaced. ``compute`` takes the values of one piece and returns one list or
    array for each added column. The columns in ``keep`` (all, unless given) pass
    through unchanged.
    """
    new = StructType.fromDDL(added)
    taken = {n.lower() for n in new.names}
    kept = [c for c in (keep if keep is not None else df.columns) if c.lower() not in taken]
    value = "value"
    while value in map(str.lower, df.columns):
        value += "_"
    source = df.select(*kept, df[column].cast("string").alias(value))
    at = [c.lower() for c in kept].index(column.lower()) if column in kept else len(kept)
    if at < len(kept) and dict(df.dtypes)[column] == "string":
        source = source.drop(value)  # the column itself is read and passed on
    else:
        at = len(kept)
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    arrow_types = _arrow_types(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, at):
                found = compute(piece.column(at).to_pylist())
                arrays = [pa.array(x, t) for x, t in zip(found, arrow_types)]
                yield pa.RecordBatch.from_arrays(piece.columns[:len(kept)] + arrays, names=schema.names)

    return source.mapInArrow(run, schema)


def _arrow_types(schema: StructType) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type
    return [to_arrow_type(f.dataType) for f in schema.fields]
