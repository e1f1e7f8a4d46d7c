"""Add columns computed from a text column in Arrow batches, keeping every other column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Text handed to one call, in bytes; what a call returns is in proportion to it.
PIECE_BYTES = 4 << 20


def pieces(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most PIECE_BYTES of text, or a single row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    begin = held = 0
    for row, size in enumerate(sizes):
        if row > begin and held + size > PIECE_BYTES:
            yield batch.slice(begin, row - begin)
            begin, held = row, 0
        held += int(size)
    if batch.num_rows > begin:
        yield batch.slice(begin)


def add_text_columns(
    rows: DataFrame, text: str, added: str, compute: Callable[[], Callable[[pa.Array], list[pa.Array]]]
) -> DataFrame:
    """Append the columns `added` (a DDL string) to `rows`.

    `compute` is called once per task and returns the function from a piece of the text column to
    the new columns. Columns of `rows` that have a new column's name are replaced.
    """
    new = StructType.fromDDL(added)
    kept = rows.drop(*[name for name in new.names if name.lower() != text.lower()])
    source = next(name for name in kept.columns if name.lower() == text.lower())
    if replaced := [name for name in new.names if name.lower() == text.lower()]:
        raise ValueError(f"the text column {text} can't be one of the added columns {replaced}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        for batch in batches:
            for piece in pieces(batch, source):
                columns = function(piece.column(source))
                yield pa.RecordBatch.from_arrays(piece.columns + columns, names=piece.schema.names + new.names)

    return kept.mapInArrow(run, StructType(kept.schema.fields + new.fields))
