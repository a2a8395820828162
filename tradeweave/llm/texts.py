"""Per-text work in Arrow batches, without name clashes and without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

#: Bytes of text handed to a worker function at a time (a longer text goes alone).
SLICE_BYTES = 4 << 20
#: Longer words are not remembered from one slice to the next. Text without spaces is
#: full of them, and they rarely come again.
LONGEST_REMEMBERED = 64


def slices(batch: pa.RecordBatch, column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch so that each part's texts hold about ``most`` bytes."""
    start, total = 0, 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(column), 0).to_pylist()):
        if i > start and total + size > most:
            yield batch.slice(start, i - start), column.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(column):
        yield batch.slice(start), column.slice(start)


def forget_long(known: dict, words: Iterable) -> None:
    """Drop the long ones of newly learnt words, so that what a worker remembers stays small."""
    for word in words:
        if len(word) > LONGEST_REMEMBERED:
            known.pop(word, None)


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null is an empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def as_strings(column: pa.Array) -> list[str]:
    """Each text; a null is an empty text."""
    return [t or "" for t in column.to_pylist()]


def map_texts(
    rows: DataFrame,
    text: str,
    work: Callable[[pa.Array], Sequence],
    fields: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Compute columns from each row's text.

    ``work`` takes an Arrow array of texts (nulls included) and returns one
    sequence per field of ``fields`` (a DDL string). The result has two struct
    columns: ``row`` with the columns named in ``keep`` (all by default), and
    ``found`` with the computed ones, so that no column name can clash.
    """
    keep = list(rows.columns if keep is None else keep)
    wanted = list(dict.fromkeys([*keep, text]))
    found = _parse_datatype_string(fields)
    kept = StructType([StructField(c, rows.schema[c].dataType) for c in keep])
    schema = StructType([StructField("row", kept), StructField("found", found)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in found]
        for batch in batches:
            for part, column in slices(batch, batch.column(wanted.index(text))):
                made = [v if isinstance(v, pa.Array) else pa.array(v, type=t) for v, t in zip(work(column), types)]
                row = pa.StructArray.from_arrays([part.column(wanted.index(c)) for c in keep], names=keep)
                yield pa.RecordBatch.from_arrays([row, pa.StructArray.from_arrays(made, names=found.names)], names=["row", "found"])

    return rows.select(*(F.col(f"`{c}`") for c in wanted)).mapInArrow(run, schema)


__all__ = ["SLICE_BYTES", "as_bytes", "as_strings", "forget_long", "map_texts", "slices"]
