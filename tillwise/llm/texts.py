"""Running Python functions over text columns, and splitting text into word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Rows handed back to Spark at a time: bounds what a worker holds besides its input batch.
ROWS = 1000


def add_columns(
    df: DataFrame, column: str, added: str, prepare: Callable[[], Callable], keep: list[str] | None = None, binary: bool = False
) -> DataFrame:
    """`keep`'s columns (default: all) and those that a function makes from each value of `column`.

    `added` lists the new columns as "name type, ..."; they replace columns of the
    same name. `prepare` runs once per task and returns the function, which gets a
    text (bytes if `binary`; empty for NULL) and returns a tuple of new values.
    """
    new = T.StructType.fromDDL(added)
    names = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    types = [to_arrow_type(f.dataType) for f in new]
    rows = df.select(*names, df[column].alias("_given"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make, empty = prepare(), b"" if binary else ""
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                given = batch.column(len(names))
                given = given.cast(pa.large_binary()) if binary else given
                made = [make(x.as_py() or empty) for x in given]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*made), types)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*names, *new.names])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:-1], *new.fields]))


def shingles(text: bytes, width: int) -> list[bytes]:
    """Runs of `width` words joined by one space; shorter texts give one run, empty ones none.

    Words are split at the six ASCII blanks, which is what bytes.split() does.
    """
    words = text.split()
    if len(words) <= width:
        return [b" ".join(words)] if words else []
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *[end + 1 for end in ends]]
    return [joined[a:b] for a, b in zip(starts, ends[width - 1 :])]
