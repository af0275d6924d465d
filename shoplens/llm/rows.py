"""Rows made from documents with numpy or plain Python inside the tasks, and tables saved between steps."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.operators.ranking import require_checkpoint_dir

TYPES = {
    "int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
}
#: Characters of text after which a task hands on its rows.
BLOCK_CHARS = 1 << 20


def text_rows(
    docs: DataFrame, key: str, text: str, fields: dict[str, str], make: Callable[[str], Sequence[Sequence]]
) -> DataFrame:
    """Rows (key, *fields): ``make`` gives each text's rows as one sequence per field.

    ``fields`` maps names to one of ``TYPES``.  A null text counts as empty.  Keys of any type pass through unchanged.
    """
    docs = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    made = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in fields.items()))
    schema = StructType([docs.schema["key"], *made])
    types = [TYPES[kind] for kind in fields.values()]

    def merged(keys: pa.Array, found: list[tuple[int, Sequence[Sequence]]]) -> pa.RecordBatch:
        places = np.repeat([i for i, _ in found], [len(parts[0]) for _, parts in found]).astype(np.int64)
        columns = [
            pa.concat_arrays([pa.array(parts[n], kind) for _, parts in found]) for n, kind in enumerate(types)
        ]
        return pa.RecordBatch.from_arrays([keys.take(pa.array(places)), *columns], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for i, value in enumerate(batch.column(1)):
                value = value.as_py()
                found.append((i, make(value)))
                size += len(value)
                if size > BLOCK_CHARS:
                    yield merged(batch.column(0), found)
                    found, size = [], 0
            if found:
                yield merged(batch.column(0), found)

    return docs.mapInArrow(run, schema)


def saved(table: DataFrame) -> DataFrame:
    """The table, computed once and read from Parquet in the session's checkpoint folder.

    It takes much less room there than a checkpoint, which keeps rows uncompressed.
    """
    require_checkpoint_dir(table)
    spark = table.sparkSession
    folder = f"{spark.sparkContext.getCheckpointDir()}/saved-{uuid.uuid4().hex}"
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
