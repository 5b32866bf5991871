"""Running a Python function over the texts of documents, in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Texts that one call of the function gets; keeps a worker's memory small.
ROWS_AT_ONCE = 256


def nested(docs: DataFrame) -> DataFrame:
    """The rows of docs as one struct column `row`, so that no added column can clash with theirs."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))


def annotate(rows: DataFrame, text_col: str, fields: str,
             make: Callable[[], Callable[[list[bytes], list[dict] | None], list]]) -> DataFrame:
    """Add a struct column `found` with the given fields (DDL) to rows of `nested`.

    make() is called once per task and returns the function that maps UTF-8
    texts (null: empty) to one tuple of fields each. When rows already have
    `found`, the function also gets those values and its result replaces them.
    """
    found = T.StructType.fromDDL(fields)
    schema = T.StructType([rows.schema["row"], T.StructField("found", found)])
    arrow = to_arrow_schema(schema)
    at = rows.schema["row"].dataType.fieldNames().index(text_col)
    again = "found" in rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                row = part.column(0)
                texts = [t or b"" for t in row.field(at).cast(pa.binary()).to_pylist()]
                before = part.column(1).to_pylist() if again else None
                values = pa.array(compute(texts, before), type=arrow.field(1).type)
                yield pa.RecordBatch.from_arrays([row.cast(arrow.field(0).type), values], schema=arrow)

    return rows.mapInArrow(run, schema)
