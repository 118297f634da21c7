"""Apply a broadcast model to every text in a DataFrame without a shuffle."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesprep.llm.arrays import chunk_slices
from salesprep.llm.columns import text_of, with_struct_fields
from salesprep.llm.memory import iter_with_memory_release
from salesprep.shipping import distribute_library


def sanitize_utf8(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(text_of(column))


def annotate(
    docs: DataFrame,
    model: object,
    predict: Callable[..., Sequence],
    schema: str,
    text_column: Column | str,
    *extra_columns: Column,
) -> DataFrame:
    """Add the ``schema`` columns by calling ``predict(model, texts, *extra_columns)`` per chunk.

    ``predict`` takes Arrow arrays and returns one array or list per output column. The new columns
    replace any of the same name; all others pass through without being serialized to Python.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct))

    @arrow_udf(struct)
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_with_memory_release(batches):
            for row_slice in chunk_slices(batch.field(0)):
                results = predict(broadcast_model.value, *batch[row_slice].flatten())
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    inputs = (
        column.alias(f"input{n}")
        for n, column in enumerate([sanitize_utf8(text_column), *extra_columns])
    )
    return with_struct_fields(docs, annotate_udf(F.struct(*inputs)), struct.names)
