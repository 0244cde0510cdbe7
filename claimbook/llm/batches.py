"""Helpers for running Python functions on executors over size-limited Arrow batches."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from claimbook.llm.corpus import sanitized_text

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROWS_PER_BATCH = 20_000


def map_text(func: Callable[[str], object], result_type: str) -> Column:
    """Apply ``func`` to each row's sanitized text. For struct results, ``func`` returns a tuple."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    _limit_arrow_batch_size(SparkSession.active())
    return apply(sanitized_text())


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and flatten the results into a DataFrame."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def apply(batches: Batches) -> Batches:
        output_rows = (
            result
            for batch in batches
            for row in zip(*batch.columns, strict=True)
            for result in func(*(value.as_py() for value in row))
        )
        while chunk := list(itertools.islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_slices(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, in slices of at most 1 MiB of ``text`` plus one row."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: func(_iter_text_slices(batches)), schema)


def find_equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the start and exclusive end index of each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return itertools.pairwise(
        [0, *boundaries.tolist(), len(values)] if len(values) else []
    )


def _iter_text_slices(batches: Batches) -> Batches:
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for start, end in find_equal_runs(
            (np.cumsum(lengths) - lengths) // _SLICE_BYTES
        ):
            yield batch.slice(start, end - start)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower Spark's 64 MiB Arrow batch limit to save off-heap memory, unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))
