"""Helpers for running Python functions on executors over size-bounded Arrow slices."""

from __future__ import annotations

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from tidetable.filesystem import Folder
from tidetable.llm.lookups import unique_column_name
from tidetable.scratch import scratch_path

SLICE_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-sources.zip"
_SHIP_LIBRARY_LOCK = Lock()


def add_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` with an Arrow UDF, replacing any with the same names.

    ``compute`` receives a slice of ``input_col`` and returns one sequence of values per new
    column. Each slice is at most ``slice_bytes`` unless it is a single row, and its memory is
    released before the next slice is processed. All other columns stay in the JVM.
    """
    ship_library(df.sparkSession)
    udf_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(udf_type))

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _split_by_size(batch, slice_bytes):
                columns = zip(compute(chunk), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
                _release_memory()

    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter on its result.
    compute_udf = arrow_udf(compute_slices, udf_type).asNondeterministic()
    tmp_col = unique_column_name(df, "computed")
    udf_df = df.withColumn(tmp_col, compute_udf(input_col))
    return udf_df.withColumns(
        {name: col(tmp_col)[name] for name in udf_type.names}
    ).drop(tmp_col)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform``, bounding input and output batch sizes."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in _split_by_size(batch)
            for row in chunk.to_pylist()
        )
        buffer, buffered_bytes = [], 0
        for row in transform(rows):
            buffer.append(row)
            buffered_bytes += sum(map(sys.getsizeof, row.values()))
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors so they can import it.

    Does nothing if the package was already added, or was imported from an archive that the
    executors already have.
    """
    sc = spark.sparkContext
    with _SHIP_LIBRARY_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        folder = Folder(spark, scratch_path(spark, "library"))
        folder.publish(_ARCHIVE_NAME, zip_buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")


def _split_by_size[Values: (pa.Array, pa.RecordBatch)](
    values: Values, max_bytes: int = SLICE_BYTES
) -> Iterator[Values]:
    if len(values) <= 1 or values.nbytes <= max_bytes:
        yield values
    else:
        yield from _split_by_size(values[: len(values) // 2], max_bytes)
        yield from _split_by_size(values[len(values) // 2 :], max_bytes)


def _release_memory() -> None:
    """Return freed memory to the operating system.

    The Arrow and glibc allocators both retain freed memory. Spark reuses its Python workers, so
    the executor would otherwise hold both allocators' peak usage through all later stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))
