"""Run this package's array code in the executors' Python workers."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fragledger.files import HadoopDirectory
from fragledger.llm.arrays import iter_chunks
from fragledger.llm.frames import with_struct_fields
from fragledger.workspace import make_scratch_path

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int,
    chunk_rows: int | None = None,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of ``input_col``."""
    ship_package(df.sparkSession)
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes, chunk_rows):
                columns = map(
                    pa.array, compute(chunk), (field.type for field in arrow_type)
                )
                yield pa.StructArray.from_arrays(list(columns), fields=list(arrow_type))

    return with_struct_fields(df, compute_udf(input_col), spark_type.names)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per SparkContext.

    A package loaded from an archive is skipped because it has already been distributed.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = HadoopDirectory(spark, make_scratch_path(spark, "code"))
    filename = f"{uuid.uuid4().hex}.zip"
    folder.create(filename, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.path(filename))
    _shipped_contexts.add(spark.sparkContext)
