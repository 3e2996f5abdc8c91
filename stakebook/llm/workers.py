"""Helpers for processing texts in Python on the executors, in Arrow blocks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from stakebook.llm.tables import or_empty
from stakebook.sources import files
from stakebook.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parent.parent
_ROW_OVERHEAD_BYTES = 32


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so that it need not be installed on them."""
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    path = f"{new_scratch_path(spark)}.zip"
    files.write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def apply_text_udf(
    func: Callable[..., Any], return_type: pa.DataType, *texts: Column | str
) -> Column:
    """Apply ``func`` to each row's texts in an Arrow UDF, passing nulls as empty strings."""
    ship_library(SparkSession.active())

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(text.as_py() for text in row)) for row in zip(*columns)],
            return_type,
        )

    return arrow_udf(apply_to_batch, from_arrow_type(return_type))(
        *map(or_empty, texts)
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each block at the ``text`` that reaches ``block_bytes``."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES,
            dtype=np.int64,
        )
        while len(batch):
            num_rows = min(int(np.searchsorted(ends, remaining_bytes)) + 1, len(batch))
            pending.append(batch[:num_rows])
            remaining_bytes -= ends[num_rows - 1]
            batch = batch[num_rows:]
            ends = ends[num_rows:] - ends[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], block_bytes
    if pending:
        yield pa.concat_batches(pending)
