"""Run vectorised NumPy and Arrow code inside Spark tasks with bounded memory."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm.ragged import Ragged, lengths_to_offsets
from tillstar.sources import files
from tillstar.sources.scratch import ScratchDir

Columns = Sequence[pa.Array | np.ndarray | list]

# Vectorised code needs about 40 bytes of working memory per byte of text.
SLICE_BYTES = 2 << 20
_SUM_SEGMENT_SIZE = 1024
_SHIP_LIBRARY_LOCK = threading.Lock()


def slices(array: pa.Array) -> Iterator[slice]:
    """Split a string or binary array at row boundaries into slices of about ``SLICE_BYTES``."""
    return slice_by_size(pc.binary_length(array).fill_null(0).to_numpy(), SLICE_BYTES)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into slices whose ``sizes``, excluding the last row, sum below ``target_size``."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in ``schema`` order."""
    ship_library()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(run, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Map batch slices to columns of ``schema``, with a few MB of column ``by`` per slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from (func(batch[part]) for part in slices(batch[by]))

    return map_batches(df, run, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that computes one value per text, a few megabytes at a time."""
    ship_library()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (func(texts[part]) for part in slices(texts))

    # Marked nondeterministic only so the optimiser does not rerun it for a filter on its result.
    return F.arrow_udf(run, return_type).asNondeterministic()


def sum_over_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Sum the length-``size`` vectors that ``func`` returns per partition. Empty input gives zeros.

    The vectors are split into segments that are summed in parallel; only the total is collected.
    """
    offsets = np.append(np.arange(0, size, _SUM_SEGMENT_SIZE), size)

    def compute_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield offsets[:-1], Ragged(func(batches).astype(np.float64), offsets).to_bytes()

    def sum_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = {}
        for batch in batches:
            vectors = Ragged.from_bytes(batch["segment"], np.float64).rows()
            for start, vector in zip(batch["start"].to_pylist(), vectors):
                totals[start] = totals.get(start, 0) + vector
        yield list(totals), [total.tobytes() for total in totals.values()]

    schema = "start long, segment binary"
    sums = map_batches(
        map_batches(df, compute_segments, schema).repartition("start"),
        sum_segments,
        schema,
    )
    total = np.zeros(size)
    for start, segment in sums.collect():
        total[start : start + _SUM_SEGMENT_SIZE] = np.frombuffer(segment)
    return total


def ship_library() -> None:
    """Distribute this package to the executors so that their Python workers can import it."""
    with _SHIP_LIBRARY_LOCK:
        _ship_once(SparkSession.active().sparkContext)


@cache
def _ship_once(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    spark = SparkSession.active()
    path = f"{ScratchDir(spark, 'library').path}/tillstar-tasks.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    context.addPyFile(file_system.makeQualified(hadoop_path).toUri().toString())
