"""What the corpus jobs share: reading tables, storing intermediate results, splitting words.

A word is a run of digits, letters a to z and characters beyond ASCII, after
A to Z are lower-cased; every other character separates words.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import ensure_checkpoint_dir


def _as_word_byte(b: int) -> int:
    if b >= 0x80 or chr(b).isdigit() or "a" <= chr(b) <= "z":
        return b
    return b + 32 if "A" <= chr(b) <= "Z" else 0x20


WORD_BYTES = bytes(_as_word_byte(b) for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes; a missing text has none."""
    return (text or "").encode().translate(WORD_BYTES).split()


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder not used before, in the session's shared checkpoint folder."""
    shared = ensure_checkpoint_dir(spark, "")
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"


#: Lets Spark drop rows that a join won't match by a Bloom filter before they are shuffled, at any size.
EARLY_FILTER = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": str(1 << 30),
}


#: Sends fewer rows to Python at once than Spark does, as whole texts are long: both sides hold what is sent.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def stored(df: DataFrame, name: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Write a result to shared storage and read it back, so that later stages don't recompute it.

    The copy outlives lost executors, unlike a cached one.  ``settings`` of the
    session hold while the result is made.
    """
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    before = {key: spark.conf.get(key) for key in settings or {}}
    try:
        for key, value in (settings or {}).items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, function: Callable[[dict[str, list]], dict[str, list]], schema: str,
             rows: int = 500) -> DataFrame:
    """Apply ``function`` to slices of ``rows`` rows, given and returned as lists by column name.

    Small slices bound the memory that the words of long texts take.
    """
    types = pa_schema(df.sparkSession, schema)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for at in range(0, batch.num_rows, rows):
                made = function(batch.slice(at, rows).to_pydict())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[f.name], f.type) for f in types], schema=types)

    return df.mapInArrow(batches, schema)


def pa_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))
