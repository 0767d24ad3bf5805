"""Day files of any style: each is read in its own types, then brought under the bronze schema.

Ingestion scripts that store one pandas frame a day leave files that differ:
the vendor's column names or the stored ones, volumes as whole numbers or
doubles, dates in nanoseconds, legacy columns in some files only.  One Spark
scan can't declare a single schema for such a lake.  Here Spark lists and reads
the files, and tasks decode each by its own footer.  A day file holds one day of
one exchange, so it is small; a task holds one split of files at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from candlewick.schema import BAR_VALUES, BRONZE_LAKE_SCHEMA, DAY_PARTS, LEGACY_COLUMNS
from candlewick.sources.bronze import scan_bronze
from candlewick.sources.sinks import write_bronze_table

#: Rows decoded at once from a day file.
DECODED_ROWS = 65_536

_DOUBLES = BAR_VALUES + LEGACY_COLUMNS


def _stored_name(column: str) -> str:
    """The bronze name of a day file's column: ``Adj Close`` is ``adj_close``, ``Date`` is ``bar_date``."""
    name = column.strip().lower().replace(" ", "_")
    return "bar_date" if name == "date" else name


def _wall_clock(dates: pa.Array) -> pa.Array:
    """Dates or timestamps of any unit as wall-clock microseconds; a zone is dropped, its local time kept."""
    if pa.types.is_timestamp(dates.type) and dates.type.tz:
        dates = pc.local_timestamp(dates)
    return pc.cast(dates, pa.timestamp("us"), safe=False)


def decode_day_file(content: pa.Buffer, path: str = "day file") -> Iterator[pa.RecordBatch]:
    """The rows of one Parquet day file in the bronze schema, without the folder's day.

    Columns that the file lacks are null.  A file that names no date or timestamp
    column ``bar_date`` or ``Date``, or that holds two columns of one bronze name, is an error, and so is a
    whole number that a double can't hold.
    """
    file = pq.ParquetFile(pa.BufferReader(content))
    columns = {}
    for field in file.schema_arrow:
        name = _stored_name(field.name)
        if name in ("bar_date", "symbol", *_DOUBLES):
            if name in columns:
                raise ValueError(f"{path}: columns {columns[name].name!r} and {field.name!r} both hold {name}")
            columns[name] = field
    dated = columns.get("bar_date")
    if dated is None or not (pa.types.is_timestamp(dated.type) or pa.types.is_date(dated.type)):
        raise ValueError(f"{path}: no usable date column among {file.schema_arrow.names}")
    for batch in file.iter_batches(DECODED_ROWS, columns=[f.name for f in columns.values()]):
        def column(name: str, kind: pa.DataType) -> pa.Array:
            if name not in columns:
                return pa.nulls(len(batch), kind)
            return pc.cast(batch.column(columns[name].name), kind)

        yield pa.RecordBatch.from_arrays(
            [_wall_clock(batch.column(dated.name)), column("symbol", pa.string())] + [column(c, pa.float64()) for c in _DOUBLES],
            names=["bar_date", "symbol", *_DOUBLES],
        )


def _is_parquet(content: pa.Buffer) -> bool:
    return content.size >= 12 and content[:4].to_pybytes() == content[-4:].to_pybytes() == b"PAR1"


def read_day_files(spark: SparkSession, root: str, folder: str | None = None, skip_damaged: bool = False) -> DataFrame:
    """All rows of the day files under ``root`` (or one ``folder`` of it), whatever their styles.

    ``year``, ``month`` and ``day`` come from the folder names.  With
    ``skip_damaged``, files that aren't complete Parquet files give no rows;
    otherwise they are an error.
    """
    files = (
        spark.read.format("binaryFile").option("basePath", root).option("pathGlobFilter", "*.parquet")
        .load(folder or root).selectExpr("path", "content", *(f"CAST({p} AS INT) AS {p}" for p in DAY_PARTS))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                content, path = batch.column("content")[i].as_buffer(), batch.column("path")[i].as_py()
                if skip_damaged and not _is_parquet(content):
                    continue
                parts = [batch.column(p)[i].as_py() for p in DAY_PARTS]
                for rows in decode_day_file(content, path):
                    days = [pa.repeat(pa.scalar(part, pa.int32()), len(rows)) for part in parts]
                    yield pa.RecordBatch.from_arrays(rows.columns + days, names=rows.schema.names + DAY_PARTS)

    return files.mapInArrow(decode, BRONZE_LAKE_SCHEMA)


def import_day_files(spark: SparkSession, source: str, bronze_root: str) -> DataFrame:
    """Copy a lake of day files of any style into a bronze lake of one schema, and return that lake.

    Days are written one file each.  Days of ``bronze_root`` that the source also
    has are replaced and others stay, so a repeated import gives the same lake.
    """
    write_bronze_table(read_day_files(spark, source), bronze_root)
    return scan_bronze(spark, bronze_root)
