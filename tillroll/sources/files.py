"""CSV and Parquet scans and sinks.

CSV written here round-trips exactly through the matching readers: quotes are
escaped by doubling, surrounding white space is kept, and an empty string is
written quoted so that it stays distinct from NULL.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.workspace import mounted_path

def _csv_read() -> dict[str, str]:
    """Reader options shared by all CSV scans: header row, RFC 4180 quoting.

    A field without any text is NULL and a quoted empty field is empty text. Spark tells them apart only if
    NULL has a sign of its own, which here is a random one that no text can hold.
    """
    return {"header": "true", "quote": '"', "escape": '"', "nullValue": uuid.uuid4().hex, "emptyValue": ""}


# Writer options that keep text exactly as it is.
_CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with column types inferred from the data (one extra pass)."""
    return spark.read.options(**_csv_read()).option("inferSchema", "true").csv(path)


def csv_scan_strings(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Header CSV read with every column as text.

    ``multiline`` allows quoted fields holding line breaks; such files cannot be
    split across tasks, so pass ``False`` for large single-line extracts.
    """
    return (spark.read.options(**_csv_read())
            .option("multiLine", "true" if multiline else "false")
            .csv(path))


def csv_scan_encoded(spark: SparkSession, path: str, encoding: str = "ISO-8859-1",
                     multiline: bool = False) -> DataFrame:
    """Header CSV in a given character set (Latin-1 by default), all text."""
    return (spark.read.options(**_csv_read()).option("encoding", encoding)
            .option("multiLine", "true" if multiline else "false").csv(path))


def csv_load_typed(spark: SparkSession, path: str, schema: StructType,
                   date_format: str = "M/d/yyyy") -> DataFrame:
    """Header CSV loaded by column position into a declared schema."""
    return (spark.read.options(**_csv_read()).option("dateFormat", date_format)
            .option("enforceSchema", "true").schema(schema).csv(path))


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with header CSV, no index column.

    ``single_file`` makes it one file, with the rows in the order of ``df``. On disks and network drives that all
    machines mount, many tasks write it together, and it takes its size twice until it is done. Other stores have no
    way to write into the middle of a file, so there a single task writes all rows.
    """
    folder = mounted_path(df.sparkSession, path) if single_file else None
    out = df.coalesce(1) if single_file and not folder else df
    writer = out.write.mode("overwrite").options(**_CSV_WRITE)
    if folder:
        writer.option("compression", "none").csv(path)
        _join_csv_files(df.sparkSession, folder)
    else:
        writer.csv(path)


# Bytes of a joined file that one task writes.
_BLOCK = 32 * 2**20


def _header_size(file: str) -> int:
    """Bytes of a CSV file's header, which may hold quoted line breaks."""
    size = quotes = 0
    with open(file, "rb") as lines:
        for line in lines:
            size += len(line)
            quotes += line.count(b'"')
            if quotes % 2 == 0:
                break
    return size


def _blocks(sizes: Sequence[tuple[str, int, int]], block: int) -> list[list[tuple[int, str, int, int]]]:
    """Cut the joined file into blocks of equal size.

    ``sizes`` gives for each source file, in order, its name and the bytes from where to where it is taken. A block
    is a list of pieces: place in the joined file, source file, place in the source file, length.
    """
    blocks: list[list[tuple[int, str, int, int]]] = []
    at = 0
    for file, start, end in sizes:
        while start < end:
            if at == len(blocks) * block:
                blocks.append([])
            length = min(end - start, len(blocks) * block - at)
            blocks[-1].append((at, file, start, length))
            at, start = at + length, start + length
    return blocks


def _join_csv_files(spark: SparkSession, folder: str, block: int = _BLOCK) -> None:
    """Join the header CSV files that a job has just written to ``folder`` into one, each task writing one block.

    A task that runs twice writes the same bytes to the same place. Blocks begin at multiples of their size, so
    tasks on different machines never share a page of a network drive.
    """
    files = sorted(os.path.join(folder, name) for name in os.listdir(folder) if name.startswith("part-"))
    if len(files) == 1:
        return
    header = _header_size(files[0])
    blocks = _blocks([(file, header if i else 0, os.path.getsize(file)) for i, file in enumerate(files)], block)
    joined = os.path.join(folder, f"_joined-{uuid.uuid4().hex}")

    def write(pieces: list[tuple[int, str, int, int]]) -> None:
        with open(joined, "r+b") as target:
            for at, file, start, length in pieces:
                with open(file, "rb") as source:
                    source.seek(start)
                    data = source.read(length)
                if len(data) != length:
                    raise OSError(f"{file} ends before byte {start + length}")
                target.seek(at)
                target.write(data)

    with open(joined, "xb"):
        pass
    spark.sparkContext.parallelize(blocks, len(blocks)).foreach(write)
    for file in files:
        # Hadoop keeps the checksums of a local file in a hidden one beside it.
        checksums = os.path.join(folder, f".{os.path.basename(file)}.crc")
        if os.path.exists(checksums):
            os.remove(checksums)
        if file != files[0]:
            os.remove(file)
    os.replace(joined, files[0])


def parquet_sink(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                 sort_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with Parquet; optional directory partitioning and
    per-file sort order, so that later scans can skip partitions and row groups."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def create_table(spark: SparkSession, name: str, df: DataFrame, database: str | None = None,
                 mode: str = "overwrite", location: str | None = None) -> DataFrame:
    """Create (or replace) a catalog table from ``df`` and return it as stored.

    ``database`` is created when missing, at ``location`` when given.
    """
    full = f"`{name}`"
    if database:
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
        full = f"`{database}`.`{name}`"
    df.write.mode(mode).format("parquet").saveAsTable(full)
    return spark.table(full)
