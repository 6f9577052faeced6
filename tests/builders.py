"""Builders for small test tables and report files. All names and numbers are synthetic."""

import csv
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quayside.sources.schema import HISTORY_SCHEMA, REPORT_COLUMNS, TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
HEADER = ["'".join(name.upper() for name in REPORT_COLUMNS), "'".join(["---"] * 16)]


def make_row(
    periodo: str = "202401", destinacion: str = "24001IC04000001A", **overrides
) -> dict:
    """Build a history row from default values and field overrides."""
    defaults = {
        "periodo": periodo,
        "adu": "001",
        "destinacion": destinacion,
        "num_item": 1,
        "fecha": periodo,
        "nombre_importador": "NORTE S.A.",
        "medio_transporte": "8",
        "unidad_medida": "07",
        "cant_unidad_medida": 10.0,
        "fob_unitario_usd": 100.0,
        "fob_total_usd": 100.0,
        "divisa": "DOL",
        "pais_origen": "372",
        "pais_procedencia": "372",
        "pos_ncm": "8504.40.10",
        "arancel_concepto": "010",
        "arancel_monto": 5.0,
    }
    return defaults | overrides


def make_report_line(
    periodo: str = "202401", destinacion: str = "24001IC04000001A", **overrides
) -> str:
    """Build a row with ``make_row`` and serialize it as a report line."""
    values = make_row(periodo, destinacion, **overrides)
    return "'".join(
        "" if values[name] is None else str(values[name]) for name in REPORT_COLUMNS
    )


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def make_file_lines(
    path: str, received_at: datetime, lines: list[str], header: list[str] = HEADER
) -> list[tuple]:
    """Build the ``report_lines`` rows for one file."""
    return [
        (path, line_no, text, received_at)
        for line_no, text in enumerate([*header, *lines], start=1)
    ]


def write_report(
    folder: Path,
    period: str,
    lines: list[str],
    header: list[str] = HEADER,
    end: str = "\n",
) -> Path:
    path = folder / f"impo_{period}.lst"
    folder.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        end.join([*header, *lines, "", f"{len(lines)} rows selected.", ""]).encode()
    )
    return path


def make_arrow_table(name: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts, using the schema of the named input table."""
    if name == "impo":
        columns = [
            (field.name, field.dataType.simpleString()) for field in HISTORY_SCHEMA
        ]
    else:
        columns = [column.split() for column in TABLE_SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows], schema
    )


def make_dataframe(spark: SparkSession, rows: list, name: str = "impo") -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables to a data directory as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_parquet_rows(folder: Path | str, *columns: str) -> list[tuple]:
    """Read the given columns from a Parquet directory without Spark, preserving the stored row order."""
    parts = sorted(Path(folder).glob("part-*.parquet"))
    return [
        tuple(r[name] for name in columns)
        for part in parts
        for r in pq.ParquetFile(part).read().to_pylist()
    ]


def read_csv_rows(folder, encoding="utf-8") -> list[dict]:
    parts = sorted(Path(folder).glob("part-*"))
    return [
        record
        for part in parts
        for record in csv.DictReader(part.read_text(encoding).splitlines())
    ]
