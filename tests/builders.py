"""Helpers for building small test tables."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spotwatt.operators.frames import create_local_dataframe
from spotwatt.operators.requests import JSON_KEYS
from spotwatt.operators.series import union_readings
from spotwatt.schemas import NUMERIC_FEATURES, STORED_TABLES, INTEGER_FEATURES, Table
from spotwatt.sources.partitioned import PartitionedTable

BASE_TIMESTAMP = datetime(2023, 1, 25, tzinfo=UTC)
NAN, INFINITY = float("nan"), float("inf")


def timestamp_at(hours: float) -> datetime:
    """Return ``BASE_TIMESTAMP`` plus ``hours``. The base is one week before a month boundary."""
    return BASE_TIMESTAMP + timedelta(hours=hours)


def to_decimal(amount: float | None) -> Decimal | None:
    return None if amount is None else Decimal(f"{amount:.2f}")


def landed(
    seq: int, hour: float, fetch_id: int = 1, zone: str = "FR", run: int = 0, **columns
) -> dict:
    """Build a landed feed row. By default, a higher ``fetch_id`` means a later window in the same run."""
    call = {
        "fetch_id": fetch_id,
        "country_code": zone,
        "run_at": timestamp_at(run),
        "window_start": timestamp_at(fetch_id),
    }
    return {
        **call,
        "seq": seq,
        "period_start": timestamp_at(hour).isoformat(),
        **columns,
    }


def price_row(hour: float, amount: float | None, zone: str = "FR") -> dict:
    return {
        "country_code": zone,
        "period_start": timestamp_at(hour),
        "price_eur_mwh": to_decimal(amount),
    }


def load_row(hour: float, amount: float | None, zone: str = "FR") -> dict:
    return {
        "country_code": zone,
        "period_start": timestamp_at(hour),
        "load_mw": to_decimal(amount),
    }


def generation_row(
    hour: float, fuel: str, amount: float | None, zone: str = "FR"
) -> dict:
    return {
        "country_code": zone,
        "period_start": timestamp_at(hour),
        "fuel_type": fuel,
        "gen_mw": to_decimal(amount),
    }


def feature_row(
    hour: float | None, dataset: str = "train", zone: str | None = "FR", **columns
) -> dict:
    """Build a feature file row. Unspecified numeric columns default to 1."""
    defaults = {
        name: 1 if name in INTEGER_FEATURES else 1.0
        for name in ("price_eur_mwh", *NUMERIC_FEATURES)
    }
    period_start = None if hour is None else timestamp_at(hour)
    return {
        "dataset": dataset,
        "country_code": zone,
        "period_start": period_start,
        **defaults,
        **columns,
    }


def request_body(**fields) -> str:
    """Build the JSON body of a prediction request. Unspecified numeric fields default to 1."""
    return json.dumps(
        {**dict.fromkeys(JSON_KEYS.values(), 1), "country_code": "FR", **fields}
    )


def with_row_positions(rows: Iterable[Mapping]) -> list[dict]:
    return [{**row, "row_pos": position} for position, row in enumerate(rows)]


def create_readings_df(
    spark: SparkSession, prices: list, loads: list = (), generation: list = ()
) -> DataFrame:
    tables = zip((prices, loads, generation), STORED_TABLES, strict=True)
    return union_readings(
        *[create_local_dataframe(spark, rows, table.schema) for rows, table in tables]
    )


def write_table_file(
    data_dir: str | Path, table: Table, rows: Iterable[Mapping]
) -> str:
    """Append the rows to a table in ``data_dir`` as one Parquet file, and return the table's path."""
    path = Path(table.path_in(str(data_dir)))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)),
        path / f"{uuid4()}.parquet",
    )
    return str(path)


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps, sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def values(df: DataFrame, column: str, *sort_columns: str) -> list:
    """Collect one column's values, sorted by the given columns (zone and time by default)."""
    return [
        record[column]
        for record in collect_records(
            df, *(sort_columns or ("country_code", "period_start"))
        )
    ]


def list_parquet_files(directory: str | Path) -> set[Path]:
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    previous_values = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.set(name, value)


@contextmanager
def files_read(monkeypatch: pytest.MonkeyPatch) -> Iterator[list[str]]:
    """Record the input files of every stored table or ledger scan planned inside the block."""
    input_files = []
    original_read = PartitionedTable.read

    def spy_read(table, parts=None):
        df = original_read(table, parts)
        input_files.extend(df.inputFiles())
        return df

    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "read", spy_read)
        yield input_files
