"""Unpivot wide generation responses (one column per provider label) and aggregate them by fuel class."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    first,
    lit,
    try_add,
    try_sum,
    when,
)
from pyspark.sql.types import StructType

from spotwatt.functions.numbers import nan_to_null
from spotwatt.operators.cleaning import RESPONSE_KEY, count_response_rows
from spotwatt.operators.frames import explode_records
from spotwatt.schemas import (
    FUEL,
    LABEL_TO_FUEL,
    ADDITIONAL_CONSUMPTION,
    GENERATION,
    PROVIDER_LABELS,
    SERIES_KEY,
    STORED_GENERATION,
    UNCLASSIFIED_LABELS,
)

_MEASURE_BY_FIELD = {"output_mw": "output", "consumption_mw": "consumption"}
_FETCH_TIME_COLUMNS = ("run_at", "window_start")
# Sum amounts as decimals so that a total on a rounding boundary rounds the same way regardless of row order.
_AMOUNT_DECIMAL_TYPE = "decimal(38,12)"
_MAX_DECIMAL_AMOUNT = 1e21


class _Amount(NamedTuple):
    label: str
    measure: str
    value: Column


def _extract_amounts(schema: StructType) -> list[_Amount]:
    """Return the amounts in the schema, with NaN replaced by null. Each label column may be a scalar or a struct."""
    amounts = []
    for label_field in (field for field in schema if field.name in PROVIDER_LABELS):
        column = col(label_field.name)
        if isinstance(label_field.dataType, StructType):
            values = {
                _MEASURE_BY_FIELD[field]: column[field]
                for field in label_field.dataType.fieldNames()
            }
        else:
            values = {"output": column}
        amounts += [
            _Amount(label_field.name, measure, nan_to_null(value))
            for measure, value in values.items()
        ]
    if ADDITIONAL_CONSUMPTION in schema.fieldNames():
        labels = schema[ADDITIONAL_CONSUMPTION].dataType.fieldNames()
        amounts += [
            _Amount(
                label, "consumption", nan_to_null(col(ADDITIONAL_CONSUMPTION)[label])
            )
            for label in labels
        ]
    return amounts


def unpivot(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate rows and unpivot each into one row per classified label and measure, dropping null values."""
    amounts = {
        f"{amount.label}_{amount.measure}": amount
        for amount in _extract_amounts(parsed_df.schema)
        if amount.label in LABEL_TO_FUEL
    }
    if not amounts:
        return unpivot(parsed_df.withColumn("other", lit(None).cast("double")))
    id_columns = ["fetch_id", "seq", *SERIES_KEY, *_FETCH_TIME_COLUMNS]
    # A response spans one fetch window. Repartition by response while the data is still wide, so that the
    # aggregation by fuel class reuses this shuffle.
    responses = parsed_df.repartition("fetch_id")
    deduplicated_df = responses.groupBy(*id_columns).agg(
        *[first(amount.value).alias(name) for name, amount in amounts.items()]
    )
    exploded_amounts = explode_records(
        {
            "raw_fuel": label,
            "measure": measure,
            FUEL: LABEL_TO_FUEL[label],
            GENERATION: col(name),
        }
        for name, (label, measure, _) in amounts.items()
    )
    return deduplicated_df.select(*id_columns, exploded_amounts).filter(
        col(GENERATION).isNotNull()
    )


def fuel_totals(parsed_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` per response, timestamp and fuel class, dropping totals that overflow the stored type."""
    amount = col(GENERATION)
    is_in_range = F.abs(amount) < _MAX_DECIMAL_AMOUNT
    in_range_sum = try_sum(
        when(is_in_range, amount).otherwise(0.0).cast(_AMOUNT_DECIMAL_TYPE)
    )
    out_of_range_sum = F.sum(when(is_in_range, 0.0).otherwise(amount)).try_cast(
        _AMOUNT_DECIMAL_TYPE
    )
    total = try_add(in_range_sum, out_of_range_sum).try_cast(
        STORED_GENERATION.schema[GENERATION].dataType
    )
    filtered_df = unpivot(parsed_df).filter(col("measure").isin(*measures))
    return _aggregate_by_response_and_fuel(filtered_df, total.alias(GENERATION)).filter(
        amount.isNotNull()
    )


def output_and_consumption(parsed_df: DataFrame) -> DataFrame:
    """Sum output and consumption separately per response, timestamp and fuel class, without rounding."""
    sums = [
        F.sum(when(col("measure") == measure, col(GENERATION))).alias(field)
        for field, measure in _MEASURE_BY_FIELD.items()
    ]
    return _aggregate_by_response_and_fuel(unpivot(parsed_df), *sums)


def _aggregate_by_response_and_fuel(
    amounts: DataFrame, *aggregates: Column
) -> DataFrame:
    fetch_times = [F.min(name).alias(name) for name in _FETCH_TIME_COLUMNS]
    return amounts.groupBy(*RESPONSE_KEY, FUEL).agg(*fetch_times, *aggregates)


def label_report(raw_df: DataFrame) -> DataFrame:
    """Report each response's row count, its populated labels and whether it includes consumption."""
    amounts = _extract_amounts(raw_df.schema)

    def has_value(selected_amounts: list[_Amount]) -> Column:
        return coalesce(
            *[amount.value for amount in selected_amounts], lit(None)
        ).isNotNull()

    flags = {
        label: has_value([a for a in amounts if a.label == label])
        for label in PROVIDER_LABELS
    }
    flags["has_consumption"] = has_value(
        [a for a in amounts if a.measure == "consumption"]
    )
    return count_response_rows(raw_df, flags).select(
        "fetch_id",
        col("received").alias("row_count"),
        concat_ws(
            ",", *[when(col(label), label) for label in sorted(PROVIDER_LABELS)]
        ).alias("labels"),
        sum(col(label).cast("int") for label in UNCLASSIFIED_LABELS).alias(
            "unknown_labels"
        ),
        "has_consumption",
    )
