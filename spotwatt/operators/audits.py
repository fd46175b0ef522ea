"""Pass/fail audits of feature datasets. A missing dataset or column fails its checks instead of raising."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    unix_micros,
    when,
)

from spotwatt.functions.numbers import finite_or_null, nan_to_null, rounded_percent
from spotwatt.operators import split_checks
from spotwatt.operators.frames import (
    conform_to_schema,
    create_local_dataframe,
    explode_records,
    union_labelled,
)
from spotwatt.operators.profiling import COLUMN, count_missing_values
from spotwatt.operators.sampling import DEFAULT_SEED, POPULATION, sample_fixed_size
from spotwatt.operators.split_checks import filter_datasets, when_in_dataset
from spotwatt.schemas import (
    DATASET,
    DATASETS,
    FEATURE_FILES,
    FEATURE_MATRIX,
    LOAD,
    POSITION,
    PRICE,
    SPLITS,
    TIME,
    ZONE,
)
from spotwatt.scratch import materialize

# Columns that are type-checked, that must have no missing values, and that the null report highlights.
TYPED_COLUMNS = (TIME, PRICE, LOAD, "hour", "is_weekend", "lag_24h")
COMPLETE_COLUMNS = (PRICE, "lag_24h", "lag_168h", "price_mean_24h")
CRITICAL_COLUMNS = (PRICE, ZONE, TIME, LOAD)
REQUIRED_COLUMNS = tuple(
    dict.fromkeys((*CRITICAL_COLUMNS, *TYPED_COLUMNS, *COMPLETE_COLUMNS))
)

MIN_READINESS_CHECKS = 3
AUDIT_SAMPLE_ROWS = 100_000


def dataset_inventory(datasets: DataFrame) -> DataFrame:
    """Return the row count of each of the four datasets and whether it is non-empty."""
    counts = datasets.agg(
        *[count_if(col(DATASET) == name).alias(name) for name in DATASETS]
    )
    inventory = counts.select(
        explode_records({DATASET: name, "row_count": col(name)} for name in DATASETS)
    )
    return inventory.withColumn("present", col("row_count") > 0)


def check_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check each column's exact type against the feature matrix schema: 'match', 'mismatch' or 'missing'."""
    actual_types = dict(df.dtypes)
    records = []
    for name in columns:
        expected = FEATURE_MATRIX.schema[name].dataType.simpleString()
        actual = actual_types.get(name)
        status = {expected: "match", None: "missing"}.get(actual, "mismatch")
        records.append(
            {
                COLUMN: name,
                "expected_type": expected,
                "actual_type": actual,
                "status": status,
            }
        )
    schema = f"{COLUMN} string, expected_type string, actual_type string, status string"
    return create_local_dataframe(df.sparkSession, records, schema)


def check_required_columns(
    df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Check that each column required for training exists, has the expected type and has no missing values."""
    null_counts = count_missing_values(df, columns).select(
        COLUMN, col("missing").alias("null_count")
    )
    passed = (col("status") == "match") & col("null_count").eqNullSafe(0)
    return (
        check_types(df, columns).join(null_counts, COLUMN).withColumn("passed", passed)
    )


def audit_splits(datasets: DataFrame) -> DataFrame:
    """Run the pre-training checks and return rows of ``check_name``, ``subject`` and ``passed``.

    The ``verdict`` requires non-empty splits with no leakage between them; the other checks are warnings.
    All data checks except the stored order check share a single aggregation per zone.
    """
    splits = filter_datasets(conform_to_schema(datasets, FEATURE_FILES.schema), *SPLITS)
    null_counts = [
        count_if(isnull(nan_to_null(col(name)))).alias(name)
        for name in COMPLETE_COLUMNS
    ]
    split_counts = [count_if(col(DATASET) == name).alias(name) for name in SPLITS]
    has_extreme_price = split_checks.has_extreme_price().alias("extreme")
    summaries = materialize(
        split_checks.summarize_zones(
            splits, *null_counts, *split_counts, has_extreme_price
        )
    )
    zones = summaries.filter(isnotnull(ZONE))
    totals = summaries.agg(
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in (*COMPLETE_COLUMNS, *SPLITS)
        ],
        count_if("extreme").alias("extremes"),
        count_if(col("leak") & isnotnull(ZONE)).alias("leaks"),
    )
    order_checks = zones.select(ZONE).join(
        split_checks.check_chronological_order(splits), ZONE, "left"
    )
    null_checks = explode_records(
        {COLUMN: name, "ok": (col(name) == 0) & (name in datasets.columns)}
        for name in COMPLETE_COLUMNS
    )
    checks = {
        "schema": check_types(datasets, TYPED_COLUMNS).select(
            COLUMN, col("status") == "match"
        ),
        "nulls": totals.select(null_checks),
        "order": order_checks.select(ZONE, coalesce("is_sorted", lit(True))),
        "extremes": totals.select(lit(PRICE), col("extremes") == 0),
        "leakage": zones.select(ZONE, ~col("leak")),
        "verdict": totals.select(
            lit("all"), (col("leaks") == 0) & (least(*SPLITS) > 0)
        ),
    }
    return union_labelled(
        {name: df.toDF("subject", "passed") for name, df in checks.items()},
        "check_name",
    )


def audit_missing_values(
    datasets: DataFrame, critical_columns: Sequence[str] = CRITICAL_COLUMNS
) -> DataFrame:
    """Report each dataset's critical columns and columns with missing values, with a Clean or Review status.

    An absent critical column gets a count of null and sets its dataset's status to Review.
    """
    columns = list(dict.fromkeys([*_feature_columns(datasets), *critical_columns]))
    missing_count = col("missing")
    dataset_window = Window.partitionBy(DATASET)
    is_clean = bool_and(missing_count.eqNullSafe(0)).over(dataset_window)
    return (
        count_missing_values(datasets, columns, [DATASET])
        .select(
            DATASET,
            COLUMN,
            col(COLUMN).isin(*critical_columns).alias("critical"),
            missing_count,
            rounded_percent(missing_count, col("row_count")).alias("missing_pct"),
            count_if(missing_count > 0)
            .over(dataset_window)
            .cast("int")
            .alias("columns_with_nulls"),
            F.sum(missing_count).over(dataset_window).alias("total_missing"),
            when(is_clean, "Clean").otherwise("Review").alias("status"),
        )
        .filter(col("critical") | (missing_count > 0))
    )


def estimate_missing_values(
    datasets: DataFrame, sample_size: int = AUDIT_SAMPLE_ROWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the missing percentage per dataset and column from a uniform sample of ``sample_size`` rows."""
    sample = sample_fixed_size(datasets, sample_size, [POSITION], [DATASET], seed)
    return count_missing_values(
        sample, _feature_columns(datasets), [DATASET, POPULATION]
    ).select(
        DATASET,
        COLUMN,
        col(POPULATION).alias("total_rows"),
        col("row_count").alias("sampled_rows"),
        (col("missing") * 100.0 / col("row_count")).alias("missing_pct"),
    )


def audit_readiness(datasets: DataFrame) -> DataFrame:
    """Run four cross-dataset checks and add a ``ready`` row that passes if at least three of them do.

    The label check only reports drift and passes whenever train and test are non-empty. One real failure is
    therefore tolerated, so review the individual results too.
    """
    datasets = conform_to_schema(datasets, FEATURE_FILES.schema)
    price = finite_or_null(col(PRICE))
    epoch_micros = unix_micros(TIME)
    stats = datasets.agg(
        *[count_if(col(DATASET) == name).alias(name) for name in DATASETS],
        (
            avg(when_in_dataset("test", price)) - avg(when_in_dataset("train", price))
        ).alias("drift"),
        (
            (
                F.min(when_in_dataset("test", epoch_micros))
                - F.max(when_in_dataset("train", epoch_micros))
            )
            / 1e6
        ).alias("pause"),
    ).withColumn(
        "shared",
        split_checks.check_split_overlap(datasets).agg(F.sum("shared_keys")).scalar(),
    )

    row_count_diff = sum(col(name) for name in SPLITS) - col("full")
    checks = {
        "overlap": (col("shared"), col("shared") == 0),
        "row_count": (row_count_diff, row_count_diff == 0),
        "target_mean": (col("drift"), least("train", "test") > 0),
        "time_order": (col("pause"), coalesce(col("pause") >= 0, lit(False))),
    }
    passed_count = sum(passed.cast("int") for _, passed in checks.values())
    checks["ready"] = (passed_count, passed_count >= MIN_READINESS_CHECKS)
    return stats.select(
        explode_records(
            {"check_name": name, "observed": observed.cast("double"), "passed": passed}
            for name, (observed, passed) in checks.items()
        )
    )


def _feature_columns(datasets: DataFrame) -> list[str]:
    return [name for name in datasets.columns if name not in (POSITION, DATASET)]
