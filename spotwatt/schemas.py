"""Column names and the declared schema of every table."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ZONE = "country_code"
TIME = "period_start"
PRICE = "price_eur_mwh"
LOAD = "load_mw"
FUEL = "fuel_type"
GENERATION = "gen_mw"
PREDICTION = "prediction_eur_mwh"
DATASET = "dataset"
POSITION = "row_pos"

SERIES_KEY = (ZONE, TIME)
SPLITS = ("train", "val", "test")
DATASETS = ("full", *SPLITS)

# The nine fuel classes in model order, each with the provider labels that map to it.
FUEL_LABELS = {
    "Solar": ("solar",),
    "Wind": ("wind_onshore", "wind_offshore"),
    "Coal": ("fossil_hard_coal", "fossil_brown_coal_lignite"),
    "Gas": ("fossil_gas",),
    "Hydro": (
        "hydro_run_of_river_and_poundage",
        "hydro_water_reservoir",
        "hydro_pumped_storage",
    ),
    "Biomass": ("biomass",),
    "Nuclear": ("nuclear",),
    "Geothermal": ("geothermal",),
    "Other": ("other_renewable", "other"),
}
# Provider labels that are landed but belong to no class, not even Other.
UNCLASSIFIED_LABELS = ("fossil_oil", "waste", "energy_storage")
# Provider labels that usually report both output and consumption, so they are stored as struct columns.
NESTED_LABELS = (
    "fossil_hard_coal",
    "fossil_gas",
    "wind_onshore",
    "solar",
    "hydro_pumped_storage",
    "energy_storage",
)
LABEL_TO_FUEL = {
    label: fuel for fuel, labels in FUEL_LABELS.items() for label in labels
}
PROVIDER_LABELS = (*LABEL_TO_FUEL, *UNCLASSIFIED_LABELS)
FLAT_LABELS = tuple(label for label in PROVIDER_LABELS if label not in NESTED_LABELS)
# Struct column with a consumption field per flat label. Feeds without it have no consumption for those labels.
ADDITIONAL_CONSUMPTION = "further_consumption_mw"
FUEL_COLUMNS = tuple(fuel.lower() for fuel in FUEL_LABELS)

CALENDAR_FEATURES = ("hour", "dayofweek", "month", "is_weekend")
HISTORY_FEATURES = ("lag_24h", "lag_168h", "price_mean_24h", "load_mean_7d")
PRICE_CAP_FLAG = "es_price_cap_flag"
INTEGER_FEATURES = (*CALENDAR_FEATURES, PRICE_CAP_FLAG)
NUMERIC_FEATURES = (
    LOAD,
    *FUEL_COLUMNS,
    *CALENDAR_FEATURES,
    *HISTORY_FEATURES,
    PRICE_CAP_FLAG,
)
MODEL_INPUTS = (ZONE, *NUMERIC_FEATURES)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_INSTANT = TimestampType()


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema and optional primary key."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def path_in(self, folder: str) -> str:
        """Return the path of this table's Parquet file or directory under ``folder``."""
        return f"{folder}/{self.name}.parquet"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _feature_types(integer_type: DataType) -> dict[str, DataType]:
    return {
        name: integer_type if name in INTEGER_FEATURES else _DOUBLE
        for name in NUMERIC_FEATURES
    }


def _define_feed_table(name: str, **readings: DataType) -> Table:
    fetch_columns = dict(
        fetch_id=_LONG,
        seq=_LONG,
        country_code=_TEXT,
        run_at=_INSTANT,
        window_start=_INSTANT,
    )
    return Table(name, build_schema(**fetch_columns, period_start=_TEXT, **readings))


_NESTED_FUEL_SCHEMA = build_schema(output_mw=_DOUBLE, consumption_mw=_DOUBLE)
_MATRIX_TYPES = dict(
    country_code=_TEXT,
    period_start=_INSTANT,
    price_eur_mwh=_DOUBLE,
    **_feature_types(ByteType()),
)

FETCH_LOG = Table(
    "fetch_log",
    build_schema(
        fetch_id=_LONG,
        feed=_TEXT,
        country_code=_TEXT,
        run_at=_INSTANT,
        window_start=_INSTANT,
        window_end=_INSTANT,
        error_text=_TEXT,
    ),
    ("fetch_id",),
)
PRICE_FEED = _define_feed_table("price_feed", price_eur_mwh=_DOUBLE)
LOAD_FEED = _define_feed_table("load_feed", load_mw=_DOUBLE)
GENERATION_FEED = _define_feed_table(
    "generation_feed",
    **{
        label: _NESTED_FUEL_SCHEMA if label in NESTED_LABELS else _DOUBLE
        for label in PROVIDER_LABELS
    },
    **{ADDITIONAL_CONSUMPTION: build_schema(**dict.fromkeys(FLAT_LABELS, _DOUBLE))},
)
_RECORDED_FUELS = ArrayType(
    StructType([StructField("label", _TEXT), *_NESTED_FUEL_SCHEMA])
)
PROVIDER_RESPONSES = Table(
    "provider_responses",
    build_schema(
        response_id=_LONG,
        feed=_TEXT,
        country_code=_TEXT,
        window_start=_INSTANT,
        error_text=_TEXT,
        readings=ArrayType(
            build_schema(period_start=_TEXT, amount=_DOUBLE, fuels=_RECORDED_FUELS)
        ),
    ),
    ("response_id",),
)
STORED_PRICES = Table(
    "raw_day_ahead_prices",
    build_schema(
        country_code=_TEXT, period_start=_INSTANT, price_eur_mwh=DecimalType(10, 2)
    ),
    SERIES_KEY,
)
STORED_LOAD = Table(
    "raw_load",
    build_schema(
        country_code=_TEXT,
        period_start=_INSTANT,
        load_mw=DecimalType(10, 2),
        ingestion_timestamp=_INSTANT,
    ),
    SERIES_KEY,
)
STORED_GENERATION = Table(
    "raw_generation_long",
    build_schema(
        country_code=_TEXT,
        period_start=_INSTANT,
        fuel_type=_TEXT,
        gen_mw=DecimalType(18, 2),
        ingestion_timestamp=_INSTANT,
    ),
    (*SERIES_KEY, FUEL),
)
STORED_TABLES = (STORED_PRICES, STORED_LOAD, STORED_GENERATION)

FEATURE_MATRIX = Table("feature_matrix", build_schema(**_MATRIX_TYPES), SERIES_KEY)
FEATURE_FILES = Table(
    "feature_files",
    build_schema(row_pos=_LONG, dataset=_TEXT, **_MATRIX_TYPES),
    (POSITION,),
)

SCORE_REQUESTS = Table(
    "score_requests", build_schema(request_id=_LONG, received_at=_INSTANT, body=_TEXT)
)
PREDICTION_LOG = Table(
    "api_predictions",
    build_schema(
        country_code=_TEXT,
        **_feature_types(_LONG),
        prediction_eur_mwh=_DOUBLE,
        logged_at=_TEXT,
        model_name=_TEXT,
        model_alias=_TEXT,
    ),
)
MODEL_RUNS = Table(
    "model_runs",
    build_schema(
        run_id=_TEXT,
        experiment=_TEXT,
        model_name=_TEXT,
        run_name=_TEXT,
        start_time=_INSTANT,
        params=MapType(_TEXT, _TEXT),
        metrics=MapType(_TEXT, _DOUBLE),
        model_path=_TEXT,
        val_rmse=ArrayType(_DOUBLE),
    ),
    ("run_id",),
)
MODEL_VERSIONS = Table(
    "model_versions",
    build_schema(model_name=_TEXT, version=_LONG, run_id=_TEXT, model_alias=_TEXT),
    ("model_name", "version"),
)
