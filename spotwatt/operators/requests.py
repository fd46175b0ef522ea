"""Parsing and validation of JSON prediction requests, entirely in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    rint,
    size,
    split,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StringType

from spotwatt.functions.times import truncate_to_hour
from spotwatt.schemas import (
    FUEL_COLUMNS,
    MODEL_INPUTS,
    NUMERIC_FEATURES,
    PRICE_CAP_FLAG,
    ZONE,
    build_schema,
)

BODY_ERROR = "body"

# The inclusive range of each integer field. Requests encode Monday as 0.
INTEGER_RANGES = {
    "hour": (0, 23),
    "dayofweek": (0, 6),
    "month": (1, 12),
    "is_weekend": (0, 1),
    PRICE_CAP_FLAG: (0, 1),
}
JSON_KEYS = {
    name: name.capitalize() if name in FUEL_COLUMNS else name for name in MODEL_INPUTS
}

# This prefix is added to every JSON string in a body, including keys, before parsing. Values can then be read as
# strings while still distinguishing 1 from "1", and caller-supplied keys cannot collide with internal ones.
_STRING_PREFIX = "_"
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_PLAIN_DECIMAL = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"
_REQUEST_SCHEMA = build_schema(
    **{_STRING_PREFIX + key: StringType() for key in JSON_KEYS.values()},
    seal=LongType(),
)
_ENVELOPE_SCHEMA = build_schema(
    parts=ArrayType(_REQUEST_SCHEMA), malformed=StringType()
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def validate(requests_df: DataFrame) -> DataFrame:
    """Add ``accepted``, ``errors`` and the 20 typed model inputs, which are null for a rejected request.

    ``errors`` is 'body' if the body is not a single JSON object, and otherwise lists the invalid fields.
    """
    fields = col("fields")
    numbers = transform(
        array(*[fields[_STRING_PREFIX + JSON_KEYS[name]] for name in NUMERIC_FEATURES]),
        _parse_number,
    )
    numeric_cols = {name: get("numbers", i) for i, name in enumerate(NUMERIC_FEATURES)}
    integer_cols = {
        name: _to_bounded_int(numeric_cols[name], *bounds)
        for name, bounds in INTEGER_RANGES.items()
    }
    invalid_fields = concat_ws(
        ",", *[when(col(name).isNull(), name) for name in sorted(MODEL_INPUTS)]
    )
    is_accepted = col("errors") == ""
    return (
        # Exploding a single-element array prevents the optimizer from re-parsing the body for each field.
        requests_df.withColumn(
            "envelope", explode(array(_parse_with_envelope(col("body"))))
        )
        .withColumn("fields", _extract_single_object(col("envelope"), col("body")))
        .withColumn("numbers", numbers)
        .withColumns(
            {
                ZONE: _parse_string(fields[_STRING_PREFIX + ZONE]),
                **numeric_cols,
                **integer_cols,
            }
        )
        .withColumn(
            "errors", when(fields.isNull(), BODY_ERROR).otherwise(invalid_fields)
        )
        .select(
            *requests_df.columns,
            is_accepted.alias("accepted"),
            "errors",
            *[when(is_accepted, col(name)).alias(name) for name in MODEL_INPUTS],
        )
    )


def count_rejections_by_field(validated_df: DataFrame) -> DataFrame:
    """Count rejected requests per invalid field (or 'body'), and those where it is the only error."""
    errors = split("errors", ",")
    return (
        validated_df.select(
            explode(errors).alias("field"), size(errors).alias("faults")
        )
        .filter(col("field") != "")
        .groupBy("field")
        .agg(
            count("*").alias("requests"),
            count_if(col("faults") == 1).alias("sole_fault"),
        )
    )


def summarize_hourly_quality(deliveries_df: DataFrame) -> DataFrame:
    """Count deliveries, distinct requests, and accepted and rejected requests per UTC hour.

    Args:
        deliveries_df: Validated requests with a ``deliveries`` count on each row.
    """
    errors = col("errors")
    return (
        deliveries_df.groupBy(
            truncate_to_hour(col("received_at")).alias("hour_start"),
            "request_id",
            "errors",
        )
        .agg(F.sum("deliveries").alias("deliveries"))
        .groupBy("hour_start")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("requests"),
            count_if(errors == "").alias("accepted"),
            count_if(errors == BODY_ERROR).alias("bad_body"),
            count_if(~errors.isin("", BODY_ERROR)).alias("bad_fields"),
        )
    )


def to_model_input(accepted_df: DataFrame) -> DataFrame:
    """Convert ``dayofweek`` from the request encoding (Monday = 0) to the training encoding (Monday = 1)."""
    return accepted_df.withColumn("dayofweek", col("dayofweek") + 1)


def to_request_format(model_input_df: DataFrame) -> DataFrame:
    """Invert :func:`to_model_input`."""
    return model_input_df.withColumn("dayofweek", col("dayofweek") - 1)


def _parse_with_envelope(body: Column) -> Column:
    """Parse the body inside an envelope, because Spark's parser ignores anything after the first JSON value.

    The body is placed between two sentinel objects, which it can't forge because they contain its own hash.
    """
    sentinel = concat(lit('{"seal":'), xxhash64(body), lit("}"))
    prefixed_body = regexp_replace(body, _JSON_STRING, f'"{_STRING_PREFIX}$1')
    envelope = concat(
        lit('{"parts":['),
        sentinel,
        lit(","),
        prefixed_body,
        lit(","),
        sentinel,
        lit("]}"),
    )
    return from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)


def _extract_single_object(envelope: Column, body: Column) -> Column:
    header, payload, trailer = (get(envelope.parts, i) for i in range(3))
    has_valid_sentinels = (header.seal == xxhash64(body)) & (
        trailer.seal == header.seal
    )
    return when(envelope.malformed.isNull() & has_valid_sentinels, payload)


def _parse_string(field: Column) -> Column:
    return when(
        field.startswith(_STRING_PREFIX), substr(field, lit(len(_STRING_PREFIX) + 1))
    )


def _parse_number(field: Column) -> Column:
    """Parse a JSON number, boolean (as 1 or 0) or plain decimal string as a double; return null otherwise."""
    return (
        when(field.isin("true", "false"), (field == "true").cast("double")).when(
            _parse_string(field).rlike(_PLAIN_DECIMAL),
            _parse_string(field).try_cast("double"),
        )
        # The parser quotes numbers that overflow a double.
        .otherwise(btrim(field, lit('"')).try_cast("double"))
    )


def _to_bounded_int(number: Column, min_value: int, max_value: int) -> Column:
    return when(
        number.between(min_value, max_value) & (number == rint(number)), number
    ).cast("int")
