"""Generate a small test dataset with frequent ties, nulls, duplicates and invalid values.

All data, including the malformed strings, is synthetic.
"""

import json
from datetime import UTC, datetime, timedelta, timezone
from random import Random

from spotwatt import feeds, schemas
from spotwatt.operators.requests import JSON_KEYS
from tests.builders import (
    INFINITY,
    NAN,
    timestamp_at,
    write_table_file,
    feature_row,
    generation_row,
    load_row,
    price_row,
)

ZONES = (
    "ES",
    "es",
    "ES ",
    "",
    "Ζώνη5",
    "𝒵𝒵𝒵𝒵𝒵",
    "ＦＲ",
    "SIXSIX",
    "ELEVEN_CHAR",
    'a,"b"\nc',
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "2023-02-30T00:00:00Z",
    "2023-01-25T24:00:00Z",
    "2023-01-25T00:00:00",
    "2023-01-25 00:00:00Z",
    " 2023-01-25T00:00:00Z",
    "2023-01-25T00:00:00Z\n",
    "2023-01-25T00:00:00.0Z",
    "2023-01-25T00:00:00+0100",
    "2023-01-25T00:00:0 +01:00",
)
EDGE_CASE_READINGS = (
    None,
    NAN,
    INFINITY,
    -INFINITY,
    -500.0,
    -500.004,
    5000.0,
    5000.004,
    0.0,
    -0.004,
    1e5,
    100000.004,
)


def write_edge_case_tables(data_dir: str, seed: int) -> None:
    rng = Random(seed)
    calls = _generate_calls(rng)
    tables = [
        (schemas.FETCH_LOG, calls),
        *[(feed.landed, _generate_responses(rng, calls, feed)) for feed in feeds.ALL],
        *zip(schemas.STORED_TABLES, _generate_store_rows(rng), strict=True),
        (schemas.FEATURE_FILES, _generate_feature_rows(rng)),
        (schemas.SCORE_REQUESTS, _with_duplicates(rng, _generate_requests(rng))),
        (schemas.PREDICTION_LOG, _with_duplicates(rng, _generate_predictions(rng))),
        (schemas.MODEL_RUNS, _generate_runs(rng)),
        (schemas.MODEL_VERSIONS, _generate_model_versions(rng)),
        (schemas.PROVIDER_RESPONSES, _generate_recorded_responses(Random(seed), calls)),
    ]
    for table, rows in tables:
        rng.shuffle(rows)
        for batch in (rows[::2], rows[1::2]):
            write_table_file(data_dir, table, batch)


def _maybe_edge_case(
    rng: Random, edge_cases: tuple, default: object, probability: float = 0.2
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 4)


def _generate_calls(rng: Random) -> list[dict]:
    calls = []
    for fetch_id in range(150):
        start = datetime(2020, 1, 1, tzinfo=UTC) + timedelta(
            days=rng.choice((0, 7, 31, 3))
        )
        calls.append(
            {
                "fetch_id": fetch_id,
                "feed": _maybe_edge_case(
                    rng, ("Price", "flows"), rng.choice(list(feeds.BY_NAME)), 0.05
                ),
                "country_code": rng.choice(ZONES),
                "run_at": datetime(2020, 3, 11, 23, 59, tzinfo=UTC)
                - timedelta(days=rng.randrange(2)),
                "window_start": start,
                "window_end": start + timedelta(days=rng.choice((6, 7, 29, 31))),
                "error_text": _maybe_edge_case(rng, ("", "𝒵\n" * 50), None),
            }
        )
    return calls


def _generate_recorded_responses(rng: Random, calls: list[dict]) -> list[dict]:
    def generate_amount() -> float | None:
        return _maybe_edge_case(
            rng, EDGE_CASE_READINGS, rng.randrange(-2000, 40_000, 5) / 1000
        )

    def generate_fuel() -> dict:
        label = _maybe_edge_case(
            rng, (None, "marine", "Fossil_Gas"), rng.choice(schemas.PROVIDER_LABELS)
        )
        return {
            "label": label,
            "output_mw": generate_amount(),
            "consumption_mw": generate_amount(),
        }

    def generate_reading() -> dict:
        period_start = _maybe_edge_case(
            rng,
            INVALID_TIMESTAMPS,
            timestamp_at(rng.choice((0, 166, 1500, 1501, 3000))).isoformat(),
        )
        fuels = _maybe_edge_case(rng, (None, []), [generate_fuel() for _ in range(9)])
        return {
            "period_start": period_start,
            "amount": generate_amount(),
            "fuels": fuels,
        }

    windows = sorted(
        {(call["feed"], call["country_code"], call["window_start"]) for call in calls}
    )
    return [
        {
            "response_id": response_id,
            **dict(zip(("feed", "country_code", "window_start"), window, strict=True)),
            "error_text": _maybe_edge_case(rng, ("", "𝒵"), None),
            "readings": _maybe_edge_case(
                rng, (None, []), [generate_reading() for _ in range(8)]
            ),
        }
        for response_id, window in enumerate(windows)
    ]


def _generate_responses(rng: Random, calls: list[dict], feed: feeds.Feed) -> list[dict]:
    def generate_reading() -> float | None:
        return _maybe_edge_case(
            rng, EDGE_CASE_READINGS, rng.randrange(-2000, 40_000, 5) / 1000
        )

    def generate_amount() -> float | None:
        return _maybe_edge_case(
            rng,
            (None, None, NAN),
            _maybe_edge_case(rng, (1e20, 6e15), generate_reading(), 0.02),
            0.5,
        )

    def generate_fuel(label: str) -> object:
        is_scalar = label not in schemas.NESTED_LABELS
        return (
            generate_amount()
            if is_scalar
            else rng.choice(
                (
                    None,
                    {
                        "output_mw": generate_amount(),
                        "consumption_mw": generate_amount(),
                    },
                )
            )
        )

    rows = []
    for call in (
        call for call in calls if call["feed"] == feed.name or rng.random() < 0.05
    ):
        for seq in rng.sample(range(-70, 200), rng.choice((0, 1, 25, 40))):
            instant = timestamp_at(
                rng.choice((0, 166, 167, 168, 1100, 1500, 1501))
                + rng.choice((0, 0, 0.25))
            )
            offset = timezone(timedelta(minutes=rng.choice((0, 60, -210, 345))))
            period_start = _maybe_edge_case(
                rng,
                INVALID_TIMESTAMPS,
                instant.astimezone(offset).isoformat().replace("+00:00", "Z"),
            )
            zone = _maybe_edge_case(rng, ZONES, call["country_code"], 0.05)
            if feed in feeds.SINGLE_VALUED:
                values = {feed.value: generate_reading()}
            else:
                values = {
                    label: generate_fuel(label) for label in schemas.PROVIDER_LABELS
                }
            rows.append(
                {
                    **call,
                    "seq": seq,
                    "country_code": zone,
                    "period_start": period_start,
                    **values,
                }
            )
    return _with_duplicates(rng, rows)


def _generate_store_rows(rng: Random) -> tuple[list[dict], list[dict], list[dict]]:
    def generate_amount() -> float | None:
        return _maybe_edge_case(
            rng, (None, 0.0), rng.randrange(-5000, 300_000) / 100, 0.03
        )

    prices, loads, fuels = [], [], []
    for zone, hours, step in zip(
        ZONES, (1400, 400, 169, 168, 260, 1), (1, 0.5, 1, 1, 0.25, 1), strict=False
    ):
        hour_offsets = [i * step for i in range(int(hours / step))]
        if hours > 1000:
            hour_offsets = [
                hour + 3000 * (hour > 1150)
                for hour in hour_offsets
                if rng.random() < 0.97
            ]
        for hour in hour_offsets:
            prices.append(price_row(hour, generate_amount(), zone))
            if 20 < hour < 230 and rng.random() < 0.8:
                loads.append(
                    load_row(hour + rng.choice((0, 0, 0.125)), generate_amount(), zone)
                )
            for fuel in rng.sample(
                (*schemas.FUEL_LABELS, "wind", "Oil"), rng.choice((0, 0, 1, 3))
            ):
                fuels.append(
                    {
                        **generation_row(hour, fuel, generate_amount(), zone),
                        "ingestion_timestamp": timestamp_at(hour % 3),
                    }
                )
    return prices, [*loads, load_row(0, 1.0, "alone")], fuels


def _generate_feature_rows(rng: Random) -> list[dict]:
    def generate_value() -> float | None:
        return _maybe_edge_case(
            rng, (None, NAN, INFINITY, 0.5, 2000.01), float(rng.randrange(-20, 60))
        )

    rows = [
        feature_row(hour, dataset, "tidy")
        for hour, dataset in enumerate(schemas.SPLITS)
    ]
    rows += [
        feature_row(None, "val", "timeless"),
        feature_row(9, "test", "*", price_eur_mwh=7.0),
    ]
    for _ in range(400):
        values = {
            name: generate_value()
            for name in ("price_eur_mwh", "load_mw", "solar", "lag_24h", "lag_168h")
        }
        dataset, zone = rng.choice((*schemas.DATASETS, "Train")), rng.choice(
            (*ZONES, None)
        )
        rows.append(
            feature_row(
                _maybe_edge_case(rng, (None,), rng.randrange(12)),
                dataset,
                zone,
                **values,
            )
        )
    positions = rng.sample(range(-300_000, 300_000), len(rows))
    return [
        {**row, "row_pos": position, "coal": None}
        for row, position in zip(rows, positions, strict=True)
    ]


def _generate_requests(rng: Random) -> list[dict]:
    edge_case_values = (
        None,
        True,
        False,
        "1",
        "-0.5",
        "1e3",
        "true",
        "",
        3.0,
        3.5,
        24,
        -1,
        [1],
        {"hour": 1},
        1e30,
    )
    rows = []
    for request_id in range(300):
        fields = {
            key: _maybe_edge_case(rng, edge_case_values, 1, 0.03)
            for key in JSON_KEYS.values()
        }
        fields["country_code"] = _maybe_edge_case(
            rng, edge_case_values, rng.choice(ZONES), 0.1
        )
        body = json.dumps(
            {key: value for key, value in fields.items() if rng.random() < 0.99}
        )
        malformed_bodies = (
            None,
            "",
            "null",
            "7",
            f"[{body}]",
            body[:-1],
            body + body,
            body.lower(),
        )
        body = _maybe_edge_case(rng, malformed_bodies, body)
        rows.append(
            {
                "request_id": request_id,
                "received_at": timestamp_at(request_id / 7),
                "body": body,
            }
        )
    return rows


def _generate_predictions(rng: Random) -> list[dict]:
    rows = []
    for _ in range(300):
        logged_at = timestamp_at(rng.randrange(40) / 2) + timedelta(
            microseconds=rng.choice((0, 1, -1))
        )
        rows.append(
            {
                "country_code": rng.choice(ZONES),
                "hour": _maybe_edge_case(rng, (None, 24, -1, 2**62), rng.randrange(24)),
                "dayofweek": _maybe_edge_case(
                    rng, (None, 7, 2**62), rng.choice((2, 2, 3, 6))
                ),
                "prediction_eur_mwh": _maybe_edge_case(
                    rng, (None, NAN, INFINITY), rng.uniform(-50, 300)
                ),
                "lag_24h": _maybe_edge_case(
                    rng, (None, NAN, INFINITY), rng.uniform(-50, 300)
                ),
                "logged_at": _maybe_edge_case(
                    rng,
                    INVALID_TIMESTAMPS[1:],
                    logged_at.replace(tzinfo=None).isoformat(),
                ),
                "model_name": rng.choice(("price_model", "Price_model")),
                "model_alias": rng.choice(("champion", "")),
            }
        )
    return rows


def _generate_runs(rng: Random) -> list[dict]:
    def generate_rmse_curve() -> list[float | None]:
        length = rng.choice((0, 1, 50, 51, 140))
        invalid_rate = rng.choice((0.1, 1))
        return [
            _maybe_edge_case(
                rng, (None, NAN, -INFINITY), rng.randrange(90), invalid_rate
            )
            for _ in range(length)
        ]

    edge_case_metrics = (
        None,
        {},
        {"test_rmse": None},
        {"test_rmse": NAN},
        {"test_rmse": -INFINITY},
        {"Test_rmse": 0},
    )
    return [
        {
            "run_id": f"run-{run_index}",
            "experiment": rng.choice(("a", "a", "A", f"single-{run_index}")),
            "model_name": f"model-{rng.randrange(14)}",
            "run_name": rng.choice((None, "compact")),
            "start_time": timestamp_at(rng.randrange(3)),
            "metrics": _maybe_edge_case(
                rng, edge_case_metrics, {"test_rmse": rng.choice((9.0, 12.0))}, 0.6
            ),
            "model_path": rng.choice((None, f"models/{run_index}")),
            "val_rmse": _maybe_edge_case(rng, (None,), generate_rmse_curve()),
        }
        for run_index in range(70)
    ]


def _generate_model_versions(rng: Random) -> list[dict]:
    return [
        {
            "model_name": f"model-{model_index}",
            "version": version,
            "run_id": _maybe_edge_case(
                rng, (None, "deleted"), f"run-{rng.randrange(70)}"
            ),
            "model_alias": _maybe_edge_case(
                rng, (None, "Champion", "challenger"), "champion", 0.4
            ),
        }
        for model_index in range(3, 17)
        for version in rng.sample(range(1, 9), 3)
    ]
