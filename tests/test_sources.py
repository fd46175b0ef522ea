import csv

import pytest

from spotwatt import feeds
from spotwatt.operators.frames import create_local_dataframe
from spotwatt.operators.generation import label_report
from spotwatt.plans.scoring import export_prediction_log
from spotwatt.schemas import PREDICTION_LOG, STORED_LOAD
from spotwatt.sources import landing
from spotwatt.sources.tables import read_table_from_folder
from tests.builders import (
    NAN,
    timestamp_at,
    list_parquet_files,
    write_table_file,
    landed,
    collect_records,
    values,
)
from tests.comparison import assert_same_rows

# Synthetic strings that CSV parsers commonly mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    "\\",
    '\\"',
    "a\r\nb",
    "\r",
    "\n",
    "a\n",
    ",",
    "#x",
    "null",
    "\0",
    "\ufeff",
]


def test_export_writes_standard_csv_and_overwrites_previous_export(spark, tmp_path):
    row = {
        "country_code": ' "Ζ",\n',
        "logged_at": "2023-06-01T00:00:00",
        "model_name": "m",
        "model_alias": "",
    }
    log_path = write_table_file(tmp_path, PREDICTION_LOG, [row, row])
    for _ in range(2):
        export_prediction_log(spark, log_path, f"{tmp_path}/new/export")
    (csv_path,) = (tmp_path / "new" / "export").glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert list(csv.DictReader(csv_file)) == [{**row, "prediction_eur_mwh": ""}] * 2


def test_export_raises_when_output_dir_contains_unrelated_files(spark, tmp_path):
    log_path = write_table_file(tmp_path, PREDICTION_LOG, [])
    with pytest.raises(FileExistsError):
        export_prediction_log(spark, log_path, str(tmp_path))
    assert list_parquet_files(log_path)


def test_landing_files_round_trip(spark, awkward_data, tmp_path):
    prices_df, generation_df = (
        read_table_from_folder(spark, awkward_data, feed.landed)
        for feed in (feeds.PRICES, feeds.GENERATION)
    )
    landing.write_landing_files(prices_df, feeds.PRICES, str(tmp_path))
    landing.write_landing_files(generation_df, feeds.GENERATION, str(tmp_path))
    assert_same_rows(
        landing.read_landing_files(spark, str(tmp_path), feeds.PRICES), prices_df
    )
    reloaded_df = landing.read_landing_files(spark, str(tmp_path), feeds.GENERATION)
    assert sorted(map(repr, collect_records(reloaded_df))) == sorted(
        map(repr, collect_records(generation_df))
    )


def test_read_zone_window_filters_by_utc_time_with_inclusive_bounds(spark, tmp_path):
    rows = [landed(hour, hour, price_eur_mwh=hour, load_mw=NAN) for hour in range(4)]
    rows += [
        landed(9, 0, period_start="2023-01-24T23:30:00-02:00", price_eur_mwh=9),
        landed(8, 1, zone="fr"),
        rows[1],
    ]
    for feed in feeds.SINGLE_VALUED:
        landing.write_landing_files(
            create_local_dataframe(spark, rows, feed.landed.schema), feed, str(tmp_path)
        )
    window_df = landing.read_zone_window(
        spark, str(tmp_path), "FR", timestamp_at(1), timestamp_at(2)
    )
    assert values(window_df, "reading", "feed", "seq") == [None, None, None, 1, 2, 9]


def test_label_report_lists_only_labels_with_values(spark):
    rows = [
        landed(0, 0, waste=1.0, nuclear=NAN, solar={"output_mw": None}),
        landed(1, 1, energy_storage={"consumption_mw": 0.0}, biomass=2.0),
        landed(0, 0, fetch_id=2),
    ]
    report = collect_records(
        label_report(
            create_local_dataframe(spark, rows * 2, feeds.GENERATION.landed.schema)
        ),
        "fetch_id",
    )
    expected = [(1, 2, "biomass,energy_storage,waste", 2, True), (2, 1, "", 0, False)]
    assert [tuple(row.values()) for row in report] == expected
