from dataclasses import replace

from spotwatt import feeds
from spotwatt.operators import cleaning
from spotwatt.operators.frames import create_local_dataframe
from spotwatt.operators.generation import unpivot
from spotwatt.schemas import STORED_PRICES
from tests.builders import timestamp_at, landed, values

FIXED_NOW = timestamp_at(999)


def test_unpivot_handles_missing_label_columns(spark):
    row = landed(0, 0, solar=4.0, waste=1.0)
    schema = (
        feeds.PRICES.landed.schema[:6].add("solar", "double").add("waste", "double")
    )
    parsed_df = cleaning.with_parsed_timestamps(
        create_local_dataframe(spark, [row], schema)
    )
    assert values(unpivot(parsed_df), "gen_mw") == [4.0]
    assert unpivot(parsed_df.drop("solar")).isEmpty()
