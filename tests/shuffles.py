"""Helpers for inspecting the shuffles in a query's physical plan."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
    """Return the partition count of each shuffle, excluding `SinglePartition` exchanges."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return [
        int(count)
        for count in re.findall(r"Exchange \w+\(.*, (\d+)\), [A-Z_]+", plan.getvalue())
    ]
