"""Definitions and ingestion rules for the three market feeds."""

from dataclasses import dataclass

from spotwatt import schemas
from spotwatt.schemas import Table


@dataclass(frozen=True)
class Feed:
    """Ingestion settings for one type of provider response.

    Attributes:
        name: The feed's name in the fetch log.
        landed: The landing table of raw responses.
        stored: The keyed target table that responses are merged into.
        value: The target column that holds the reading.
        valid_range: Optional inclusive bounds for a valid reading.
        max_zone_length: The maximum zone code length that the target table accepts.
        revisable: Whether later runs overwrite stored values. Otherwise the first value is kept.
        measures: For generation, the measures summed into each fuel's stored amount.
    """

    name: str
    landed: Table
    stored: Table
    value: str
    valid_range: tuple[float, float] | None = None
    max_zone_length: int | None = None
    revisable: bool = False
    measures: tuple[str, ...] = ()

    @property
    def is_wide(self) -> bool:
        """Whether a response has a column per fuel label rather than a single reading."""
        return self.value not in self.landed.columns


PRICES = Feed(
    "price",
    schemas.PRICE_FEED,
    schemas.STORED_PRICES,
    schemas.PRICE,
    valid_range=(-500, 5000),
    revisable=True,
)
LOAD = Feed(
    "load",
    schemas.LOAD_FEED,
    schemas.STORED_LOAD,
    schemas.LOAD,
    valid_range=(0, 100_000),
    max_zone_length=5,
)
GENERATION = Feed(
    "generation",
    schemas.GENERATION_FEED,
    schemas.STORED_GENERATION,
    schemas.GENERATION,
    max_zone_length=10,
    measures=("output", "consumption"),
)

ALL = (PRICES, LOAD, GENERATION)
SINGLE_VALUED = (PRICES, LOAD)
BY_NAME = {feed.name: feed for feed in ALL}
