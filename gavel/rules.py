"""The market's business rules. Jobs take each of them as a parameter with these defaults."""

from dataclasses import dataclass
from datetime import datetime, timedelta

# Maximum number of unknown items to look up per backfill run.
BACKFILL_LIMIT = 200
# Minimum amount, in gold, by which a listing must undercut its value to count as an offer.
MIN_MARGIN = 1.0


@dataclass(frozen=True)
class SaleRules:
    """Rules for inferring sales, which the market never reports.

    A listing first seen with ``duration`` has 12 to 48 hours left. If it appears in at most
    ``max_sightings`` hourly polls, it disappeared before it could expire and is treated as sold.
    A listing is classified only once ``maturity_hours`` hour boundaries have passed between its
    first sighting and ``as_of``, a timezone-naive UTC timestamp.
    """

    as_of: datetime
    maturity_hours: int = 48
    duration: str = "VERY_LONG"
    max_sightings: int = 12

    @property
    def matured_before(self) -> datetime:
        """The maturity cutoff: listings first seen before this time are mature."""
        as_of_hour = self.as_of.replace(minute=0, second=0, microsecond=0)
        return as_of_hour - timedelta(hours=self.maturity_hours - 1)
