"""Configurable reporting conventions."""

from dataclasses import dataclass
from datetime import date

# Reporting date for the standalone queries, fixed so that their results are reproducible.
DEFAULT_AS_OF = date(2026, 3, 15)


@dataclass(frozen=True)
class Conventions:
    """Date and age band settings for the star schema. The defaults reproduce the existing dashboards.

    Attributes:
        first_year, last_year: Inclusive year range of the date dimension. Reports exclude rows dated outside it.
        time_zone: Time zone used to convert timestamps, such as check-in times, to dates.
        iso_week_years: Pair week numbers with the ISO year. By default they are paired with the calendar
            year, which puts 30 December 2024 in week 1 of 2024.
        complete_age_bands: Use a separate band for ages 51 to 65 instead of counting them as '66 and above'.
    """

    first_year: int = 2020
    last_year: int = 2030
    time_zone: str = "UTC"
    iso_week_years: bool = False
    complete_age_bands: bool = False

    @property
    def first_day(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.last_year, 12, 31)


DEFAULT_CONVENTIONS = Conventions()
