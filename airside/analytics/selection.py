"""Filters for dashboards and maps."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airside.functions import calendar, text


@dataclass(frozen=True)
class Selection:
    """Filters combined with AND. Each lists its allowed values; an empty one matches everything.

    ``aircraft`` holds uppercase registrations. ``aircraft_types`` match by prefix, so ``"A32"``
    matches a whole family. Missing airlines and aircraft are labelled ``Unknown``.
    """

    airports: Sequence[str] = ()
    airlines: Sequence[str] = ()
    aircraft: Sequence[str] = ()
    aircraft_types: Sequence[str] = ()
    years: Sequence[int] = ()
    months: Sequence[int] = ()
    seasons: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not set(self.seasons) <= set(calendar.SEASONS):
            raise ValueError(
                f"seasons must be among {calendar.SEASONS}, not {self.seasons}"
            )

    @property
    def needs_aircraft(self) -> bool:
        return bool(self.aircraft or self.aircraft_types)

    def takes_month(self, year_month: str) -> bool:
        """Return whether a yyyy-MM partition may hold matches; other labels are never pruned."""
        if not re.fullmatch(r"\d{4}-\d\d", year_month):
            return True
        year, month = map(int, year_month.split("-"))
        season = calendar.SEASONS[month % 12 // 3]
        filters = ((year, self.years), (month, self.months), (season, self.seasons))
        return all(value in allowed for value, allowed in filters if allowed)

    def condition(self) -> Column:
        """Build the predicate for labelled rows, referencing only columns with an active filter."""
        filters = [
            (F.col("airport"), self.airports),
            (F.col("airline"), self.airlines),
            (F.col("aircraft"), self.aircraft),
            (F.year("flight_date"), self.years),
            (F.month("flight_date"), self.months),
            (calendar.season("flight_date"), self.seasons),
        ]
        predicates = [column.isin(*allowed) for column, allowed in filters if allowed]
        if self.aircraft_types:
            predicates.append(
                reduce(or_, map(F.col("aircraft_iata").startswith, self.aircraft_types))
            )
        return reduce(and_, predicates, F.lit(True))


def with_aircraft_labels(flights: DataFrame) -> DataFrame:
    """Add the ``aircraft`` (normalized registration) and ``aircraft_type`` columns."""
    return flights.withColumns(
        {
            "aircraft": text.unknown_if_null(
                text.normalize_code("aircraft_registration")
            ),
            "aircraft_type": text.unknown_if_null("aircraft_iata"),
        }
    )
