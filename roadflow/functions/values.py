"""Value rules: people per vehicle class and numeric text."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# People carried per counted vehicle, by vehicle class code:
# class 1 = 1, class 2 = 5, class 3 = 7, class 4 = 4, class 5 = 50.
PEOPLE_PER_VEHICLE = {"1": 1, "2": 5, "3": 7, "4": 4, "5": 50}

DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

KNOWN_CLASSES = tuple(PEOPLE_PER_VEHICLE)


def people_per_vehicle(vehicle_class: Column | str) -> Column:
    """Weight of a class code; null for unknown or null classes."""
    mapping = F.create_map(*[F.lit(v) for v in chain(*PEOPLE_PER_VEHICLE.items())])
    cls = F.col(vehicle_class) if isinstance(vehicle_class, str) else vehicle_class
    return F.try_element_at(mapping, cls)


def people(vehicles: Column | str, vehicle_class: Column | str) -> Column:
    """Estimated people: vehicle count times the class weight (null if either is unknown)."""
    count = F.col(vehicles) if isinstance(vehicles, str) else vehicles
    return count * people_per_vehicle(vehicle_class)


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def decimal_comma(text: Column | str) -> Column:
    """Number written with a decimal comma (``4,4112000``); null when unparseable."""
    col = F.col(text) if isinstance(text, str) else text
    return _decimal(F.regexp_replace(F.trim(col), ",", "."))


def whole_number(text: Column | str) -> Column:
    """Integer text (``"12"``); blanks, ``-`` and other junk give null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.trim(col).try_cast("bigint")


def decimal_number(text: Column | str) -> Column:
    """Decimal text with a point (``"64.5"``); junk, ``NaN`` and ``12d`` give null."""
    col = F.col(text) if isinstance(text, str) else text
    return _decimal(F.trim(col))
