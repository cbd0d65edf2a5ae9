"""Device-name parsing.

Devices of the structured types are named ``prefix-ag-type_code-manufacturer-nr``;
``ag`` is the road intersection. For those types the four parts after the
prefix are taken by position ('' when a part is missing); for every other type
they are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEVICE_PARTS = ("ag", "type_code", "manufacturer", "nr")


def name_part(obj: Column, position: int) -> Column:
    """Hyphen-separated part ``position`` (from 1) of a device name; '' past the end."""
    return F.split_part(obj, F.lit("-"), F.lit(position))


def device_parts(obj: Column, structured: Column) -> dict[str, Column]:
    """Columns ag, type_code, manufacturer and nr for a name and a boolean
    telling whether the row's type is structured."""
    return {part: F.when(structured, name_part(obj, i + 2)) for i, part in enumerate(DEVICE_PARTS)}
