"""Column expressions for coordinate validation and spatial grid indexing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnan, signum, when

UNITS_PER_DEGREE = 10_000


def is_missing_coordinate(degrees: Column) -> Column:
    """Check whether a coordinate is missing. The source data uses 0 to redact an address."""
    return degrees.isNull() | isnan(degrees) | (degrees == 0)


def coordinate_or_null(degrees: Column) -> Column:
    """Return the coordinate, or null if it is missing or redacted."""
    return when(~is_missing_coordinate(degrees), degrees)


def is_missing_location(lat: str = "lat", lon: str = "lon") -> Column:
    """Check whether either coordinate is missing or redacted."""
    return is_missing_coordinate(col(lat)) | is_missing_coordinate(col(lon))


def is_valid_location(lat: str = "lat", lon: str = "lon") -> Column:
    """Check whether both coordinates are present and within their valid ranges."""
    return ~is_missing_location(lat, lon) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def to_grid_units(degrees: Column) -> Column:
    """Round to integer ten-thousandths of a degree, so that distance comparisons are exact.

    Rounds with a truncating cast because Spark's ``round`` does a slow decimal conversion per value.
    """
    return (degrees * UNITS_PER_DEGREE + signum(degrees) / 2).try_cast("int")


def grid_cell_index(units: Column, cell_size: int) -> Column:
    """Return the cell index along one axis, for cells ``cell_size`` units wide starting at zero."""
    return floor(units / cell_size).cast("int")
