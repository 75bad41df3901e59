"""Geohash cells and great-circle distances.

A geohash identifies a cell in a regular grid. Jobs use the numeric cell ID (row * grid width + column) as the
join and grouping key, so neighbours can be computed arithmetically. Geohash strings are only generated for output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000

GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

# (north, east) offsets of the eight neighbouring cells, in the order N, S, E, W, NE, NW, SE, SW.
NEIGHBOUR_OFFSETS = (
    (1, 0),
    (-1, 0),
    (0, 1),
    (0, -1),
    (1, 1),
    (1, -1),
    (-1, 1),
    (-1, -1),
)


@dataclass(frozen=True)
class GeohashGrid:
    """The grid of cells for geohashes with ``precision`` characters."""

    precision: int

    def __post_init__(self) -> None:
        if not 1 <= self.precision <= 12:
            raise ValueError(f"A geohash has 1 to 12 characters, not {self.precision}.")

    @property
    def row_bits(self) -> int:
        """The number of geohash bits that encode latitude."""
        return 5 * self.precision // 2

    @property
    def column_bits(self) -> int:
        """The number of geohash bits that encode longitude."""
        return 5 * self.precision - self.row_bits

    @property
    def height(self) -> int:
        """The number of grid rows from pole to pole."""
        return 1 << self.row_bits

    @property
    def width(self) -> int:
        """The number of grid columns around the globe."""
        return 1 << self.column_bits

    def row(self, cell_id: Column) -> Column:
        """Return a cell's row index, counted from the south pole."""
        return F.shiftright(cell_id, self.column_bits)

    def column(self, cell_id: Column) -> Column:
        """Return a cell's column index, counted eastward from the antimeridian."""
        return cell_id.bitwiseAND(self.width - 1)

    def cell(self, latitude: Column, longitude: Column) -> Column:
        """Return the cell ID for a point, or null for invalid coordinates.

        A point on a boundary is assigned to the cell north or east of it, clamped to the last row or column.
        """
        row = _cell_index(latitude, 180, self.height)
        column = _cell_index(longitude, 360, self.width)
        return F.when(
            is_valid_coordinate(latitude, longitude), row * self.width + column
        )

    def enclosing(self, cell_id: Column, finer_grid: GeohashGrid) -> Column:
        """Return the ID of the parent cell in this grid for a cell of ``finer_grid``."""
        row = F.shiftright(finer_grid.row(cell_id), finer_grid.row_bits - self.row_bits)
        return row * self.width + F.shiftright(
            finer_grid.column(cell_id), finer_grid.column_bits - self.column_bits
        )

    def step(self, cell_id: Column, north: Column | int, east: Column | int) -> Column:
        """Return the cell ID at the given offset, or null beyond a pole. Longitude wraps at the antimeridian."""
        row = self.row(cell_id) + north
        column = F.pmod(self.column(cell_id) + east, F.lit(self.width))
        return F.when(row.between(0, self.height - 1), row * self.width + column)

    def steps(
        self, cell_id: Column, offsets: tuple[tuple[int, int], ...] = NEIGHBOUR_OFFSETS
    ) -> Column:
        """Return an array of the cell IDs at each (north, east) offset, with nulls for those beyond a pole."""
        offset_array = F.expr(
            "array("
            + ", ".join(f"array({north}, {east})" for north, east in offsets)
            + ")"
        )
        return F.transform(
            offset_array, lambda offset: self.step(cell_id, offset[0], offset[1])
        )

    def geohash(self, cell_id: Column) -> Column:
        """Encode a cell ID as a geohash string."""
        high = self.column(cell_id)
        low = self.row(cell_id)
        if self.precision % 2:
            high, low = low, high
        digits = F.conv(
            (_spread_bits(high) * 2 + _spread_bits(low)).cast("string"), 10, 32
        )
        return F.translate(
            F.lpad(digits, self.precision, "0"), _BASE32_DIGITS, GEOHASH_ALPHABET
        )

    def parse(self, geohash: Column) -> Column:
        """Decode a geohash to a cell ID, or return null if it is not a valid geohash of this precision."""
        bit_pairs = F.conv(
            F.translate(geohash, GEOHASH_ALPHABET, _BASE32_DIGITS), 32, 4
        )
        column = F.conv(F.translate(bit_pairs, "0123", "0011"), 2, 10).cast("bigint")
        row = F.conv(F.translate(bit_pairs, "0123", "0101"), 2, 10).cast("bigint")
        if self.precision % 2:
            column, row = row, column
        is_valid = geohash.rlike(rf"\A[{GEOHASH_ALPHABET}]{{{self.precision}}}\z")
        return F.when(is_valid, row * self.width + column)


def _cell_index(degrees: Column, span: int, num_cells: int) -> Column:
    """Return the cell index along one axis.

    Dividing before adding the offset prevents a point just below a boundary from rounding into the next cell.
    """
    hemisphere_max_index = F.when(degrees < 0, num_cells // 2 - 1).otherwise(
        num_cells - 1
    )
    return F.least(
        F.floor(degrees / (span / num_cells)) + num_cells // 2, hemisphere_max_index
    )


def _spread_bits(value: Column) -> Column:
    """Insert a zero between adjacent bits by parsing the binary digits as base 4."""
    return F.conv(F.bin(value), 4, 10).cast("bigint")


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude are both in range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def haversine_distance_m(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Compute the great-circle distance in metres between two points using the haversine formula."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lng_term = F.pow(F.sin(F.radians(lng_b - lng_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lng_term
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
