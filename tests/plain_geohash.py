"""Reference geohash implementation based on interval bisection, used to verify the grid arithmetic."""

from __future__ import annotations

from daytrail.functions.geo import GEOHASH_ALPHABET, NEIGHBOUR_OFFSETS


def _encode_with_bounds(
    lat: float, lng: float, precision: int
) -> tuple[str, list[float], list[float]]:
    lat_bounds, lng_bounds, bits = [-90.0, 90.0], [-180.0, 180.0], ""
    for bit_index in range(5 * precision):
        bounds, value = (lat_bounds, lat) if bit_index % 2 else (lng_bounds, lng)
        midpoint = sum(bounds) / 2
        bounds[value < midpoint] = midpoint
        bits += "0" if value < midpoint else "1"
    return (
        "".join(
            GEOHASH_ALPHABET[int(bits[n : n + 5], 2)] for n in range(0, len(bits), 5)
        ),
        lat_bounds,
        lng_bounds,
    )


def geohash(lat: float, lng: float, precision: int = 6) -> str:
    return _encode_with_bounds(lat, lng, precision)[0]


def neighbours(lat: float, lng: float, precision: int = 6) -> list[str]:
    """Return the geohashes adjacent to a point's cell, computed by offsetting the cell centre."""
    _, (south, north), (west, east) = _encode_with_bounds(lat, lng, precision)
    centres = [
        (
            (south + north) / 2 + dy * (north - south),
            (west + east) / 2 + dx * (east - west),
        )
        for dy, dx in NEIGHBOUR_OFFSETS
    ]
    return [
        geohash(y, (x + 180) % 360 - 180, precision) for y, x in centres if abs(y) < 90
    ]
