"""Z-order codes and geohashes for square longitude/latitude grid cells."""

from __future__ import annotations

from emberline.functions.sql import Point

# The standard geohash alphabet.
BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"


def cell_degrees(lon_bits: int) -> float:
    return 360 / 2**lon_bits


def z_order(cell: Point, lon_bits: int) -> str:
    """Interleave the bits of a cell's column and row indices, given relative to longitude 0 and latitude 0."""
    column = f"({cell.x} + {2 ** (lon_bits - 1)}L)"
    row = f"({cell.y} + {2 ** (lon_bits - 2)}L)"
    bits = [f"shiftleft({column} & {1 << bit}, {bit})" for bit in range(lon_bits)]
    bits += [f"shiftleft({row} & {1 << bit}, {bit + 1})" for bit in range(lon_bits - 1)]
    return f"({' | '.join(bits)})"


def geohash_lon_bits(length: int) -> int:
    """Return the number of longitude bits in a geohash. Only geohashes of odd length have square cells."""
    if length not in (1, 3, 5, 7, 9):
        raise ValueError(
            f"The geohash length must be odd and at most 9, but is {length}"
        )
    return (5 * length + 1) // 2


def encode_geohash(code: str, length: int) -> str:
    """Encode a Z-order code of ``5 * length`` bits as a base-32 geohash."""
    digits = (
        f"int(shiftright({code}, {5 * position}) & 31)"
        for position in reversed(range(length))
    )
    return "concat({})".format(
        ", ".join(f"substr('{BASE32}', {digit} + 1, 1)" for digit in digits)
    )
