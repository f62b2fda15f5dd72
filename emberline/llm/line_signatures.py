"""MinHash signatures of the character shingles of lines, in DataFrame operations alone.

Every coordinate has a random order of its own, so coordinates agree independently however few shingles a line
has. Each order is drawn in two steps: a sixteenth of all shingles comes first, and a hash ranks the rest of the
way. A long line almost always has some shingle that comes first, and then no other need be ranked. So its
shingles update three minima each instead of 48. Short lines, and those left without a minimum, rank them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from emberline.functions.sql import aggregate
from emberline.llm.shuffles import is_broadcastable, skew_safe_join, settle

MAX_SIGNATURE_LENGTH = 64
LONG_LINE_BYTES = 100
# Each coordinate puts first one in 2 to this power of the shingles.
_SAMPLE_BITS = 4
_SHINGLES_PER_ROW = 16


def explode_shingles(rows: DataFrame, size: int) -> DataFrame:
    """One row per shingle of each ``line``, with its hash as ``element`` and its first byte ``at``."""
    return _explode_shingle_offsets(rows, size, 1).selectExpr(
        "*", f"{_shingle_hash('at', size)} AS element"
    )


def explode_shingle_batches(rows: DataFrame, size: int) -> DataFrame:
    """As ``shingled``, with several ``elements`` in each row. The last shingle of a line fills up its last row."""
    elements = (
        _shingle_hash(f"least(at + {4 * n}, {_last_shingle_offset(size)})", size)
        for n in range(_SHINGLES_PER_ROW)
    )
    return _explode_shingle_offsets(rows, size, _SHINGLES_PER_ROW).selectExpr(
        "*", f"array({', '.join(elements)}) AS elements"
    )


def _explode_shingle_offsets(rows: DataFrame, size: int, step: int) -> DataFrame:
    """Four bytes per character let a shingle be found without scanning the line."""
    widened = rows.selectExpr(
        "* EXCEPT (line)", "encode(make_valid_utf8(line), 'UTF-32') AS wide"
    )
    return widened.selectExpr(
        "*", f"explode(sequence(1, {_last_shingle_offset(size)}, {4 * step})) AS at"
    )


def _last_shingle_offset(size: int) -> str:
    return f"greatest(1, length(wide) - {4 * size - 1})"


def _shingle_hash(start: str, size: int) -> str:
    return f"shiftrightunsigned(xxhash64(substring(wide, {start}, {4 * size})), 1)"


def banded_signatures(
    lines: DataFrame, shingle_chars: int, bands: int, rows_per_band: int
) -> DataFrame:
    """For each distinct ``node`` of some rows with a ``line``: whether it ``repeats``, and the hash of each band.

    Shingles exist only inside generated loops. Either way of ranking gives a line the same signature.
    """
    coordinates = range(bands * rows_per_band)
    if len(coordinates) > MAX_SIGNATURE_LENGTH:
        raise ValueError(f"A signature has {MAX_SIGNATURE_LENGTH} coordinates at most")
    draws = " & ".join(f"xxhash64(element ^ {draw}L)" for draw in range(_SAMPLE_BITS))

    def signed(rows: DataFrame, repeats: str, minimum: str) -> DataFrame:
        least = [
            minimum.format(
                rank=f"shiftrightunsigned(hash(element ^ {n}L), 1)",
                is_first=f"shiftleft(firsts, {n}) < 0",
            )
            for n in coordinates
        ]
        hashes = (
            f"xxhash64({n}, {', '.join(least[n : n + rows_per_band])})"
            for n in coordinates[::rows_per_band]
        )
        return aggregate(
            explode_shingles(rows, shingle_chars).selectExpr("*", f"{draws} AS firsts"),
            ["node"],
            f"{repeats} AS repeats",
            f"IF({' | '.join(least)} IS NULL, NULL, array({', '.join(hashes)})) AS bands",
        )

    is_long = f"octet_length(line) >= {LONG_LINE_BYTES}"
    spread_by = ", ".join(lines.drop("line").columns)
    quick = settle(
        signed(
            lines.filter(is_long),
            "count_if(at = 1) > 1",
            "min({rank}) FILTER (WHERE {is_first})",
        )
    )
    unsigned = quick.filter("bands IS NULL").selectExpr("node", "true AS is_unsigned")
    marked = skew_safe_join(
        lines, unsigned, "node", spread_by, "left", is_broadcastable(unsigned)
    )
    rest = aggregate(
        marked.filter(f"is_unsigned OR NOT {is_long}"),
        ["node", "line"],
        "count(*) AS copies",
    )
    thorough = signed(
        rest,
        "max(copies) > 1",
        "min({rank} | IF({is_first}, shiftleft(1, 31), 0)) & ~shiftleft(1, 31)",
    )
    return quick.filter("bands IS NOT NULL").union(settle(thorough))
