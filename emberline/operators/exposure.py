"""Interface exposure: housing within a buffer distance of a *source*, a polygon that is mostly fuel.

``partition_cols`` names columns of the polygon table, such as ``area_code``, that partition the map.
Exposure is only computed within a partition. These columns come first in every result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from emberline.config import BANDS, DEFAULT_CONFIG, Config
from emberline.functions.sql import aggregate, double, total
from emberline.functions.zones import compact_zones, zones
from emberline.operators.observations import polygon_totals
from emberline.operators.outlines import with_measures, with_outlines
from emberline.operators.spatial_join import proximity_join
from emberline.operators.zones import explode_bands
from emberline.runtime import rebalance_by_keys

PAIR_KEY = ("fuel_polygon", "pop_polygon")
BAND_COLUMNS = tuple(
    f"exposure{band}_{measure}"
    for measure in ("cardinality", "fuel_ha")
    for band in BANDS
)
INTERFACE_COLUMNS = (
    "prevalent_exposure",
    "isoperimetric_quotient",
    "id_polygon",
    "exposed_ha",
    *BAND_COLUMNS,
    "selfexposed",
)


def fuel_land(
    fuel: DataFrame, polygons: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``geom`` and the fuel totals of each polygon that has fuel and a usable outline."""
    return _join_totals_to_outlines(fuel, "fuel", polygons, partition_cols)


def residential_polygons(
    residential: DataFrame, polygons: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``geom`` and the housing totals of each polygon that has housing and a usable outline."""
    return _join_totals_to_outlines(residential, "pop", polygons, partition_cols)


def build_fuel_polygons(
    fuel: DataFrame, polygons: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return ``fuel_land`` with a buffer zone per band. Rebalances first, as zones are much larger than outlines."""
    return with_zones(
        rebalance_by_keys(fuel_land(fuel, polygons), "id_polygon"), config
    )


def with_zones(
    land: DataFrame, config: Config = DEFAULT_CONFIG, compact: bool = False
) -> DataFrame:
    """Insert buffer zones ``exposure1`` to ``exposure3`` after ``geom``, using ``compact_zones`` if ``compact`` is set."""
    zone_distances = {
        f"exposure{band}": double(distance_m)
        for band, distance_m in config.distances.items()
    }
    zone_cols = (compact_zones if compact else zones)("geom", zone_distances)
    insert_at = land.columns.index("geom") + 1
    return land.select(*land.columns[:insert_at], *zone_cols, *land.columns[insert_at:])


def sources(fuel_polygons: DataFrame, config: Config = DEFAULT_CONFIG) -> DataFrame:
    return fuel_polygons.filter(
        f"accum_fuel_rel_area >= {double(config.interface_min_fuel_area)}"
    )


def find_exposure_pairs(
    source_polygons: DataFrame,
    housing: DataFrame,
    distance_m: float,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Pair each source with the housing polygons its buffer intersects, and the distance ``reach_m`` at which it does.

    The ids are renamed to ``fuel_polygon`` and ``pop_polygon``, and all other columns are passed through.
    This is cheaper than joining them back later, and avoids a skewed join when one forest is in a third of the pairs.
    """
    return proximity_join(
        source_polygons.withColumnRenamed("id_polygon", "fuel_polygon"),
        housing.withColumnRenamed("id_polygon", "pop_polygon"),
        distance_m,
        ["reach_m"],
        partition_cols,
    )


def exposure_class_expr(reach_m: str, config: Config = DEFAULT_CONFIG) -> str:
    """Return SQL for the exposure class: the lowest-numbered band that covers ``reach_m``, or null if none does."""
    when_clauses = (
        f"WHEN {reach_m} <= {double(distance_m)} THEN {band}"
        for band, distance_m in config.distances.items()
    )
    return f"CASE {' '.join(when_clauses)} END"


def exposure_pairs(
    fuel_polygons: DataFrame,
    housing: DataFrame,
    config: Config = DEFAULT_CONFIG,
    partition_cols: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per band, source and housing polygon that intersects the source's buffer for that band.

    Bands are cumulative, and a polygon that is both source and housing pairs with itself.
    ``carried`` names additional columns of ``housing`` to pass through.
    """
    pairs = find_exposure_pairs(
        sources(fuel_polygons, config).select(
            *partition_cols, "id_polygon", "accum_fuel_ha", "geom"
        ),
        housing.select(*partition_cols, "id_polygon", "accum_pop_ha", *carried, "geom"),
        config.widest_distance,
        partition_cols,
    )
    band_pairs = explode_bands(pairs, config.distances).filter("reach_m <= metres")
    return band_pairs.select(
        *partition_cols, "band", *PAIR_KEY, "accum_fuel_ha", "accum_pop_ha", *carried
    )


def summarize_exposure(pairs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Aggregate pairs to one row per exposed housing polygon, as in ``interface`` but without the shape metric."""
    return aggregate(
        pairs.withColumnsRenamed(
            {"pop_polygon": "id_polygon", "accum_pop_ha": "exposed_ha"}
        ),
        ["id_polygon", "exposed_ha", *carried],
        "min(band) AS prevalent_exposure",
        *(f"count_if(band = {band}) AS exposure{band}_cardinality" for band in BANDS),
        *(
            f"{total('accum_fuel_ha', f'band = {band}')} AS exposure{band}_fuel_ha"
            for band in BANDS
        ),
        "bool_or(fuel_polygon = id_polygon) AS selfexposed",
    )


def interface(
    pairs: DataFrame, polygons: DataFrame, leading_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each exposed housing polygon's source count and fuel area per band, lowest band and compactness.

    Areas are not clipped: ``exposed_ha`` is the polygon's total housing area, and each source counts in full.
    ``leading_cols`` names columns of ``polygons`` to put first.
    """
    return with_measures(summarize_exposure(pairs).join(polygons, "id_polygon")).select(
        *leading_cols, *INTERFACE_COLUMNS
    )


def interface_polygons(interface_df: DataFrame, polygons: DataFrame) -> DataFrame:
    """Join each polygon's geometry onto the ``interface`` result, for mapping."""
    return interface_df.join(
        polygons.select("id_polygon", "geom"), "id_polygon"
    ).select(*interface_df.columns, "geom")


def compute_band_stats(pairs: DataFrame) -> DataFrame:
    """Compute the source count (``cardinality``) and total ``fuel_ha`` per band and exposed housing polygon."""
    return aggregate(
        pairs.withColumnsRenamed(
            {"pop_polygon": "id_polygon", "accum_pop_ha": "exposed_ha"}
        ),
        ["band", "id_polygon", "exposed_ha"],
        "count(*) AS cardinality",
        "sum(accum_fuel_ha) AS fuel_ha",
    )


def combine_bands(*band_stats: DataFrame) -> DataFrame:
    """Full outer join the separate ``compute_band_stats`` results of bands 1 to 3, filling missing bands with zeros."""
    band_structs = (
        df.selectExpr(
            "id_polygon", f"struct(exposed_ha, cardinality, fuel_ha) AS band{band}"
        )
        for band, df in zip(BANDS, band_stats, strict=True)
    )
    return reduce(
        lambda acc, df: acc.join(df, "id_polygon", "full"), band_structs
    ).selectExpr(
        "id_polygon",
        f"coalesce({', '.join(f'band{band}.exposed_ha' for band in BANDS)}) AS exposed_ha",
        *(
            f"coalesce(band{band}.cardinality, 0L) AS exposure{band}_cardinality"
            for band in BANDS
        ),
        *(
            f"coalesce(band{band}.fuel_ha, 0D) AS exposure{band}_fuel_ha"
            for band in BANDS
        ),
    )


def _join_totals_to_outlines(
    observations: DataFrame,
    kind: str,
    polygons: DataFrame,
    partition_cols: Sequence[str],
) -> DataFrame:
    joined = with_outlines(polygon_totals(observations, kind), polygons)
    return joined.select(
        *partition_cols,
        "id_polygon",
        "geom",
        f"accum_{kind}_rel_area",
        f"accum_{kind}_ha",
    )
