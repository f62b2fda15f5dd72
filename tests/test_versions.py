"""Tests for the data a revision reads and rewrites, and for diffs between the resulting build versions."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from emberline.plans.stored import (
    OBSERVATION_TABLES,
    ID_AND_HECTARE_COLUMNS,
    STORED_PRODUCTS,
    Build,
)
from emberline.plans.versions import (
    DIFF_COLUMNS,
    compare_build_versions,
    compare_versions,
)
from tests.compare import assert_same_rows, index_by_key, to_records

OUTLINE_REVISION_SCHEMA = (
    "revision_id bigint, id_polygon bigint, revised_at timestamp, received_at timestamp, "
    "is_deleted boolean, geom binary"
)


def diff_product(product, old_df, new_df):
    def build_diff_row(old, new, changed_columns=None):
        id_column, hectare_column = ID_AND_HECTARE_COLUMNS[product]
        row = old or new
        change_type = "changed" if changed_columns else "removed" if old else "added"
        old_new_values = [
            record.get(name)
            for name in (hectare_column, "prevalent_exposure")
            for record in (old, new)
        ]
        values = (
            product,
            change_type,
            *map(row.get, (id_column, "fuel_polygon", "category", "rel_area")),
            changed_columns,
            *old_new_values,
        )
        return dict(zip(DIFF_COLUMNS, values, strict=True))

    def values_match(a, b):
        return (
            a == pytest.approx(b, rel=1e-9, abs=1e-9)
            if isinstance(b, float)
            else a == b
        )

    if product in OBSERVATION_TABLES:
        old, new = (
            Counter(tuple(row.items()) for row in to_records(df))
            for df in (old_df, new_df)
        )
        removed, added = (
            map(dict, difference.elements()) for difference in (old - new, new - old)
        )
        return [
            *(build_diff_row(row, {}) for row in removed),
            *(build_diff_row({}, row) for row in added),
        ]
    key_columns = [name for name in old_df.columns if name.endswith("_polygon")]
    old, new = index_by_key(old_df, *key_columns), index_by_key(new_df, *key_columns)
    diff_rows = [
        build_diff_row(old.get(key, {}), new.get(key, {}))
        for key in old.keys() ^ new.keys()
    ]
    for key in old.keys() & new.keys():
        if changed_columns := ",".join(
            name
            for name in sorted(old[key])
            if not values_match(old[key][name], new[key][name])
        ):
            diff_rows.append(build_diff_row(old[key], new[key], changed_columns))
    return diff_rows


def diff_all_products(spark, out, *versions):
    builds = [Build(spark, out, version) for version in versions]
    return [
        row
        for name in STORED_PRODUCTS
        for row in diff_product(name, *(build.read(name) for build in builds))
    ]


def test_compare_build_versions(spark, location, tables, out):
    actual = to_records(compare_build_versions(spark, location, out=out))
    assert {row["change_type"] for row in actual} == {"added", "removed", "changed"}
    assert_same_rows(actual, diff_all_products(spark, out, 1, 2))
    assert_same_rows(
        Build(spark, out, 1).read("interface"), tables.expected("interface")
    )
    assert compare_versions(spark, out, 1, 1).isEmpty()


def corrupt_outline_coordinates(partition_dir):
    """Corrupt the coordinate columns in a partition's Parquet files, leaving the other columns readable."""
    for file in partition_dir.glob("*.parquet"):
        row_group = pq.read_metadata(file).row_group(0)
        content = bytearray(file.read_bytes())
        for column in map(row_group.column, range(row_group.num_columns)):
            if ".pieces." in column.path_in_schema:
                content[column.data_page_offset : column.data_page_offset + 8] = (
                    b"\xff" * 8
                )
        file.write_bytes(content)
        file.with_name(f".{file.name}.crc").unlink()
