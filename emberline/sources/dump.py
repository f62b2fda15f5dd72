"""Read and write cover observations as CSV with a header (RFC 4180).

An unquoted empty field is null and a quoted one is an empty string. Fields may contain line
breaks, and large files are still read in parallel.
"""

from __future__ import annotations

import csv
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_csv, inline

from emberline.functions.sql import union_all
from emberline.sources.records import read_records
from emberline.sources.store import TableSet
from emberline.sources.tables import SchemaError

COVER_TYPES = {
    "id_polygon": "bigint",
    "id_coberturas": "smallint",
    "atributos": "string",
    "superf_por": "double",
    "superf_ha": "double",
}
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_cover_dump(cover: DataFrame, path: str) -> None:
    """Write cover rows to a new directory of CSV files."""
    cover.write.options(**_CSV_OPTIONS, header=True, lineSep="\n").csv(path)


def read_cover_dump(
    spark: SparkSession, path: str, id_type: str = "bigint"
) -> DataFrame:
    """Return one row per CSV record, with ``status`` ``'ok'`` or ``'malformed'`` and ``raw_text`` if malformed.

    Fields that cannot be parsed as their type are null. Columns may be in any order, and extra columns
    are ignored. Raises ``SchemaError`` if a column is missing or the files have different headers.
    Records may end in LF or CRLF, and blank lines between them are skipped.
    """
    types = COVER_TYPES | {"id_polygon": id_type}
    records = read_records(spark, path)
    headers = [
        text.removeprefix("\ufeff")
        for (text,) in records.filter("is_first").select("text").distinct().take(2)
    ]
    if len(headers) > 1:
        raise SchemaError(
            f"The files at {path} have different headers, such as {' and '.join(map(repr, headers))}"
        )
    header = next(csv.reader(headers), [])
    if missing := [name for name in types if name not in header]:
        raise SchemaError(f"The dump at {path} has no column {', '.join(missing)}")
    schema = ", ".join(
        [
            *(f"field{i} {types.get(name, 'string')}" for i, name in enumerate(header)),
            "fault string",
        ]
    )
    # Spark reads values equal to nullValue as null even when quoted, so use a random marker that matches no data.
    options = _CSV_OPTIONS | {
        "nullValue": uuid.uuid4().hex,
        "columnNameOfCorruptRecord": "fault",
    }
    # Use a generator to prevent column pruning, which would hide parse errors in fields that a query does not use.
    fields = inline(array(from_csv("text", schema, options)))
    return (
        records.filter("NOT is_first AND text != ''")
        .select("text", fields)
        .selectExpr(
            *(f"field{header.index(name)} AS {name}" for name in types),
            "IF(fault IS NULL, 'ok', 'malformed') AS status",
            "IF(fault IS NULL, NULL, text) AS raw_text",
        )
    )


def load_cover_dump(
    spark: SparkSession, path: str, out: str, id_type: str = "bigint"
) -> DataFrame:
    """Load a dump into the ``cover`` and ``quarantine`` tables at ``out`` and return each record with its status."""
    records = read_cover_dump(spark, path, id_type)
    tables = TableSet(spark, out)
    stored = tables.write_all(
        {
            "cover": records.filter("status = 'ok'").select(*COVER_TYPES),
            "quarantine": records.filter("status != 'ok'"),
        }
    )
    tables.publish()
    return union_all(
        [
            stored["cover"].selectExpr("*", "'ok' AS status"),
            stored["quarantine"].drop("raw_text"),
        ]
    )
