"""Split CSV files into records in parallel, with support for multiline quoted fields.

Spark splits a text file at arbitrary line breaks, so a task cannot tell whether its split starts inside quotes.
Each line is therefore evaluated for both cases, and a first pass computes each split's end state for either
start state. Chaining these through a file gives the actual start state of every split. A second pass then
labels the lines of multiline records, and only those lines are shuffled to be concatenated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from emberline.functions.batches import numbers
from emberline.functions.sql import aggregate
from emberline.runtime import checkpoint

# A field is quoted only if it starts with a quote, so a stray quote inside a field does not affect quote parity.
_QUOTED = '"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = f'^(?:(?:{_QUOTED}"|(?!"))[^,]*+,)*+{_QUOTED}$'
# Sentinels for the start position of an open record: no record is open, or it started in an earlier split.
_NONE, _EARLIER = -1, -2

Split = tuple[str, int]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's ``text`` without the trailing LF or CRLF, and whether it ``is_first`` in its file.

    Collects one row per split to the driver.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS offset",
        f"contains(value, '\"') AND value RLIKE '{_ENDS_IN_QUOTES}' AS opens",
        f"NOT contains(value, '\"') OR concat('\"', value) RLIKE '{_ENDS_IN_QUOTES}' AS stays_open",
        "binary(value) AS line",
    )
    summaries = lines.drop("line").mapInArrow(
        _summarize_splits,
        "file string, offset bigint, if_closed bigint, if_open bigint",
    )
    open_start_by_split, open_start_by_file = {}, {}
    for file, offset, if_closed, if_open in sorted(summaries.collect()):
        open_start = open_start_by_file.get(file, _NONE)
        if open_start != _NONE:
            open_start_by_split[file, offset] = open_start
        open_start_by_file[file] = (
            if_closed
            if open_start == _NONE
            else open_start if if_open == _EARLIER else if_open
        )

    schema = "file string, position bigint, record bigint, line binary"
    labelled_df = checkpoint(
        lines.mapInArrow(
            partial(_label_multiline_records, unfinished=open_start_by_split), schema
        )
    )
    multiline_df = aggregate(
        labelled_df.filter("record IS NOT NULL"),
        ["file", "record"],
        r"array_join(sort_array(collect_list(struct(position, string(line) AS line))).line, '\n') AS text",
    )
    single_line_df = labelled_df.filter("record IS NULL").selectExpr(
        "position AS record", "string(line) AS text"
    )
    text_expr = r"IF(endswith(text, '\r'), left(text, length(text) - 1), text) AS text"
    return single_line_df.union(multiline_df.drop("file")).selectExpr(
        "record = 0 AS is_first", text_expr
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, np.ndarray, pa.RecordBatch]]:
    """Yield runs of consecutive lines from the same split, with positions that increase from 0 within each file."""
    next_position: dict[Split, int] = {}
    for batch in filter(len, batches):
        is_boundary = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "offset")
            )
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(numbers(is_boundary)) + 1, len(batch)]
        ):
            split = batch["file"][start].as_py(), batch["offset"][start].as_py()
            next_position[split] = next_position.get(split, 2 * split[1]) + end - start
            yield split, np.arange(
                next_position[split] - (end - start), next_position[split]
            ), batch[start:end]


def _find_open_record_starts(
    open_start: int, positions: np.ndarray, lines: pa.RecordBatch
) -> np.ndarray:
    """Return the open record's start position, or ``_NONE``, before the first line and after each line.

    A line whose end state is independent of its start state resets the quote state. After that, the state
    follows from the parity of the toggle count.
    """
    opens, stays_open = (
        np.append(open_start != _NONE, numbers(lines[name]))
        for name in ("opens", "stays_open")
    )
    toggle_counts = np.cumsum(opens & ~stays_open)
    indices = np.arange(len(opens))
    last_reset = np.maximum.accumulate(indices * (opens == stays_open))
    is_open = (opens[last_reset] + toggle_counts - toggle_counts[last_reset]) % 2 == 1
    start_indices = np.maximum.accumulate(indices * ~np.roll(is_open, 1))
    return np.where(is_open, np.append(open_start, positions)[start_indices], _NONE)


def _summarize_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    end_states: dict[Split, list[int]] = {}
    for split, positions, lines in _group_by_split(batches):
        end_states[split] = [
            _find_open_record_starts(open_start, positions, lines)[-1]
            for open_start in end_states.get(split, [_NONE, _EARLIER])
        ]
    for split, states in end_states.items():
        yield pa.record_batch(
            [[value] for value in (*split, *states)],
            ["file", "offset", "if_closed", "if_open"],
        )


def _label_multiline_records(
    batches: Iterable[pa.RecordBatch], unfinished: dict[Split, int]
) -> Iterator[pa.RecordBatch]:
    """Set ``file`` and ``record`` on the lines of multiline records, leaving both null on all other lines."""
    open_start_by_split: dict[Split, int] = {}
    for split, positions, lines in _group_by_split(batches):
        open_starts = _find_open_record_starts(
            open_start_by_split.get(split, unfinished.get(split, _NONE)),
            positions,
            lines,
        )
        open_start_by_split[split], record_ids = open_starts[-1], np.maximum(
            open_starts[:-1], open_starts[1:]
        )
        is_single_line = record_ids == _NONE
        # Avoid Arrow's if_else: it corrupts sliced string arrays, which occur whenever a task reads multiple splits.
        file_paths = pa.array([split[0]]).take(
            pa.array(np.zeros_like(record_ids), mask=is_single_line)
        )
        yield pa.record_batch(
            [
                file_paths,
                positions,
                pa.array(record_ids, mask=is_single_line),
                lines["line"],
            ],
            ["file", "position", "record", "line"],
        )
