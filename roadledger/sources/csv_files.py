"""Split-parallel reader for CSV files of any size with headers and multiline values.

A task that starts in the middle of a file cannot know whether it is inside quotes. The first pass
therefore computes each split's final quote state for both initial states, and the driver chains
these results from the start of each file to resolve each split's initial state. The second pass
parses records in place. Only records that cross a split boundary are shuffled for reassembly.

Quoting follows Python's ``csv`` module: a quote is special only where it opens a value.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

_QUOTED_PATTERN = r'(?:[^"]|"")*'
_UNQUOTED_PATTERN = r'(?:[^",\r][^,\r]*)?[,\r]'
_QUOTE_PREFIX_PATTERN = rf'(?:(?:"{_QUOTED_PATTERN}")?{_UNQUOTED_PATTERN})*"'
# Match lines that end inside quotes when they start outside and inside quotes, respectively.
_OPENS_QUOTE_PATTERN = rf"^{_QUOTE_PREFIX_PATTERN}{_QUOTED_PATTERN}$"
_STAYS_IN_QUOTES_PATTERN = rf'^(?:{_QUOTED_PATTERN}"{_UNQUOTED_PATTERN}{_QUOTE_PREFIX_PATTERN})?{_QUOTED_PATTERN}$'

Batches = Iterator[pa.RecordBatch]
# The file path hash and the split's start offset.
Split = tuple[int, int]


class CsvFiles:
    """A reader for CSV files or folders of them. The constructor runs the first pass.

    Each file has its own header: its first record, which must fit within its first split.
    """

    def __init__(self, spark: SparkSession, paths: str | list[str]) -> None:
        self._lines = _lines(spark, paths)
        schema = "file bigint, start bigint, ends_inside array<boolean>, header array<string>"
        self._layout = _FileLayout({}, set())
        in_quotes, unique_headers = False, {}
        # Collects only one row per split, as Spark itself does to plan the scan.
        for file_id, start, end_states, header in sorted(
            self._lines.mapInArrow(_scan_split_boundaries, schema).collect(),
            key=itemgetter(0, 1),
        ):
            in_quotes = in_quotes and start > 0
            if in_quotes:
                self._layout.begins_inside.add((file_id, start))
            if header is not None:
                columns = unique_headers.setdefault(tuple(header), tuple(header))
                self._layout.headers.setdefault(file_id, columns)
            in_quotes = end_states[in_quotes]
            self._layout.has_crossings |= in_quotes

    @property
    def headers(self) -> set[tuple[str, ...]]:
        """The distinct headers of all non-blank files."""
        return set(self._layout.headers.values())

    def read(self, columns: Sequence[str]) -> DataFrame:
        """Read ``columns`` as strings, followed by a column for malformed records.

        A value is null if its file or record lacks that column. A record with more values than its
        header, or with an unclosed quote, is all null except for its raw text in the last column.
        """
        layout = self._layout
        schema = ", ".join(f"_{index} string" for index in range(len(columns) + 1))
        records_df = self._lines.mapInArrow(
            lambda batches: layout.whole_records(batches, columns), schema
        )
        if not layout.has_crossings:
            return records_df
        return records_df.union(
            self._lines.mapInArrow(
                layout.edges, "file long, start long, place int, text string"
            )
            .repartition("file")
            .sortWithinPartitions("file", "start", "place")
            .select("file", lit(-1), "text")
            .mapInArrow(
                lambda fragments: layout.mended_records(fragments, columns), schema
            )
        )


@dataclass
class _FileLayout:
    """File headers and split quote states used by the second-pass tasks."""

    headers: dict[int, tuple[str, ...]]
    begins_inside: set[Split]
    has_crossings: bool = False

    def whole_records(self, batches: Batches, columns: Sequence[str]) -> Batches:
        """Parse the records contained in a single split, skipping each file's header."""
        header_skipped = set()
        for (file_id, start), text, is_complete in self._pieces(batches):
            if is_complete and file_id in self.headers:
                records = _parse_records(text, self.headers[file_id], columns)
                if start == 0 and records.num_rows and file_id not in header_skipped:
                    records = records.slice(1)
                    header_skipped.add(file_id)
                yield from records.to_batches()

    def edges(self, batches: Batches) -> Batches:
        """Yield the fragments of records that are incomplete within their split."""
        for index, ((file_id, start), text, is_complete) in enumerate(
            self._pieces(batches)
        ):
            if not is_complete:
                arrays = [
                    [file_id],
                    [start],
                    pa.array([index], pa.int32()),
                    [text.decode()],
                ]
                yield pa.record_batch(arrays, ["file", "start", "place", "text"])

    def mended_records(self, fragments: Batches, columns: Sequence[str]) -> Batches:
        """Reassemble and parse records from each file's fragments."""
        for (file_id, _), text, is_complete in self._pieces(fragments):
            if is_complete:
                yield from _parse_records(
                    text, self.headers[file_id], columns
                ).to_batches()
            else:
                yield from _table(
                    [[*[None] * len(columns), text.decode()]]
                ).to_batches()

    def _pieces(self, batches: Batches) -> Iterator[tuple[Split, bytes, bool]]:
        """Yield each split's text in chunks, flagged as complete records or a record fragment."""
        for split, line_batches in _group_by_split(batches):
            in_quotes = is_continuation = split in self.begins_inside
            buffer = []
            for lines in line_batches:
                states = _ends_inside_quotes(lines, in_quotes)
                in_quotes = bool(states[-1])
                record_ends = np.flatnonzero(~states) + 1
                offset = 0
                for end in sorted(
                    {*record_ends[: int(is_continuation)], *record_ends[-1:]}
                ):
                    yield split, _join_lines(
                        [*buffer, lines[offset:end]]
                    ), not is_continuation
                    buffer, offset, is_continuation = [], end, False
                buffer.append(lines[offset:])
            if in_quotes:
                yield split, _join_lines(buffer), False


def _lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    lines_df = spark.read.text(paths, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        "value",
    )
    # Split sizes depend on the current executors. Plan the scan once to keep them stable.
    planned_jdf = spark._jsparkSession.createDataFrame(
        lines_df._jdf.rdd(), lines_df._jdf.schema()
    )
    return DataFrame(planned_jdf, spark)


def _group_by_split(batches: Batches) -> Iterator[tuple[Split, Iterator[pa.Array]]]:
    def slice_batches() -> Iterator[tuple[Split, pa.Array]]:
        for batch in filter(len, batches):
            splits = np.column_stack(batch.columns[:2])
            boundaries = np.flatnonzero((splits[1:] != splits[:-1]).any(axis=1)) + 1
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield tuple(splits[start].tolist()), batch.column(2)[start:stop]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(slice_batches(), itemgetter(0))
    )


def _ends_inside_quotes(lines: pa.Array, in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes, given the initial quote state."""
    opens_quote = np.asarray(pc.match_substring_regex(lines, _OPENS_QUOTE_PATTERN))
    if not in_quotes and not opens_quote.any():
        return opens_quote
    transitions = zip(
        opens_quote.tolist(),
        np.asarray(pc.match_substring_regex(lines, _STAYS_IN_QUOTES_PATTERN)).tolist(),
    )
    return np.fromiter(
        accumulate(
            transitions, lambda state, transition: transition[state], initial=in_quotes
        ),
        bool,
    )[1:]


def _scan_split_boundaries(batches: Batches) -> Batches:
    """Yield each split's final quote state per initial state. Blank splits have a null header."""
    for (file_id, start), line_batches in _group_by_split(batches):
        end_states, header = [False, start > 0], None
        for lines in line_batches:
            transition = {
                state: bool(_ends_inside_quotes(lines, state)[-1])
                for state in set(end_states)
            }
            end_states = [transition[state] for state in end_states]
            if header is None and (
                first_record := _read_first_record(f"{line}\n" for line in lines)
            ):
                header = [] if start else first_record
        arrays = [
            [file_id],
            [start],
            [end_states],
            pa.array([header], pa.list_(pa.string())),
        ]
        yield pa.record_batch(arrays, ["file", "start", "ends_inside", "header"])


def _parse_records(
    text: bytes, header: Sequence[str], columns: Sequence[str]
) -> pa.Table:
    """Parse CSV text. Records that match the header's width come first, in order, then the rest."""
    indices = [
        header.index(name) if name in header else len(header) for name in columns
    ]
    ragged_rows = []

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        is_short = row.actual_columns < len(header)
        values = dict(enumerate(_read_first_record([row.text]))) if is_short else {}
        ragged_rows.append([*map(values.get, indices), None if is_short else row.text])
        return "skip"

    column_types = dict.fromkeys(map(str, range(len(header) + 1)), pa.string())
    parsed = arrow_csv.read_csv(
        # The leading newline stops Arrow from treating a value's U+FEFF as a byte order mark.
        pa.py_buffer(b"\n%b\n" % text),
        arrow_csv.ReadOptions(
            column_names=list(column_types)[:-1],
            block_size=len(text) + 2,
            use_threads=False,
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=handle_invalid_row
        ),
        arrow_csv.ConvertOptions(column_types=column_types),
    )
    null_column = pa.nulls(parsed.num_rows, pa.string())
    projected = parsed.append_column("absent", null_column).select(
        [*indices, len(header)]
    )
    projected = projected.rename_columns(
        [f"_{index}" for index in range(projected.num_columns)]
    )
    return (
        pa.concat_tables([projected, _table(ragged_rows)]) if ragged_rows else projected
    )


def _read_first_record(chunks: Iterable[str]) -> list[str]:
    csv.field_size_limit(2**31 - 1)
    lines = (line for chunk in chunks for line in io.StringIO(chunk, newline=""))
    return next(filter(None, csv.reader(lines)), [])


def _join_lines(line_batches: list[pa.Array]) -> bytes:
    lines = pa.concat_arrays(line_batches).cast(pa.binary())
    return pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), b"\n")[
        0
    ].as_py()


def _table(rows: list[list]) -> pa.Table:
    columns = enumerate(zip(*rows))
    return pa.table(
        {f"_{index}": pa.array(values, pa.string()) for index, values in columns}
    )
