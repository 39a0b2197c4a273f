"""Read and write well-formed CSV datasets: a file or a folder of files that share one header.

Columns are selected by name, extra columns are ignored, and missing trailing cells are null. A row
with malformed quoting, too many cells or an unparseable value fails the job.
Use :mod:`eventmart.sources.csv_lines` for files that may not meet these requirements.

Every line that matches the header is skipped and all other lines are validated as data, so it does
not matter how rows are distributed across files. A file with a different header fails on its first
line.
"""

import csv
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    struct,
    to_timestamp_ntz,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from eventmart.functions.cells import (
    Layout,
    parse_any_time,
    parse_time,
    split_csv_line,
    unquote,
)
from eventmart.functions.text import MISSING_TOKENS, missing_tokens_to_null
from eventmart.operators.constraints import require_columns
from eventmart.sources import files
from eventmart.sources.file_order import FILE_COL, SPLIT_COLUMNS, with_split_metadata

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LINE_COL = "_line"


@dataclass(frozen=True)
class CsvFormat:
    """CSV parsing options that vary by data provider.

    Attributes:
        missing_tokens: Strings to read as null. Omit ``NA`` if it is a valid country code.
        multi_line: Whether quoted cells may contain newlines. If so, one task reads a whole file.
        time_format: A Spark datetime pattern for timestamps that are not in ISO format.
        lenient_times: Whether to accept all common timestamp formats, including time zones.
    """

    missing_tokens: Sequence[str] = MISSING_TOKENS
    multi_line: bool = False
    time_format: str | None = None
    lenient_times: bool = False

    def parser_for(
        self, default: Callable[[Column], Column]
    ) -> Callable[[Column], Column]:
        """Return this format's override for a layout's ``default`` parser, or the parser itself."""
        if default is parse_time and self.time_format:
            return lambda text: to_timestamp_ntz(text, lit(self.time_format))
        return (
            parse_any_time if default is parse_time and self.lenient_times else default
        )


DEFAULT_CSV_FORMAT = CsvFormat()


def scan(
    spark: SparkSession,
    path: str,
    layout: Layout,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
    nullify_bad_rows: bool = False,
) -> DataFrame:
    """Read the typed columns of ``layout``, tagged for :func:`~.file_order.number_in_file_order`.

    Only the header is read eagerly, so that a missing input or column fails fast.
    With ``nullify_bad_rows``, a malformed row is null in all columns instead of failing the job.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no CSV input at {path}")
    in_first_split = col("_metadata.file_block_start") == 0
    first_line = (
        spark.read.text(path).filter(in_first_split & (trim("value") != "")).first()
    )
    header = next(csv.reader([first_line.value])) if first_line else []
    return read_rows(spark.read, path, header, layout, csv_format, nullify_bad_rows)


def read_rows(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    header: Sequence[str],
    layout: Layout,
    csv_format: CsvFormat,
    nullify_bad_rows: bool = False,
) -> DataFrame:
    """Like :func:`scan`, for a batch or streaming read of files with a known header."""
    require_columns(header, layout, path)
    line = col(_LINE_COL)
    cells = {name: get("_cells", header.index(name)) for name in layout}
    text_cols = {name: col(f"{name}_text") for name in layout}
    parsed = (
        _lines(reader, path, len(header), csv_format)
        .filter((trim(line) != "") & ~line.rlike(_build_header_regex(header)))
        .withColumn("_cells", split_csv_line(line))
        .withColumns({name: unquote(cell) for name, cell in cells.items()})
        .withColumns(
            {
                f"{name}_text": missing_tokens_to_null(
                    col(name), csv_format.missing_tokens
                )
                for name in layout
            }
        )
        .withColumns(
            {
                name: csv_format.parser_for(layout[name])(text)
                for name, text in text_cols.items()
            }
        )
    )

    is_malformed = isnull("_cells") | (array_size("_cells") > len(header))
    error = when(is_malformed, _build_error_message("bad row", line))
    for name, text in text_cols.items():
        is_unparseable = text.isNotNull() & isnull(name)
        error = error.when(
            is_unparseable, _build_error_message(f"ill-formed {name}", text)
        )
    on_error = lit(False) if nullify_bad_rows else raise_error(col("_complaint"))
    values = (when(col("_is_sound"), col(name)).alias(name) for name in layout)
    # Emit the values through a generator to block predicate pushdown. A pushed-down filter would
    # parse each line again, possibly before the header lines are filtered out.
    return (
        parsed.withColumn("_complaint", error)
        .withColumn("_is_sound", when(isnull("_complaint"), True).otherwise(on_error))
        .select(inline(array(struct(*values))), *SPLIT_COLUMNS)
    )


def write(df: DataFrame, path: str) -> int:
    """Write a new CSV folder, preserving whitespace and microseconds, and return the row count."""
    observation = Observation()
    (
        df.observe(observation, count("*").alias("rows"))
        .write.options(
            **_CSV_OPTIONS, header=True, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
        )
        .csv(path)
    )
    return observation.get["rows"]


def count_multiline_rows(df: DataFrame) -> Column:
    """Return an aggregate counting rows with newlines, which need ``multi_line`` to read back."""
    row_text = concat_ws(
        "", *(name for name, data_type in df.dtypes if data_type == "string")
    )
    return count_if(row_text.contains("\n") | row_text.contains("\r")).alias(
        "line_breaks"
    )


def _lines(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    num_columns: int,
    csv_format: CsvFormat,
) -> DataFrame:
    """Read the raw text of each row, since Spark's CSV parser silently accepts truncated cells."""
    if not csv_format.multi_line:
        return with_split_metadata(reader.text(path)).withColumnRenamed(
            "value", _LINE_COL
        )
    # Let Spark find the record boundaries. It puts the raw text of rows that do not match the
    # schema in the corrupt record column. With one extra column, only an overlong row can match.
    schema = ", ".join(
        f"`{name}` string" for name in [*range(num_columns + 1), _LINE_COL]
    )
    options = {
        "columnPruning": False,
        "unescapedQuoteHandling": "RAISE_ERROR",
        **_CSV_OPTIONS,
    }
    csv_reader = reader.options(
        **options, multiLine=True, columnNameOfCorruptRecord=_LINE_COL
    )
    raw_line = regexp_replace(_LINE_COL, r"\A[\uFEFF\r\n]+|[\r\n]+\z", "")
    overlong_line = array_join(array(*map(str, range(num_columns + 1))), ",", "")
    line = coalesce(raw_line, overlong_line).alias(_LINE_COL)
    return with_split_metadata(csv_reader.schema(schema).csv(path)).select(
        line, *SPLIT_COLUMNS
    )


def _build_header_regex(header: Sequence[str]) -> str:
    """Build a regex that matches the header line, with each column name optionally quoted."""
    names = (re.escape(name.replace('"', '""')) for name in header)
    return r"\A" + ",".join(f'(?:{name}|"{name}")' for name in names) + r"\z"


def _build_error_message(reason: str, text: Column) -> Column:
    return concat(lit(f"{reason} in "), col(FILE_COL), lit(": "), text)
