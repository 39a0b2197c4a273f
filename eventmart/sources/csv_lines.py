"""Parse dirty CSV files line by line, so that a bad file or line does not fail the rest.

The input is a table of lines (``line_pos``, ``file_name``, ``line_text``). Each file is parsed
against its own header (its first line), so column order may differ between files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    lit,
    min_by,
    nullif,
    struct,
    transform,
    try_element_at,
    when,
)

from eventmart.functions.cells import Layout, split_csv_line, unquote
from eventmart.functions.text import (
    MISSING_TOKENS,
    missing_tokens_to_null,
    concat_matching_names,
)
from eventmart.operators.skew import join_lookup
from eventmart.sources.file_order import (
    FILE_COL,
    number_in_file_order,
    with_split_metadata,
)
from eventmart.sources.scratch import materialize

# Rejection reasons for a line. Cell-level reasons are "ill_formed_<column>" and "missing_<column>".
REJECTED_FILE = "refused_file"
MALFORMED_QUOTING = "broken_quoting"
TOO_MANY_CELLS = "too_many_cells"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a table of lines, numbered in file path order."""
    lines = with_split_metadata(spark.read.text(path)).withColumn(
        "file_name", col(FILE_COL)
    )
    numbered = number_in_file_order(lines, "line_pos")
    return numbered.select("line_pos", "file_name", col("value").alias("line_text"))


def read_headers(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per file with the column positions from its header.

    ``places`` holds the 1-based position of each ``layout`` column, and ``missing_columns`` the
    sorted names of those not in the header. A header with malformed quoting matches no columns.
    """
    header_names = transform(split_csv_line(min_by("line_text", "line_pos")), unquote)
    positions = {
        name: nullif(array_position("names", name), lit(0)).cast("int")
        for name in layout
    }
    missing = concat_matching_names(
        {name: positions[name].isNull() for name in sorted(layout)}
    )
    return materialize(
        lines.groupBy("file_name")
        .agg(F.min("line_pos").alias("header_pos"), header_names.alias("names"))
        .select(
            "file_name",
            "header_pos",
            array_size("names").alias("width"),
            struct(*(pos.alias(name) for name, pos in positions.items())).alias(
                "places"
            ),
            missing.alias("missing_columns"),
        )
    )


def parse(
    lines: DataFrame,
    headers: DataFrame,
    layout: Layout,
    required: Sequence[str] = (),
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Return each data line with its typed values and its first error (``problem``), if any.

    Missing trailing cells and missing-value tokens become null, which is an error only in the
    ``required`` columns. All values of a rejected line are null.
    """
    data_lines = (
        join_lookup(lines, headers, "file_name", spread_by="line_pos")
        .filter(col("line_pos") != col("header_pos"))
        .filter(col("line_text") != "")
    )

    cells = {name: try_element_at("cells", col("places")[name]) for name in layout}
    text_cols = {name: col(f"{name}_text") for name in layout}
    parsed = (
        data_lines.withColumn("cells", split_csv_line(col("line_text")))
        .withColumns({name: unquote(cell) for name, cell in cells.items()})
        .withColumns(
            {
                f"{name}_text": missing_tokens_to_null(col(name), missing_tokens)
                for name in layout
            }
        )
        .withColumns({name: layout[name](text) for name, text in text_cols.items()})
    )

    error = (
        when(col("missing_columns") != "", REJECTED_FILE)
        .when(col("cells").isNull(), MALFORMED_QUOTING)
        .when(array_size("cells") > col("width"), TOO_MANY_CELLS)
    )
    for name, text in text_cols.items():
        error = error.when(text.isNotNull() & col(name).isNull(), f"ill_formed_{name}")
    for name in required:
        error = error.when(col(name).isNull(), f"missing_{name}")

    values = (when(col("problem").isNull(), col(name)).alias(name) for name in layout)
    return parsed.withColumn("problem", error).select(
        "line_pos", "file_name", "line_text", "problem", *values
    )
