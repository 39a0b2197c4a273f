"""DuckDB SQL version of the dirty CSV parsing rules, for queries that read tables of lines."""

from collections.abc import Callable, Iterable, Mapping

from eventmart.sql_parts import null_if_missing

_CELL_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_SPLIT_CELLS_EXPR = f"""
    CASE WHEN regexp_full_match(line_text, '(?:{_CELL_PATTERN})(?:,(?:{_CELL_PATTERN}))*') THEN [
        CASE WHEN cell LIKE '"%' THEN replace(substr(cell, 2, length(cell) - 2), '""', '"')
             ELSE cell END
        FOR cell IN regexp_extract_all(line_text || ',', '({_CELL_PATTERN}),', 1)]
    END"""


def as_id(text: str) -> str:
    """Return SQL that parses ``text`` as an id, or null if it is malformed."""
    return rf"try_cast(regexp_extract({text}, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT)"


def as_epoch(text: str) -> str:
    """Return SQL that parses ``text`` as an epoch value, or null if it is malformed."""
    return f"try_cast(regexp_extract({text}, '^-?[0-9]{{1,13}}$') AS BIGINT)"


def as_time(text: str) -> str:
    """Return SQL that parses ``text`` as a timestamp, or null if it is malformed."""
    pattern = r"^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?$"
    parsed = f"try_cast(regexp_extract({text}, '{pattern}') AS TIMESTAMP)"
    return f"CASE WHEN {text} >= '0001' THEN {parsed} END"


def as_text(text: str) -> str:
    """Return the SQL expression unchanged, since any string is valid."""
    return text


def headers_sql(lines: str, columns: Iterable[str]) -> str:
    """Build a subquery with each file's ``header_pos``, ``names`` and ``missing_columns``."""
    missing_exprs = ", ".join(
        f"CASE WHEN list_position(names, '{name}') IS NULL THEN '{name}' END"
        for name in sorted(columns)
    )
    return f"""(
        SELECT *, concat_ws(',', {missing_exprs}) AS missing_columns
        FROM (SELECT file_name, line_pos AS header_pos, {_SPLIT_CELLS_EXPR} AS names FROM {lines}
              WHERE line_pos IN (SELECT min(line_pos) FROM {lines} GROUP BY file_name)))"""


def data_lines_sql(lines: str, layout: Mapping[str, Callable[[str], str]]) -> str:
    """Build a subquery with each data line's parsed values and a ``well_formed`` flag."""
    text_exprs = ", ".join(
        f"""{null_if_missing(f"cells[list_position(names, '{name}')]")} AS {name}_text"""
        for name in layout
    )
    value_exprs = ", ".join(
        f'{parse(f"{name}_text")} AS "{name}"' for name, parse in layout.items()
    )
    all_parsed = " AND ".join(
        f'({name}_text IS NULL OR "{name}" IS NOT NULL)' for name in layout
    )
    return f"""(
        SELECT *, coalesce(len(cells) <= len(names), false) AND {all_parsed} AS well_formed
        FROM (SELECT *, {value_exprs} FROM (SELECT *, {text_exprs} FROM (
            SELECT *, {_SPLIT_CELLS_EXPR} AS cells
            FROM {lines} JOIN {headers_sql(lines, layout)} USING (file_name)
            WHERE line_pos <> header_pos AND line_text <> ''))))"""
