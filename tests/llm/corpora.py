"""Small test corpora and brute-force reference helpers. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba ke di mo lu ran tes vin cho gäl pur sé".split()

# Column names that the operators use themselves, plus some that are hard to quote.
CONFLICTING_COLUMN_NAMES = (
    "score kept rejected_by is_toxic toxic_score token_ids decoded fingerprint component_id group "
    "document Fields row tie numbers words line count rank labels tokens start payload content "
    "vector node n_words n_lines_removed n_links a.b"
).split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate a single line of random synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_near_duplicate(text: str, seed: int, edits: int = 1) -> str:
    """Return a near-duplicate of ``text`` with ``edits`` words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "It's   spaced oddly, isn't it \n\n \t we'll see  \u0085 \x1c ",
    "İstanbul ΣΟΦΟΣ é ́x 漢字 😀👩‍👩‍👧 ١٢٣ ² \x00 nul",
    "before <|endoftext|> after <|startoftext|>",
    "x" * 5_000,
    generate_text(1, 30_000),
]
# Includes null IDs, a duplicate ID with different texts and three identical rows.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(2)),
    (None, None),
    (-(2**63), generate_text(3)),
    (2**63 - 1, generate_text(4)),
    (50, generate_text(5)),
    (50, generate_text(6)),
    *[(60, generate_text(7))] * 3,
]


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text)`` rows."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return pa.Table.from_pylist(
        records, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Return :func:`make_documents_table` as a DataFrame with at most two partitions."""
    return spark.createDataFrame(make_documents_table(rows)).coalesce(2)


def labels(
    spark: SparkSession, label_names: Sequence[str], rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame with ``doc_id`` and one integer column per label."""
    schema = pa.schema({"doc_id": pa.int64()} | dict.fromkeys(label_names, pa.int32()))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each conflicting name, with the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def assert_columns_preserved(
    result_df: DataFrame, replaced: Iterable[str] = ()
) -> None:
    """Assert that each conflicting column appears once and is unchanged unless in ``replaced``."""
    first_row = result_df.limit(1).toArrow()
    assert set(Counter(first_row.column_names).values()) == {1}
    for name in set(CONFLICTING_COLUMN_NAMES).difference(replaced):
        assert first_row[name].to_pylist() == [name]


def write_corpus(data_dir, **tables: pa.Table) -> str:
    """Write the corpus tables as Parquet files and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, table_name: str, sql: str
) -> None:
    """Assert that the schema and rows match DuckDB's, using the first column as the sort key."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    sort_key = result_df.columns[0]
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )


def brute_force_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component."""
    components = list(range(len(items)))
    for left, right in combinations(range(len(items)), 2):
        if components[left] != components[right] and has_edge(
            items[left], items[right]
        ):
            low, high = sorted([components[left], components[right]])
            components = [
                low if component == high else component for component in components
            ]
    return components
