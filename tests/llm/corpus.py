"""Small synthetic corpora and helpers for the tests."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their internal and output columns.
CLASHING_NAMES = """
    row document kept words token position window block shard ids decoded place copies fingerprint
    root mask tree trees score lang_pred n_words n_removed passage bigrams license matches count
    start end _slice _key_hash conversation messages perspective part""".split()

# Nulls, blank texts, duplicate rows and an ID shared by different texts.
EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\n"),
    (-2, "a row that comes twice"),
    (-2, "a row that comes twice"),
    (-1, "one text under this id"),
    (-1, "quite another wording here"),
    (None, "a text without any id"),
    (None, None),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a ``documents`` DataFrame from ``(doc_id, text[, lang])`` tuples."""
    records = [
        (
            doc_id,
            text,
            lang[0] if lang else None,
            "test",
            None if text is None else len(text),
        )
        for doc_id, text, *lang in rows
    ]
    return spark.createDataFrame(records, DOCUMENT_COLUMNS)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CLASHING_NAMES``."""
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstu") -> str:
    """Generate ``n_words`` random words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples of Python values, in a deterministic order."""
    return _to_sorted_tuples(df.select(*columns or df.columns).toArrow())


def query_duckdb_tuples(folder: str, query: str) -> list[tuple]:
    """Query the corpus tables in ``folder`` with DuckDB, returning rows like ``collect_tuples``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "conversations"):
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return _to_sorted_tuples(pa.table(connection.sql(query)))


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows) -> list[tuple]:
    """Sort the rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)
