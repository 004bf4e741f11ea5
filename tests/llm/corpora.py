"""Small synthetic corpora for testing the corpus operators."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  leading and trailing  ",
    "no break em\x1cfile\x85next zero\x00byte",
    "ÉCOLE École 東京 😀 ß\r\nline\r\nline\r\n",
]
# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key hash size count variant shingles bucket c0 c1 node page tile copies kept n_words n_removed "
    "removed_spans token_ids token_change component_id target _salt _position"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate random words separated by spaces and occasional line breaks."""
    rng = random.Random(seed)
    return "".join(
        f"w{rng.randrange(vocabulary)}x" + rng.choice(" " * 19 + "\n")
        for _ in range(num_words)
    ).strip()


def with_changed_words(text: str, num_changes: int, seed: int) -> str:
    rng, words = random.Random(seed), words_of(text)
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = f"other{rng.randrange(30)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    schema = "doc_id long, text string" + (
        ", source string" if not rows or len(rows[0]) == 3 else ""
    )
    return frame(spark, schema, rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def run_sql_on_documents(statement: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(statement).fetchall()
