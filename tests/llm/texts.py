"""Small test corpora. All texts, addresses and insults in the tests are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa

from coinstrata.portable_sql import statement

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "two words",
    "a a a a a a a a a a a a",
    "ÉTÉ été été İstanbul ΟΔΟΣ Straße",
    "no break space\x85next\x1cfile\x0bvertical\x00zero",
    "数据处理 データ 데이터 😀👍🏽 \U0001e900Ꞔ",
    "it's they'RE 'quoted' ''s don't! 3.14 1,000 x²",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <|endoftext",
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "score",
    "count",
    "word",
    "words",
    "fingerprint",
    "key",
    "row",
    "listed",
    "toxic",
)


def generate_text(seed, num_words, syllables="ka lo mi ren tas vu de on fer il"):
    """Generate reproducible sentences of random pseudowords."""
    rng, syllables = random.Random(seed), syllables.split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_edge_case_rows():
    """Return (doc_id, text) rows with edge cases, long texts, a duplicate text and a duplicate row."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 60_000),
        "x" * 50_000,
        generate_text(1, 200),
        generate_text(1, 200),
    ]
    rows = list(enumerate(texts))
    return [*rows, rows[3]]


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    rows = list(rows)
    table = pa.table(
        {
            "score": pa.array([1.5] * len(rows), pa.float64()),
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            **{
                name: pa.array([name] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS[1:]
            },
        }
    )
    return spark.createDataFrame(table).repartition(3)


def run_sql(name, data_dir):
    """Run a named SQL statement on the corpus tables in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(statement(name)).to_arrow_table()
