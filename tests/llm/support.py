"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "two words",
    "12 34 ?!",
    "\x00\x00 \x01\x1c\x7f",
    "ÉCOLE école İstanbul straße",
    "no break em 　 wide\u0085 next  line",
    "日本語のテキストには空白がありません。" * 5,
    "👩‍👩‍👧 é ▁ x▁ y",
    "it's  we'll   they'RE \n\n end  ",
    "<|endoftext|> a<|endoftext|>b <s> </s>",
    "a" * 700,
    "la " * 400,
    " " * 600 + "x",
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "node size tokens document result hits score kept group words hash row_hash host".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko mi ne ru sa te vo lu pi"
) -> str:
    """Generate a text of random words, some of which occur frequently."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, delete or insert words in a text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"x{rng.randrange(5)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_document_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign random IDs to the texts and add edge-case texts, duplicate rows and IDs, and null IDs."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    rows = list(
        zip(random.Random(1).sample(range(-20, 3 * len(texts)), len(texts)), texts)
    )
    other_text = generate_text(999, 60)
    return [
        *rows,
        rows[0],
        rows[0],
        (rows[1][0], other_text),
        (None, texts[2]),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus collision-prone columns."""
    df = create_df(spark, rows, "doc_id long, text string" + extra_schema)
    return df.withColumns(
        {name: F.lit("other") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def run_duckdb_query(sql: str, **tables: DataFrame | pa.Table) -> list[tuple]:
    """Run a DuckDB query against the given tables and return its rows."""
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(
            name, table if isinstance(table, pa.Table) else table.toArrow()
        )
    return connection.execute(sql).fetchall()


def get_tokenizer_path(name: str) -> str:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))
