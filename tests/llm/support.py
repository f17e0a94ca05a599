"""Test data and helpers for the corpus tests. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tripdock.definitions import load_sql_definition

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row",
    "kept",
    "start",
    "length",
    "ids",
    "spans",
    "file",
    "component",
    "_metadata",
    "n_tokens",
    "is_good",
)

# Texts on which tokenizer implementations tend to differ.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's 12,345.6 -- DON'T we'll  'RE\r\nnext\vline\f ",
    "a<|endoftext|>B <|startoftext|><|endoftext|> <|ENDOFTEXT|> <s></s> <unk> <0x41>",
    "İstanbul ΟΔΟΣ ǅ ſ'ſ e\u0301 \u0301x J\u030c \u1100\u1161 ﬁ ½ ² ª",
    "no\xa0break\x85next\u2028line\u200bzero\x1cfile\0null\xadsoft\ufeff\ufffd\U0010ffff",
    "日本語のテキスト😀👩\u200d👩 ▁ ▁▁ a▁ b “quoted” – dash…",
    "a" * 3000 + " " * 1500 + "ab" * 700,
]


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds produce sequences with no passage in common."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(count)]


def encode_with_eos(tokenizer: Tokenizer, text: str | None) -> list[int]:
    """Return the token IDs of ``text`` with the EOS token appended."""
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def build_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table of ``doc_id`` and ``text``, plus ``CONFLICTING_COLUMNS`` filled with the row index."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return pa.table(
        {"doc_id": ids, "text": texts}
        | dict.fromkeys(CONFLICTING_COLUMNS, pa.array(range(len(rows)), pa.int64()))
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(build_document_table(rows)).coalesce(2)


def run_reference_sql(
    data_dir: str, query_name: str, table: str = "documents"
) -> list[dict]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(load_sql_definition("tripdock.llm", query_name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
