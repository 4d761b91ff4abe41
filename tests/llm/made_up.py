"""Small test corpora. All texts, license lines, questions and pages here and in the adjacent tests are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from twinledger.statements import load_statement

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12345 !!! ... 6,7",
    "It's 9:30; they'll  say\n\n'no'   twice ",
    "ÀÉÎ İstanbul ΟΔΟΣ straße é J̌ ſ K",
    "漢字かな交じり文。😀👩‍👩‍👧 \x00\x1c\x85 　 ՘꟎ end",
    "before<|endoftext|>after <|ENDOFTEXT|> <|startoftext|>. a.<|endoftext|>",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "utf8",
    "text_hash",
    "document",
    "count",
    "locator",
    "rank",
    "doc",
    "words",
    "_metadata",
    "shard",
)


def generate_text(seed, num_words):
    """Generate sentences of random pseudo-words from a small vocabulary."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sa",
        "vé",
        "dor",
        "pi",
        "zu",
        "ne",
        "osh",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 9 + [",", "."]) for word in words)


def make_edge_case_rows():
    """Build ``(doc_id, text)`` rows covering edge-case texts, a very long text, null, negative and duplicate ids, and duplicate rows."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((20 + seed, generate_text(seed, 40 * seed)) for seed in range(12)),
    ]
    return [
        *rows,
        (50, generate_text(50, 90_000)),
        (None, generate_text(51, 30)),
        (-7, generate_text(52, 30)),
        (21, generate_text(53, 30)),
        rows[-1],
    ]


def create_documents_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from ``rows``, with extra columns whose names collide with the operators' internal columns."""
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", *(f"'extra' as {name}" for name in CONFLICTING_COLUMNS)
    )


def collect_multiset(df, *columns):
    """Collect the given columns of a DataFrame (all by default) as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def read_rows(data_dir, table, *columns):
    """Read the given columns of an input table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def append_documents(data_dir, file_name, rows):
    """Write ``(doc_id, text)`` rows to a Parquet file in the ``documents`` table and return the table path."""
    table_dir = Path(data_dir, "documents.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        table_dir / file_name,
    )
    return str(table_dir)


def run_reference_sql(name, data_dir):
    """Run the named SQL statement against the ``documents`` table in ``data_dir`` and return a multiset of tuples."""
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return Counter(connection.sql(load_statement(name)).fetchall())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
