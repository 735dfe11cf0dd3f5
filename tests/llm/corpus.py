"""Shared test data and helpers for the corpus operators. All texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "a",
    "  two  spaces,and   three .\n\nNew\nline \n x\r\ny\n",
    "it's we'll THEY'RE 'tis.' 12.50, 3rd...,",
    "no\xa0break \xa0 wide　 　space \n\x85 next\x1c \x1f end▁ ▁▁ x",
    "été. Größe, niño 日本語 の 文。 😀😀 é́ \x00 �",
    "<|endoftext|> a<|endoftext|>.b </s><s> <unk>",
    "x" * 5001,
    " " * 300 + "=" * 300 + "\n" * 300,
]


def generate_words(seed: int, count: int) -> list[str]:
    """Return ``count`` random words that are unlikely to overlap with those of another seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def generate_fuzz_texts(seed: int, count: int) -> list[str]:
    """Return short random texts that exercise token and word boundary handling."""
    rng = random.Random(seed)
    fragments = [*"  \n\n..,,aetsT1'\t\r!é日\xa0　▁", " the", "ll", "<|endoftext|>"]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from (doc_id, text) pairs or from plain texts, which use their index as the ID."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def sample_rows(data_dir, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def row_counts(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def with_edge_case_ids(texts) -> list[tuple]:
    """Assign sequential IDs, then add a duplicate row, a duplicate ID with different text, and two null-ID rows."""
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        (0, "another text under the first id"),
        (None, "no id"),
        (None, None),
    ]
