"""Small test corpora and brute-force reference implementations shared across operator tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Synthetic edge cases: null, empty and whitespace-only texts, unusual whitespace, multibyte
# characters, one very long word and a very long document.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\x0bWORDS \n",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}here \x1c\x85 \x00 nul",
    "ÉCOLE école İstanbul ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} 漢字かな 🙂🙂 12½ it's <|endoftext|>",
    "x" * 30_000,
    " ".join(f"w{index % 4999}" for index in range(120_000)),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(num_words: int, seed: int) -> str:
    """Generate a text of ``num_words`` random synthetic words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ner sto pul dra ve on it".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id``, ``text`` and any ``extra_schema`` columns."""
    return spark.createDataFrame(
        list(rows), ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )


def stored(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    arrow_table: pa.Table = pq.read_table(
        f"{folder}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
