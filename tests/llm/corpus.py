"""Small test corpora and shared pure-Python helpers."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from traitforge.runtime import materialize

# Column names that operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = "size key quota copy shard rank row ids spans kept tokens target n_words a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ÄÖÜ İstanbul K 漢字 😀 é non breaking line\x1c\x00end",
    "a" * 30_000,
    "  leading and trailing  \r\n",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_files: int = 3
) -> DataFrame:
    """Materialize (doc_id, text[, source]) rows, adding extra columns with conflicting names."""
    rows = [(*row, "web")[:3] for row in rows]
    ids, texts, sources = ([row[i] for row in rows] for i in range(3))
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return materialize(spark.createDataFrame(pa.table(columns)).repartition(n_files))


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate random synthetic words containing only letters."""
    numbers = (str(rng.randrange(vocabulary) + 100) for _ in range(n_words))
    return [
        number.translate(str.maketrans("0123456789", "taonirshel"))
        for number in numbers
    ]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
