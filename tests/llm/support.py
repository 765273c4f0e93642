"""Synthetic data generators and helpers for the corpus tests."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fleetprint.sources.tables import create_local_df
from tests.support import get_query_plan

# Column names that the operators use internally.
CLASHING_COLUMNS = """id row rank score kept words seed position digest count block grade lang_pred link
    labels matches task length item_id text_hash found_id message step _salt _slices""".split()


def generate_words(
    seed: int, n_words: int, syllables: str = "ba ke di mo lu ra se ti no pu"
) -> list[str]:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def replace_words(words: list[str], *indices: int) -> list[str]:
    return [f"other{i}" if i in indices else word for i, word in enumerate(words)]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def create_documents_df(spark, rows) -> DataFrame:
    """Create documents from (ID, text or word list) pairs, plus columns operators must ignore."""
    rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )


def read_local_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def summarize_components(nodes, edges) -> list[tuple]:
    """Return (ID, degree, root, is root) per node, where root is its component's smallest ID."""
    degree = dict.fromkeys(nodes, 0)
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        degree[left] += 1
        degree[right] += 1
        min_root, max_root = sorted((find_root(left), find_root(right)))
        parent[max_root] = min_root
    return sorted(
        (node, degree[node], find_root(node), find_root(node) == node) for node in nodes
    )


def assert_runs_in_the_jvm(df: DataFrame) -> None:
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(df))
