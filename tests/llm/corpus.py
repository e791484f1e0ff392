"""Small test corpora and helpers. All texts, including the malformed ones, are synthetic."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelmart.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    "It's 'quoted', isn't it? We'll see; they've 1984's 'r 'l 've",
    "a  b   \n\n c\t\td \u00a0e\u3000 \u2028f \x1c\x85 \x00 ",
    "Grüße, 世界! 😀👩\u200d👩\u200d👧 Привет мир \ufffd ½ ٣",
    "before<|endoftext|>after <|endoftext|><|endof <<|endoftext|>",
    "-" * 300 + "a" * 1001 + " " * 200,
]


def generate_text(seed: object, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no passages."""
    rng = Random(str(seed))
    syllables = "an be co di eu fa go hé in jo ku lö me ni or pa".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_words(text: str, num_replacements: int, seed: object = 0) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = Random(str(seed)), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_local_df(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by the first column of `df`."""
    table = df.toArrow().sort_by(df.columns[0])
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))


def sample_table(data_dir: str, name: str) -> pa.Table:
    table = pq.read_table(Path(data_dir) / f"{name}.parquet")
    return table.sort_by(table.column_names[0])


def query(sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def expected_component_ids(
    num_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in range(num_nodes):
        queue = [start]
        for node in queue:
            if node not in roots:
                roots[node] = start
                queue += neighbours[node]
    return [roots[node] for node in range(num_nodes)]


def shingles(text: str | None, length: int = 5) -> list[tuple[str, ...]]:
    words = (text or "").lower().split()
    count = max(len(words) - length + 1, bool(words))
    return [tuple(words[start : start + length]) for start in range(count)]
