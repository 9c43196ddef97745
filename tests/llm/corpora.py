"""Small corpora, all of them made up for the tests, and plain versions of what several operators compute."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that conflict with the operators' temporary columns.
CONFLICTING_COLUMNS = [
    "aside_0_",
    "owner",
    "version",
    "name",
    "rate",
    "copies",
    "first",
    "kept",
    "stays",
    "item",
    "a.b `c",
]

_SYLLABLES = "ka lo mi ra ten su vor é bi nach ul do".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    separators = [" "] * 16 + [", ", ". ", ". ", ".\n"]
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3])))
        for _ in range(num_words)
    )
    return (
        "".join(word + rng.choice(separators) for word in words).rstrip(" ,.\n") + "."
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering null, empty, blank and very long texts, null ids, a duplicate row and a duplicate id."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 30)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\n"),
        (903, generate_text(rng, 200_000)),
        (904, "z" * 20_000),
        (None, generate_text(rng, 30)),
        (None, None),
        (905, duplicate_text),
        (905, duplicate_text),
        (906, generate_text(rng, 30)),
        (906, generate_text(rng, 30)),
        (-(2**63), "ΣΑΣ İ é ́x y　z 漢字 🙂 \x00 a\x00b <|endoftext|> it's"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column containing its own name."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that every row still has the values added by ``with_conflicting_columns``."""
    assert {
        tuple(row[name] for name in CONFLICTING_COLUMNS) for row in df.collect()
    } == {tuple(CONFLICTING_COLUMNS)}


def find_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components
