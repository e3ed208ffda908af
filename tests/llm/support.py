"""Small test corpora and brute-force reference implementations for the corpus operators. All text is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "slice",
    "pack",
    "part",
    "key",
    "class",
    "leader",
    "copies",
    "count",
    "place",
    "draw",
    "identity",
    "component_id",
    "n_links",
    "offset",
    "length",
    "position",
    "token",
    "dimension",
    "block",
    "roles",
    "a.b",
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return spark.createDataFrame(
        [(doc_id, text, "en", "web", 0) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls in every column, blank and very long texts, a duplicate row and name conflicts."""
    return with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCUMENT_SCHEMA)
    )


def make_edge_case_rows() -> list[tuple]:
    sample_text = generate_text(40, seed=1)
    return [
        (1, None, "en", "web", None),
        (2, "", None, "web", 0),
        (3, " \t\n", "en", None, 3),
        (4, generate_text(60_000, seed=2), "en", "books", 1),
        (5, sample_text, "en", "web", 1),
        (5, sample_text, "en", "web", 1),
        (-6, sample_text, None, None, None),
        (None, generate_text(30, seed=3), "en", "web", 1),
        (None, None, None, None, None),
        (2**62, "É 商 😀 \x00 İß", "fr", "", 10),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def generate_text(
    num_words: int, seed: int, syllables: str = "ta ne ri so lu ka mi do ve pa"
) -> str:
    """Generate sentences of random synthetic words, with occasional line breaks."""
    rng = random.Random(seed)
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        is_sentence_start = not parts or "." in parts[-1]
        parts.append(
            (word.title() if is_sentence_start else word)
            + rng.choice([" "] * 20 + [", ", ". ", ".\n"])
        )
    return "".join(parts).strip()


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
