"""Edge-case inputs and brute-force helpers shared by the corpus operator tests. All texts are synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import table

# Text fragments that exercise tokenizer boundary cases.
FRAGMENTS = (
    *(
        "a",
        "The",
        "ing",
        "s",
        "t",
        "re",
        "ll",
        "ve",
        "d",
        "'",
        "'s",
        "7",
        "2024",
        "!",
        "..",
        ",",
        "<",
        "|",
        "=",
    ),
    *(" ", " ", "  ", "\n", "\t", "\r\n", "\x00", "\x1c", "\x85", "\xa0", " ", "　"),
    *(
        "é",
        "É",
        "é",
        "̸",
        "İ",
        "Σ",
        "ß",
        "日本",
        "٣",
        "½",
        "😀",
        "\U00031350",
        "\U000323b0",
    ),
    *("<|endoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>", "<|startoftext|>"),
)
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "It's the same row twice."),
    (4, "It's the same row twice."),
    (4, "The same id, other words <|endoftext|> 日本語 😀"),
    (None, "A row without an id"),
    (-(2**63), "x" * 30_000),
    (2**63 - 1, "A very long text, sentence 17.\n" * 8_000),
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "count node parent root shard slot row row_key words term position part offset salt n_tokens token_ids fingerprint "
    "component_id copies items cell score kept n_chars"
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*_CONFLICTING_COLUMNS.split(), "dotted.name"]}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(table(spark, "doc_id bigint, text string", rows))


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ren tu sa bo"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
