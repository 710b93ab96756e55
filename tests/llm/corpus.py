"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

# Edge cases for tokenization and case folding.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  padded \n on both\tsides ",
    "ÉCOLE école İstanbul Straße",
    "no\xa0break em space unit\x1fseparator nul\x00inside",
    "😀 漢字かな交じり文 é",
    "x" * 5000,
    "12345 !!! ...",
)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows."""
    rows = list(rows)
    texts = pa.array([row[1] for row in rows], pa.string())
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": texts,
            "lang": pa.array(
                [row[2] if len(row) > 2 else "en" for row in rows], pa.string()
            ),
            "source": pa.nulls(len(rows), pa.string()),
            "n_chars": pc.utf8_length(texts).cast(pa.int64()),
        }
    )
    return spark.createDataFrame(table).repartition(partitions)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sha vo ni"
) -> str:
    """Generate ``num_words`` words from random syllables. Shorter words repeat more often."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None, *, lower: bool = False) -> list[bytes]:
    text_bytes = (text or "").encode()
    return (text_bytes.lower() if lower else text_bytes).split()


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def reference_connected_components(
    node_ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
