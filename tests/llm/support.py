"""Small test corpora and shared test helpers."""

import io
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tablewatch.frames import create_local_df

Rows = Sequence[tuple[int | None, str | None]]

# Names that the operators use for intermediate or output columns.
CLASHING_COLUMNS = (
    "text_hash row start end length offset rank salt count score kept place spans found bytes n_words n_hit words "
    "fingerprint passed component_id sequence_id ids lang_pred labels a.b"
).split()


def documents(spark, rows: Rows) -> DataFrame:
    """Build a three-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    docs = create_local_df(spark, rows, "doc_id long, text string")
    return docs.withColumns(
        {name: lit("extra") for name in CLASHING_COLUMNS}
    ).repartition(3)


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def edge_case_rows(text: str) -> Rows:
    """Return null, empty, huge and unusual texts, plus ``text`` in duplicate rows and under null and duplicate ids."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c "),
        (9003, "x"),
        (9004, "Ünï cödé 日本語の文章 😀😀 é \x00 \x1c\x85 İß end"),
        (9005, "z" * 30_000),
        (9006, f"{random_text(9006, 60_000)} {text}"),
        (9007, text),
        (9007, text),
        (9008, f"another {text}"),
        (9008, "a different text under the same id"),
        (None, f"nameless {text}"),
        (None, None),
        (-(2**63), "the lowest id"),
        (2**63 - 1, "the highest id"),
    ]


def read_text_rows(folder, table: str = "documents", id_column: str = "doc_id") -> Rows:
    return [
        (row[id_column], row["text"])
        for row in pq.read_table(folder / f"{table}.parquet").to_pylist()
    ]


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, converting list values to tuples."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def count_plan_nodes_reading(df: DataFrame, column: str) -> Counter:
    """Count the physical plan nodes that have ``column`` in their input, by node type."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return Counter(
        re.findall(rf"(?m)^\(\d+\) (\w+).*\nInput .*\b{column}#", plan.getvalue())
    )


def join_output_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows each join produced when ``df`` was executed."""
    counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += map(children.apply, range(children.size()))
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif "Join" in name:
            counts.append(node.metrics().apply("numOutputRows").value())
    return counts


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
