"""Compare the exact reports with their reference SQL on a stored corpus with added edge-case documents and items."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewatch.llm import queries, statements
from tests.llm.support import random_text, read_text_rows
from tests.support import assert_same_rows, connect

SQL_BY_QUERY = {
    queries.repeated_passage_report: statements.REPEATED_PASSAGE_REPORT_SQL,
    queries.contamination_report: statements.CONTAMINATION_REPORT_SQL,
    queries.near_duplicate_groups: statements.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.fixture(scope="module")
def corpus(data_root, tmp_path_factory) -> str:
    source_dir = data_root / "sf0.001"
    corpus_dir = tmp_path_factory.mktemp("corpus")
    overlapping_texts = [
        " ".join(random_text(1, 200).split()[4 * step :][:60]) for step in range(20)
    ]
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "X",
        "É é",
        "é é",
        "ha " * 35,
        "ho " * 36,
        "A short, ITEM!",
        *overlapping_texts,
    ]
    docs = [*read_text_rows(source_dir), *enumerate(texts, -len(texts))]
    items = [
        (str(item_id), text)
        for item_id, text in read_text_rows(source_dir, "benchmark", "item_id")
    ]
    items += [
        ("null", None),
        ("blank", "?!"),
        ("short", "short item"),
        ("long", random_text(1, 20)),
    ]
    for table_name, id_column, rows in [
        ("documents", "doc_id", docs),
        ("benchmark", "item_id", items),
    ]:
        pq.write_table(
            pa.table(list(zip(*rows)), [id_column, "text"]),
            corpus_dir / f"{table_name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_report_matches_reference_sql(spark, corpus, query):
    actual = query(spark, corpus).toArrow()
    expected = connect(corpus).sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
