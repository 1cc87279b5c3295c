import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tablewatch.llm import queries
from tests.llm.support import CLASHING_COLUMNS, random_text

BENCHMARK_ITEM = random_text(-1, 40)


def write_tables(folder, rows) -> str:
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "n_chars": pa.int64(),
        }
    )
    docs = pa.Table.from_pylist(
        [dict(zip(schema.names, (*row, len(row[1] or "")))) for row in rows], schema
    )
    for name in CLASHING_COLUMNS:
        docs = docs.append_column(name, pa.nulls(len(rows), pa.string()))
    pq.write_table(docs, folder / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_applies_every_stage_and_packs_clean_documents(spark, tmp_path):
    clean_texts = {i: random_text(i + 10, 120) for i in range(20)} | {
        20: random_text(99, 9000),
        None: random_text(98, 50),
    }
    rows = [
        (doc_id, text, None if doc_id == 3 else "w")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (1, clean_texts[1], "w"),
        (101, None, "w"),
        (102, "12 34 !!", "w"),
        (103, clean_texts[2] + " with an ending", "w"),
        (104, f"{random_text(104, 100)} {BENCHMARK_ITEM}", "w"),
        # Dummy password, not a real credential.
        (105, f"{random_text(105, 50)} password = 'hunter22'", "w"),
    ]
    token_ids_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, write_tables(tmp_path, rows))
        .orderBy("start")
        .collect()
    ):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    decoded = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    }
    assert decoded == clean_texts | {
        105: f"{random_text(105, 50)} password = '[REDACTED]'"
    }


def test_stages_handle_empty_input_and_preserve_schema(spark, tmp_path):
    folder = write_tables(tmp_path, [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = [stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES]
    assert [result.collect() for result in results] == [[]] * 5
    assert [result.dtypes for result in results[:-1]] == [docs.dtypes] * 4
