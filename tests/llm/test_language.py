import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewatch.frames import create_local_df
from tablewatch.llm import byte_network, language, queries
from tests.llm.support import bag, documents, edge_case_rows

# Synthetic languages. The first two use the same letters in different orders.
SYLLABLES = {
    "ka": ["ka", "to", "mi"],
    "ak": ["ak", "tm", "io"],
    "zh": ["жу", "ля", "ще"],
}


def random_sentence(lang: str, seed: int, words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def make_labelled_df(spark, counts_by_lang: dict[str, int]):
    rows = [
        (lang, random_sentence(lang, seed))
        for lang, count in counts_by_lang.items()
        for seed in range(count)
    ]
    rows += [
        (None, "no label"),
        ("xx", None),
        ("xx", "123"),
        *[("ka", random_sentence("ka", 0))] * 200,
    ]
    return create_local_df(spark, rows, "lang string, text string").selectExpr(
        "*", "1 AS count", "2 AS rank"
    )


@pytest.fixture(scope="module")
def model(spark):
    return language.fit(
        make_labelled_df(spark, {"ka": 3000, "ak": 300, "zh": 10}), sample_documents=200
    )


def test_gradients_match_finite_differences():
    texts = [b"abcabd" * 30, b"xyzzy"]
    classes = np.array([0, 1])
    trained = byte_network.train(texts, classes, steps=1)
    *filters, weights, bias = (param.astype(float) for param in trained.parameters())
    network = byte_network.ByteNetwork(tuple(filters), weights, bias)
    windows = np.array([[*text[:128], *[256] * (128 - len(text))] for text in texts]).T

    def compute_loss() -> float:
        return -np.log(
            network.classify(pa.array([text[:128] for text in texts]))[[0, 1], classes]
        ).mean()

    for param, gradient in zip(
        network.parameters(), network.gradients(windows, classes)
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        param[index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient[index], rel=1e-3
        )


def test_learns_rare_languages_from_bounded_sample(spark, model):
    assert model.languages == ("ak", "ka", "zh")
    rows = [
        (seed, random_sentence(model.languages[seed % 3], seed, words=6))
        for seed in range(5000, 5090)
    ]
    predictions = language.predict_languages(documents(spark, rows), model).collect()
    assert all(
        row.lang_pred == model.languages[row.doc_id % 3] and 0.9 < row.score <= 1
        for row in predictions
    )


def test_model_is_independent_of_partitioning(spark, model):
    retrained = language.fit(
        make_labelled_df(spark, {"zh": 10, "ak": 300, "ka": 3000}).repartition(5),
        sample_documents=200,
    )
    assert np.array_equal(retrained.network.weights, model.network.weights)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    row = language.predict_languages(
        documents(
            spark,
            [(1, random_sentence("ka", 1, 3000) + random_sentence("ak", 1, 7000))],
        ),
        model,
    ).first()
    assert (row.lang_pred, row.score) == ("ak", pytest.approx(0.7, abs=0.01))


def test_handles_edge_case_rows(spark, model):
    rows = [(1, "12 + 34 = 46 😀"), *edge_case_rows(random_sentence("ka", 1))]
    has_letter_flags = [any(map(str.isalpha, text or "")) for _, text in rows]
    docs = documents(spark, rows)
    actual_df = language.predict_languages(docs, model).selectExpr(
        "doc_id", "lang_pred != 'und'", "score > 0"
    )
    assert bag(actual_df) == bag(
        (doc_id, has_letter, has_letter)
        for (doc_id, _), has_letter in zip(rows, has_letter_flags)
    )
    filtered_df = language.filter_by_language_score(docs, model, min_score=0)
    assert filtered_df.dtypes == docs.dtypes
    assert bag(filtered_df.select("doc_id", "text")) == bag(
        row for row, has_letter in zip(rows, has_letter_flags) if has_letter
    )


def test_filters_out_mixed_language_text(spark, model):
    mixed_text = " ".join(
        random_sentence(lang, 1, words)
        for lang, words in (("ka", 1300), ("ak", 1300), ("zh", 700))
    )
    filtered_df = language.filter_by_language_score(
        documents(spark, [(1, mixed_text), (2, random_sentence("zh", 77))]), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [2]


def test_handles_empty_input(spark, model):
    assert language.predict_languages(documents(spark, []), model).collect() == []
    empty_model = language.fit(create_local_df(spark, [], "lang string, text string"))
    assert bag(
        language.predict_languages(documents(spark, [(1, "text")]), empty_model)
    ) == bag([(1, "und", 0.0)])
    assert (
        language.filter_by_language_score(
            documents(spark, [(1, "text"), (2, "12"), (3, None)]), empty_model
        ).count()
        == 1
    )


def test_query_held_out_accuracy(spark, data_root):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist()
    }
    predictions = queries.predicted_languages(
        spark, str(data_root / "sf0.01")
    ).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.93
    )
