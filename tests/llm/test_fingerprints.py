import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, sort_array, std

from tablewatch.frames import create_local_df
from tablewatch.llm import fingerprints
from tests.llm.support import documents, edge_case_rows, random_text, uses_python_udf

# Pairs of weight vectors over the same terms.
BAGS = [
    ([1, 1, 1, 0], [0, 1, 1, 1]),
    ([9, 1], [1, 9]),
    ([100], [25]),
    ([1, 2, 3, 40], [2, 2, 1, 50]),
    ([0.5, 0.25, 2.5], [0.1, 1.5, 2.5]),
    ([3, 0], [0, 3]),
]


def test_sample_collision_rate_matches_weighted_jaccard_similarity(spark):
    rows = [
        (case, trial, side, 100 * trial + term, float(weight))
        for case, pair in enumerate(BAGS)
        for trial in range(400)
        for side, weights in enumerate(pair)
        for term, weight in enumerate(weights)
        if weight
    ]
    terms_df = create_local_df(
        spark, rows, "bag int, trial int, side int, term long, weight double"
    )
    pairs = fingerprints.sample_terms(terms_df, ["bag", "trial", "side"]).groupBy(
        "bag", "trial"
    )
    similarity_df = pairs.agg(
        fingerprints.estimate_similarity(
            F.min("fingerprint"), F.max("fingerprint")
        ).alias("near")
    )
    collision_rates = dict(similarity_df.groupBy("bag").avg("near").collect())
    for case, pair in enumerate(BAGS):
        assert collision_rates[case] == pytest.approx(
            np.minimum(*pair).sum() / np.maximum(*pair).sum(), abs=0.015
        )


def test_standard_error_is_below_seven_points_at_half_similarity(spark):
    rows = [
        (pair, side, 10 * pair + side + term, 1.0)
        for pair in range(1000)
        for side in (0, 1)
        for term in range(3)
    ]
    terms_df = create_local_df(
        spark, rows, "pair int, side int, term long, weight double"
    )
    pairs = fingerprints.sample_terms(terms_df, ["pair", "side"]).groupBy("pair")
    similarity_df = pairs.agg(
        fingerprints.estimate_similarity(
            F.min("fingerprint"), F.max("fingerprint")
        ).alias("near")
    )
    mean, stddev = similarity_df.agg(avg("near"), std("near")).first()
    assert mean == pytest.approx(0.5, abs=0.01)
    assert stddev < 0.07


def test_computes_term_frequencies_per_document(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices("aAbÉé ,\n", k=i))) for i in range(80)]
    terms_df = fingerprints.weighted_terms(documents(spark, rows), ["doc_id"])
    actual = dict(
        terms_df.groupBy("doc_id").agg(sort_array(collect_list("weight"))).collect()
    )
    assert actual == {
        doc_id: sorted(Counter(re.findall(r"\w+", text.lower())).values()) or [1]
        for doc_id, text in rows
    }


def test_handles_edge_case_rows(spark):
    text = random_text(1, 50)
    rows = [
        (1, text),
        (2, " ".join(reversed(text.upper().split()))),
        (3, random_text(9006, 30_000)),
        *edge_case_rows(text),
    ]
    fingerprints_df = fingerprints.fingerprint_documents(documents(spark, rows))
    actual = fingerprints_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in set(rows)
    )
    assert {len(row.fingerprint) for row in actual} == {
        fingerprints.SAMPLES * fingerprints.SAMPLE_DIGITS
    }
    by_id = dict(actual)
    assert by_id[1] == by_id[2] == by_id[9007] != by_id[9003]
    assert by_id[9000] == by_id[9001] == by_id[9002] != by_id[9003]
    assert by_id[3] != by_id[9006]
    assert not uses_python_udf(fingerprints_df)
    assert fingerprints.fingerprint_documents(documents(spark, [])).collect() == []
