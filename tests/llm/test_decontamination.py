import hashlib
import random
from collections import defaultdict

import pyarrow as pa

from tablewatch.frames import create_local_df
from tablewatch.llm import decontamination, queries
from tablewatch.llm.words import ALPHANUMERIC, Words
from tests.llm.support import (
    bag,
    documents,
    edge_case_rows,
    plain_words,
    random_text,
    read_text_rows,
)


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string").selectExpr(
        "*", "0 AS doc_id", "'x' AS phrase"
    )


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    for doc_id, text in rows:
        words = plain_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if ngram_item_ids := ngram_index.get(
                    tuple(words[start : start + width])
                ):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= ngram_item_ids
        item_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(words), len(hit_positions), item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def test_winnowing_keeps_about_a_quarter_of_ngrams():
    words = Words.split(pa.array([random_text(1, 20_000)]), ALPHANUMERIC)
    _, hashes, first, last = decontamination.winnow(words, words.hashes(), 13)
    assert 0.22 < len(hashes) / len(words) < 0.28
    assert (first[0], last[-1]) == (0, 20_000 - 13) and (
        first[1:] == last[:-1] + 1
    ).all()


def test_handles_edge_case_rows_short_items_and_contamination_threshold(spark):
    item = random_text(1, 30)
    window = " ".join(item.split()[5:18])
    items = [
        (9, item),
        (10, item),
        (10, item),
        (None, random_text(2, 13)),
        (3, None),
        (4, "?!"),
        (5, "Ünï cödé 日本語の文章"),
    ]
    rows = [
        (1, window.upper().replace(" ", ",\n")),
        (2, window.rpartition(" ")[0]),
        (3, f"{window} {random_text(3, 247)}"),
        (4, f"{window} {random_text(4, 248)}"),
        (5, random_text(2, 13)),
        *edge_case_rows(item),
    ]
    expected = list(brute_force(rows, items))
    assert [row[-1] for row in expected[:5]] == [True, False, True, False, True]
    docs = documents(spark, rows)
    assert bag(
        decontamination.score_contamination(docs, benchmark(spark, items))
    ) == bag(expected)
    clean_df = decontamination.drop_contaminated(docs, benchmark(spark, items))
    assert clean_df.dtypes == docs.dtypes
    assert bag(clean_df.select("doc_id", "text")) == bag(
        row for row, scored in zip(rows, expected) if not scored[-1]
    )


def test_matches_items_of_every_length_without_broadcast(spark, nothing_is_small):
    rng = random.Random(1)
    items = [(length, random_text(length, length, 6)) for length in range(1, 25)]
    rows = [
        (n, f"{random_text(n, 9, 30)} {rng.choice(items)[1]} {random_text(-n, 40, 6)}")
        for n in range(150)
    ]
    rows += [(1000 + item_id, text) for item_id, text in items]
    scores_df = decontamination.score_contamination(
        documents(spark, rows), benchmark(spark, items)
    )
    assert bag(scores_df) == bag(brute_force(rows, items))


def test_extends_matches_to_full_shared_span(spark):
    docs = documents(spark, [(1, f"one two {random_text(1, 90)} three")])
    spans_df = decontamination.find_shared_spans(
        docs, benchmark(spark, [(7, random_text(1, 200))])
    )
    assert bag(spans_df.select("doc_id", "item_id", "start", "end")) == bag(
        [(1, "7", 2, 92)]
    )


def test_handles_empty_input(spark):
    assert (
        decontamination.score_contamination(
            documents(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    scores_df = decontamination.score_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert bag(scores_df) == bag([(1, 2, 0, [], False)])


def test_query_matches_brute_force(spark, data_root):
    folder = data_root / "sf0.01"
    expected = list(
        brute_force(
            read_text_rows(folder), read_text_rows(folder, "benchmark", "item_id")
        )
    )
    assert any(row[-1] for row in expected)
    assert bag(queries.contamination_report(spark, str(folder))) == bag(
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, ids, is_contaminated in expected
    )
