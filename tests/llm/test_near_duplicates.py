import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tablewatch import frames
from tablewatch.frames import create_local_df
from tablewatch.llm import components, lsh_forest, near_duplicates, queries, shingles
from tests.llm.support import (
    ascii_lower,
    bag,
    documents,
    edge_case_rows,
    random_text,
    join_output_row_counts,
    spaced_words,
    read_text_rows,
)


def find_component_roots(nodes, edges) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_near_duplicates(rows, shingle_size: int):
    shingle_sets = {}
    for doc_id, text in rows:
        words = spaced_words(ascii_lower(text))
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    ids_by_size = sorted(
        (key for key in shingle_sets if shingle_sets[key]),
        key=lambda key: len(shingle_sets[key]),
    )
    candidate_pairs = (
        (a, b)
        for a, b in combinations(ids_by_size, 2)
        if 100 * len(shingle_sets[a]) >= 80 * len(shingle_sets[b])
    )
    roots = find_component_roots(
        shingle_sets,
        (
            (a, b)
            for a, b in candidate_pairs
            if 180 * len(shingle_sets[a] & shingle_sets[b])
            >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]))
        ),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    ]


def grouped(spark, rows, shingle_size: int):
    return bag(
        near_duplicates.find_duplicate_groups(
            documents(spark, rows), shingle_size
        ).drop("text_hash", "n_rows")
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"e{rng.randrange(3)}"
    return " ".join(words)


def test_minhash_estimates_jaccard_similarity_with_binomial_error():
    word_lists = [random_text(seed, 100, 10**9).split() for seed in range(500)]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:90], words[10:])
    ]
    signatures = shingles.min_hashes(
        *shingles.shingle_sets(pa.array(texts), 1), lsh_forest.SIGNATURE_LENGTH
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.std() == pytest.approx(
        (0.16 / lsh_forest.SIGNATURE_LENGTH) ** 0.5, rel=0.15
    )


def test_dense_lsh_regions_use_longer_prefixes():
    def find_non_adjacent_pairs(prefix_lengths):
        pairs = set(
            zip(
                *(
                    indices.tolist()
                    for indices in lsh_forest.find_neighbour_indices(
                        np.array(prefix_lengths, int)
                    )
                )
            )
        )
        assert {first for first, second in pairs if second == first + 1} == set(
            np.flatnonzero(np.array(prefix_lengths) >= 4)
        )
        return {(first, second) for first, second in pairs if second > first + 1}

    assert find_non_adjacent_pairs([0, 4, 5, 4, 3]) == {(1, 3), (1, 4), (2, 4)}
    assert find_non_adjacent_pairs([4, 4, 6, 7, 4, 4]) == {(2, 4)}
    assert (
        find_non_adjacent_pairs([8] * 50)
        == find_non_adjacent_pairs([])
        == find_non_adjacent_pairs([5])
        == set()
    )


def test_finds_connected_components_spanning_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 40)
    rng = random.Random(7)
    path = rng.sample(range(-50, 150), 200)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(400, 600)), (7, 7)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    components_df = components.connected_components(
        create_local_df(spark, edges, "a long, b long")
    )
    assert bag(components_df) == bag(
        (node, root) for node, root in expected.items() if node != root
    )


def test_finds_all_duplicates_in_large_cluster_near_threshold(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 64)
    rng = random.Random(1)
    rows = [
        (i, apply_random_edits(random_text(1, 60), rng.randint(2, 5), rng))
        for i in range(400)
    ]
    rows += [
        (1000 + step, " ".join(random_text(2, 400).split()[6 * step :][:60]))
        for step in range(40)
    ]
    rows += [(2000 + i, random_text(3, 20)) for i in range(200)]
    expected = brute_force_near_duplicates(rows, 2)
    assert 20 < sum(row[-1] for row in expected) < 380
    assert grouped(spark, rows, 2) == bag(expected)


def test_finds_near_duplicate_pair_among_many_documents_sharing_a_template(spark):
    template, last_id = random_text(0, 100), 20_000
    suffix_lengths = {
        doc_id: 10 if doc_id in (1, last_id) else 100 + doc_id % 21
        for doc_id in range(1, last_id + 1)
    }
    rows = [
        (doc_id, f"{template} {random_text(doc_id, num_words)}")
        for doc_id, num_words in suffix_lengths.items()
    ]
    groups_df = near_duplicates.find_duplicate_groups(documents(spark, rows))
    assert bag(groups_df.where("NOT kept").select("doc_id", "component_id")) == bag(
        [(last_id, 1)]
    )


def test_finds_all_duplicates_across_singleton_clusters(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(near_duplicates, "ESTIMATE_MARGIN", -1)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    rng = random.Random(2)
    rows = [
        (i, apply_random_edits(random_text(1, 60), rng.randint(2, 5), rng))
        for i in range(120)
    ]
    words = random_text(2, 14, 10**9).split()
    rows += [(1000, " ".join(words[:11])), (1001, " ".join(words[:9]))]
    expected = brute_force_near_duplicates(rows, 2)
    assert 10 < sum(row[-1] for row in expected) < 110
    assert grouped(spark, rows, 2) == bag(expected)


def test_joins_do_not_fan_out_per_shingle_of_each_near_duplicate(spark):
    passage = random_text(0, 600)
    rng = random.Random(3)
    rows = [(i, apply_random_edits(passage, 2, rng)) for i in range(150)]
    rows += [(i, f"{passage} {random_text(i, 600)}") for i in range(1000, 1020)]
    with mock.patch.object(
        frames, "checkpoint", wraps=frames.checkpoint
    ) as checkpoint_spy:
        assert grouped(spark, rows, 2) == bag(brute_force_near_duplicates(rows, 2))
    join_row_counts = [
        count
        for call in checkpoint_spy.call_args_list
        for count in join_output_row_counts(*call.args)
    ]
    assert 0 < max(join_row_counts) <= lsh_forest.NUM_TREES * len(rows)


@pytest.mark.parametrize("block_documents", [2, 512])
def test_overlap_filter_counts_only_shingles_shared_with_other_clusters(
    spark, monkeypatch, block_documents
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block_documents)
    template = random_text(0, 80, 10**9)
    suffix_lengths = {1: 0, 2: 20, 3: 21, 4: 100}
    rows = [
        (
            10 * cluster_id + copy,
            cluster_id,
            [],
            f"{template} {random_text(cluster_id, num_words, 10**9)}",
        )
        for cluster_id, num_words in suffix_lengths.items()
        for copy in range(5)
    ]
    docs = create_local_df(
        spark, rows, "doc_id long, family long, regions array<long>, text string"
    )
    candidates_df = near_duplicates._filter_by_shingle_overlap(
        near_duplicates._with_shingle_sets(docs, "regions", 1), 80
    )
    assert bag(candidates_df.select("doc_id", "family")) == bag(
        row[:2] for row in rows if row[1] in (1, 2)
    )


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    words = random_text(1, 200, 10**9).split()
    rows = [
        (1, words[:14]),
        (2, words[:12]),
        (3, words[50:154]),
        (4, words[50:133]),
        (5, "ab"),
        (6, "AB"),
        (7, "ba"),
    ]
    rows = [
        (doc_id, " ".join(text))
        for doc_id, text in [*rows, (8, "é"), (9, "É"), (10, ""), (11, "")]
    ]
    expected = brute_force_near_duplicates(rows, 5)
    assert [row[2] for row in expected] == [1, 1, 3, 4, 5, 5, 7, 8, 9, 10, 11]
    assert grouped(spark, rows, 5) == bag(expected)


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    text = random_text(1, 100)
    rows = [row for row in edge_case_rows(text) if row[0] != 9008]
    rows += [
        (9500, f"{text} and more"),
        (9600, random_text(9006, 59_000)),
        (9700, "one text"),
        (9700, "or another"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [None, *({doc_id for doc_id, _ in rows} - {9500, 9600})]
    assert bag(deduplicated_df.select("doc_id")) == bag([doc_id] for doc_id in expected)


def test_handles_empty_input(spark):
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    expected = brute_force_near_duplicates(read_text_rows(data_root / "sf0.01"), 2)
    assert bag(queries.near_duplicate_groups(spark, str(data_root / "sf0.01"))) == bag(
        expected
    )
