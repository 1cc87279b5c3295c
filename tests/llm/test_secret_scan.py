"""All credentials in this module are fake test data."""

import hashlib
import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tablewatch.llm import queries, secret_scan, trigrams
from tablewatch.llm.secret_rules import BASE_RULES, RULES, SecretRule
from tests.llm.support import (
    CLASHING_COLUMNS,
    bag,
    documents,
    edge_case_rows,
    uses_python_udf,
    read_text_rows,
)

FRAGMENTS = [
    *("password", "PassWd", "SECRET", "token", "api_key", "ApiKey", "toKen", "toKen"),
    *(
        "=",
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "é",
        "😀",
        "abc",
        "hunter22",
        "a1b2c3d4e5f6",
    ),
    *(
        "AKIA",
        "EXAMPLE12345",
        "ghp_" + "x" * 36,
        "https://me:pässword@host",
        "Authorization: Bearer " + "y" * 20,
    ),
]


def reference_scan(text, rules=RULES) -> list[tuple]:
    return sorted(
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def matches_query(query, text: str) -> bool:
    part_matches = (
        part in text.lower() if isinstance(part, str) else matches_query(part, text)
        for part in query.parts
    )
    return all(part_matches) if query.needs_all else any(part_matches)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    random_rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=40))) for doc_id in range(300)
    ]
    boundary_rows = [
        (1000 + shift, "." * (trigrams.SEGMENT_BYTES - shift) + "token=abcdefg")
        for shift in range(7)
    ]
    return [
        *random_rows,
        *boundary_rows,
        (2000, "secret=qwerty; " * 5000),
        *edge_case_rows('😀 token = "abcdef"'),
    ]


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in RULES),
        "ab?cd+e(fgh|ij)*k",
        "(abc|d)e{2}[fg]hi",
        "x[^y]zzz{0,2}w.uvw",
    ],
)
@settings(
    deadline=None,
    database=None,
    max_examples=15,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_every_match_satisfies_its_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert matches_query(trigrams.query_for(pattern), text)


def test_query_requires_only_mandatory_trigrams():
    query = trigrams.query_for(BASE_RULES[0].pattern)
    assert (
        matches_query(query, "my APIKEY")
        and matches_query(query, "api_key")
        and not matches_query(query, "a passport and a key")
    )
    assert set(map(trigrams.query_for, ["[0-9a-f]{24,}", "abc|x", "(abc)*"])) == {
        trigrams.MATCH_ALL
    }


def test_indexed_scan_matches_reference_scan(spark, rows):
    result_df = secret_scan.scan_secrets(documents(spark, rows))
    assert bag(result_df) == bag(
        (doc_id, reference_scan(text)) for doc_id, text in rows
    )
    assert not uses_python_udf(result_df)


def test_prebuilt_index_selects_candidate_documents(spark):
    docs_df = documents(spark, [(1, "é PIN 1234"), (2, "PIN 5678"), (3, "f" * 24)])
    index_df = trigrams.build_trigram_index(docs_df.where("doc_id = 1"))
    assert {row.trigram for row in index_df.collect()} == {
        " pi",
        "pin",
        "in ",
        "n 1",
        " 12",
        "123",
        "234",
    }
    spans_df = secret_scan.find_secret_spans(
        docs_df, [SecretRule("pin", "PIN ([0-9]{4})", 1), BASE_RULES[2]], index_df
    )
    assert bag(spans_df.select("doc_id", "kind", "start", "first_byte")) == bag(
        [(1, "pin", 2, 7), (3, "hex", 0, 0)]
    )
    assert not uses_python_udf(index_df) and not uses_python_udf(spans_df)


def test_redaction_replaces_only_secrets(spark, rows):
    def reference_redact(text):
        secret_positions = {
            pos
            for rule in RULES
            for match in re.finditer(rule.pattern, text or "", re.ASCII)
            if len(match[rule.group]) >= rule.min_length
            for pos in range(*match.span(rule.group))
        }
        chars = (
            "#" * (i - 1 not in secret_positions) if i in secret_positions else char
            for i, char in enumerate(text or "")
        )
        return (
            (redacted := "".join(chars), len(redacted))
            if secret_positions
            else (text, -1)
        )

    docs_df = documents(spark, rows).withColumn("size", lit(-1).cast("long"))
    result_df = secret_scan.redact(docs_df, marker="#", length_column="size")
    assert result_df.dtypes == docs_df.dtypes
    assert bag(result_df.drop(*CLASHING_COLUMNS)) == bag(
        (doc_id, *reference_redact(text)) for doc_id, text in rows
    )


def test_empty_tables(spark):
    assert secret_scan.scan_secrets(documents(spark, [])).collect() == []
    assert secret_scan.redact(documents(spark, []), BASE_RULES[2:]).collect() == []


def test_secret_report_lists_and_counts_spans(spark, data_root):
    def build_expected_report(text):
        base_spans, all_spans = (
            ",".join(
                f"{kind}:{start}:{end}"
                for start, _, kind, end in reference_scan(text, rules)
            )
            for rules in (BASE_RULES, RULES)
        )
        return (
            *(base_spans.count(rule.kind) for rule in BASE_RULES),
            hashlib.sha256(base_spans.encode()).hexdigest(),
            all_spans,
        )

    expected = bag(
        (doc_id, *build_expected_report(text))
        for doc_id, text in read_text_rows(data_root / "sf0.01")
    )
    assert bag(queries.secret_report(spark, str(data_root / "sf0.01"))) == expected
    assert any(row[1] for row in expected)
