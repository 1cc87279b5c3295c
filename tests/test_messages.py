"""Tests for explanations, alert messages and audit records."""

import json

import pytest
from pyspark import TaskContext

from tablewatch.frames import create_local_df
from tablewatch.functions import wording
from tablewatch.operators import alerts, audit
from tablewatch.operators.explain import explain
from tablewatch.plans import saved_runs
from tests.support import (
    at,
    audit_log,
    collect_by_key,
    collect_dicts,
    make_numeric_stats,
    profiles,
    record,
    saved,
    stats,
    collect_sorted_tuples,
)


@pytest.fixture
def runs(spark):
    return profiles(
        spark,
        [
            saved(1, at(), name="clean"),
            saved(
                2, at(), columns=[stats("mild", 0.1), stats("grave", 0.5)], name="mixed"
            ),
            saved(
                3,
                at(),
                columns=[make_numeric_stats("wide", max_val=99.0)],
                name="minor",
                dataset="unset",
            ),
        ],
    )


@pytest.fixture
def settings(spark):
    # Dummy addresses for testing.
    rows = [
        ("d", "https://chat.example.invalid/room", "team@example.invalid"),
        ("off", "", None),
    ]
    return create_local_df(spark, rows, alerts.SETTINGS_SCHEMA)


def test_rule_based_explanation_lists_critical_findings_first_and_omits_empty_sections(
    runs,
):
    actual = collect_by_key(explain(saved_runs.column_reports(runs)), "table_name")
    assert (actual["clean"]["origin"], actual["clean"]["explanation"]) == (
        "all_clear",
        "d.clean passed every check.",
    )
    explanation = actual["mixed"]["explanation"]
    positions = [
        explanation.index(part)
        for part in (
            "d.mixed",
            "Critical findings (1)",
            "grave",
            "Other findings (1)",
            "mild",
        )
    ]
    assert actual["mixed"]["origin"] == "rules" and positions == sorted(positions)
    assert "Critical" not in actual["minor"]["explanation"]


def test_model_is_called_once_per_anomalous_run_and_failures_are_isolated(
    runs, tmp_path
):
    call_log_path = tmp_path / "calls"

    def fake_model(prompt, *, max_tokens, temperature):
        with call_log_path.open("a") as log:
            log.write(json.dumps(prompt) + "\n")
        if "minor" in prompt:
            raise TimeoutError
        return f"\n {max_tokens} {temperature} \n"

    explained_df = explain(
        saved_runs.column_reports(runs.coalesce(1)), fake_model, parallel_calls=1
    )
    actual = collect_by_key(
        explained_df.where("origin IS NOT NULL AND explanation <> ''"), "table_name"
    )
    assert {name: row["origin"] for name, row in actual.items()} == {
        "clean": "all_clear",
        "mixed": "model",
        "minor": "fallback",
    }
    assert actual["mixed"]["explanation"] == "400 0.3"
    assert (
        actual["minor"]["reply"] is None
        and "wide has values" in actual["minor"]["explanation"]
    )
    prompts = [json.loads(line) for line in call_log_path.read_text().splitlines()]
    assert len(prompts) == 2 and all(
        prompt.startswith(wording.PROMPT_ROLE) for prompt in prompts
    )
    assert "1. MEDIUM: mild" in prompts[0] and "2. CRITICAL: grave" in prompts[0]


def test_model_calls_are_distributed_across_partitions_and_not_repeated_on_rerun(
    spark, settings, output, tmp_path
):
    call_log_path = tmp_path / "calls"

    def fake_model(prompt, **_):
        with call_log_path.open("a") as log:
            log.write(f"{TaskContext.get().partitionId()}\n")
        return "Look upstream."

    profiles_df = profiles(
        spark, [saved(n, at(n), columns=[stats("a", 0.5)]) for n in range(40)]
    ).coalesce(1)
    outbox = saved_runs.ProfileOutbox(output)
    for batch_df in (profiles_df.where("profile_id < 30"), profiles_df, profiles_df):
        outbox.route(batch_df, settings, fake_model)
    partition_ids = call_log_path.read_text().split()
    assert len(partition_ids) == 40 and len(set(partition_ids)) >= min(
        spark.sparkContext.defaultParallelism, 2
    )
    assert outbox.messages.read().count() == 40 * 3


@pytest.mark.parametrize("reply", [None, " \n", 7])
def test_blank_or_non_string_reply_uses_fallback(runs, reply):
    explained_df = explain(saved_runs.column_reports(runs), lambda prompt, **_: reply)
    assert (
        collect_sorted_tuples(explained_df.where("has_anomalies"), "origin")
        == [("fallback",)] * 2
    )


def test_chat_message_is_truncated_by_code_points_and_email_is_not(spark, settings):
    explanation = '"\\\n' + "\U0001f9fa" * 3000
    records = [
        record(at(), "[]", (2, 1), llm_explanation=explanation),
        record(at(), "[]", (0, 0), name="nothing found"),
        record(at(), "[]", dataset="off"),
        record(at(), "[]", dataset="D"),
    ]
    chat, email = sorted(
        collect_dicts(alerts.route(audit_log(spark, records), settings)),
        key=lambda row: row["channel"],
    )
    payload = json.loads(chat["payload"])
    assert "red" in payload["text"] and "d.t" in payload["text"]
    assert [block["type"] for block in payload["blocks"]] == [
        "header",
        "section",
        "section",
    ]
    assert payload["blocks"][2]["text"]["text"] == explanation[:2900]
    assert (email["subject"], email["payload"]) == (
        "d.t has 2 data-quality finding(s)",
        f"qc_20250301_000000\n\n{explanation}",
    )


def test_routing_is_idempotent_and_reports_channels_per_run(runs, settings, output):
    outbox = saved_runs.ProfileOutbox(output)
    outbox.route(runs, settings)
    channels_by_table = {
        row.table_name: row.alert_channels
        for row in outbox.route(runs, settings).collect()
    }
    assert channels_by_table == {
        "mixed": {"audit": True, "chat": True, "email": True},
        "minor": {"audit": True},
    }
    assert outbox.messages.read().count() == 4
    (payload,) = collect_sorted_tuples(
        outbox.messages.read().where("table_name = 'minor'"), "payload"
    )[0]
    assert list(json.loads(payload)) == audit.AUDIT_FIELDS


def test_audit_details_round_trip_preserves_null_fields(spark):
    anomalies = [
        {
            "type": "volume_drift",
            "col": None,
            "desc": 'a "drop"\n',
            "severity": "critical",
        }
    ]
    parsed_df = audit.with_anomalies(
        audit_log(spark, [record(at(), json.dumps(anomalies), (1, 1))])
    )
    report_df = parsed_df.selectExpr(
        "*", "true AS has_anomalies", "'' AS explanation", "created_at AS profiled_at"
    )
    assert (
        json.loads(audit.audit_records(report_df).first().anomaly_details) == anomalies
    )


def test_report_history_applies_limit_and_prevents_sql_injection(spark):
    audit_df = audit_log(spark, [record(at(n), "[]", (n, 0)) for n in (1, 3, 3, 2)])
    assert collect_sorted_tuples(
        audit.report_history(audit_df, "d", "t", 3), "recency", "anomaly_count"
    ) == [(1, 3), (2, 3), (3, 2)]
    assert audit.report_history(audit_df, "d", "t' OR '1' = '1").isEmpty()


def test_message_text_includes_table_name_and_run_id(spark, settings):
    explanation = 'a "quoted"\nline'
    messages_df = alerts.route(
        audit_log(spark, [record(at(), "[]", llm_explanation=explanation)]), settings
    )
    for (message_text,) in collect_sorted_tuples(
        messages_df.select(alerts.message_text())
    ):
        assert (
            "d.t" in message_text
            and "qc_20250301_000000" in message_text
            and message_text.endswith(explanation)
        )
