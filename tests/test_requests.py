"""Tests for check request validation. All request bodies, including malformed ones, are synthetic."""

from tablewatch.frames import create_local_df
from tablewatch.functions import strict_json
from tablewatch.operators import requests
from tests.support import at, collect_by_key

TABLE_ID_FIELDS = '"project_id": "", "dataset": "d", "table": " t"'


def validate_request_bodies(spark, bodies):
    rows = [(n, at(), body) for n, body in enumerate(bodies)]
    raw_df = create_local_df(
        spark, rows, "request_id bigint, received_at timestamp, body string"
    )
    return collect_by_key(requests.validate(raw_df), "body")


def test_accepts_valid_values(spark):
    expected = {
        f"{{{TABLE_ID_FIELDS}}}": (7, 0.05),
        f' {{{TABLE_ID_FIELDS}, "lookback_days": 21.0, "null_rate_threshold": 1}}\n': (
            21,
            1,
        ),
        f'{{{TABLE_ID_FIELDS}, "lookback_days": "90", "null_rate_threshold": "0.03"}}': (
            90,
            0.03,
        ),
        f'{{{TABLE_ID_FIELDS}, "lookback_days": null, "lookback_days": 1, "Null_rate_threshold": 5}}': (
            1,
            0.05,
        ),
    }
    actual = validate_request_bodies(spark, expected)
    assert {
        body: (row["lookback_days"], row["null_rate_threshold"])
        for body, row in actual.items()
    } == expected
    assert {
        (row["first_error"], row["project_id"], row["table_name"])
        for row in actual.values()
    } == {(None, "", " t")}


def test_invalid_request_reports_first_error_and_nulls_values(spark):
    valid = f"{{{TABLE_ID_FIELDS}}}"
    malformed = [
        None,
        "",
        "null",
        valid[:-1],
        valid + "]",
        valid + valid,
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    expected = {
        **dict.fromkeys(malformed, "body"),
        "{}": "project_id",
        '{"project_id": "p", "dataset": 12, "lookback_days": 0}': "dataset",
        f'{{{TABLE_ID_FIELDS}, "table": null}}': "table",
        **{
            f'{{{TABLE_ID_FIELDS}, "lookback_days": {bad}}}': "lookback_days"
            for bad in (0, 91, 7.5, "null", "true", '"1e1"')
        },
        **{
            f'{{{TABLE_ID_FIELDS}, "null_rate_threshold": {bad}}}': "null_rate_threshold"
            for bad in (-0.1, '"5%"', "[]")
        },
    }
    actual = validate_request_bodies(spark, expected)
    assert {body: row["first_error"] for body, row in actual.items()} == expected
    assert {
        row[name] for row in actual.values() for name in requests.REQUEST_VALUES
    } == {None}


def test_ignores_unknown_members_of_any_size(spark):
    valid_members = [
        '"x": ' + "7" * 5001,
        '"x": ' + "[" * 1001 + "]" * 1001,
        '"x": ' + '{"a": [' * 30_000 + '"]"' + "]}" * 30_000,
        f'"{"n" * 60_000}": 1',
    ]
    malformed_members = [
        '"x": 0' + "7" * 5001,
        '"x": ' + "[" * 1001 + "1,]" + "]" * 1000,
        '"x": ' + "[" * 1001 + "NaN" + "]" * 1001,
        '"x": ' + "[" * 1001 + "}" + "]" * 1000,
        f'"{"n" * 60_000}\\q": 1',
    ]
    bodies = [
        f'{{{member}, {TABLE_ID_FIELDS}, "lookback_days": 3}}'
        for member in valid_members + malformed_members
    ]
    actual = validate_request_bodies(spark, bodies)
    outcomes = [
        (actual[body]["first_error"], actual[body]["lookback_days"]) for body in bodies
    ]
    assert outcomes == [(None, 3)] * len(valid_members) + [("body", None)] * len(
        malformed_members
    )


def test_range_checks_use_full_precision(spark):
    zeros = "0" * 50
    cases = {
        "lookback_days": {
            "90.00000000000000001": None,
            '"90.00000000000000001"': None,
            f"7.{zeros}1": None,
            "0.99999999999999999999e0": None,
            f"7.{zeros}": 7,
            "9e1": 90,
        },
        "null_rate_threshold": {
            f"1.{zeros}1": None,
            f"-0.{zeros}1": None,
            f'"-0.{zeros}1"': None,
            "0.99999999999999999999": 1.0,
            f"0.05{zeros}1": 0.05,
            "5e-8": 5e-8,
        },
    }
    expected = {
        (f'{{{TABLE_ID_FIELDS}, "{name}": {text}}}', name): value
        for name in cases
        for text, value in cases[name].items()
    }
    actual = validate_request_bodies(spark, [body for body, _ in expected])
    assert {(body, name): actual[body][name] for body, name in expected} == expected


def test_long_member_names_are_not_truncated(spark):
    name = "é" * 60_000
    json_df = create_local_df(
        spark, [(f'{{"a": {{"{name}x": 1}}, "{name}": 2}}',)], "text string"
    )
    assert json_df.select(strict_json.member_names("text")).first()[0] == ["a", name]
