"""User-facing message templates: anomaly descriptions, explanations, LLM prompts and alert subjects.

``anomalies`` is always an array of structs with at least ``severity`` and ``description``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    lit,
    size,
    transform,
    when,
)

PROMPT_ROLE = "You look after a data warehouse and advise the engineer on call."
PROMPT_REQUEST = "Give a short summary, the likely causes and the fixes you would try first, all within 200 words."
RECOMMENDATIONS = (
    "What to do next:",
    "1. Compare the latest load with the one before it, and rerun it if it was partial or repeated.",
    "2. Ask the owner of the source whether its format or meaning has changed.",
    "3. Warn the teams that read this table until a check comes back clean.",
)


def full_name(
    dataset: Column | str = "dataset", table_name: Column | str = "table_name"
) -> Column:
    """Return the qualified table name, ``dataset.table_name``."""
    return concat(dataset, lit("."), table_name)


def format_null_issue(column_name: Column, null_rate: Column, limit: Column) -> Column:
    return _concat_text(
        column_name,
        " is missing in ",
        _format_percent(null_rate, "0.0"),
        " of rows; at most ",
        _format_percent(limit),
        " may be.",
    )


def format_null_anomaly(
    column_name: Column, null_rate: Column, limit: Column
) -> Column:
    return _concat_text(
        column_name,
        " is missing in ",
        _format_percent(null_rate, "0.0"),
        " of rows; the limit is ",
        _format_percent(limit),
        ".",
    )


def format_outlier_anomaly(column_name: Column, lower: Column, upper: Column) -> Column:
    return _concat_text(
        column_name,
        " has values beyond its fences, ",
        _format_number(lower, "0.00"),
        " and ",
        _format_number(upper, "0.00"),
        ".",
    )


def format_zscore_anomaly(column_name: Column, value: Column, zscore: Column) -> Column:
    zscore_text = _format_number(zscore, "0.0")
    return _concat_text(
        column_name,
        " reaches ",
        _format_number(value, "0.00"),
        ", which is ",
        zscore_text,
        " deviations from its mean.",
    )


def format_volume_anomaly(
    status: Column, volume: Column, lookback_days: Column
) -> Column:
    """Describe a row count drop or spike. Return null for any other status."""
    drop_text = _concat_text(_format_percent(1 - volume["ratio"], "0"), " short of")
    spike_text = _concat_text(_format_number(volume["ratio"], "0.0"), " times")
    change_text = when(status == "drop", drop_text).when(status == "spike", spike_text)
    baseline_text = _concat_text(
        "the ", lookback_days, "-day mean of ", _format_number(volume["mean_rows"], "0")
    )
    return _concat_text(
        volume["row_count"], " rows arrived, ", change_text, " ", baseline_text, "."
    )


def format_schema_anomaly(column_name: Column, change_type: Column) -> Column:
    return _concat_text(
        column_name, " was ", change_type, " after the previous profile."
    )


def all_clear(table: Column) -> Column:
    return _concat_text(table, " passed every check.")


def get_descriptions(anomalies: Column | str, critical: bool) -> Column:
    """Return the descriptions of either the critical or the non-critical anomalies, preserving order."""
    selected = F.filter(
        anomalies,
        lambda anomaly: anomaly["severity"].eqNullSafe("critical") == critical,
    )
    return transform(selected, lambda anomaly: _null_as_empty(anomaly["description"]))


def format_rule_explanation(table: Column, anomalies: Column | str) -> Column:
    """Format a heading, critical findings, other findings and static recommendations, omitting empty sections."""

    def format_section(title: str, items: Column) -> Column:
        return when(
            size(items) > 0,
            _concat_text(title, " (", size(items), "):\n- ", array_join(items, "\n- ")),
        )

    return concat_ws(
        "\n\n",
        _concat_text("Findings for ", table),
        format_section("Critical findings", get_descriptions(anomalies, critical=True)),
        format_section("Other findings", get_descriptions(anomalies, critical=False)),
        lit("\n".join(RECOMMENDATIONS)),
    )


def finding_lines(anomalies: Column | str) -> Column:
    """Format one numbered line per anomaly, e.g. ``1. CRITICAL: ...``."""

    def format_line(anomaly: Column, index: Column) -> Column:
        return _concat_text(
            index + 1,
            ". ",
            F.upper(_null_as_empty(anomaly["severity"])),
            ": ",
            _null_as_empty(anomaly["description"]),
        )

    return array_join(transform(anomalies, format_line), "\n")


def prompt(table: Column, run_id: Column, anomalies: Column | str) -> Column:
    """Build the LLM prompt for a single report."""
    heading = _concat_text(
        "The check of ",
        table,
        " in run ",
        run_id,
        " has ",
        size(anomalies),
        " finding(s):",
    )
    return _concat_text(
        PROMPT_ROLE,
        "\n",
        heading,
        "\n",
        finding_lines(anomalies),
        "\n\n",
        PROMPT_REQUEST,
    )


def format_alert_title(label: Column, table: Column) -> Column:
    return _concat_text("[", label, "] Data quality: ", table)


def format_alert_counts(
    run_id: Column, anomaly_count: Column, critical_count: Column
) -> Column:
    return _concat_text(
        "Run ",
        run_id,
        " has ",
        anomaly_count,
        " finding(s), ",
        critical_count,
        " of them critical.",
    )


def format_email_subject(table: Column, anomaly_count: Column) -> Column:
    return _concat_text(table, " has ", anomaly_count, " data-quality finding(s)")


def format_failure_subject(table: Column) -> Column:
    return _concat_text(table, " could not be checked")


def format_failure_notice(
    table: Column, run_id: Column, attempts: Column, error: Column
) -> Column:
    return _concat_text(
        "Run ",
        run_id,
        " gave up on ",
        table,
        " after ",
        attempts,
        " attempt(s).\n\n",
        error,
    )


def _concat_text(*parts: Column | str) -> Column:
    return concat(
        *(lit(part) if isinstance(part, str) else part.cast("string") for part in parts)
    )


def _null_as_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def _format_number(value: Column, pattern: str) -> Column:
    return call_function("format_number", value, lit(pattern))


def _format_percent(fraction: Column, pattern: str = "0.##") -> Column:
    return _concat_text(_format_number(fraction * 100, pattern), "%")
