"""Validate the JSON bodies of table check requests and build their reports in bulk."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    date_sub,
    explode,
    lit,
    regexp_replace,
    rint,
    schema_of_variant,
    sequence,
    struct,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from tablewatch import limits
from tablewatch.frames import (
    checkpoint,
    checkpoint_with,
    join_lookup,
    checkpoint_and_measure,
    create_empty_df,
    union_all,
    with_computed_column,
)
from tablewatch.functions import clock, findings, rules, strict_json, wording
from tablewatch.operators import detect, history, ordered, profile, volume
from tablewatch.sources.warehouse import TABLE_KEY, Table

REQUEST_VALUES = ["project_id", *TABLE_KEY, "lookback_days", "null_rate_threshold"]
ACCEPTED_SCHEMA = (
    "request_id bigint, received_at timestamp, project_id string, dataset string, table_name string, "
    "lookback_days int, null_rate_threshold double"
)
REJECTED_SCHEMA = (
    "request_id bigint, received_at timestamp, body string, first_error string"
)
REPORT_SCHEMA = (
    "request_id bigint, project_id string, dataset string, table_name string, full_name string, run_id string, "
    "profiled_at timestamp, anomaly_count bigint, critical_count bigint, has_anomalies boolean, "
    f"anomalies {detect.ANOMALIES_SCHEMA}"
)

_REQUEST_FIELDS = (
    "project_id",
    "dataset",
    "table",
    "lookback_days",
    "null_rate_threshold",
)
_PLAIN_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def validate(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and return each with either its ``first_error`` or its five values, with defaults applied.

    The error is ``body`` if the body is not a single JSON object, otherwise the name of the first invalid field. Fields
    are parsed as variants to distinguish numbers from strings and explicit nulls from missing fields.
    """
    parsed = strict_json.parse_object(
        "body", ", ".join(f"`{field}` variant" for field in _REQUEST_FIELDS)
    )
    df = with_computed_column(
        requests.select("request_id", "received_at", "body").distinct(),
        "members",
        parsed,
    )
    df = with_computed_column(df, "given", strict_json.member_names("body"))
    df = with_computed_column(
        df, "days", _parse_numeric_field("lookback_days", limits.LOOKBACK_DAYS)
    )
    df = with_computed_column(
        df, "share", _parse_numeric_field("null_rate_threshold", limits.NULL_WARNING)
    )

    lookback = _normalize_fraction(col("days"))
    field_values = [
        *(_parse_string_field(field) for field in _REQUEST_FIELDS[:3]),
        when(
            lookback.between(1, limits.MAX_LOOKBACK_DAYS)
            & (lookback == rint(lookback)),
            lookback.cast("int"),
        ),
        when(
            _normalize_fraction(col("share")).between(0, 1),
            col("share").try_cast("double"),
        ),
    ]
    errors = (
        when(col(name).isNull(), field)
        for name, field in zip(REQUEST_VALUES, _REQUEST_FIELDS, strict=True)
    )
    validated = df.withColumns(
        dict(zip(REQUEST_VALUES, field_values, strict=True))
    ).withColumn(
        "first_error", coalesce(when(col("members").isNull(), "body"), *errors)
    )
    output_cols = (
        when(col("first_error").isNull(), col(name)).alias(name)
        for name in REQUEST_VALUES
    )
    return validated.select(
        "request_id", "received_at", "body", "first_error", *output_cols
    )


def build_reports_from_tables(
    accepted: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Build a report for each accepted request for one of ``tables``, using its date, lookback and null threshold.

    Each table is profiled once, and each distinct combination of table, date and lookback is evaluated once,
    regardless of the number of requests.
    """
    volume_key = [*TABLE_KEY, "dt", "lookback_days"]
    requests = accepted.withColumn("dt", date_sub(clock.utc_day("received_at"), 1))
    volume_checks, bounds = checkpoint_with(
        requests.select(*volume_key).distinct(),
        first=F.min("dt"),
        last=F.max("dt"),
        longest=F.max("lookback_days"),
    )
    if volume_checks.count == 0:
        return create_empty_df(accepted.sparkSession, REPORT_SCHEMA)

    daily = volume.history_counts(
        tables, bounds["first"], bounds["last"], bounds["longest"]
    )
    lags = volume_checks.rows.withColumn(
        "lag", explode(sequence(lit(0), "lookback_days"))
    )
    days = lags.withColumn("day", date_sub("dt", col("lag")))
    lookback_counts = days.join(
        daily.withColumnRenamed("dt", "day"), [*TABLE_KEY, "day"]
    )
    volumes = checkpoint_and_measure(
        lookback_counts.groupBy(*volume_key).agg(
            volume.aggregate_volume().alias("volume")
        )
    )
    profiles = profile.nest_profiles(profile.rule_inputs(tables)).select(
        *TABLE_KEY,
        findings.select_stats_fields("null_rate").alias("column_stats"),
        findings.outlier_findings(fresh=True).alias("outliers"),
    )

    enriched = join_lookup(
        join_lookup(requests, checkpoint_and_measure(profiles), TABLE_KEY),
        volumes,
        volume_key,
        "left",
    )
    detectors = [
        findings.null_findings(warning=col("null_rate_threshold")),
        col("outliers"),
        findings.volume_findings(col("volume"), col("lookback_days")),
    ]
    reports = detect.build_reports(
        enriched.withColumn("profiled_at", col("received_at")), detectors
    )
    return reports.withColumn("full_name", wording.full_name()).select(
        *StructType.fromDDL(REPORT_SCHEMA).names
    )


def build_reports_from_profiles(validated: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build a report for each validated request from its table's latest profile as of ``received_at``.

    Requests and profiles are unioned into one timeline per table, and the latest profile is forward-filled.
    A join would pair every request for a hot table with each of its profiles.
    """
    is_valid = col("first_error").isNull()
    request_events = validated.where(is_valid).select(
        "request_id", *TABLE_KEY, col("received_at").alias("at"), "null_rate_threshold"
    )
    snapshot = struct(
        *history.PROFILE_ORDER, col("column_stats.null_rate").alias("rates")
    ).alias("saved")
    profile_events = profiles.select(
        *TABLE_KEY, col("profiled_at").alias("at"), "profile_id", snapshot
    )
    matched_profiles = join_lookup(
        profile_events,
        checkpoint_and_measure(request_events.select(*TABLE_KEY).distinct()),
        TABLE_KEY,
        "left_semi",
    )

    is_request = col("request_id").isNotNull()
    order = ["at", is_request, "profile_id", "request_id"]
    events = checkpoint(union_all([request_events, matched_profiles]))
    timeline = ordered.with_running_aggregate(
        events, TABLE_KEY, order, F.max, {"saved": col("saved")}
    )

    def count_anomalies(severity: str) -> Column:
        threshold = col("null_rate_threshold")
        matching_rates = F.filter(
            "saved.rates", lambda rate: rules.null_severity(rate, threshold) == severity
        )
        return array_size(matching_rates).cast("long")

    reports = timeline.where(is_request).select(
        "request_id",
        when(col("saved").isNull(), "no_profile")
        .otherwise("answered")
        .alias("outcome"),
        "saved.profile_id",
        count_anomalies("critical").alias("critical_count"),
        count_anomalies("medium").alias("warning_count"),
    )
    return union_all(
        [
            reports,
            validated.where(~is_valid).select(
                "request_id", lit("invalid").alias("outcome")
            ),
        ]
    )


def _parse_string_field(field: str) -> Column:
    value = col("members")[field]
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )


def _parse_numeric_field(field: str, default: float) -> Column:
    """Return an optional field as a string: the default if missing, or null if not a number or numeric string."""
    value = col("members")[field]
    is_numeric = schema_of_variant(value).rlike(
        "^(BIGINT|DECIMAL|DOUBLE)"
    ) | _parse_string_field(field).rlike(_PLAIN_NUMBER)
    is_missing = ~array_contains("given", field)
    return when(is_missing, str(default)).when(
        is_numeric, try_variant_get(value, "$", "string")
    )


def _normalize_fraction(number_str: Column) -> Column:
    """Cast a numeric string to double, replacing a nonzero fractional part with .5 so it cannot round to an integer."""
    return regexp_replace(number_str, r"\.0*+[1-9][0-9]*+\z", ".5").try_cast("double")
