"""Find and redact credentials using only built-in Spark functions.

Each rule's regex is compiled to a Boolean trigram query. Intersecting the postings yields candidate documents, and the
regex runs only on those. A rule with no required trigrams, such as a run of hex digits, runs on every document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    when,
)

from tablewatch.frames import with_computed_column
from tablewatch.llm.corpus import (
    DOC_KEY,
    join_findings,
    select_keyed_texts,
    merge_spans,
    wrap_rows,
)
from tablewatch.llm.secret_rules import RULES, SecretRule
from tablewatch.llm.trigrams import MATCH_ALL, query_for, build_trigram_index

REDACTION_MARKER = "[REDACTED]"


def find_secret_spans(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return one row per secret match. Each rule's matches are leftmost and non-overlapping.

    Rows contain the document key, the ``rule`` index and ``kind``, the full match as zero-based code point offsets
    ``start`` and ``end``, and the secret within it as ``first_byte`` and ``end_byte``. Duplicate rows count once.
    ``index`` is a stored ``build_trigram_index`` result for the same documents; if omitted, the postings that the
    rules need are built on the fly.
    """
    queries = {
        rule_index: query_for(rule.pattern) for rule_index, rule in enumerate(rules)
    }
    prefilters = {
        rule_index: query for rule_index, query in queries.items() if query != MATCH_ALL
    }
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in prefilters.values()))
    )
    postings = (
        build_trigram_index(docs, query_trigrams)
        if index is None
        else index.where(col("trigram").isin(query_trigrams))
    )
    doc_trigrams = postings.groupBy(*DOC_KEY).agg(
        collect_set("trigram").alias("present")
    )
    candidate_rules = array(
        *(
            when(query.holds_for(col("present")), rule_index)
            for rule_index, query in prefilters.items()
        )
    )
    candidates = with_computed_column(
        doc_trigrams, "passed", array_compact(candidate_rules.cast("array<int>"))
    ).where("size(passed) > 0")

    def extract_matches(rule_index: int, rule: SecretRule) -> Column:
        matches = struct(
            split("text", rule.pattern).alias("gap"),
            regexp_extract_all("text", lit(rule.pattern), 0).alias("match"),
            regexp_extract_all("text", lit(rule.pattern), rule.group).alias("secret"),
        )
        is_candidate = (
            array_contains("passed", rule_index).eqNullSafe(True)
            if rule_index in prefilters
            else lit(True)
        )
        return when(is_candidate & col("text").rlike(rule.pattern), matches)

    texts = join_findings(
        select_keyed_texts(docs), candidates.select(*DOC_KEY, "passed")
    )
    rule_matches = texts.select(
        *DOC_KEY,
        posexplode(array(*map(extract_matches, queries, rules))).alias("rule", "found"),
    )
    return _with_match_offsets(
        rule_matches.where("found IS NOT NULL").select(*DOC_KEY, "rule", "found.*"),
        rules,
    )


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of (``start``, ``rule``, ``kind``, ``end``) structs.

    Secrets are sorted by start offset, then by rule order. A null or empty text yields an empty array. Duplicate rows
    and rows with null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    secrets = sort_array(collect_list(struct("start", "rule", "kind", "end")))
    findings = (
        find_secret_spans(docs, rules).groupBy(*DOC_KEY).agg(secrets.alias("secrets"))
    )
    return join_findings(select_keyed_texts(docs).select(*DOC_KEY), findings).select(
        "doc_id", coalesce("secrets", array()).alias("secrets")
    )


def redact(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    marker: str = REDACTION_MARKER,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``marker``.

    For redacted rows, ``length_column`` is updated to the new character count. All other values are unchanged.
    """
    spans = merge_spans(
        find_secret_spans(docs, rules).selectExpr(
            *DOC_KEY, "first_byte AS start", "end_byte AS end"
        )
    )
    span_bounds = spans.groupBy(*DOC_KEY).agg(
        sort_array(collect_list("start")).alias("starts"),
        array_prepend(sort_array(collect_list("end")), lit(0).cast("long")).alias(
            "resumes"
        ),
    )
    rows = with_computed_column(
        join_findings(wrap_rows(docs), span_bounds), "bytes", col("text").cast("binary")
    )
    retained_segments = expr(
        "zip_with(resumes, starts, (at, stop) -> CAST(substr(bytes, at + 1, nvl(stop, length(bytes)) - at) AS string))"
    )
    redacted = array_join(retained_segments, marker)
    row = col("row")
    updated_row = row.withField("text", coalesce(redacted, row["text"]))
    if length_column:
        updated_row = updated_row.withField(
            length_column, coalesce(length(redacted), row[length_column])
        )
    return rows.select(updated_row.alias("row")).select("row.*")


def _with_match_offsets(matches: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Compute offsets as running sums of match and gap lengths, since Spark's regex functions do not return them."""
    exploded = matches.select(
        *DOC_KEY,
        "rule",
        posexplode(arrays_zip("gap", "match", "secret")).alias("place", "part"),
    )
    lengths = exploded.where("part.match IS NOT NULL").selectExpr(
        *DOC_KEY,
        "rule",
        "place",
        "length(part.gap) + length(part.match) AS chars",
        "octet_length(part.gap) + octet_length(part.match) AS bytes",
        "length(part.match) AS match_chars",
        "length(part.secret) AS secret_chars",
        "octet_length(part.secret) AS secret_bytes",
    )
    running_window = Window.partitionBy(*DOC_KEY, "rule").orderBy("place")
    end_offsets = lengths.distinct().withColumns(
        {
            "end": F.sum("chars").over(running_window),
            "end_byte": F.sum("bytes").over(running_window),
        }
    )
    kind = lit([rule.kind for rule in rules])[col("rule")]
    min_length = lit([rule.min_length for rule in rules])[col("rule")]
    return end_offsets.where(col("secret_chars") >= min_length).select(
        *DOC_KEY,
        "rule",
        kind.alias("kind"),
        (col("end") - col("match_chars")).alias("start"),
        "end",
        (col("end_byte") - col("secret_bytes")).alias("first_byte"),
        "end_byte",
    )
