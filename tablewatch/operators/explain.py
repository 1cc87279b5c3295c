"""Plain-language explanations of reports, generated by rules or by a caller-supplied text model."""

import logging
from collections.abc import Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, pandas_udf, when

from tablewatch.functions import wording

MAX_TOKENS = 400
TEMPERATURE = 0.3


class TextModel(Protocol):
    """A picklable callable that runs on the executors. Task retries may call it again with the same prompt.

    Calls within a task are sequential, so the callable must enforce its own timeout.
    """

    def __call__(
        self, prompt: str, *, max_tokens: int, temperature: float
    ) -> str | None: ...


def explain(
    reports: DataFrame,
    model: TextModel | None = None,
    parallel_calls: int | None = None,
) -> DataFrame:
    """Add ``explanation``, the model's ``reply`` (if any) and ``origin`` to each report.

    The origin is ``all_clear`` for a run with no anomalies, which skips the model; ``rules`` if no model is given;
    ``model`` if the model replied; or ``fallback`` if the call failed or returned no text and the rules were used.

    Spark sizes tasks by bytes, while a model's cost is per call. Reports are therefore repartitioned by run into
    ``parallel_calls`` partitions (one per core by default), which also caps the number of concurrent model calls.
    """
    table = wording.full_name()
    is_clean = array_size("anomalies") == 0
    if model is None:
        with_replies = reports.withColumn("reply", lit(None).cast("string"))
    else:
        num_partitions = (
            parallel_calls or reports.sparkSession.sparkContext.defaultParallelism
        )
        prompt = wording.prompt(table, col("run_id"), "anomalies")
        with_replies = reports.repartition(num_partitions, table, "run_id").withColumn(
            "reply", _call_model(model, when(~is_clean, prompt))
        )

    reply = col("reply")
    default_origin = "rules" if model is None else "fallback"
    origin = (
        when(is_clean, "all_clear")
        .when(reply.isNotNull(), "model")
        .otherwise(default_origin)
    )
    explanation = coalesce(
        when(is_clean, wording.all_clear(table)),
        reply,
        wording.format_rule_explanation(table, "anomalies"),
    )
    return with_replies.withColumns({"origin": origin, "explanation": explanation})


def _call_model(model: TextModel, prompts: Column) -> Column:
    """Return the model's trimmed reply to each prompt, or null for a null prompt, a failed call or a blank reply."""
    logger = logging.getLogger(__name__)

    @pandas_udf("string")
    def generate_replies(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        failures, last_error = 0, None

        def get_reply(prompt: str) -> str | None:
            nonlocal failures, last_error
            try:
                return (
                    model(prompt, max_tokens=MAX_TOKENS, temperature=TEMPERATURE) or ""
                ).strip() or None
            except Exception as error:
                failures, last_error = failures + 1, error
                return None

        for batch in batches:
            yield batch.map(get_reply, na_action="ignore")
        if failures:
            logger.warning(
                "%d model calls in this task fell back to rules; the last failed with %r",
                failures,
                last_error,
            )

    return generate_replies.asNondeterministic()(prompts)
