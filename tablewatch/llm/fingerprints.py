"""Weighted MinHash fingerprints via consistent weighted sampling (Ioffe, 2010), using only built-in Spark functions.

Each document is a bag of terms weighted by term frequency. Corresponding samples of two fingerprints match with
probability equal to the generalized Jaccard similarity: the sum of minimum counts divided by the sum of maximum counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    expr,
    format_string,
    length,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    split,
    substring,
    transform,
    xxhash64,
)

from tablewatch.frames import with_computed_column
from tablewatch.llm.corpus import DOC_KEY, select_keyed_texts

# Similarity estimates have a resolution of 1 / SAMPLES and a standard error of at most 0.5 / sqrt(SAMPLES).
SAMPLES = 64
SAMPLE_DIGITS = 8
TERM_SEPARATORS = r"[\s\p{Punct}]+"


def fingerprint_documents(docs: DataFrame, num_samples: int = SAMPLES) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` (``SAMPLE_DIGITS`` hex digits per sample) for each distinct id and text.

    Identical texts have identical fingerprints, as do all texts with no terms, including null and empty ones. Rows are
    deduplicated, null ids are treated like any other id, other columns are ignored, and empty input returns no rows.
    """
    return sample_terms(
        weighted_terms(select_keyed_texts(docs), DOC_KEY), DOC_KEY, num_samples
    ).drop("text_hash")


def weighted_terms(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per distinct term in each ``text``: the ``keys``, the ``term`` hash and its count as ``weight``.

    Text is lowercased and split on whitespace or ASCII punctuation. Counts are run lengths in each row's sorted term
    array, which avoids a shuffle. A text with no terms yields the empty term with weight 1.
    """
    words = array_remove(split(lower(coalesce("text", lit(""))), TERM_SEPARATORS), "")
    df = with_computed_column(
        df, "hashes", sort_array(transform(words, lambda word: xxhash64(word)))
    )
    df = df.selectExpr(
        *keys, "IF(size(hashes) > 0, hashes, array(xxhash64(''))) AS terms"
    )
    run_boundaries = expr(
        "filter(sequence(0, size(terms)), at -> NOT get(terms, at - 1) <=> get(terms, at))"
    )
    runs = with_computed_column(df, "edges", run_boundaries).selectExpr(
        "*", "explode(sequence(1, size(edges) - 1)) AS run"
    )
    return runs.selectExpr(
        *keys, "terms[edges[run - 1]] AS term", "edges[run] - edges[run - 1] AS weight"
    )


def sample_terms(
    terms: DataFrame, keys: Sequence[str], num_samples: int = SAMPLES
) -> DataFrame:
    """Aggregate rows of ``term`` and positive ``weight`` into a ``fingerprint`` per key. Only the minima are shuffled.

    Each minimum corresponds to one (term, quantized weight) pair, so its hash identifies the sampled pair.
    """
    minima = terms.groupBy(*keys).agg(
        *(expr(f"min({_sampling_value(i)}) AS min_{i}") for i in range(num_samples))
    )
    fingerprint = format_string(
        f"%0{SAMPLE_DIGITS}x" * num_samples,
        *(F.hash(f"min_{i}") for i in range(num_samples)),
    )
    return minima.select(*keys, fingerprint.alias("fingerprint"))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the generalized Jaccard similarity as the fraction of matching samples, from 0 to 1."""
    positions = sequence(lit(1), length(left), lit(SAMPLE_DIGITS))
    matches = F.filter(
        positions,
        lambda pos: substring(left, pos, SAMPLE_DIGITS)
        == substring(right, pos, SAMPLE_DIGITS),
    )
    return size(matches) / size(positions)


def _sampling_value(sample_idx: int) -> str:
    """Build the SQL for Ioffe's ``a = c / exp(r * (t - beta + 1))``, where ``t = floor(ln(weight) / r + beta)``.

    Four uniforms hashed from the term give the Gamma(2, 1) draws ``r = -ln(u1 * u2)`` and ``c = -ln(u3 * u4)``, and
    ``beta = -ln(u1) / r``, which is uniform and independent of ``r``. Then ``a = c * u2 * (u1 * u2) ** t``, and ``t``
    is 0 for weights from ``u1`` to ``1 / u2``, so most terms need only one logarithm.
    """
    u1, u2, u3, u4 = (
        f"((hash({4 * sample_idx + draw}, term) + {2**31}.5D) * {2.0**-32}D)"
        for draw in range(4)
    )
    t_expr = f"floor(log({u1} * {u2}, {u1} / weight))"
    return f"-ln({u3} * {u4}) * {u2} * IF(weight >= 1 AND weight * {u2} < 1, 1D, pow({u1} * {u2}, {t_expr}))"
