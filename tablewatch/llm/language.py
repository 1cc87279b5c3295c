"""Language identification using a byte-level CNN trained on labeled documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from tablewatch.frames import join_lookup, checkpoint_and_measure
from tablewatch.llm import byte_network
from tablewatch.llm.corpus import select_keyed_texts, configure_arrow_batch_size

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 8000
EXCERPT_BYTES = 1024
MIN_SCORE = 0.4

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and their classifier. ``network`` is None if there was no usable training data."""

    languages: tuple[str, ...]
    network: byte_network.ByteNetwork | None

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``. ``text`` must not be null."""

        @arrow_udf("struct<lang_pred string, score double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            label_idx = np.full(len(texts), len(self.languages))
            scores = np.zeros(len(texts))
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            if self.network and has_letter.any():
                probs = self.network.classify(texts)[has_letter]
                label_idx[has_letter], scores[has_letter] = probs.argmax(
                    axis=1
                ), probs.max(axis=1)
            predictions = pa.array([*self.languages, UNDETERMINED]).take(label_idx)
            return pa.StructArray.from_arrays(
                [predictions, pa.array(scores)], ["lang_pred", "score"]
            )

        return predict_language(text)


def fit(
    labeled_docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, seed: int = 0
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with a null ``lang`` or no letters.

    Training uses one excerpt of ``EXCERPT_BYTES`` from each of at most ``sample_documents`` distinct texts, roughly
    balanced across languages. Texts and excerpts are sampled by text hash, so the model does not depend on
    ids, row order or partitioning.
    """
    docs = labeled_docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).where("lang IS NOT NULL")
    lang_counts = checkpoint_and_measure(docs.groupBy("lang").count())
    uniform_hash = shiftrightunsigned(xxhash64("text", lit(seed)), 11) / 2.0**53
    start = pmod(
        F.hash("text"), greatest(octet_length("text") - EXCERPT_BYTES, lit(0)) + 1
    )
    excerpt = substring(col("text").cast("binary"), start + 1, EXCERPT_BYTES)
    sample = (
        join_lookup(docs, lang_counts, ["lang"])
        .withColumn("rank", uniform_hash * col("count"))
        .where(
            (col("rank") < sample_documents / max(lang_counts.count, 1))
            & col("text").rlike(_LETTER)
        )
        .select("rank", "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("rank", "lang", "excerpt")
        .limit(sample_documents)
        .collect()
    )
    if not sample:
        return LanguageModel((), None)
    languages, labels = np.unique(
        np.array([row.lang for row in sample], object), return_inverse=True
    )
    return LanguageModel(
        tuple(languages),
        byte_network.train([row.excerpt for row in sample], labels, seed=seed),
    )


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (that language's mean probability over the text) for each row.

    Predictions depend only on the text. Null texts and texts with no letters get ``und`` with score 0, as do all texts
    if the model is untrained. Ties are broken by language sort order. Duplicate rows and null ids each get an output
    row, other columns are ignored, and empty input returns no rows.
    """
    configure_arrow_batch_size(docs.sparkSession)
    return (
        select_keyed_texts(docs)
        .select("doc_id", model.predict(col("text")).alias("found"))
        .select("doc_id", "found.*")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows classified as a known language with a score of at least ``min_score``, leaving them unchanged.

    An untrained model cannot score texts, so it only drops those that are null or have no letters.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    if model.network is None:
        return docs.where(text.rlike(_LETTER))
    configure_arrow_batch_size(docs.sparkSession)
    prediction = model.predict(text)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
