"""Predefined corpus jobs. Each is a function of ``(spark, data_dir)`` that reads whole tables and returns a DataFrame.

``data_dir`` contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``) and ``benchmark.parquet`` (``item_id``,
``text``). Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from tablewatch.llm import (
    decontamination,
    language,
    licenses,
    near_duplicates,
    packing,
    secret_rules,
    secret_scan,
    substrings,
    token_counts,
)
from tablewatch.queries.shop import read

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
COUNTING_VOCABULARY = "piece_bpe_32k.model"
NUM_FOLDS = 5


def tokenizer_path(filename: str) -> str:
    """Return the path of a file in ``TOKENIZER_DIR``. It is read on the driver, so executors do not need access."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the 2048-token training sequences and a checksum of its token ids."""
    docs = read(spark, data_dir, "documents")
    chunks = packing.tokenize_and_split(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return packing.place(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, with counts and a digest of those matched by the base rules."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in secret_rules.BASE_RULES]
    return secret_scan.scan_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are in duplicate 35-word spans, with a digest of the remaining text."""
    cleaned = substrings.remove_duplicate_spans(read(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, the number of matched items, and whether it is contaminated."""
    scores = decontamination.score_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return scores.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one fifth of the documents held out."""
    docs = read(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
    predictions = language.predict_languages(
        docs, language.fit(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and where it mentions any of the four most common license families."""
    base_detections = F.filter(
        "detections", lambda detection: detection["kind"] == "base"
    )
    return licenses.scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["start"]).alias("first_word"),
        array_max(base_detections["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_detections["label"])), ",").alias(
            "base_labels"
        ),
        array_join(
            sort_array(array_union(base_detections["label"], "labels")), ","
        ).alias("labels"),
        "score",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(
        tokenizer_path(COUNTING_VOCABULARY)
    )
    return token_counts.count_tokens(read(spark, data_dir, "documents"), vocabulary)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by at least 80% word-bigram Jaccard similarity and flag the one kept per group."""
    groups = near_duplicates.find_duplicate_groups(
        read(spark, data_dir, "documents"), shingle_words=2
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
