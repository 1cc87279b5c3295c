"""Build packed training data from raw documents: filter by language, deduplicate, decontaminate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. Every stage except the last preserves its input columns, including any extra ones, and every
stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tablewatch.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    queries,
    secret_scan,
)
from tablewatch.llm.corpus import store
from tablewatch.queries.shop import read


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop texts that are null, have no letters or match no known language.

    Documents with a null or incorrect ``lang`` are still classified by their text. If there are no labels, every text
    containing a letter is kept.
    """
    return language.filter_by_language_score(docs, language.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row with the smallest id.

    Rows with a null id or no words are never treated as duplicates.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the text overlaps the ``benchmark`` table. Rows with null text are kept."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars`` where the text changed. No rows are dropped."""
    return secret_scan.redact(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each document, then assign each chunk a sequence and offset. Null text is treated as empty.

    Use ``packing.assemble_sequences`` to convert the result to padded arrays.
    """
    chunks = packing.tokenize_and_split(
        docs,
        queries.tokenizer_path(queries.PACKING_TOKENIZER),
        queries.END_OF_DOCUMENT_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    packed = packing.place(chunks)
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output as Parquet under ``spark.checkpoint.dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
