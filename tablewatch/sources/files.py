"""Read tables from the catalog or from files, and write files that round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, when
from pyspark.sql.types import StringType, StructType

from tablewatch.functions.values import TIMESTAMP_FORMAT_OPTIONS, column

_CSV = {
    "header": "true",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "csv": _CSV | TIMESTAMP_FORMAT_OPTIONS,
    "json": TIMESTAMP_FORMAT_OPTIONS,
}
_READ_OPTIONS = {
    "csv": _CSV
    | {
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "multiLine": "true",
        "enforceSchema": "false",
    },
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
}


def scan(
    spark: SparkSession,
    source: str,
    file_format: str | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read ``source`` as a catalog table, or as a directory path if ``file_format`` is given.

    JSON and CSV require an explicit schema. A missing table or malformed record raises an error.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if file_format is None:
        df = spark.table(source)
        if (
            schema is not None
            and df.schema.toNullable().simpleString()
            != schema.toNullable().simpleString()
        ):
            raise ValueError(
                f"{source} has the schema {df.schema.simpleString()}, not the declared one"
            )
        return df
    if schema is None and file_format in _READ_OPTIONS:
        raise ValueError(f"reading {file_format} needs a declared schema")
    df = spark.read.load(
        source, file_format, schema, **_READ_OPTIONS.get(file_format, {})
    )
    return _rewrite_strings(df, r"\A\\(\\+N)\z", "$1") if file_format == "csv" else df


def export(
    df: DataFrame, path: str, file_format: str, compression: str = "snappy"
) -> None:
    r"""Write ``df`` to a new directory that ``scan`` can read back losslessly.

    CSV uses ``\N`` as its null marker, so strings resembling it are escaped with an extra backslash that ``scan``
    removes.
    """
    if file_format == "csv":
        df = _rewrite_strings(df, r"\A(\\+N)\z", r"\\$1")
    df.write.save(
        path,
        file_format,
        compression=compression,
        **_WRITE_OPTIONS.get(file_format, {}),
    )


def _rewrite_strings(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    string_columns = {
        field.name: column(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    return df.withColumns(
        {
            name: when(
                col.startswith("\\"), regexp_replace(col, pattern, replacement)
            ).otherwise(col)
            for name, col in string_columns.items()
        }
    )
