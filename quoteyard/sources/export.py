"""Export a flat DataFrame as JSON Lines or CSV with a header, and read it back losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# In CSV, null is written as an empty field and an empty string as a pair of quotes.
_FORMAT_OPTIONS = {
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
FORMATS = tuple(_FORMAT_OPTIONS)


def _get_binary_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == BinaryType()]


def export(df: DataFrame, path: str, file_format: str) -> None:
    """Write ``df`` to ``path``, base64-encoding binary columns. Fails if the path exists."""
    encoded_columns = {
        name: F.replace(F.base64(name), F.lit("\r\n"))
        for name in _get_binary_columns(df.schema)
    }
    df.withColumns(encoded_columns).write.options(**_FORMAT_OPTIONS[file_format]).save(
        path, file_format
    )


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read the output of ``export``. A malformed record fails the read."""
    binary_columns = _get_binary_columns(schema)
    file_fields = [
        StructField(f.name, StringType()) if f.name in binary_columns else f
        for f in schema
    ]
    # With the default nullValue, the CSV reader would also convert empty strings to null.
    options = {
        **_FORMAT_OPTIONS[file_format],
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    df = spark.read.load(path, file_format, StructType(file_fields), **options)
    return df.withColumns({name: F.unbase64(name) for name in binary_columns})
