"""Text and array column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def count_words(text: Column | str = "text") -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text: Column | str = "text") -> Column:
    """Return a 128-bit hash to shuffle in place of the text. Null hashes as the empty string."""
    return F.unhex(F.substring(F.sha2(text_or_empty(text), 256), 1, 32))


def wrap_documents(docs_df: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct to avoid name collisions with temporary columns."""
    return docs_df.select(F.struct("*").alias("document"))


def unwrap_documents(df: DataFrame, text: Column | None = None) -> DataFrame:
    """Undo ``wrap_documents``, optionally replacing ``text`` and updating any ``n_chars`` field."""
    document_schema = df.schema["document"].dataType

    def replace_text(document: Column) -> Column:
        document = document.withField("text", text)
        if "n_chars" not in document_schema.names:
            return document
        return document.withField(
            "n_chars", F.length(text).cast(document_schema["n_chars"].dataType)
        )

    # Use a generator to stop the optimizer from splitting the struct into its fields, which fails
    # below other generators in the plan.
    document = (
        F.col("document") if text is None else let(F.col("document"), replace_text)
    )
    return df.select(F.inline(F.array(document)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def span(start: Column, end: Column) -> Column:
    """Return the integers in ``[start, end)``, or an empty array if the range is empty."""
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine``.

    Appending to an array copies it, so a plain fold would take quadratic time. This uses stride
    doubling instead (Hillis and Steele, "Data Parallel Algorithms", 1986).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        steps = span(F.lit(0), F.ceil(F.log2(F.size(items))))
        return F.aggregate(
            F.transform(steps, lambda k: F.pow(2, k).cast("int")), items, scan_step
        )

    return let(values, scan)
