"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage and the data directory. All stages but
the last preserve the input columns, including extra ones. Every stage processes very long texts
without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard.llm import settings
from quoteyard.llm.jaccard import drop_near_duplicates
from quoteyard.llm.mixing import assign_cyclic_weights, mix_documents
from quoteyard.llm.packing import pack_documents
from quoteyard.llm.quality_rules import filter_documents
from quoteyard.llm.secret_scan import redact_secrets
from quoteyard.llm.tokenization import Vocabulary
from quoteyard.operators.reuse import staged
from quoteyard.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop null, short, repetitive and mostly boilerplate texts.

    Null sources are treated as one source, and duplicate rows are kept or dropped together. Lines
    shared by many near-duplicates are retained in the document with the lowest id.
    """
    return filter_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the lowest id per group.

    Null ids sort last, and the lowest text hash breaks ties. Null and blank texts are all kept.
    """
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. Documents with no secrets or no text are unchanged.

    Duplicate rows are redacted identically.
    """
    return redact_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to two times so every source, including null, meets its target.

    Null and empty texts count as zero words. They and duplicate rows are sampled like any other.
    """
    weights = assign_cyclic_weights(docs, settings.WEIGHT_CYCLE)
    return mix_documents(docs, weights, settings.MIX_VOLUME, settings.MAX_EPOCHS)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence segments with their token ids. ``repeat`` distinguishes text copies.

    A null or empty text yields only the EOS token. Null ids sort last, and a text hash breaks ties.
    """
    vocabulary = Vocabulary.named(settings.PACKING_TOKENIZER, settings.EOS_TOKEN_ID)
    return pack_documents(docs, vocabulary).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the result read from ``output``.

    Each stage is written as Parquet to the shared directory, so losing an executor recomputes at
    most part of one stage. Only the final output is retained, by default in a new subdirectory.
    """
    output = output or new_work_dir(spark, "corpus")
    *cleaning_stages, (_, final_stage) = STAGES
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with ExitStack() as stack:
        for _, stage in cleaning_stages:
            docs = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        result = final_stage(spark, docs, sf_dir)
        result.write.parquet(output)
    return spark.read.schema(result.schema).parquet(output)
