"""Named corpus queries. Each runs an operator over its full input table and returns flat rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard.llm import settings
from quoteyard.llm.collocations import (
    mine_frequent_phrases,
    score_phrases,
    get_top_phrases,
)
from quoteyard.llm.conversation_repair import ConversationRepair
from quoteyard.llm.jaccard import jaccard_join
from quoteyard.llm.license_scan import scan_licenses
from quoteyard.llm.main_text import fit_extractor, auto_label_articles
from quoteyard.llm.mixing import assign_cyclic_weights, plan_mix
from quoteyard.llm.neighbours import find_near_duplicate_vectors
from quoteyard.llm.packing import pack_documents
from quoteyard.llm.quality_model import fit_quality_model
from quoteyard.llm.quality_rules import evaluate_documents
from quoteyard.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from quoteyard.llm.token_store import TokenStore
from quoteyard.llm.tokenization import Vocabulary
from quoteyard.llm.url_filter import classify_urls, mine_block_rules, parse_url_parts
from quoteyard.operators.joins import salted_lookup_join
from quoteyard.session import new_work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the site rules, falling back to rules mined from labels.

    Labels are keyed by document, so a page is labelled if its path ends in a labelled document's id.
    Its URL is then labelled as blocked if that document is toxic or of low quality.
    """
    pages = _table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(
        parse_url_parts(F.col("url"))["path"], r"/([0-9]+)(?:/|\.\w+)?$", 1
    )
    page_docs = pages.select(
        "page_id", "url", doc_id.try_cast("bigint").alias("doc_id")
    )
    is_blocked = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = _table(spark, data_dir, "labels").select(
        "doc_id", is_blocked.alias("blocked")
    )
    rules = mine_block_rules(
        salted_lookup_join(page_docs, labels, ["doc_id"], "page_id", "inner")
    )
    return classify_urls(pages, rules, settings.SITE_RULES).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a balanced mix of the sources."""
    docs = _table(spark, data_dir, "documents")
    weights = assign_cyclic_weights(docs, settings.WEIGHT_CYCLE)
    plan = plan_mix(docs, weights, settings.MIX_VOLUME, settings.MAX_EPOCHS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence name positions and the labels of matched names and notices."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    name_matches = F.filter("matches", lambda match: match["is_name"])
    return scan_licenses(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("bigint").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a weakly supervised classifier trained on the same corpus."""
    docs = _table(spark, data_dir, "documents")
    return (
        fit_quality_model(docs)
        .score(docs)
        .select("doc_id", "score", "kept", "weak_label")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest for the known secret kinds."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    vocabulary = Vocabulary.named(settings.PACKING_TOKENIZER, settings.EOS_TOKEN_ID)
    return pack_documents(_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store in the shared directory and summarise what is read back."""
    store = TokenStore(spark, new_work_dir(spark, "tokens"))
    vocabulary = Vocabulary.named(settings.STORE_TOKENIZER, settings.EOS_TOKEN_ID)
    store.write(_table(spark, data_dir, "documents"), vocabulary)
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its degree in the similarity graph."""
    return jaccard_join(_table(spark, data_dir, "documents")).drop("fingerprint")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component and its degree in the near-duplicate graph."""
    return find_near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and rule results, using ``source`` as the host."""
    return evaluate_documents(_table(spark, data_dir, "documents")).select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_left_words",
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent phrases with the highest association scores in each language."""
    scored = score_phrases(mine_frequent_phrases(_table(spark, data_dir, "documents")))
    return get_top_phrases(scored, settings.PHRASES_PER_LANG)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on the pages that have article markup."""
    pages = _table(spark, data_dir, "pages")
    texts = fit_extractor(auto_label_articles(pages)).extract(pages)
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make it well formed."""
    return ConversationRepair(_table(spark, data_dir, "conversations")).conversations()
