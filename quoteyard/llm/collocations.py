"""Mine collocations: phrases that occur far more often than the counts of their parts predict.

Frequent phrase mining follows Toivonen, "Sampling Large Databases for Association Rules" (1996):

1. Mine a sample of the documents at a lowered threshold to get candidate phrases. The negative
   border is the set of non-candidates whose two subphrases are both candidates. It contains nearly
   every pair of candidate words, so it is never materialized: each n-gram is tested by its
   subphrases instead.
2. Count all candidates and border phrases in one full pass, keying border phrases by hash.
3. A border phrase that turns out to be frequent is a failure. Recount it by its text, along with
   its longer extensions, scanning only the segments that contain a failure. Repeat until no
   failures remain.

The sample affects only the number of passes, never the result.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.llm.expressions import text_or_empty
from quoteyard.llm.phrase_scan import PhraseScanner, PhraseBloomFilter
from quoteyard.operators.grouping import union_by_name, top_n_per_key
from quoteyard.operators.joins import salted_lookup_join, skew_safe_lookup_join
from quoteyard.operators.reuse import materialize_compacted, shuffles_freed_early

UNKNOWN_LANG = "und"
_BYTES_PER_KEY = 4
_PHRASE_KEY = ["lang", "phrase"]
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class PhraseMiningConfig:
    """Settings for frequent phrase mining.

    A phrase of up to ``max_words`` words is frequent if it occurs at least ``min_count`` times.
    ``sample_share`` is the fraction of documents to sample. The sample threshold is ``slack``
    standard deviations below the expected sample count of a phrase with ``min_count`` occurrences.
    """

    min_count: int = 100
    max_words: int = 5
    sample_share: float = 0.1
    slack: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if not (
            self.min_count > 0 and self.max_words > 1 and 0 <= self.sample_share <= 1
        ):
            raise ValueError(
                "min_count is positive, max_words above 1 and sample_share a share"
            )

    @property
    def sample_count(self) -> int:
        """The minimum count in the sample for a phrase to become a candidate."""
        expected = self.min_count * self.sample_share
        stddev = math.sqrt(expected * (1 - self.sample_share))
        return max(1, round(expected - self.slack * stddev))


def _phrase_word_count() -> Column:
    return F.regexp_count("phrase", F.lit("[^ ]+"))


def _choose_key_bits(
    texts_df: DataFrame, sample_df: DataFrame, sample_fraction: float
) -> int:
    """Choose a hash width just large enough that collisions rarely cause a false border failure.

    The corpus size is estimated from the sample, and measured only if the sample has no text.
    """

    def sum_text_bytes(df: DataFrame) -> int:
        return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    corpus_bytes = (
        sample_bytes / sample_fraction
        if (sample_bytes := sum_text_bytes(sample_df))
        else sum_text_bytes(texts_df)
    )
    return math.ceil(math.log2(max(corpus_bytes / _BYTES_PER_KEY, 2**16)))


def _find_candidate_phrases(
    sample_df: DataFrame, scanner: PhraseScanner, max_words: int
) -> PhraseBloomFilter:
    """Find the phrases that are frequent in the sample, level by level in order of length."""
    candidates = PhraseBloomFilter()
    for start, stop in pairwise([0, *range(2, max_words + 2)]):
        with candidates.lent(sample_df.sparkSession) as known_filter:
            candidates |= PhraseBloomFilter.of(
                scanner.count(sample_df, range(start, stop), known_filter)
            )
    return candidates


def _run_mining_passes(
    texts_df: DataFrame, config: PhraseMiningConfig
) -> Iterator[DataFrame]:
    """Yield the frequent phrases found by each pass. Later passes may yield duplicates."""
    spark = texts_df.sparkSession
    max_words = config.max_words
    has_phrase = F.col("phrase").isNotNull()
    sample_df = materialize_compacted(
        texts_df.sample(fraction=float(config.sample_share), seed=config.seed)
    )
    key_bits = _choose_key_bits(texts_df, sample_df, config.sample_share)
    all_lengths = range(max_words + 1)
    candidates = _find_candidate_phrases(
        sample_df, PhraseScanner(key_bits, config.sample_count), max_words
    )
    scanner = PhraseScanner(key_bits, config.min_count)
    with candidates.lent(spark) as candidate_filter:
        counts_df = materialize_compacted(
            scanner.count(
                texts_df, all_lengths, candidate_filter, named=candidate_filter
            )
        )
    yield counts_df.filter(has_phrase)

    # Extensions are longer than the failures they extend, so the minimum length grows each pass.
    failures = PhraseBloomFilter.of(counts_df.filter(~has_phrase))
    min_words = 2
    while failures:
        _LOG.info(
            "border failures call for a pass over phrases of %d words or more",
            min_words,
        )
        candidates |= failures
        with candidates.lent(spark) as known_filter, failures.lent(
            spark
        ) as failure_filter:
            texts_df = materialize_compacted(
                scanner.pieces_holding(
                    texts_df, max_words, known_filter, failure_filter
                )
            )
            if min_words == 2:
                yield materialize_compacted(
                    scanner.count(
                        texts_df,
                        all_lengths,
                        known_filter,
                        named=failure_filter,
                        others=False,
                    )
                )
            extensions_df = scanner.count_extensions(
                texts_df, range(min_words, max_words + 1), known_filter, failure_filter
            )
            yield (frequent_df := materialize_compacted(extensions_df))
        failures = PhraseBloomFilter.of(
            frequent_df.filter(_phrase_word_count() < max_words)
        )
        min_words = min_words + 1


def mine_frequent_phrases(
    docs_df: DataFrame, config: PhraseMiningConfig = PhraseMiningConfig()
) -> DataFrame:
    """Return ``(lang, phrase, count)`` for every frequent word and phrase, counting overlaps.

    ASCII letters are lowercased. Words are delimited by spaces and tabs, and phrases never cross
    ``.,;:!?`` or line breaks. The empty phrase holds the total word count of its language.

    Null text has no words, and a null language becomes ``und``. Each text is read in full by a
    single task, however long it is. Duplicate rows are all counted, other columns are ignored, and
    empty input produces empty output.
    """
    lang = F.coalesce("lang", F.lit(UNKNOWN_LANG))
    texts_df = docs_df.select(lang.alias("lang"), text_or_empty().alias("text"))
    with shuffles_freed_early(docs_df.sparkSession):
        return materialize_compacted(
            union_by_name(_run_mining_passes(texts_df, config)).drop("key").distinct()
        )


def _split_parts() -> Column:
    """Return the prefix and suffix at each split point of a phrase, flattened in that order."""
    words = F.split("phrase", " ")

    def split_at(split_point: Column) -> Column:
        return F.array(
            F.slice(words, 1, split_point),
            F.slice(words, split_point + 1, F.size(words)),
        )

    split_points = F.sequence(F.lit(1), F.size(words) - 1)
    return F.transform(
        F.flatten(F.transform(split_points, split_at)),
        lambda part: F.array_join(part, " "),
    )


def _weakest_split(part_counts: Column) -> Column:
    """Return ``(score, cut, l, r)`` for the lowest-scoring split of a phrase.

    ``part_counts`` follows the order of ``_split_parts``. Decimals keep the products exact.
    """

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(19,0)")

    def score_split(split_point: Column) -> Column:
        left = part_counts[2 * split_point - 2]
        right = part_counts[2 * split_point - 1]
        numerator = 1000 * to_decimal(F.col("a")) * to_decimal(F.col("n"))
        score = F.call_function("div", numerator, to_decimal(left) * to_decimal(right))
        return F.struct(
            score.alias("score"),
            split_point.alias("cut"),
            left.alias("l"),
            right.alias("r"),
        )

    return F.array_min(
        F.transform(F.sequence(F.lit(1), _phrase_word_count() - 1), score_split)
    )


def score_phrases(frequent_df: DataFrame, covered_percent: int = 100) -> DataFrame:
    """Score the multi-word phrases from ``mine_frequent_phrases``.

    Returns ``(lang, phrase, a, l, r, n, score)``, where ``a`` is the phrase count and ``n`` is the
    total word count of its language. A split into two parts with counts ``l`` and ``r`` scores
    ``floor(1000 * a * n / (l * r))``. The lowest-scoring split is used, taking the first on ties.
    A phrase is dropped if a longer one accounts for at least ``covered_percent`` of its count.
    """
    phrases_df = frequent_df.filter(_phrase_word_count() > 1).withColumnRenamed(
        "count", "a"
    )
    parts_df = phrases_df.select(
        "*", F.posexplode(_split_parts()).alias("place", "part")
    )
    # Checking prefixes and suffixes is enough: any longer phrase that contains a phrase also
    # contains an extension that starts or ends with it and is at least as frequent.
    coverage_df = parts_df.groupBy("lang", F.col("part").alias("phrase")).agg(
        F.max("a").alias("cover")
    )
    is_covered = 100 * F.col("cover") >= covered_percent * F.col("a")
    part_counts_df = frequent_df.withColumnRenamed("phrase", "part")
    counts_df = (
        salted_lookup_join(
            parts_df, part_counts_df, ["lang", "part"], "phrase", "inner"
        )
        .groupBy(*_PHRASE_KEY)
        .agg(
            F.max("a").alias("a"),
            F.collect_list(F.struct("place", "count")).alias("parts"),
        )
        .join(coverage_df, _PHRASE_KEY, "left")
        .filter(~is_covered.eqNullSafe(True))
    )
    totals_df = frequent_df.filter(F.col("phrase") == "").select(
        "lang", F.col("count").alias("n")
    )
    scored_df = skew_safe_lookup_join(counts_df, totals_df, ["lang"], "phrase", "inner")
    scored_df = scored_df.withColumn(
        "cut", _weakest_split(F.sort_array("parts")["count"])
    )
    return scored_df.select(*_PHRASE_KEY, "a", "cut.l", "cut.r", "n", "cut.score")


def get_top_phrases(scored_df: DataFrame, per_lang: int) -> DataFrame:
    """Return the top ``per_lang`` rows of ``score_phrases`` for each language, with a ``rank``.

    Phrases are ordered by descending score and count, then by UTF-8 bytes. To avoid skew, each
    language is first ranked within as many salt buckets as there are shuffle partitions.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    num_buckets = int(scored_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = scored_df.withColumn(
        "share", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
    )
    bucket_top_df = top_n_per_key(salted_df, ["lang", "share"], order, per_lang)
    ranked_df = top_n_per_key(
        bucket_top_df.select(*scored_df.columns), ["lang"], order, per_lang
    )
    return ranked_df.select(
        "lang", F.col("place").cast("bigint").alias("rank"), *scored_df.columns[1:]
    )
