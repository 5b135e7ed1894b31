"""Detect licence names and notices using a positional inverted index of their rarest words.

1. One pass computes the document frequency, and from it the IDF, of each template word.
2. Each template is indexed under the two highest-IDF words of one of its key phrases. A posting
   encodes the template and the word's position in it.
3. The words of each document are looked up in the index. Each posting implies a start offset for
   its template, and an offset on which both of a template's postings agree is a candidate.
4. A candidate matches if all key phrases, and a large enough IDF-weighted share of the template's
   words, occur at their expected positions.

Every match contains all key phrases, so the index causes no false negatives. It is a literal in the
query plan whose size depends only on the templates, and no text is shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.llm.expressions import let, lower_ascii, text_or_empty
from quoteyard.llm.license_templates import TEMPLATES, LicenseTemplate
from quoteyard.operators.reuse import with_columns_evaluated_once

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A licence name is weaker evidence than a notice, since it may refer to another work.
_NAME_SCORE = 0.5
_COMPILED_TEMPLATES_TYPE = (
    "array<struct<label: string, is_name: boolean, slack: int, words: array<string>, "
    "weights: array<double>, phrases: array<array<int>>>>"
)


def _tokenize_column(text: Column) -> Column:
    return F.regexp_extract_all(
        lower_ascii(text_or_empty(text)), F.lit(_WORD_PATTERN), 0
    )


def _tokenize_string(text: str) -> list[str]:
    return re.findall(
        _WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )


def _find_phrase_positions(template: LicenseTemplate) -> list[list[int]]:
    """Return the word positions of each key phrase within the template."""
    words = _tokenize_string(template.text)
    positions = []
    for phrase in map(_tokenize_string, template.key_phrases or [template.text]):
        starts = [
            i
            for i in range(len(words))
            if phrase and words[i : i + len(phrase)] == phrase
        ]
        if not starts:
            raise ValueError(f"a key phrase of {template.label} is not in its text")
        positions.append(list(range(starts[0], starts[0] + len(phrase))))
    return positions


def compute_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word over all of ``docs``."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_string(template.text)}
    )
    matched_words = F.array_intersect(
        _tokenize_column(F.col("text")), F.split(F.lit(" ".join(vocabulary)), " ")
    )
    # Words are never empty, so an empty-string sentinel counts the documents in the same pass.
    doc_words = docs.select(
        F.explode(F.concat(matched_words, F.array(F.lit("")))).alias("word")
    )
    doc_freq = defaultdict(int, doc_words.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freq[""]) / (1 + doc_freq[word]))
        for word in vocabulary
    }


def _build_inverted_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list[int]]:
    """Map each indexed word to its postings.

    A posting is encoded as ``template_id - position * len(templates)`` so it sorts as one value.
    """
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        words = _tokenize_string(template.text)
        word_idfs = [idf[word] for word in words]
        # A single-word key phrase is indexed twice, so it still yields two agreeing postings.
        rarest_pairs = [
            (sorted(phrase, key=word_idfs.__getitem__, reverse=True) * 2)[:2]
            for phrase in _find_phrase_positions(template)
        ]
        for position in max(rarest_pairs, key=lambda pair: word_idfs[pair[1]]):
            postings[words[position]].append(template_id - position * len(templates))
    return postings


def _compile_template(
    template: LicenseTemplate, idf: Mapping[str, float], slack: int
) -> dict:
    words = _tokenize_string(template.text)
    total_idf = sum(idf[word] for word in words)
    return {
        "label": template.label,
        "is_name": not template.key_phrases,
        "slack": slack if template.key_phrases else 0,
        "words": words,
        "weights": [idf[word] / total_idf for word in words],
        "phrases": _find_phrase_positions(template),
    }


def _find_candidates(
    words: Column, postings: Mapping[str, list[int]], n_templates: int
) -> Column:
    """Return ``start * n_templates + template_id`` for each alignment shared by two postings."""
    index = F.from_json(F.lit(json.dumps(postings)), "map<string, array<bigint>>")

    def lookup_alignments(word: Column, position: Column) -> Column:
        offset = position.cast("bigint") * n_templates
        return F.when(
            word.isin(*postings),
            F.transform(index[word], lambda posting: posting + offset),
        )

    alignments = F.sort_array(
        F.flatten(F.array_compact(F.transform(words, lookup_alignments)))
    )
    return let(
        alignments, lambda arr: F.filter(arr, lambda x, i: x == F.get(arr, i - 1))
    )


def _match_template(
    words: Column, template: Column, start: Column, min_coverage: float
) -> Column:
    """Return the match for a template aligned at ``start``, or null if it does not match."""
    shifts = F.sequence(-template["slack"], template["slack"])

    def word_matches(position: Column, shift: Column) -> Column:
        return F.get(words, start + position + shift).eqNullSafe(
            template["words"][position]
        )

    def has_phrase(positions: Column) -> Column:
        return F.exists(
            shifts,
            lambda shift: F.forall(positions, lambda pos: word_matches(pos, shift)),
        )

    def score_word(weight: Column, position: Column) -> Column:
        return F.when(
            F.exists(shifts, lambda shift: word_matches(position, shift)), weight
        ).otherwise(0)

    def build_match(coverage: Column) -> Column:
        match = F.struct(
            template["label"].alias("label"),
            template["is_name"].alias("is_name"),
            F.greatest(start, F.lit(0)).cast("bigint").alias("start"),
            F.when(template["is_name"], _NAME_SCORE).otherwise(coverage).alias("score"),
        )
        return F.when(coverage >= min_coverage, match)

    word_scores = F.transform(template["weights"], score_word)
    coverage = F.round(F.aggregate(word_scores, F.lit(0.0), lambda acc, x: acc + x), 9)
    return F.when(F.forall(template["phrases"], has_phrase), let(coverage, build_match))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.7,
    slack: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``matches`` for each row of ``docs``.

    A word is a run of digits, letters and non-ASCII characters, with A to Z lower-cased. A match is
    ``(label, is_name, start, score)``, and matches are ordered by ``start``, a zero-based word
    offset. A licence name matches wherever its words occur consecutively, and scores 0.5. A notice
    scores the IDF-weighted share of its words found within ``slack`` words of their expected
    position, and must reach ``min_coverage``.

    Null and empty texts have no words and no matches, and long texts are not truncated. Ids are
    passed through, duplicate rows get identical results, other columns are ignored, and empty input
    gives empty output.
    """
    idf = compute_idf(docs, templates)
    n_templates = len(templates)
    templates_json = json.dumps(
        [_compile_template(template, idf, slack) for template in templates]
    )
    compiled = F.from_json(F.lit(templates_json), _COMPILED_TEMPLATES_TYPE)
    words = F.col("words")

    def verify_candidate(candidate: Column) -> Column:
        start = F.floor(candidate / n_templates).cast("int")
        template_id = F.pmod(candidate, F.lit(n_templates))
        return let(
            compiled[template_id],
            lambda template: _match_template(words, template, start, min_coverage),
        )

    candidates = _find_candidates(
        words, _build_inverted_index(templates, idf), n_templates
    )
    rows = with_columns_evaluated_once(
        docs.select("doc_id", "text"), words=_tokenize_column(F.col("text"))
    )
    rows = with_columns_evaluated_once(
        rows,
        n_words=F.size(words).cast("bigint"),
        matches=F.array_compact(F.transform(candidates, verify_candidate)),
    )
    return rows.select("doc_id", "n_words", "matches")
