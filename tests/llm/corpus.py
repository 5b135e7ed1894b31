"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "document fingerprint id key keys host lines words size count copies kept spans masked shard "
    "repeat score weight draw node bytes tokens vector boilerplate clean_text"
).split()

_SYLLABLES = "ka lo mi ne su ta ri po ve da zu he bo gi fa".split()
_COMMON_WORDS = "the of and to a in is that it was for on".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: object, length: int = 80) -> str:
    """Generate ``length`` words of deterministic synthetic text, three sentences per line."""
    rng, words = random.Random(str(seed)), []
    for position in range(1, length + 1):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else synthetic_word
        words.append(
            word + (".\n" if position % 27 == 0 else ". " if position % 9 == 0 else " ")
        )
    return "".join(words).strip()


def mutate_text(text: str, seed: object, num_changes: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def make_document_rows(texts: Iterable[str | None], source: str = "a") -> list[dict]:
    return [
        {"doc_id": n, "text": text, "source": source} for n, text in enumerate(texts)
    ]


def documents(rows: Iterable[dict]) -> DataFrame:
    """Build a multi-partition documents DataFrame that includes the conflicting columns."""
    docs = frame(DOCUMENTS_SCHEMA, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    return docs.repartition(3).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


EDGE_CASE_ROWS = [
    {"doc_id": 9001, "text": None, "source": "a"},
    {"doc_id": 9002, "text": "", "source": None},
    {"doc_id": 9003, "text": " \t\r\n\x0b\x0c ", "source": ""},
    {"doc_id": None, "text": prose("no id"), "source": "a"},
    {"doc_id": None, "text": prose("no id either"), "source": None},
    {"doc_id": None, "text": None, "source": None},
    {"doc_id": 9004, "text": prose("twice"), "source": "b"},
    {"doc_id": 9004, "text": prose("twice"), "source": "b"},
    {"doc_id": 9004, "text": prose("same id"), "source": "b"},
    {"doc_id": -(2**63), "text": "one", "source": "É"},
    {
        "doc_id": 2**63 - 1,
        "text": "😀 naïve\xa0İstanbul   中文。\n\n\x00 \x85 end ",
        "source": "B",
    },
    {"doc_id": -7, "text": prose("very long", 200_000), "source": "a"},
    {"doc_id": 9005, "text": "x" * 50_000, "source": "a"},
]
