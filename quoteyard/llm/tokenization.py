"""Turn texts into token ids inside a task, asking the tokenizer once per distinct word."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quoteyard.llm.batches import chunk_slices, sizes_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")
# How much text to encode at once. The working arrays are some twenty times as large.
RUN_BYTES = 5 * 512 * 1024

_MAX_CACHE_BYTES = 24 * 1024 * 1024
_CACHE_SCHEMA = pa.schema({"piece": pa.string(), "ids": pa.binary()})
_ENCODE_BATCH_BYTES = 128 * 1024
_WORDS_PER_TEXT = 64
# The UTF-8 forms, of two or three bytes, of the white space beyond ASCII.
_MULTIBYTE_WHITESPACE = [
    int.from_bytes(chr(code).encode())
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
_IS_PUNCTUATION = np.isin(np.arange(256), list(b"!#$%&*,.:;?"))
_PROBE_TEXT = (
    " So,\nif a.b x#$%&*:; It's 12.5%,  isn't it?\n\n"
    " \tÉté\xa0 x\u2003\n y \u0301z (a-b)!\r\nThe  end.\n'll "
)


@dataclass(frozen=True)
class Vocabulary:
    """A file of the ``tokenizers`` library, at a ``path`` that every executor can open.

    ``end_id`` is appended to each document, and no other special token is added. The string of a
    special token in a text becomes that token, unless ``specials_as_text`` is set.
    """

    path: str
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def named(cls, name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """A file in ``folder``, by default in the one that ``TOKENIZER_DIR`` names."""
        return cls(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), end_id)


@dataclass(frozen=True)
class TokenBatch:
    """The ``ids`` of consecutive documents, their ``bounds``, and the ends of sentences in them."""

    ids: np.ndarray
    bounds: np.ndarray
    sentence_ends: np.ndarray


def to_binary_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two ``bounds``, without a copy."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _from_binary_slices(
    slices: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Undo ``binary_slices``."""
    slices = slices.cast(pa.large_binary())
    _, offsets, content = slices.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(slices) + 1, slices.offset * 8)
    values = np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def _find_word_ends(utf8: np.ndarray) -> np.ndarray:
    """The positions of the spaces and line breaks that follow something other than white space."""
    ends = (
        np.flatnonzero(((utf8[1:] == 0x20) | (utf8[1:] == 0x0A)) & (utf8[:-1] > 0x20))
        + 1
    )
    wide = np.flatnonzero(utf8[ends - 1] >= 0x80)
    tails = sum(
        utf8[ends[wide] - 1 - back].astype(np.int64) << 8 * back for back in range(3)
    )
    after_space = np.isin(tails, _MULTIBYTE_WHITESPACE) | np.isin(
        tails & 0xFFFF, _MULTIBYTE_WHITESPACE
    )
    return np.delete(ends, wide[after_space])


def _find_split_points(utf8: np.ndarray) -> np.ndarray:
    """Where texts are cut: at word ends, before a mark that follows a letter, at a line's start."""
    ends = _find_word_ends(utf8)
    is_letter = np.append((utf8 | 0x20) - ord("a") < 26, False)
    marks = np.flatnonzero(_IS_PUNCTUATION[utf8])
    lines = ends[utf8[ends] == 0x0A] + 1
    return np.concatenate([ends, marks[is_letter[marks - 1]], lines[is_letter[lines]]])


class Encoder:
    """Gives the ids that the tokenizer gives to whole texts, several times faster.

    Most tokenizers never let a token reach from a word into the mark or white space after it. Texts
    are cut there, and the ids of the pieces are remembered. A tokenizer that encodes a probe
    differently when it is cut gets whole texts, and no sentence ends are reported for it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_file(vocabulary.path)
        self._tokenizer.encode_special_tokens = vocabulary.specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        self._memo = pa.RecordBatch.from_pylist([], _CACHE_SCHEMA)
        self.largest_id = max(vocabulary.end_id, *self._tokenizer.get_vocab().values())
        self.cuts_words = True
        whole = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self.cuts_words = self.encode(pa.array([_PROBE_TEXT])).ids[
            :-1
        ].tolist() == whole and all(
            not token.rstrip
            and not _find_split_points(
                np.frombuffer(token.content.encode(), np.uint8)
            ).size
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )

    def _tokenize(self, pieces: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        lists = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(lists), TOKEN_ID_DTYPE)
        return to_binary_slices(ids, sizes_to_offsets(list(map(len, lists))))

    def _tokenize_words(self, words: list[str]) -> pa.Array:
        """``_tokenize`` for pieces of a space and letters, which can share the cost of one text.

        The tokenizer tells which word each id came from, provided that it sees the same words.
        """
        firsts = range(0, len(words), _WORDS_PER_TEXT)
        texts = ["".join(words[first : first + _WORDS_PER_TEXT]) for first in firsts]
        encodings = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        sizes = [np.bincount(encoding.word_ids) for encoding in encodings]
        if [len(some) for some in sizes] != [text.count(" ") for text in texts]:
            return self._tokenize(words)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        return to_binary_slices(ids, sizes_to_offsets(np.concatenate(sizes)))

    def _entries(self, pieces: pa.Array) -> Iterator[pa.RecordBatch]:
        """Pieces with their ids as bytes, in any order."""
        is_word = pc.and_(pc.match_substring_regex(pieces, r"^ \pL+$"), self.cuts_words)
        words = pieces.filter(is_word)
        others = pieces.filter(pc.invert(is_word))
        for kind, tokenize in ((words, self._tokenize_words), (others, self._tokenize)):
            for some in chunk_slices(
                pc.binary_length(kind).to_numpy(), _ENCODE_BATCH_BYTES
            ):
                ids = tokenize(kind[some].to_numpy(zero_copy_only=False).tolist())
                yield pa.record_batch([kind[some], ids], _CACHE_SCHEMA)

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        """The ids of each piece. The memo then holds the pieces that were used most recently."""
        used = pc.is_in(self._memo["piece"], distinct)
        known, self._memo = self._memo.filter(used), self._memo.filter(pc.invert(used))
        new = distinct.filter(pc.invert(pc.is_in(distinct, known["piece"])))
        entries = pa.concat_batches([known, *self._entries(new)])
        memo = pa.concat_batches([entries, self._memo])
        self._memo = memo[
            : len(memo) * _MAX_CACHE_BYTES // max(memo.nbytes, _MAX_CACHE_BYTES)
        ]
        return entries["ids"].take(pc.index_in(distinct, entries["piece"]))

    def encode(self, texts: pa.Array) -> TokenBatch:
        """Encode texts that are not null, and append the end id to each."""
        # Arrow and NumPy each hold on to freed memory that the other cannot use.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        utf8, text_bounds = _from_binary_slices(texts, np.dtype(np.uint8))
        is_cut = np.zeros(len(utf8) + 1, bool)
        is_cut[text_bounds] = True
        if self.cuts_words:
            is_cut[_find_split_points(utf8)] = True
        cuts = np.flatnonzero(is_cut)
        pieces = pc.dictionary_encode(to_binary_slices(utf8, cuts))
        known = self._ids_of(pieces.dictionary.cast(pa.string()))
        ids, ids_before = _from_binary_slices(
            known.take(pieces.indices), TOKEN_ID_DTYPE
        )

        inner = cuts[1:-1]
        closes = np.isin(utf8[inner - 1], list(b".!?")) | (utf8[inner] == 0x0A)
        texts_before = np.searchsorted(text_bounds[1:], inner[closes], side="right")
        bounds = ids_before[np.searchsorted(cuts, text_bounds)]
        return TokenBatch(
            ids=np.insert(ids, bounds[1:], self._end_id),
            bounds=bounds + np.arange(len(bounds)),
            sentence_ends=ids_before[1:-1][closes] + texts_before,
        )


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """The encoder of this worker process, which keeps to its one core and lasts across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary)
