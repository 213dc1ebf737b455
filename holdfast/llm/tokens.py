"""Encoding texts with a byte-level BPE tokenizer, and finding the ends of sentences among the ids."""

import itertools
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
BYTES_AT_ONCE = 24 << 20
BYTES_PER_CALL = 512

# In such a vocabulary each character stands for a byte: Ġ for a space and Ċ for a line feed.
_ENDS_SENTENCE = re.compile(r"""[.!?]["')\]]*$""")
_WHITESPACE_MARKERS = ("Ġ", "Ċ")
# The first bytes of the white space characters beyond ASCII.
_WIDE_SPACE_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition, with tables of its ids and of the bytes that surely begin a word."""

    definition: str
    byte_length: np.ndarray
    ends_sentence: np.ndarray
    ends_line: np.ndarray
    starts_blank: np.ndarray
    begins_word: np.ndarray

    @classmethod
    def read(cls, path: str | None = None) -> "Vocabulary":
        """Read a ``tokenizers`` file, by default from ``TOKENIZER_DIR``. Executors do not need the file."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text(encoding="utf-8")
        parts = json.loads(definition)
        splitter = parts["pre_tokenizer"] or {}
        is_byte_level = splitter.get("type") == "ByteLevel" and splitter.get(
            "use_regex", True
        )
        if not is_byte_level or splitter["add_prefix_space"] or parts["normalizer"]:
            raise ValueError(
                "The tokenizer must be a byte-level one that neither normalises nor adds a space."
            )
        special = {
            token["id"]: token["content"].encode().decode("latin-1")
            for token in parts["added_tokens"]
        }
        by_id = {
            number: token for token, number in parts["model"]["vocab"].items()
        } | special
        tokens = [by_id.get(number, "") for number in range(max(by_id) + 1)]
        special_bytes = [ord(token[0]) for token in special.values()]
        begins_word = np.arange(256) > ord(" ")
        begins_word[_WIDE_SPACE_BYTES + special_bytes] = False
        return cls(
            definition,
            np.array([len(token) for token in tokens], dtype=np.int32),
            np.array([bool(_ENDS_SENTENCE.search(token)) for token in tokens]),
            np.array([token.endswith("Ċ") for token in tokens]),
            np.array([token.startswith(_WHITESPACE_MARKERS) for token in tokens]),
            begins_word,
        )

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """The positions after a line feed, and those between a closing mark and white space."""
        before, after = ids[:-1], ids[1:]
        return (
            np.flatnonzero(
                self.ends_line[before]
                | (self.ends_sentence[before] & self.starts_blank[after])
            )
            + 1
        )


class Encoder:
    """Gives the ids that the tokenizer gives for whole texts, but encodes each distinct word of a batch once.

    No token reaches back over the space before a word, so texts can be cut there and the parts encoded in any
    company. Most words are repeats, which makes this several times faster.
    """

    def __init__(self, vocabulary: Vocabulary):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.vocabulary = vocabulary
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, none of which may be null."""
        data, bounds = _to_buffers(texts)
        batch_starts = np.flatnonzero(np.diff(bounds[:-1] // BYTES_AT_ONCE, prepend=-1))
        for first, last in itertools.pairwise([*batch_starts, len(texts)]):
            yield from self._encode_batch(
                data[bounds[first] : bounds[last]],
                bounds[first : last + 1] - bounds[first],
            )

    def _encode_batch(
        self, data: np.ndarray, text_bounds: np.ndarray
    ) -> list[np.ndarray]:
        is_cut = self._safe_cuts(data)
        is_cut[text_bounds] = True
        word_bounds = np.flatnonzero(is_cut)
        words = _from_buffers(data, word_bounds).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        id_bounds = ids.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)]
        return np.split(ids.values.to_numpy(), id_bounds[1:-1])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode the words many to a call, and then divide the ids among them by their lengths in bytes."""
        data, bounds = _to_buffers(words)
        starts_call = (
            np.diff(bounds // BYTES_PER_CALL, prepend=-1) > 0
        ) | ~self._safe_cuts(data)[bounds]
        calls = itertools.batched(
            _from_buffers(data, bounds[starts_call]).to_pylist(), 64
        )
        encodings = (
            self.tokenizer.encode_batch_fast(list(call), add_special_tokens=False)
            for call in calls
        )
        id_lists = (
            encoding.ids for encoding in itertools.chain.from_iterable(encodings)
        )
        ids = np.fromiter(itertools.chain.from_iterable(id_lists), dtype=np.uint32)
        id_bounds = np.searchsorted(
            np.cumsum(self.vocabulary.byte_length[ids]), bounds, side="right"
        )
        return pa.ListArray.from_arrays(id_bounds.astype(np.int32), ids)

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """For each position up to and including the end, whether a space and a word follow."""
        is_cut = np.zeros(len(data) + 1, dtype=bool)
        is_cut[:-2] = (data[:-1] == ord(" ")) & self.vocabulary.begins_word[data[1:]]
        return is_cut


def _to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow array of strings, and the bounds of the strings in them."""
    strings = strings.cast(pa.large_string())
    _, bounds, data = strings.buffers()
    return (
        np.frombuffer(data, np.uint8),
        np.frombuffer(bounds, np.int64)[strings.offset :][: len(strings) + 1],
    )


def _from_buffers(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
