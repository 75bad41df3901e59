"""Encode text as token ids using a Hugging Face tokenizers definition file."""

from __future__ import annotations

import json
import os
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, count, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import BPE

from daytrail.llm.arrays import decode_utf8, offsets, concat_ranges
from daytrail.llm.known_words import KnownWords, ArraySegments

_WORDS_PER_BATCH = 128
_WORD_SEPARATOR = b" ^ "
_PROBE_TEXT = " It's 12 o'clock,\tsaid  Zoë.\r\n\nThe\x0bend\x0c! "

# Normalizers and pre-tokenizers that CLIP-style tokenizers use to turn each run of letters into one lowercase pre-token.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin, Greek and Cyrillic letters. No two of them compose into a single character.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
# Lookup table of the ASCII punctuation below "A" that never appears in special tokens such as <|endoftext|>.
_IS_PUNCTUATION = np.isin(np.arange(ord("A")), list(b"!\"#$%&'()*+,-./:;=?@"))


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON definition and its end-of-document token id. No other special tokens are added."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, name: str, end_id: int, folder: str | None = None) -> Encoding:
        """Load a definition from ``folder``, which defaults to TOKENIZER_DIR. Executors do not need the file."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )


class Encoder:
    """Encodes texts as packed token ids: 16-bit if the vocabulary fits, otherwise 32-bit.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Ids are then cached per
    word (84 MB for 16-bit ids), which is several times faster and gives the same output. Other tokenizers encode
    whole texts.

    On a cache miss, normalization and pre-tokenization cost more than the BPE merges. Where those steps are known to
    keep a run of letters as one pre-token, letter-only words go directly to the BPE model, and trailing punctuation is
    split off as a separate word.
    """

    def __init__(self, encoding: Encoding) -> None:
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.typecode = (
            "H"
            if max(encoding.end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "I"
        )
        self._end = array(self.typecode, [encoding.end_id]).tobytes()
        long_word_cache = KnownWords(
            self._encode_new, self.typecode, width=32, slot_bits=18
        )
        self._known = KnownWords(long_word_cache, self.typecode, width=16, slot_bits=21)
        self._model = _build_letter_run_model(json.loads(self._tokenizer.to_str()))
        letter_map = self._spell_letters() if self._model else {}
        self._letters = frozenset(letter_map)
        self._spelling = str.maketrans(letter_map | {" ": " "})
        self._ends_letter = np.zeros((256, 256), bool)
        for *lead_bytes, last_byte in map(str.encode, letter_map):
            self._ends_letter[lead_bytes or slice(None), last_byte] = True
        self.by_word = self._drops_white_space()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text, followed by the end-of-document id."""
        if not self.by_word:
            return [ids + self._end for ids in self._encode_each(texts)]
        words = _words(b" ".join([b"", *texts, b""]), self._ends_letter)
        encoded = self._known(_lowercase_initials(words) if self._model else words)
        ids = encoded.values.take(concat_ranges(encoded.starts, encoded.lengths))
        first_word_indices = np.searchsorted(
            words.starts, offsets([len(text) + 1 for text in texts])
        )
        bounds = offsets(encoded.lengths)[first_word_indices].tolist()
        return [ids[start:end].tobytes() + self._end for start, end in pairwise(bounds)]

    def _encode_new(self, segments: ArraySegments) -> ArraySegments:
        delimited = segments.values.take(
            concat_ranges(segments.starts, segments.lengths + 1)
        )
        delimited[offsets(segments.lengths + 1)[1:] - 1] = ord(" ")
        words = delimited.tobytes().decode("utf-8", "replace").split(" ")[:-1]
        unique_words = set(words)
        letter_words = list(filter(self._letters.issuperset, unique_words))
        other_words = list(unique_words.difference(letter_words))

        ids = array(self.typecode)
        bounds = [0]
        get_id = attrgetter("id")
        for word in " ".join(letter_words).translate(self._spelling).split():
            ids.extend(map(get_id, self._model.tokenize(word)))
            bounds.append(len(ids))
        for batch in batched(map(str.encode, other_words), _WORDS_PER_BATCH):
            for encoded_word in self._encode_words(list(batch)):
                ids.frombytes(encoded_word)
                bounds.append(len(ids))
        word_to_index = dict(zip(chain(letter_words, other_words), count()))
        bounds = np.array(bounds)
        encoded = ArraySegments(
            np.frombuffer(ids, self.typecode), bounds[:-1], np.diff(bounds)
        )
        return encoded.only(np.fromiter(map(word_to_index.get, words), np.intp))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode the words as one delimited string to halve the cost, or individually if any contains the separator."""
        joined, separator = self._encode_each(
            [_WORD_SEPARATOR.join([*words, b""]), _WORD_SEPARATOR]
        )
        ids = np.frombuffer(joined, self.typecode)
        if len(separator) == ids.itemsize:
            ends = (
                np.flatnonzero(ids == np.frombuffer(separator, self.typecode))
                * len(separator)
            ).tolist()
            if len(ends) == len(words):
                return [
                    joined[prev_end + len(separator) : end]
                    for prev_end, end in pairwise([-len(separator), *ends])
                ]
        return self._encode_each(words)

    def _encode_each(self, texts: list[bytes]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            decode_utf8(texts), add_special_tokens=False
        )
        return [array(self.typecode, encoded.ids).tobytes() for encoded in encodings]

    def _drops_white_space(self) -> bool:
        tokenizer = self._tokenizer
        probe = _PROBE_TEXT.encode()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if tokenizer.pre_tokenizer is None or any(
            token.split() != [token] for token in added_tokens
        ):
            return False
        return (
            b"".join(self._encode_each(probe.split())) == self._encode_each([probe])[0]
        )

    def _spell_letters(self) -> dict[str, str]:
        """Map each letter to its pre-tokenized form, omitting letters whose handling depends on position in a word."""

        def pre_tokenize(text: str) -> list[str]:
            normalized = self._tokenizer.normalizer.normalize_str(text)
            return [
                pre_token
                for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalized
                )
            ]

        forms = {letter: "".join(pre_tokenize(letter)) for letter in _LETTERS}
        return {
            letter: form
            for letter, form in forms.items()
            if pre_tokenize(f"{letter}a{letter}") == [f"{form}a{form}"]
        }


def _build_letter_run_model(definition: dict) -> BPE | None:
    """Build the BPE model if each run of letters is one pre-token. Its cache is disabled as it only sees new words."""
    options = {
        name: value for name, value in definition["model"].items() if value is not None
    }
    if (
        options.pop("type") == "BPE"
        and definition["normalizer"]
        == {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS}
        and definition["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in definition["added_tokens"]
        )
    ):
        return BPE(
            **options | {"merges": list(map(tuple, options["merges"]))},
            cache_capacity=0,
        )
    return None


def _words(text: bytes, is_letter_end: np.ndarray) -> ArraySegments:
    """Split on whitespace and before punctuation that follows a letter. ``text`` must start and end with a space."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    start_mask = in_word[1:] > in_word[:-1]
    end_mask = in_word[1:] < in_word[:-1]
    splits = np.flatnonzero(in_word & (data < ord("A")))
    splits = splits[
        _IS_PUNCTUATION[data[splits]]
        & is_letter_end[data[splits - 2], data[splits - 1]]
    ]
    start_mask[splits - 1] = end_mask[splits - 1] = True
    preceding_indices = np.flatnonzero(start_mask)
    return ArraySegments(
        data, preceding_indices + 1, np.flatnonzero(end_mask) - preceding_indices
    )


def _lowercase_initials(words: ArraySegments) -> ArraySegments:
    """Lowercase each word's leading A-Z, unless the next character is U+0300 or above and could combine with it."""
    data = words.values.copy()
    initials = words.values[words.starts]
    uppercase_starts = words.starts[(initials >= ord("A")) & (initials <= ord("Z"))]
    data[uppercase_starts[data[uppercase_starts + 1] < "\u0300".encode()[0]]] += ord(
        "a"
    ) - ord("A")
    return ArraySegments(data, words.starts, words.lengths)


@lru_cache(maxsize=1)
def encoder_for(encoding: Encoding) -> Encoder:
    """Return the encoder, cached per process so that it is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(encoding)
