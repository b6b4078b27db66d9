"""Encode texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import json
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Preprocessing config of a tokenizer that lowercases, drops whitespace and encodes each run of letters independently.
_WORD_LEVEL_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Letters that such a tokenizer preprocesses independently of context, and the punctuation that may end a clause.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_CLAUSE_PUNCTUATION = ".,;:!?"

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40


class Encoder:
    """Encodes full texts without padding, truncation or adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def _ids(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _packed(self, texts: pa.Array) -> list[bytes]:
        return list(map(self._ids, texts.to_pylist()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        packed = self._packed(texts)
        ids = np.frombuffer(b"".join(packed), np.uint32)
        return ids, np.fromiter(map(len, packed), np.int64) // ids.itemsize


class CachedWordEncoder(Encoder):
    """Produces the same ids as :class:`Encoder` several times faster, for tokenizers that encode words independently.

    Each distinct word is tokenized once, and a bounded cache is reused across calls. Words of plain letters go straight
    to the tokenizer's model, because normalizing and pre-tokenizing them would cost more than encoding them.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._prepared = {
            ord(letter): pre_tokenize(normalize(letter))[0][0]
            for letter in _PLAIN_LETTERS
        }
        self._merge = self._tokenizer.model.tokenize
        self._known: dict[str, bytes] = {}

    def _learn(self, word: str) -> bytes:
        if word.strip(_PLAIN_LETTERS):
            ids = self._ids(word)
        else:
            ids = array(
                "I", [token.id for token in self._merge(word.translate(self._prepared))]
            ).tobytes()
        if (
            len(self._known) < _MAX_CACHED_WORDS
            and len(word) <= _MAX_CACHED_WORD_LENGTH
        ):
            self._known[word] = ids
        return ids

    def _of_words(self, words: pa.Array) -> pa.Array:
        distinct = words.dictionary_encode()
        get_cached = self._known.get
        word_ids = [
            get_cached(word) or self._learn(word)
            for word in distinct.dictionary.to_numpy(zero_copy_only=False)
        ]
        return pa.array(word_ids, pa.binary()).take(distinct.indices)

    def _packed(self, texts: pa.Array) -> list[bytes]:
        words_by_text = pc.ascii_split_whitespace(texts)
        words = words_by_text.flatten().dictionary_encode()

        # Encode trailing punctuation separately so that "Word," and "word." share the cache entry for "word".
        is_plain = pc.match_substring_regex(
            words.dictionary, f"^[{_PLAIN_LETTERS}]+[{_CLAUSE_PUNCTUATION}]*$"
        )
        base_words = pc.if_else(
            is_plain,
            pc.ascii_lower(pc.ascii_rtrim(words.dictionary, _CLAUSE_PUNCTUATION)),
            words.dictionary,
        )
        punctuation = pc.if_else(
            is_plain, pc.utf8_ltrim(words.dictionary, _PLAIN_LETTERS), ""
        )
        ids = pc.binary_join_element_wise(
            self._of_words(base_words), self._of_words(punctuation), b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words_by_text.offsets, ids.take(words.indices)),
            b"",
        ).to_pylist()


def encoder_for(definition: str) -> Encoder:
    """Return the fastest encoder that exactly reproduces the tokenizer in the JSON string ``definition``."""
    config = json.loads(definition)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    all_bracketed = all(
        token.startswith("<") and len(token.split()) == 1 for token in added_tokens
    )
    is_word_level = all(
        config[step] == _WORD_LEVEL_TOKENIZER_CONFIG[step]
        for step in _WORD_LEVEL_TOKENIZER_CONFIG
    )
    can_cache_words = (
        is_word_level and all_bracketed and not config["model"].get("dropout")
    )
    return CachedWordEncoder(definition) if can_cache_words else Encoder(definition)
