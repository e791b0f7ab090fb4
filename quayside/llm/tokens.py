"""Tokenize texts into token ids, packed as little-endian unsigned 32-bit integers."""

import os
import re
import string
import struct
from collections.abc import Callable, Iterator
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

TOKEN = np.dtype("<u4")

DEFAULT_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# The amount of text split into words at a time, and the size limit of each worker's word cache.
CHUNK_BYTES = 4 * 2**20
REMEMBERED_BYTES = 36 * 2**20

# Latin letters, and the punctuation that is split off the end of a word.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
PUNCTUATION = string.punctuation.replace("'", "")

# Used to detect whether a tokenizer is sensitive to whitespace, case or surrounding words.
PROBE_TEXT = (
    "It's a  Test,\tof 12 34\n\nSMALL\r\nwords...\x0b.\x0c. New York?! "
    + " ".join(
        f"{letter} {letter}n{letter}{mark}"
        for letter, mark in zip(LETTERS, cycle(PUNCTUATION))
    )
)


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def pack_token_ids(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (text.decode(errors="replace") for text in texts.cast("binary").to_pylist())


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter that does not split a word to its normalized, pre-tokenized form."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    translation_table = {}
    for letter in (
        LETTERS if normalizer is not None and pre_tokenizer is not None else ""
    ):
        pieces = pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(f"a{letter}a"))
        if len(pieces) == 1:
            translation_table[ord(letter)] = pieces[0][0][1:-1]
    return translation_table


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct word once, then concatenate the token ids for each text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.values.dictionary_encode()
    ids = encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")


class WordTokenCache:
    """A cache of token ids per word, for tokenizers that ignore whitespace and case."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spellings = _spellings(tokenizer)
        self.letters = frozenset(map(chr, self._spellings))
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> pa.Array:
        return _encode_by_word(texts.cast("string", safe=False), self._ids_of_words)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Look up token ids, lower-casing alphabetic words and splitting off their punctuation."""
        punctuation_pattern = f"[{re.escape(PUNCTUATION)}]"
        is_alphabetic = pc.match_substring_regex(
            words, f"^[{''.join(self.letters)}]+{punctuation_pattern}*$"
        )
        normalized = pc.replace_substring_regex(
            pc.ascii_lower(words), f"{punctuation_pattern}+$", r" \0"
        )
        return _encode_by_word(
            pc.if_else(is_alphabetic, normalized, words), self._recall
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        entries = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, entries["word"])))
        new_entries = pa.table(
            [misses, list(map(self._learn, _decode_texts(misses)))],
            schema=entries.schema,
        )

        cache = pa.concat_tables([self._known, new_entries])
        if cache.nbytes > REMEMBERED_BYTES:
            # Frequent words are cached early, so evict the newest entries.
            cache = cache[: len(cache) * 3 // 4]
        self._known = (
            cache.combine_chunks() if cache["word"].num_chunks > 256 else cache
        )

        entries = pa.concat_tables([entries, new_entries])
        return entries["ids"].combine_chunks().take(pc.index_in(words, entries["word"]))

    def _learn(self, word: str) -> bytes:
        if not self.letters.issuperset(word):
            return _encode(self._tokenizer, word)
        # Alphabetic words can skip the normalizer and pre-tokenizer, which cost more than the model.
        tokens = self._model.tokenize(word.translate(self._spellings))
        return pack_token_ids([token.id for token in tokens])


class Encoder:
    """Encode texts with a ``tokenizers`` file loaded on the driver and broadcast to executors.

    Most tokenization work is repeated on frequent words, so if the tokenizer handles each word
    independently, words are tokenized once and cached. The token ids are the same either way.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        tokenizer = Tokenizer.from_file(path or default_tokenizer_path())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        cache = WordTokenCache(tokenizer)
        probe = f" {PROBE_TEXT} {added_tokens} {added_tokens.upper()} "
        cached_ids = cache.letters and cache.encode(pa.array([probe]))[0].as_py()
        self.word_by_word = cached_ids == _encode(tokenizer, probe)
        # Workers reuse broadcast values across tasks, so a word cache stored here is reused too.
        self._shared = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each UTF-8 text, without truncating or adding special tokens."""
        shared = self._shared.value
        if self.word_by_word and "lexicon" not in shared:
            shared["lexicon"] = WordTokenCache(shared["tokenizer"])
        chunk_ids = pc.binary_length(texts).to_numpy().cumsum() // CHUNK_BYTES
        for start, stop in pairwise(
            [*np.unique(chunk_ids, return_index=True)[1], len(texts)]
        ):
            chunk = texts[start:stop]
            if self.word_by_word:
                yield from shared["lexicon"].encode(chunk).to_pylist()
            else:
                yield from (
                    _encode(shared["tokenizer"], text) for text in _decode_texts(chunk)
                )
