"""Split very long texts into bounded-size chunks of words."""

import re
from collections.abc import Iterator
from itertools import batched

# A word list takes about 20 times the memory of its text, so texts above this size are chunked.
WHOLE_BYTES = 2**20
CHUNK_WORDS = 2**16


def word_chunks(
    word: re.Pattern, text: bytes, overlap: int
) -> Iterator[tuple[list[bytes], int]]:
    """Yield word chunks, each with the number of leading words repeated from the previous chunk."""
    overlap_words = []
    for matches in batched(word.finditer(text), CHUNK_WORDS + overlap):
        words = overlap_words + [match[0] for match in matches]
        yield words, len(overlap_words)
        overlap_words = words[len(words) - overlap :]
