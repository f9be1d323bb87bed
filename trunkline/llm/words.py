"""Tokenize batches of text into hashed words, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trunkline.llm.arrays import (
    flatten_bytes,
    hash_slices,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE = ord(" ")
_WHITESPACE_TRANSLATION = bytes(
    _SPACE if bytes([code]).isspace() else code for code in range(256)
).lower()
_SYMBOL_TRANSLATION = bytes(
    code if code > 127 or bytes([code]).isalnum() else _SPACE for code in range(256)
)
_NON_ASCII_SYMBOLS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
_UNSPACED_SCRIPT_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*"
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as slices of `data`. Text `i` spans words `offsets[i]` to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.lengths)

    def cut(self, max_bytes: int) -> "Words":
        """Split each word longer than `max_bytes` into multiple words."""
        if self.lengths.max(initial=0) <= max_bytes:
            return self
        piece_counts = -(-self.lengths // max_bytes)
        piece_offsets = max_bytes * concat_ranges(0, piece_counts)
        lengths = np.minimum(
            np.repeat(self.lengths, piece_counts) - piece_offsets, max_bytes
        )
        return Words(
            self.data,
            np.repeat(self.starts, piece_counts) + piece_offsets,
            lengths,
            lengths_to_offsets(piece_counts)[self.offsets],
        )


def tokenize_on_whitespace(texts: pa.Array) -> Words:
    """Split on ASCII whitespace, keeping punctuation and lowercasing only A to Z."""
    return _tokenize(texts, _WHITESPACE_TRANSLATION)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Extract lowercased runs of letters, marks and digits in any script."""
    return _tokenize(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SYMBOLS, " "),
        _SYMBOL_TRANSLATION,
    )


def tokenize_by_script(texts: pa.Array) -> Words:
    """Like `tokenize_alphanumeric`, but treat each character and its marks as a word in scripts written without spaces."""
    return tokenize_alphanumeric(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_CHARACTER, r" \0 ")
    )


def _tokenize(texts: pa.Array, translation_table: bytes) -> Words:
    raw_bytes, text_offsets = flatten_bytes(texts)
    data = np.frombuffer(raw_bytes.tobytes().translate(translation_table), np.uint8)
    in_word = data != _SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return Words(data, starts, lengths, np.searchsorted(starts, text_offsets))
