"""Pre-tokenize texts into the pieces that byte-level BPE encodes independently."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from salesprep.llm.arrays import all_characters, code_points, segment_offsets

# Pre-tokenization regex of the 50k vocabularies, and the English contractions it splits off.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


def split_pieces(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return all matches of ``pattern`` in each text.

    The default pattern depends only on the classes of adjacent characters, so it has a vectorized
    implementation that is more than ten times as fast as the regex.
    """
    if pattern != SPLIT_PATTERN:
        return pa.array(
            map(regex.compile(pattern).findall, texts.to_pylist()), pa.list_(pa.utf8())
        )

    codepoints, lengths = code_points(texts)
    text_offsets = segment_offsets(lengths)
    piece_offsets = np.flatnonzero(_piece_starts(codepoints, text_offsets))
    utf8_bytes = "".join(texts.to_pylist()).encode()
    byte_offsets = np.flatnonzero(
        np.frombuffer(utf8_bytes + b" ", np.uint8) & 0xC0 != 0x80
    )
    pieces = pa.StringArray.from_buffers(
        len(piece_offsets) - 1,
        pa.py_buffer(byte_offsets[piece_offsets].astype(np.int32)),
        pa.py_buffer(utf8_bytes),
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(piece_offsets, text_offsets), pieces
    )


def _piece_starts(codepoints: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the code points that start a piece, plus a trailing True sentinel."""
    char_classes = _char_class_table()[codepoints]
    is_text_boundary = np.zeros(len(codepoints) + 1, bool)
    is_text_boundary[text_offsets] = True

    is_start = is_text_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    precedes_word = (
        (char_classes[:-1] == _WHITE)
        & (char_classes[1:] != _WHITE)
        & ~is_text_boundary[1:-1]
    )
    is_start[:-2] |= precedes_word
    is_start[1:-1] &= ~(precedes_word & (codepoints[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:-1] & (codepoints == ord("'")))
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[codepoints[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


@cache
def _char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    characters = all_characters()
    class_masks = {
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
        _WHITE: pc.match_substring_regex(characters, r"[\t-\r\x85\p{Z}]"),
    }
    return np.select(
        list(map(np.asarray, class_masks.values())), list(class_masks), _OTHER
    ).astype(np.uint8)
