"""Vectorized character classification and pre-tokenization for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from roadledger.llm.ragged import as_binary

# A byte-level tokenizer encodes each match separately. :func:`find_pretoken_bounds` locates them.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

WHITESPACE, OTHER, LETTER, NUMBER = range(4)
SPACE, APOSTROPHE = b" '"


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character each byte belongs to. ``data`` must be valid UTF-8."""
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CLASSES), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        encoded = data[non_ascii]
        bounds = np.append(np.flatnonzero(is_character_start(encoded)), len(non_ascii))
        characters = as_binary(encoded, bounds).cast("large_string").dictionary_encode()
        checks = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
        masks = [
            check(characters.dictionary).to_numpy(zero_copy_only=False)
            for check in checks
        ]
        char_classes = np.select(masks, [LETTER, NUMBER, WHITESPACE], OTHER).astype(
            np.uint8
        )
        classes[non_ascii] = np.repeat(
            char_classes[characters.indices.to_numpy()], np.diff(bounds)
        )
    return classes


def is_character_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


def find_pretoken_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets that delimit the ``SPLIT_PATTERN`` matches in each text."""
    classes = byte_classes(data)
    is_text_bound = np.zeros(len(data) + 1, bool)
    is_text_bound[text_bounds] = True
    changes = classes[1:] != classes[:-1]
    is_split = is_text_bound.copy()
    is_split[1:-1] |= changes & (data[:-1] != SPACE)

    # Split a whitespace run before its last character, unless the run ends the text.
    last_chars = np.flatnonzero(
        changes & (classes[:-1] == WHITESPACE) & ~is_text_bound[1:-1] & ~is_split[:-2]
    )
    while (is_continuation := ~is_character_start(data[last_chars])).any():
        last_chars -= is_continuation
    is_split[last_chars] = True

    apostrophes = np.flatnonzero(is_split[:-1] & (data == APOSTROPHE))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_bound[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_split)


def mark_safe_split_points(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the pre-token boundaries that depend only on the two adjacent characters.

    Splitting a text at these points does not change its pre-tokens.
    """
    classes = byte_classes(data)
    is_split = np.zeros(len(data) + 1, bool)
    needs_context = (classes[:-1] == WHITESPACE) | (data[:-1] == APOSTROPHE)
    is_split[1:-1] = (classes[1:] != classes[:-1]) & ~needs_context
    is_split[text_bounds] = True
    return is_split


def _ascii_class(byte: bytes) -> int:
    if byte.isalnum():
        return LETTER if byte.isalpha() else NUMBER
    return WHITESPACE if byte.isspace() else OTHER


_ASCII_CLASSES = bytes(_ascii_class(bytes([code])) for code in range(256))
