"""Normalise obfuscated spellings (homoglyphs and leetspeak) used to evade word filters."""

from __future__ import annotations

import unicodedata
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockweave.llm.arrays import lengths_to_bounds, run_bounds, segment_sums
from stockweave.llm.texts import Texts, byte_class

# Map Cyrillic and Greek homoglyphs to Latin letters, and remove invisible characters.
_HOMOGLYPHS = {
    **str.maketrans(
        "АВЕЅІЈКМНОРСТУХавеѕіјкмнорстухԁԛԝ", "ABESIJKMHOPCTYXabesijkmhopctyxdqw"
    ),
    **str.maketrans("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαβεηικνορτυχ", "ABEZHIKMNOPTYXabenikvoptux"),
    **dict.fromkeys(map(ord, "\u00ad\u200b\u200c\u200d\u2060\ufeff")),
}
# Map leetspeak digits and symbols to letters. 1 is ambiguous (i or l), so it is left unchanged.
_SUBSTITUTIONS = bytes.maketrans(b"0345789@$!", b"oeastbgasi")
_LETTER, _DIGIT, _SIGN, _INNER_SIGN = 1, 2, 3, 4
_CLASSES = byte_class(rb"[a-z\x80-\xFF]", rb"[0-9]", rb"[@$]", rb"!")
_NON_PLAIN_LATIN_PATTERN = r"[^\x00-\x7F\xC0-\xD6\xD8-\xF6\xF8-\x{131}]"
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_MAX_AMBIGUOUS_LETTERS = 8


def fold_text(strings: pa.Array) -> list[str]:
    """Normalise each text to space-separated lowercase words, with a leading and a trailing space.

    Homoglyphs are mapped to Latin letters. In words that contain letters, leetspeak digits and
    non-trailing symbols are replaced by the letters they represent. All other punctuation separates words.
    """
    strings = strings.cast(pa.string()).fill_null("")
    needs_normalisation = pc.match_substring_regex(strings, _NON_PLAIN_LATIN_PATTERN)
    normalised = [
        unicodedata.normalize("NFKC", text).translate(_HOMOGLYPHS)
        for text in strings.filter(needs_normalisation).tolist()
    ]
    normalised = pc.replace_substring_regex(
        pa.array(normalised, pa.string()), _NON_ASCII_PUNCTUATION_PATTERN, " "
    )
    texts = Texts(
        pc.utf8_lower(pc.replace_with_mask(strings, needs_normalisation, normalised))
    )

    classes = texts.classes(_CLASSES)
    in_word = (classes == _LETTER) | (classes == _DIGIT)
    in_word |= np.roll(in_word, -1) & (
        (classes == _SIGN) | (classes == _INNER_SIGN) & np.roll(in_word, 1)
    )
    runs = run_bounds(in_word)
    has_letters = np.repeat(segment_sums(classes == _LETTER, runs) > 0, np.diff(runs))
    folded = np.where(
        has_letters, texts.classes(_SUBSTITUTIONS), np.frombuffer(texts.data, np.uint8)
    )
    folded[~in_word] = ord(" ")

    keep_mask = in_word | np.roll(in_word, 1)
    data = folded[keep_mask].tobytes()
    bounds = lengths_to_bounds(segment_sums(keep_mask, texts.bounds)).tolist()
    return [" " + data[start:end].decode() for start, end in zip(bounds, bounds[1:])]


def generate_spelling_variants(phrase: str) -> list[str]:
    """Return all variants of a folded phrase with any subset of its first eight i/l characters replaced by 1."""
    ambiguous_positions = [
        position for position, letter in enumerate(phrase) if letter in "il"
    ][:_MAX_AMBIGUOUS_LETTERS]
    options = [
        letter + "1" * (position in ambiguous_positions)
        for position, letter in enumerate(phrase)
    ]
    return ["".join(letters) for letters in product(*options)]
