"""Normalize obfuscated spellings so that words can be matched against a word list."""

import re
import unicodedata

# Cyrillic and Greek homoglyphs, mapped by position to the Latin letters they resemble.
_HOMOGLYPHS = {
    "АВЕЅІЈКМНОРСТУХ": "ABESIJKMHOPCTYX",
    "авеѕіјкмнорстухԁһӏԛԝ": "abesijkmhopctyxdhlqw",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "αβεηικνορτυχω": "abenikvoptuxw",
    "ıɑɡ": "iag",
}
# Leetspeak digits and symbols, mapped by position to letters. 1 can mean i or l, so l is also normalized to i.
_LEETSPEAK = {"0134578l": "oieastbi", "@$!|": "asii"}

_HOMOGLYPH_TABLE = str.maketrans("".join(_HOMOGLYPHS), "".join(_HOMOGLYPHS.values()))
_LEETSPEAK_TABLE = bytes.maketrans(
    "".join(_LEETSPEAK).encode(), "".join(_LEETSPEAK.values()).encode()
)
_ASCII_FOLD = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20
    for byte in bytes(range(256)).lower().translate(_LEETSPEAK_TABLE)
)
_NON_LATIN_1_PATTERN = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]+")
_TRAILING_SYMBOLS_PATTERN = re.compile(
    rb"[@$!|](?<![@$!|]{2})[@$!|]*+(?![0-9a-z\x80-\xff])"
)


class _CharacterFoldTable(dict):
    """A ``str.translate`` table that removes invisible characters and replaces punctuation with spaces."""

    def __missing__(self, code_point: int) -> str:
        category = unicodedata.category(chr(code_point))
        self[code_point] = (
            "" if category == "Cf" else chr(code_point) if category[0] in "LMN" else " "
        )
        return self[code_point]


_CHARACTER_FOLD = _CharacterFoldTable(_HOMOGLYPH_TABLE)


def split_normalized_words(text: str) -> list[str]:
    """Split text into words, normalizing obfuscated spellings to a canonical form.

    Normalization covers compatibility forms such as full-width letters, case, homoglyphs, invisible
    characters and leetspeak. A symbol is treated as a letter only if a letter or digit follows, so
    ``$tupid!`` becomes one word with the trailing ``!`` removed.
    """
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
        text = _NON_LATIN_1_PATTERN.sub(
            lambda match: match[0].translate(_CHARACTER_FOLD), text
        )
    return (
        _TRAILING_SYMBOLS_PATTERN.sub(b" ", text.lower().encode())
        .translate(_ASCII_FOLD)
        .decode()
        .split()
    )
