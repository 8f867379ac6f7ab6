"""Text normalization for matching, as native Spark column expressions.

``normalize_text`` lower-cases, transliterates to ASCII, collapses white
space and trims.  The transliteration table is derived at import time from
Unicode decompositions of the Latin blocks, from the names of the letters of
some other scripts, and from a short list of expansions.  It runs as
``translate`` and, for texts with characters that become several, as one
look-up per character, never as a Python UDF.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Unicode decomposition does not reduce to ASCII, with the
# ASCII text they are written as.
EXPANSIONS = {
    "ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE",
    "ø": "o", "Ø": "O", "đ": "d", "Đ": "D", "ð": "d", "Ð": "D",
    "þ": "th", "Þ": "Th", "ł": "l", "Ł": "L", "ħ": "h", "Ħ": "H",
    "ı": "i", "ŀ": "l", "Ŀ": "L", "ŉ": "'n", "ĸ": "q",
    "€": "EUR", "£": "PS", "¥": "Y=", "¢": "C/", "°": "deg",
    "«": "<<", "»": ">>", "¡": "!", "¿": "?", "×": "x", "÷": "/",
    "–": "-", "—": "-", "‘": "'", "’": "'", "‚": ",", "“": '"', "”": '"',
    "„": ",,", "…": "...", "•": "*", "·": "*", "©": "(c)", "®": "(r)",
    "™": "(tm)", "§": "SS", "¶": "P", "µ": "u",
}

# Cyrillic letters whose Unicode names don't begin with the sound they stand for.
CYRILLIC_SOUNDS = {"EF": "f", "EL": "l", "EM": "m", "EN": "n", "ER": "r", "ES": "s", "GHE": "g", "IE": "e", "IO": "io",
                   "YA": "ya", "YI": "yi", "YU": "yu"}

# Blocks of alphabets and syllabaries: Greek, Cyrillic, Armenian, Hebrew, Georgian, Kana, Greek with accents.
_NAMED_RANGES = ((0x0370, 0x0590), (0x05D0, 0x05EB), (0x10A0, 0x1100), (0x1C90, 0x1CC0), (0x3041, 0x30FB), (0x1F00, 0x2000))
_LETTER_NAME = re.compile(r"(GREEK|CYRILLIC|ARMENIAN|HEBREW|GEORGIAN|HIRAGANA|KATAKANA) (CAPITAL |SMALL |)LETTER (?:.+ )?(\w+)")

# Unicode blocks whose letters are transliterated by decomposition: Latin-1
# Supplement, Latin Extended-A and B, IPA-free Latin Extended Additional.
_DECOMPOSED_RANGES = ((0x00A0, 0x0250), (0x1E00, 0x1F00))

# White space that the export files contain besides ASCII spaces: every
# Unicode space separator becomes a plain space before collapsing.
_SPACE_RANGES = ((0x00A0, 0x00A1), (0x1680, 0x1681), (0x2000, 0x200B), (0x2028, 0x202A),
                 (0x202F, 0x2030), (0x205F, 0x2060), (0x3000, 0x3001))

# ASCII white space: tab, newline, vertical tab, form feed, carriage return,
# the information separators 0x1C..0x1F, and space.
_WHITESPACE_RUN = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F ]+"


def letter_sound(char: str) -> str:
    """ASCII for a letter of another script: the consonants or the vowel that its Unicode name begins with.

    Syllables are written out.  Signs without a sound give an empty text.
    """
    found = _LETTER_NAME.fullmatch(unicodedata.name(char, "").split(" WITH ")[0])
    if not found or found[3] == "SIGN":
        return ""
    script, case, name = found.groups()
    if script.endswith("KANA") or script.endswith("GANA"):
        sound = name.lower()
    else:
        sound = script == "CYRILLIC" and CYRILLIC_SOUNDS.get(name) or re.match("[^AEIOU]+|.", name)[0].lower()
    return sound.capitalize() if case == "CAPITAL " else sound


@lru_cache(maxsize=1)
def transliteration() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """Return (from_chars, to_chars, expansions): characters that become one, and those that become several.

    Characters of ``from_chars`` beyond the length of ``to_chars`` are deleted
    by ``translate``; these are the combining marks.
    """
    one_to_one: dict[str, str] = {ch: text for ch, text in EXPANSIONS.items() if len(text) == 1}
    multi: dict[str, str] = {ch: text for ch, text in EXPANSIONS.items() if len(text) > 1}
    for lo, hi in _SPACE_RANGES:
        for cp in range(lo, hi):
            one_to_one[chr(cp)] = " "
    for lo, hi in _DECOMPOSED_RANGES:
        for cp in range(lo, hi):
            ch = chr(cp)
            if ch in one_to_one or ch in multi:
                continue
            base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
            if not base or not base.isascii() or not base.strip():
                continue
            if len(base) == 1:
                one_to_one[ch] = base
            else:
                multi[ch] = base
    marks = "".join(chr(cp) for cp in range(0x0300, 0x0370))
    src = "".join(one_to_one)
    dst = "".join(one_to_one[c] for c in src)
    return src + marks, dst, tuple(sorted(multi.items()))


def _unless_ascii(text: Column, change: Callable[[Column], Column]) -> Column:
    """``change`` applied to texts with other characters; the one-element array names the text, so it is computed once."""
    return F.get(F.transform(F.array(text), lambda t: F.when(F.octet_length(t) == F.length(t), t).otherwise(change(t))), 0)


@lru_cache(maxsize=1)
def romanization() -> dict[str, str]:
    """Letters of other scripts, and capitals that become several, with their ASCII text."""
    letters = {ch: letter_sound(ch) for lo, hi in _NAMED_RANGES for ch in map(chr, range(lo, hi))}
    return {ch: text for ch, text in letters.items() if text} | dict(transliteration()[2])


def to_ascii(col: Column) -> Column:
    """Transliterate to ASCII; characters with no ASCII form are dropped.

    One ``translate`` handles every Latin letter that becomes one character,
    after which most texts are done.  The small letters and signs that become
    several are replaced next; only texts with others still are taken apart to
    look those up.
    """
    src, dst, multi = transliteration()

    def look_up(text: Column) -> Column:
        # Written as one literal, which Spark turns into a map once.
        known = F.str_to_map(F.lit("\t".join(map("\n".join, romanization().items()))), F.lit("\t"), F.lit("\n"))
        chars = F.transform(F.split(text, ""), lambda c: F.when(c <= "\x7f", c).otherwise(F.coalesce(known[c], F.lit(""))))
        return F.array_join(chars, "")

    def expand(text: Column) -> Column:
        for ch, letters in multi:
            if ch == ch.lower():
                text = F.replace(text, F.lit(ch), F.lit(letters))
        return _unless_ascii(text, look_up)

    return _unless_ascii(F.translate(col, src, dst), expand)


def collapse_spaces(col: Column) -> Column:
    """Replace every run of white space by one space, then trim spaces."""
    return F.trim(F.regexp_replace(col, _WHITESPACE_RUN, " "))


def normalize_text(col: Column | str) -> Column:
    """Lower-case, transliterate to ASCII, collapse white space, trim; null gives ''.

    Lower-casing comes first, so transliteration can still emit capitals
    (the euro sign becomes ``EUR``).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(collapse_spaces(to_ascii(F.lower(c))), F.lit(""))


def fold_text(col: Column | str) -> Column:
    """Case- and accent-insensitive form for substring search: normalized, then lower-cased."""
    return F.lower(normalize_text(col))
