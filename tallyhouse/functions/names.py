"""Normalise personal names for matching, ignoring case, accents, punctuation and word order."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark has no Unicode normalisation, so accented Latin, Greek and Cyrillic letters are mapped with a lookup table.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0x00C0, 0x0500), *range(0x1E00, 0x2000)])
    if letter.islower() and unicodedata.normalize("NFD", letter) != letter
}
# Variants that Unicode doesn't decompose: stroked letters, dotless i and final sigma.
_BASE_LETTERS |= {"ø": "o", "ł": "l", "đ": "d", "ħ": "h", "ı": "i", "ς": "σ"}

_NICKNAME = r'(?<=\S )"[^"]*+"(?= \S)'


def name_words(name: Column) -> Column:
    """Tokenise a name into sorted, distinct, lowercase words, removing accents and quoted nicknames."""
    cleaned = F.regexp_replace(
        F.replace(F.lower(name), F.lit("ß"), F.lit("ss")), rf"\p{{Mn}}|{_NICKNAME}", ""
    )
    unaccented = F.translate(
        cleaned, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.sort_array(
        F.array_distinct(
            F.regexp_extract_all(unaccented, F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)
        )
    )


def typo_patterns(word: Column, offset: Column) -> Column:
    """Build patterns for a deletion, substitution or adjacent transposition after the first `offset` letters.

    Two distinct words share a pattern if and only if they differ by one such edit. Patterns that don't
    apply are null.
    """
    prefix = F.left(word, offset)
    first_char = F.substring(word, offset + 1, 1)
    second_char = F.substring(word, offset + 2, 1)
    transposition_key = F.concat(
        F.lit("~"),
        F.least(first_char, second_char),
        F.greatest(first_char, second_char),
    )
    return F.array(
        F.concat(prefix, F.lit("?"), F.substr(word, offset + 1)),
        F.when(
            first_char != "", F.concat(prefix, F.lit("?"), F.substr(word, offset + 2))
        ),
        F.when(
            second_char != "",
            F.concat(prefix, transposition_key, F.substr(word, offset + 3)),
        ),
    )
