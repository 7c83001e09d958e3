"""Person name normalisation."""

import re
import unicodedata
from functools import cache

from creaseline.functions.expressions import string_literal

# The Angstrom sign is the highest code point whose canonical decomposition contains a Latin letter.
_MAX_LETTER_CODE_POINT = 0x212B


def normalize_name(name: str) -> str:
    """Decompose (NFD) and lowercase a name, removing all characters outside a-z.

    Spark has no Unicode normalisation function. No character decomposes to more than one a-z letter,
    so ``translate`` is equivalent and keeps the work in the JVM.
    """
    char_map = base_letters()
    translated = f"translate({name}, {string_literal(''.join(char_map))}, {string_literal(''.join(char_map.values()))})"
    return f"regexp_replace({translated}, '[^a-z]', '')"


@cache
def base_letters() -> dict[str, str]:
    """Map each character that has an a-z base letter to that letter, such as E-acute to ``e``."""
    char_map = {
        character: re.sub("[^a-z]", "", unicodedata.normalize("NFD", character).lower())
        for character in map(chr, range(_MAX_LETTER_CODE_POINT + 1))
    }
    return {character: letter for character, letter in char_map.items() if letter}
