"""Format-preserving surrogates for entities, derived from a secret key.

Characters are randomized within their class: digits, hexadecimal letters, or the vowels or consonants of their
script. Addresses stay valid, check digits stay valid or invalid as in the original, family names keep their
gendered suffix, and given names map to another name of the same script and gender.
"""

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    contains,
    conv,
    element_at,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_substr,
    reverse,
    right,
    sha2,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from creaseline.llm.columns import let, total
from creaseline.llm.entities import FAMILY_NAME, GIVEN_NAMES

_DIGITS, _HEX_LETTERS = "0123456789", "abcdef"

# Maps each lowercase character class to its replacement alphabet. The first matching class is used.
_CHARACTER_CLASSES = {
    r"\p{N}": _DIGITS,
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    r"\p{IsArabic}": "ابتجحدرسعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסעפצקרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴徐孙马朱胡郭何林高罗",
    r"\p{L}": "bcdfghklmnprstvwz",
}

# Gendered suffixes of Slavic and Greek family names.
_GENDERED_ENDING = (
    r"(?<=..)(?:ова?|ева?|ина?|ский|ская|ova?|eva?|ski|ska|ος|ου|ης|ας|η|α)\z"
)

# After this many collisions, the format's value space is considered exhausted and extra digits are appended.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 12


def generate_surrogate(
    kind: Column, value: Column, key: str, attempt: Column
) -> Column:
    """Generate a candidate surrogate deterministically from the key, the entity and the attempt number."""
    secret = lit(hashlib.sha256(key.encode()).hexdigest())

    def generate_from_seed(seed: Column) -> Column:
        suffix_pattern = (
            when(kind == "email", r"\.[^.]*\z")
            .when(kind == FAMILY_NAME, _GENDERED_ENDING)
            .otherwise(r"\z")
        )
        randomized = _randomize_characters(
            value,
            length(coalesce(regexp_substr(value, suffix_pattern), lit(""))),
            kind,
            seed,
        )
        candidate = (
            when(kind == "ip_address", _randomize_octets(value, seed))
            .when(
                kind == "card",
                let(randomized, lambda digits: _with_luhn_check_digit(digits, value)),
            )
            .when(
                kind == "iban",
                let(
                    randomized, lambda account: _with_iban_check_digits(account, value)
                ),
            )
            .otherwise(randomized)
        )
        extra_digits = pmod(xxhash64(seed), lit(10**18)).cast("string")
        return concat(
            candidate,
            right(extra_digits, 3 * (attempt - _MAX_FORMAT_PRESERVING_ATTEMPTS + 1)),
        )

    return let(
        sha2(concat_ws("/", secret, kind, attempt.cast("string"), value), 256),
        generate_from_seed,
    )


def given_name_surrogate(value: Column, key: str) -> Column:
    """Map a given name to its successor in a keyed cyclic permutation of names with the same script and gender.

    The mapping is one-to-one, and no name maps to itself.
    """
    entries = []
    for names in GIVEN_NAMES.values():
        permuted = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        entries += (
            f"{name}:{successor}"
            for name, successor in zip(permuted, permuted[1:] + permuted[:1])
        )
    return str_to_map(lit(",".join(entries)))[value]


def apply_mention_format(mention: Column, surrogate: Column) -> Column:
    """Apply a parsed mention's prefix, separators and capitalization to the surrogate."""

    def match_case(character: Column, replacement: Column) -> Column:
        return when(character != lower(character), upper(replacement)).otherwise(
            replacement
        )

    def append_character(acc: Column, character: Column) -> Column:
        cased = match_case(character, left(acc.rest, lit(1)))
        is_separator = contains(mention.separators, character)
        return struct(
            concat(acc.done, when(is_separator, character).otherwise(cased)).alias(
                "done"
            ),
            when(is_separator, acc.rest)
            .otherwise(substr(acc.rest, lit(2)))
            .alias("rest"),
        )

    initial = struct(mention.lead.alias("done"), surrogate.alias("rest"))
    with_separators = aggregate(
        _split_characters(mention.body),
        initial,
        append_character,
        lambda acc: concat(acc.done, acc.rest),
    )

    # The aggregate above copies the string at every step. Credentials can be arbitrarily long but have no
    # separators, so they use zip_with instead.
    case_matched = array_join(
        zip_with(
            _split_characters(mention.body), _split_characters(surrogate), match_case
        ),
        "",
    )
    return when(mention.separators == "", concat(mention.lead, case_matched)).otherwise(
        with_separators
    )


def _split_characters(text: Column) -> Column:
    return split(text, "")


def _seeded_index(seed: Column, position: Column, n_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), n_choices).cast("int")


def _randomize_characters(
    value: Column, suffix_length: Column, kind: Column, seed: Column
) -> Column:
    is_hex = (kind == "secret") & value.rlike(r"\A\p{XDigit}+\z")

    def randomize(spec: Column) -> Column:
        def replace_character(character: Column, position: Column) -> Column:
            class_alphabets = [
                when(character.rlike(pattern), alphabet)
                for pattern, alphabet in _CHARACTER_CLASSES.items()
            ]
            hex_alphabet = when(
                spec.is_hex & contains(lit(_HEX_LETTERS), character), _HEX_LETTERS
            )
            alphabet = coalesce(
                when(position >= spec.stop, character),
                hex_alphabet,
                *class_alphabets,
                character,
            )
            return let(
                alphabet,
                lambda chars: substr(
                    chars, _seeded_index(seed, position, length(chars)) + 1, lit(1)
                ),
            )

        return array_join(transform(_split_characters(value), replace_character), "")

    return let(
        struct(is_hex.alias("is_hex"), (length(value) - suffix_length).alias("stop")),
        randomize,
    )


def _randomize_octets(address: Column, seed: Column) -> Column:
    def replace_octet(octet: Column, position: Column) -> Column:
        min_value, n_choices = (
            element_at(lit(lookup), length(octet))
            for lookup in ([1, 10, 100], [9, 90, 155])
        )
        return min_value + _seeded_index(seed, position, n_choices)

    return array_join(
        transform(split(address, r"\."), replace_octet).cast("array<string>"), "."
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .otherwise(translate(digit, _DIGITS, "0246813579"))
            .cast("int")
        )

    return total(transform(_split_characters(reverse(digits)), weight_digit))


def _with_luhn_check_digit(digits: Column, original: Column) -> Column:
    """Set the last digit so that the Luhn sum matches the original's modulo 10."""
    payload = left(digits, length(digits) - 1)
    check_digit = pmod(
        _luhn_sum(original) - _luhn_sum(concat(payload, lit("0"))), lit(10)
    )
    return concat(payload, check_digit.cast("string"))


def _with_iban_check_digits(account: Column, original: Column) -> Column:
    """Set the two leading check digits so that the IBAN has the same remainder modulo 97 as the original."""

    def update_remainder(acc: Column, character: Column) -> Column:
        char_value = conv(character, 36, 10).cast("int")
        return (acc * when(char_value < 10, 10).otherwise(100) + char_value) % 97

    def mod97(text: Column) -> Column:
        return aggregate(
            _split_characters(substr(text, lit(3))), lit(0), update_remainder
        )

    # The IBAN checksum appends the country code and check digits to the account number as six more decimal digits.
    check_value = (
        left(original, lit(2)).cast("int") + (mod97(original) - mod97(account)) * 10**6
    )
    return concat(
        lpad((pmod(check_value - 2, lit(97)) + 2).cast("string"), 2, "0"),
        substr(account, lit(3)),
    )
