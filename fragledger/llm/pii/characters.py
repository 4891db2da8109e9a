"""Character-level column expressions for randomizing, formatting and validating identifiers."""

import hashlib
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacement characters come from the original's alphabet, which preserves script and case.
_DIGITS = (
    string.digits,
    "٠١٢٣٤٥٦٧٨٩",
    "۰۱۲۳۴۵۶۷۸۹",
    "०१२३४५६७८९",
    "０１２３４５６７８９",
)
_LETTERS = (
    string.ascii_lowercase,
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
)
_ALPHABETS = (*_DIGITS, *_LETTERS, *(letters.upper() for letters in _LETTERS))
_HEX_ALPHABETS = (string.digits, "abcdef", "ABCDEF")

DIGIT = "[" + "".join(f"{digits[0]}-{digits[-1]}" for digits in _DIGITS) + "]"
_SEPARATOR = r"[^\p{L}\p{Nd}]"


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of ``message``."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, digest), 256)


def seeded_index(seed: Column, salt: Column | int, size: Column | int) -> Column:
    """Hash ``seed`` and ``salt`` to a deterministic index in ``[0, size)``."""
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(size)).cast("int")


def seeded_choice(options: Sequence[str], seed: Column, salt: Column | int) -> Column:
    """Deterministically pick one of ``options``, which must not contain spaces."""
    return F.get(word_array(options), seeded_index(seed, salt, len(options)))


def word_array(words: Sequence[str]) -> Column:
    """Build a constant array column from ``words``, which must not contain spaces."""
    return F.split(F.lit(" ".join(words)), " ")


def randomize_characters(value: Column, seed: Column) -> Column:
    """Randomize each letter and digit within its own alphabet. Hex values remain valid hex."""
    is_hex = value.rlike("^(?=.*[0-9])[0-9a-fA-F:]+$")
    alphabets = F.when(is_hex, word_array(_HEX_ALPHABETS)).otherwise(
        word_array(_ALPHABETS)
    )

    def randomize_char(char: Column, index: Column) -> Column:
        matching_alphabet = F.get(
            F.filter(alphabets, lambda alphabet: alphabet.contains(char)), 0
        )
        alphabet = F.coalesce(
            matching_alphabet, F.when(char.rlike(r"\p{L}"), F.lit(_LETTERS[0])), char
        )
        return F.substr(
            alphabet, seeded_index(seed, index, F.length(alphabet)) + 1, F.lit(1)
        )

    return F.array_join(F.transform(_characters(value), randomize_char), "")


def without_separators(value: Column) -> Column:
    """Remove all characters except letters and digits."""
    return F.regexp_replace(value, _SEPARATOR, "")


def poured(mention: Column, content: Column) -> Column:
    """Replace the mention's trailing letters and digits with ``content``, preserving separators."""

    def replace_char(char: Column, index: Column) -> Column:
        remaining = F.length(without_separators(F.substr(mention, index + 1)))
        keep_original = char.rlike(_SEPARATOR) | (remaining > F.length(content))
        return F.when(keep_original, char).otherwise(
            F.substr(content, -remaining, F.lit(1))
        )

    return F.array_join(F.transform(_characters(mention), replace_char), "")


def cased_like(mention: Column, content: Column) -> Column:
    """Apply the mention's capitalization to lowercase ``content``."""

    def match_case(char: Column, index: Column) -> Column:
        original_char = F.substr(
            mention, F.least(index + 1, F.length(mention)), F.lit(1)
        )
        return F.when(original_char.rlike(r"\p{Lu}"), F.upper(char)).otherwise(char)

    return F.array_join(F.transform(_characters(content), match_case), "")


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn checksum, which is 0 when the final check digit is valid."""

    def weight_digit(char: Column, index: Column) -> Column:
        value = (F.ascii(char) - ord("0")) * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    weighted_digits = F.transform(_characters(F.reverse(digits)), weight_digit)
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: (acc + x) % 10)


def iban_remainder(iban: Column) -> Column:
    """Compute the IBAN mod-97 checksum, which is 1 when the check digits are valid."""

    def update_remainder(acc: Column, char: Column) -> Column:
        as_letter = acc * 100 + F.ascii(char) - ord("A") + 10
        return (
            F.when(char >= "A", as_letter).otherwise(
                acc * 10 + F.ascii(char) - ord("0")
            )
            % 97
        )

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(_characters(rotated), F.lit(0), update_remainder)


def _characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("(?s)."), 0)
