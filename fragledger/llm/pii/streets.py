"""Detect and replace street names and house numbers in English, French, Spanish and German."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fragledger.llm.pii.characters import seeded_index
from fragledger.llm.pii.names import NAME_WORD


class _AddressFormat(NamedTuple):
    """Regex patterns for a street name and the text before and after it."""

    before: str
    name: str
    after: str


_STREET_NAME_PATTERN = rf"{NAME_WORD}(?: {NAME_WORD}){{0,2}}"
_LEADING_NUMBER = r"[1-9]\d{0,4},? "
# Longer numbers are not matched because they may be the start of another kind of numeric PII.
_TRAILING_NUMBER = r",? [1-9]\d{0,2}(?![.-]\d)"
_ADDRESS_FORMATS = (
    _AddressFormat(
        _LEADING_NUMBER, _STREET_NAME_PATTERN, " (?:Street|Avenue|Road|Lane|Boulevard)"
    ),
    _AddressFormat(
        _LEADING_NUMBER + "(?:rue|avenue|boulevard) (?:de la |des? |du )?",
        _STREET_NAME_PATTERN,
        "",
    ),
    _AddressFormat(
        "(?:Calle|Avenida|Paseo) (?:de la |del? )?",
        _STREET_NAME_PATTERN,
        _TRAILING_NUMBER,
    ),
    _AddressFormat(
        "", r"\p{Lu}\p{Ll}{2,30}?", "(?:straße|strasse|gasse|allee)" + _TRAILING_NUMBER
    ),
)

STREET_PATTERN = r"(?=[1-9\p{Lu}])(?:" + "|".join(map("".join, _ADDRESS_FORMATS)) + ")"


def replace_street_address(
    address: Column, street_name: Column, seed: Column
) -> Column:
    """Replace the street name and house number, preserving the format and digit count."""
    min_number = F.pow(10, F.length(F.regexp_extract(address, r"\d+", 0)) - 1).cast(
        "int"
    )
    house_number = (
        min_number + seeded_index(seed, -2, F.greatest(9 * min_number, F.lit(9)))
    ).cast("string")
    new_address = F
    for fmt in _ADDRESS_FORMATS:
        pattern = rf"^({fmt.before}){fmt.name}({fmt.after})\z"
        replacement = F.concat(F.lit("$1"), street_name, F.lit("$2"))
        new_address = new_address.when(
            address.rlike(pattern), F.regexp_replace(address, pattern, replacement)
        )
    return F.regexp_replace(new_address, r"\d+", house_number)
