"""PII kinds and their detection, normalization, surrogate generation and formatting rules."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fragledger.llm.pii.characters import (
    DIGIT,
    cased_like,
    seeded_index,
    iban_remainder,
    luhn_remainder,
    poured,
    randomize_characters,
    without_separators,
)
from fragledger.llm.pii.names import generate_name
from fragledger.llm.pii.streets import STREET_PATTERN, replace_street_address


class SurrogateRequest(NamedTuple):
    """An entity that needs a surrogate, with the keyed seed for the current attempt."""

    identity: Column
    gender: Column
    seed: Column
    attempt: Column


class PiiKind(NamedTuple):
    """Detection and replacement rules for one kind of PII.

    ``identity`` normalizes a mention to its entity key, ``invent`` generates the entity's surrogate
    and ``write`` formats that surrogate to match each mention.
    """

    pattern: str
    identity: Callable[[Column], Column]
    invent: Callable[[SurrogateRequest], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] | None = None


_FORMAT_PRESERVING_ATTEMPTS = 6
# Trailing digits of a phone number that are the same with or without the country code.
_SUBSCRIBER_DIGITS = 9

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9a-fA-F]{1,4}"
_SECRET_LABEL = r"""(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)["']? ?[:=] ?["']?"""
_KEY_PREFIX = "(?:AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-)"
_PHONE_PATTERNS = (
    rf"(?:\+?1[ .-])?(?:\({DIGIT}{{3}}\) ?|{DIGIT}{{3}}[.-]){DIGIT}{{3}}[ .-]{DIGIT}{{4}}",
    rf"\+1 ?{DIGIT}{{3}} ?{DIGIT}{{3}}[ -]?{DIGIT}{{4}}",
    rf"\+{DIGIT}(?:[ .()-]{{0,2}}{DIGIT}){{7,13}}",
    rf"0[1-9](?:[ .]{DIGIT}{{2}}){{4}}",
    rf"0[1-9]{DIGIT}{{1,3}}[ /-]{DIGIT}{{3,4}} ?{DIGIT}{{4}}",
)


def _randomize_identity(request: SurrogateRequest) -> Column:
    return randomize_characters(request.identity, request.seed)


def _generate_email(request: SurrogateRequest) -> Column:
    """Randomize all but the top-level domain, lengthening the address after repeated collisions."""
    pad_length = (request.attempt / _FORMAT_PRESERVING_ATTEMPTS).cast("int")
    padded = F.concat(F.repeat(F.lit("x"), pad_length), request.identity)
    body = randomize_characters(F.regexp_replace(padded, r"[^.]+$", ""), request.seed)
    return F.concat(body, F.substring_index(request.identity, ".", -1))


def _generate_card_number(request: SurrogateRequest) -> Column:
    """Generate a card number with the same leading network digit and a valid Luhn check digit."""
    number = request.identity
    middle = randomize_characters(
        F.substr(number, F.lit(2), F.length(number) - 2), request.seed
    )
    body = F.concat(F.left(number, F.lit(1)), middle)
    return F.concat(
        body, ((10 - luhn_remainder(F.concat(body, F.lit("0")))) % 10).cast("string")
    )


def _generate_iban(request: SurrogateRequest) -> Column:
    country = F.left(request.identity, F.lit(2))
    account = randomize_characters(F.substr(request.identity, F.lit(5)), request.seed)
    check_digits = 98 - iban_remainder(F.concat(country, F.lit("00"), account))
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _generate_ipv4(request: SurrogateRequest) -> Column:
    """Generate an IPv4 address with the same octet lengths, relaxed after repeated collisions."""

    def generate_octet(original: Column, index: Column) -> Column:
        min_value = F.get(F.lit([1, 10, 100]), F.length(original) - 1)
        same_length = min_value + seeded_index(
            request.seed, index, F.least(9 * min_value, F.lit(155))
        )
        allow_any_length = request.attempt >= _FORMAT_PRESERVING_ATTEMPTS
        return F.when(
            allow_any_length, seeded_index(request.seed, index, 256)
        ).otherwise(same_length)

    octets = F.transform(F.split(request.identity, r"\."), generate_octet)
    return F.array_join(octets.cast("ARRAY<STRING>"), ".")


def _generate_street_address(request: SurrogateRequest) -> Column:
    return replace_street_address(
        request.identity, F.initcap(generate_name(*request)), request.seed
    )


def _prefixed_secret_kind(prefix: str, value_pattern: str) -> PiiKind:
    """Build a ``PiiKind`` that randomizes a secret while preserving its prefix."""
    return PiiKind(
        prefix + value_pattern,
        lambda mention: F.regexp_replace(mention, f"^{prefix}", ""),
        _randomize_identity,
        lambda mention, secret: F.concat(
            F.regexp_extract(mention, f"^{prefix}", 0), secret
        ),
    )


NAME_KIND = "name"
# In order of precedence.
PII_KINDS = {
    "email": PiiKind(
        r"[\p{LC}\d][\p{LC}\d._%+-]{0,63}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
        F.lower,
        _generate_email,
        cased_like,
    ),
    "secret": _prefixed_secret_kind(
        _SECRET_LABEL,
        r"""(?=[^\s"',;]{0,40}\d)[\w!#$%&*+./=?@^~-]{5,}[\w!#$%&*+/=?@^~-]""",
    ),
    "access_key": _prefixed_secret_kind(
        _KEY_PREFIX, r"(?:[A-Z0-9]{16,}+|(?=[\w-]{0,40}\d)[\w-]{20,}+)"
    ),
    "iban": PiiKind(
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
        without_separators,
        _generate_iban,
        poured,
        lambda mention: iban_remainder(without_separators(mention)) == 1,
    ),
    "card": PiiKind(
        r"(?=\d)(?<!\d[.,])(?:\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}|[3-6]\d{12,18})",
        without_separators,
        _generate_card_number,
        poured,
        lambda mention: luhn_remainder(without_separators(mention)) == 0,
    ),
    "national_id": PiiKind(
        r"\d{3}-\d\d-\d{4}(?!-\d)", without_separators, _randomize_identity, poured
    ),
    "ipv4": PiiKind(
        rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
        F.lower,
        _generate_ipv4,
        cased_like,
    ),
    "ipv6": PiiKind(
        rf"{_HEXTET}:(?:(?:{_HEXTET}:){{6}}|(?:{_HEXTET}:){{1,5}}:(?:{_HEXTET}:){{0,4}}){_HEXTET}",
        F.lower,
        _randomize_identity,
        cased_like,
    ),
    "phone": PiiKind(
        rf"(?=[+(\p{{Nd}}])(?:{'|'.join(_PHONE_PATTERNS)})(?!\.\d)",
        lambda mention: F.right(without_separators(mention), F.lit(_SUBSCRIBER_DIGITS)),
        _randomize_identity,
        poured,
    ),
    "street": PiiKind(
        STREET_PATTERN,
        lambda mention: mention,
        _generate_street_address,
        lambda mention, address: address,
    ),
    NAME_KIND: PiiKind(
        r"\p{Lu}[\p{L}'’-]+",
        F.lower,
        lambda request: generate_name(*request),
        cased_like,
    ),
}


def classify_mention(mention: Column) -> Column:
    """Return the PII kind of a matched string, or null if it fails that kind's checksum."""
    cases = F
    for label, kind in PII_KINDS.items():
        validated_label = (
            F.when(kind.is_valid(mention), label) if kind.is_valid else label
        )
        cases = cases.when(mention.rlike(rf"^(?:{kind.pattern})\z"), validated_label)
    return cases


def dispatch_by_kind(build_expr: Callable[[PiiKind], Column]) -> Column:
    """Build a CASE expression that applies ``build_expr`` to the kind in the ``kind`` column."""
    cases = F
    for label, kind in PII_KINDS.items():
        cases = cases.when(F.col("kind") == label, build_expr(kind))
    return cases
