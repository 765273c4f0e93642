"""Keyed, format-preserving pseudonymization.

A value is encoded as a mixed-radix integer, with each position holding one symbol from its
alphabet. A Feistel network (Black and Rogaway 2002) orders all integers of that format into a
single key-dependent cycle, and each value maps to the next one in the cycle. The mapping therefore
preserves the format, has no fixed points and is collision-free.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
import unicodedata
from collections.abc import Sequence

from fleetprint.llm.personal_data import (
    NAME_GROUP_BY_NAME,
    iban_checksum,
    luhn_checksum,
)

# Substitution alphabets for codes, split so that hexadecimal values stay hexadecimal.
_CODE_ALPHABETS = (string.digits, "abcdef", "ghijklmnopqrstuvwxyz")

# Substitution alphabets for names: vowels and consonants by script, to keep names pronounceable.
_NAME_ALPHABETS = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)

# Suffixes that mark the gender of Slavic and Greek surnames.
_GENDER_SUFFIX_PATTERN = re.compile(
    r"(?<=...)(?:[ое]ва?|ина?|ск(?:ий|ая)|[oe]va?|sk[ia]|[οηα]ς|ου)$"
)

_FEISTEL_STEPS = 8
_SYMBOLS_PER_CHUNK = 64


def pseudonymize(key: bytes, kind: str, value: str) -> str:
    """Pseudonymize ``value``. Case and separators are preserved and do not affect the mapping."""
    if kind == "name":
        return _pseudonymize_name(key, value)
    if kind == "email":
        user, domain = value.rsplit("@", 1)
        host, tld = domain.rsplit(".", 1)
        user, host = (
            _pseudonymize_characters(key, part, _NAME_ALPHABETS)
            for part in (user, host)
        )
        return f"{user}@{host}.{tld}"
    if kind == "ipv4":
        return _pseudonymize_ip_address(key, value)
    if kind == "card":
        payload = value[0] + _pseudonymize_characters(key, value[1:-1])
        return payload + str((luhn_checksum(value) - luhn_checksum(payload + "0")) % 10)
    if kind == "iban":
        country = value[:2]
        account = _pseudonymize_characters(key, value[4:])
        return f"{country}{98 - iban_checksum(f'{country}00{account}'):02}{account}"
    return _pseudonymize_characters(key, value)


def _pseudonymize_name(key: bytes, name: str) -> str:
    if name_group := NAME_GROUP_BY_NAME.get(name.lower()):
        (pseudonym,) = _pseudonymize_symbols(key, [name.lower()], [name_group])
        return pseudonym.upper() if name.isupper() else pseudonym.capitalize()
    suffix_match = _GENDER_SUFFIX_PATTERN.search(name.lower())
    stem_end = suffix_match.start() if suffix_match else len(name)
    return (
        _pseudonymize_characters(key, name[:stem_end], _NAME_ALPHABETS)
        + name[stem_end:]
    )


def _pseudonymize_ip_address(key: bytes, address: str) -> str:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = address.split(".")
    numbers = [int(octet) for octet in octets]
    octet_ranges = [
        (range(10), range(10, 100), range(100, 256))[len(str(n)) - 1] for n in numbers
    ]
    replacements = _pseudonymize_symbols(key, numbers, octet_ranges)
    return ".".join(
        f"{n:0{len(octet)}}" for n, octet in zip(replacements, octets, strict=True)
    )


def _pseudonymize_characters(
    key: bytes, value: str, alphabets: Sequence[str] = _CODE_ALPHABETS
) -> str:
    """Replace each letter and digit with one from the same alphabet, preserving case."""
    characters = list(value)
    positions = [k for k, character in enumerate(value) if character.isalnum()]
    for start in range(0, len(positions), _SYMBOLS_PER_CHUNK):
        chunk = positions[start : start + _SYMBOLS_PER_CHUNK]
        symbols = [value[k].lower()[0] for k in chunk]
        replacements = _pseudonymize_symbols(
            key, symbols, [_get_alphabet(symbol, alphabets) for symbol in symbols]
        )
        for k, replacement in zip(chunk, replacements, strict=True):
            characters[k] = (
                replacement.upper()[0] if value[k].isupper() else replacement
            )
    return "".join(characters)


def _get_alphabet(symbol: str, alphabets: Sequence[str]) -> str:
    """Return the symbol's alphabet, or else nearby code points of the same script and category."""
    for alphabet in alphabets:
        if symbol in alphabet:
            return alphabet

    def classify(character: str) -> tuple[str, str]:
        return (
            unicodedata.category(character),
            unicodedata.name(character, "").split(" ")[0],
        )

    start = ord(symbol) - ord(symbol) % 32
    return "".join(
        c for c in map(chr, range(start, start + 32)) if classify(c) == classify(symbol)
    )


def _pseudonymize_symbols(
    key: bytes, symbols: Sequence, alphabets: Sequence[Sequence]
) -> list:
    domain_size = math.prod(map(len, alphabets))
    number = 0
    for symbol, alphabet in zip(symbols, alphabets, strict=True):
        number = number * len(alphabet) + alphabet.index(symbol)

    rounds = range(_FEISTEL_STEPS)
    cycle_index = _feistel_permute(key, number, domain_size, rounds)
    number = _feistel_permute(
        key, (cycle_index + 1) % domain_size, domain_size, rounds[::-1]
    )

    replacements = []
    for alphabet in reversed(alphabets):
        number, digit = divmod(number, len(alphabet))
        replacements.append(alphabet[digit])
    return replacements[::-1]


def _feistel_permute(key: bytes, number: int, domain_size: int, rounds: range) -> int:
    """Apply a keyed permutation of ``range(domain_size)``. Reversing ``rounds`` inverts it."""
    half_bits = (domain_size.bit_length() + 1) // 2
    while True:
        halves = list(divmod(number, 1 << half_bits))
        for round_index in rounds:
            digest = hashlib.shake_256(
                key + f"{domain_size}:{round_index}:{halves[round_index % 2]}".encode()
            )
            halves[1 - round_index % 2] ^= int.from_bytes(
                digest.digest(half_bits // 8 + 1)
            ) % (1 << half_bits)
        number = (halves[0] << half_bits) | halves[1]
        if number < domain_size:
            return number
