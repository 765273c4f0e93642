"""Detect personally identifiable information (PII) and credentials in text."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Common given names that are not also everyday words, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth
        Emily Emma Fatima Hannah Ingrid Isabel Jane Jennifer Jessica Julia Laura Linda Lucia Maria
        Marie Mary Monika Olivia Patricia Priya Sarah Sofia Susan""",
    (
        "latin",
        "male",
    ): """Ahmed Andreas Antonio Carlos Charles Daniel David Diego Francisco George
        Hans Jacques James Javier John Joseph Juan Klaus Lukas Manuel Michael Miguel Mohammed Paul
        Peter Pierre Rahul Richard Robert Stefan Thomas William""",
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}

# Maps each lowercase given name to all names of the same script and gender.
NAME_GROUP_BY_NAME = {
    name: group
    for group in (tuple(names.lower().split()) for names in GIVEN_NAMES.values())
    for name in group
}

# Honorifics in English, German, French and Spanish.
_TITLE_PATTERN = (
    "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Mlle|Señor|Señora|Sr|Sra"
)
_GIVEN_NAME_PATTERN = "|".join(
    name for names in GIVEN_NAMES.values() for name in names.split()
)
_CAPITAL = "[A-ZÀ-ÖØ-ÞČŁŠŽΆ-ΫЀ-Я]"
_SMALL = "[a-zß-öø-žά-ώа-џ]"
_NAME_PATTERN = rf"(?:O'|Ma?c)?{_CAPITAL}{_SMALL}+\b"
_PERSON_PATTERN = re.compile(
    rf"\b(?:(?:(?:{_TITLE_PATTERN})\.? )+|(?=(?:{_GIVEN_NAME_PATTERN}) {_NAME_PATTERN}))({_NAME_PATTERN}(?:[ -]{_NAME_PATTERN}){{0,2}})"
)

_SECRET_NAME_PATTERN = (
    "password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|secret[_-]?key"
)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"


class Mention(NamedTuple):
    """A text span that contains PII or a credential."""

    start: int
    end: int
    kind: str


@dataclass(frozen=True)
class Detector:
    """A regex prefilter paired with a function that extracts mentions.

    Attributes:
        trigger: An RE2 pattern that must match every text containing a mention. It is applied to
            whole batches, so only matching texts are scanned individually.
        find: Returns the mentions in a single text.
    """

    trigger: str
    find: Callable[[str], Iterable[Mention]]

    @classmethod
    def by_pattern(
        cls,
        kind: str,
        trigger: str,
        pattern: str,
        is_valid: Callable[[str], bool] = bool,
    ) -> Detector:
        """Build a detector that reports the last matched group of ``pattern``, or the whole match."""
        regex = re.compile(pattern)

        def find(text: str) -> Iterator[Mention]:
            for match in regex.finditer(text):
                if is_valid(match[match.lastindex or 0]):
                    yield Mention(*match.span(match.lastindex or 0), kind)

        return cls(trigger, find)


def luhn_checksum(number: str) -> int:
    """Return the Luhn checksum of the digits in ``number``; 0 means valid."""
    digits = [int(digit) for digit in reversed(number) if digit.isdecimal()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def iban_checksum(iban: str) -> int:
    """Return the ISO 13616 mod-97 checksum of ``iban``; 1 means valid."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _count_digits(value: str) -> int:
    return sum(map(str.isdecimal, value))


def _is_card_number(number: str) -> bool:
    """Check for a card number. Any 16 digits pass, since a mistyped number is still PII."""
    return _count_digits(number) == 16 or (
        number[0] in "3456" and luhn_checksum(number) == 0
    )


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return len(address) > 8 and _count_digits(address) > 0


def _find_person_names(text: str) -> Iterator[Mention]:
    """Yield every occurrence of a part of a name that has a title or a known first name."""
    name_parts = {
        part
        for match in _PERSON_PATTERN.finditer(text)
        for part in re.split("[ -]", match[1])
    }
    name_parts |= {part.upper() for part in name_parts}
    for word in re.finditer(r"(?:O')?\w+", text if name_parts else ""):
        if word[0] in name_parts:
            yield Mention(*word.span(), "name")


DETECTORS = (
    Detector.by_pattern(
        "secret",
        "PRIVATE KEY",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s+([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
    ),
    Detector.by_pattern(
        "secret",
        r"A[KS]IA|gh[opsur]_|xox[abps]-|[sr]k[-_]|AIza|Bearer ",
        r"\b(?:A[KS]IA(?=[A-Z0-9]{16})|gh[opsur]_|xox[abps]-|[sr]k_(?:live|test)_|sk-|AIza|Bearer )"
        r"([\w-]{16,}(?:\.[\w-]{8,})*)",
    ),
    Detector.by_pattern(
        "secret",
        rf"(?i)(?:{_SECRET_NAME_PATTERN})[\"']?[ \t]*[=:]",
        rf"(?i)(?:{_SECRET_NAME_PATTERN})[\"']?[ \t]*"
        r"(?:[=:][ \t]*[\"']([^\"'\n]{4,})[\"']|(?:=[ \t]*|:[ \t]*(?=\S{0,64}\d))([^\s\"',;]{6,}))",
    ),
    Detector.by_pattern(
        "email", "@", r"(?<![\w.%+-])[\w.%+-]+@(?:[\w-]+\.)+[^\W\d_]{2,}(?![^\W_])"
    ),
    Detector.by_pattern(
        "iban",
        r"[A-Z]{2}\d\d",
        r"(?a)\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b",
        lambda iban: iban_checksum(iban) == 1,
    ),
    Detector.by_pattern(
        "card",
        r"\d{4}[ -]?\d{4}",
        r"(?a)(?<![\w+])(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})\b",
        _is_card_number,
    ),
    Detector.by_pattern(
        "ssn", r"\d-\d\d-\d", r"(?a)(?<![\w-])\d{3}-\d\d-\d{4}\b(?!-\d)"
    ),
    Detector.by_pattern(
        "ipv4",
        r"\d\.\d+\.\d",
        rf"(?a)(?<!\w)(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.?\d)",
    ),
    Detector.by_pattern(
        "ipv6",
        r":[[:xdigit:]]*:",
        r"(?ai)(?<![\w:])[\da-f]{0,4}(?::[\da-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
    ),
    Detector.by_pattern(
        "phone",
        r"\+\d|\d{3}[ .-]\d{4}",
        r"(?a)(?<![\w+])(?:(?:\+1[ .-]?)?((?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})"
        r"|\+(?:[17]|\d{2,3}(?=[ .(-])|\d\d)[ .-]?((?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){5,11}))(?!\d)",
        lambda number: _count_digits(number) >= 7,
    ),
    Detector(
        rf"(?:{_TITLE_PATTERN}|{_GIVEN_NAME_PATTERN})\.? {_CAPITAL}", _find_person_names
    ),
)


def find_mentions(
    text: str, detectors: Iterable[Detector] = DETECTORS
) -> list[Mention]:
    """Return mentions in text order, resolving overlaps by earliest start, then longest span."""
    candidates = [mention for detector in detectors for mention in detector.find(text)]
    mentions: list[Mention] = []
    for mention in sorted(candidates, key=lambda m: (m.start, -m.end)):
        has_content = any(map(str.isalnum, text[mention.start : mention.end]))
        if has_content and (not mentions or mention.start >= mentions[-1].end):
            mentions.append(mention)
    return mentions
