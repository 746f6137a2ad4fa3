"""Detect PII in text and generate format-preserving surrogate values."""

import hashlib
import hmac
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import regex

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amelia Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Ingrid
        Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria Marie Mary Monika Olivia Patricia
        Sarah Sophie Susan""",
    (
        "latin",
        "male",
    ): """Andrew Antonio Carlos Charles Daniel David Diego François George Hans Henry Jacques James
        Javier John José Joseph Juan Klaus Luis Matthew Michael Miguel Pablo Paul Peter Pierre Richard Robert Stefan
        Thomas William""",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)

# Gender-specific surname suffixes, longest first.
GENDERED_ENDINGS = "ская ский ова ева ина ová ska ski ов ев ин ος ου ης".split()

# Replacement vowels and consonants for each script.
ALPHABETS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz"),
    "CYRILLIC": ("аеиоуыэюя", "бвгдзклмнпрстфхч"),
    "GREEK": ("αεηιουω", "βγδζθκλμνξπρτφχ"),
}

_NAME_POOLS = [names.split() for names in GIVEN_NAMES.values()]
_POOL_BY_NAME = {name.lower(): pool for pool in _NAME_POOLS for name in pool}
_GIVEN = "|".join(name for pool in _NAME_POOLS for name in pool)
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_SURNAME = r"(?P<surname>\p{Lu}[\p{Ll}\p{M}]++(?:-?\p{Lu}[\p{Ll}\p{M}]++)?)"
_FULL_NAME = rf"(?:{_TITLE}){{0,3}}+(?P<given_name>{_GIVEN})\b(?: {_SURNAME})?"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

# For overlapping matches, the kind listed first takes precedence. A pattern runs only if its prefilter matches.
_PATTERNS = [
    (regex.compile(prefilter), regex.compile(pattern))
    for prefilter, pattern in (
        ("@", r"(?<![\w.%+-])(?P<email>[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,})"),
        (
            "[0-9]",
            r"(?<![\w+])(?:"
            r"(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)"
            r"|(?P<card>[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}|[0-9]{13,19})"
            r"|(?P<national_id>[0-9]{3}-[0-9]{2}-[0-9]{4})"
            rf"|(?<![0-9]\.)(?P<ip_address>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.[0-9])"
            r"|(?:\+1[ .-]?)?(?P<phone>(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})"
            r"|\+(?:[17]|[0-9]{3}(?=[ .-])|[0-9]{2})[ .-]?(?P<phone>\(?[0-9](?:\)?[ .-]?[0-9]){6,11})"
            r")(?!\w)",
        ),
        (
            r"\p{Lu}",
            rf"\b(?=\p{{Lu}})(?:{_FULL_NAME}|(?:{_TITLE}){{1,3}}+{_SURNAME})\b",
        ),
    )
]
_BARE_SURNAME = regex.compile(rf"\b{_SURNAME}\b")

# Matches every text with detectable PII and is cheap to evaluate with a linear-time regex engine.
PII_PREFILTER_PATTERN = rf"@|[0-9][0-9 .)-][0-9 .-]|{_GIVEN}|{_TITLE}"


class Mention(NamedTuple):
    """A PII span. ``value`` is the entity's normalized form: names and emails lowercased, numbers without separators."""

    start: int
    end: int
    kind: str
    value: str


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to ``digits``."""
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits)))
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(iban: str) -> str:
    """Compute the two check digits that follow an IBAN's country code."""
    return f"{98 - int(''.join(str(int(character, 36)) for character in iban[4:] + iban[:2] + '00')) % 97:02d}"


def _normalize_value(kind: str, written: str) -> str | None:
    if kind in ("email", "given_name", "surname"):
        return written.lower()
    if kind == "ip_address":
        return ".".join(str(int(octet)) for octet in written.split("."))
    value = "".join(filter(str.isalnum, written))
    if (
        kind == "card"
        and len(value) != 16
        and luhn_check_digit(value[:-1]) != value[-1]
    ):
        return None
    return None if kind == "iban" and iban_check_digits(value) != value[2:4] else value


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping PII mentions in a text, sorted by position.

    A surname is detected after a title or a known given name, then matched throughout the rest of the text.
    Sixteen-digit numbers count as cards even if they fail the Luhn check; other lengths must pass it.
    """
    mentions, covered = [], bytearray(len(text))

    def add_mention(match: regex.Match, kind: str) -> None:
        (start, end), value = match.span(kind), _normalize_value(kind, match[kind])
        if value and 1 not in covered[start:end]:
            covered[start:end] = b"\1" * (end - start)
            mentions.append(Mention(start, end, kind, value))

    for prefilter, pattern in _PATTERNS:
        for match in pattern.finditer(text) if prefilter.search(text) else ():
            for kind in filter(match.group, pattern.groupindex):
                add_mention(match, kind)
    if surnames := {mention.value for mention in mentions if mention.kind == "surname"}:
        for match in _BARE_SURNAME.finditer(text):
            if match[0].lower() in surnames:
                add_mention(match, "surname")
    return sorted(mentions)


def _keyed_random_stream(key: bytes, *context: object) -> Iterator[int]:
    """Yield an infinite stream of 32-bit integers that are indistinguishable from random without the key."""
    block = repr(context).encode()
    while True:
        block = hmac.digest(key, block, hashlib.sha512)
        yield from (
            int.from_bytes(block[offset : offset + 4])
            for offset in range(0, len(block), 4)
        )


def _substitute_character(character: str, random_value: int) -> str:
    """Replace a digit with a digit and a letter with a similar one from its script. Preserve non-alphanumerics."""
    if character in "0123456789":
        return str(random_value % 10)
    if not character.isalnum():
        return character
    script = unicodedata.name(character, "").partition(" ")[0]
    if script in ALPHABETS:
        vowels, consonants = ALPHABETS[script]
        choices = (
            vowels
            if unicodedata.normalize("NFD", character)[0] in vowels
            else consonants
        )
    else:
        nearby_chars = map(
            chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1)
        )
        choices = [
            other
            for other in nearby_chars
            if unicodedata.category(other) == unicodedata.category(character)
        ]
    return choices[random_value % len(choices)]


def _scramble(value: str, rng: Iterator[int]) -> str:
    return "".join(map(_substitute_character, value, rng))


def generate_surrogate(kind: str, value: str, attempt: int, key: bytes) -> str:
    """Generate a keyed, format-preserving surrogate. Results vary by ``attempt`` and grow longer from attempt 8.

    Given names are rotated within a keyed permutation of their pool, which preserves gender and script and avoids
    collisions. Surnames keep their script, vowel/consonant pattern and gendered suffix. Emails that share a domain
    share a surrogate domain. Cards keep their network digit, IBANs keep their country code, and both get valid
    check digits.
    """
    rng = _keyed_random_stream(key, kind, value, attempt)
    padding = max(0, attempt - 7)
    if kind == "given_name":
        shuffled = sorted(
            (name.lower() for name in _POOL_BY_NAME[value]),
            key=lambda name: next(_keyed_random_stream(key, kind, name)),
        )
        return shuffled[shuffled.index(value) - 1]
    if kind == "surname":
        ending = next(
            (ending for ending in GENDERED_ENDINGS if value[2:].endswith(ending)), ""
        )
        return _scramble(value[:2] * padding + value.removesuffix(ending), rng) + ending
    if kind == "email":
        local_part, _, domain = value.partition("@")
        host, _, tld = domain.rpartition(".")
        return f"{_scramble(local_part + '0' * padding, rng)}@{_scramble(host, _keyed_random_stream(key, 'domain', host))}.{tld}"
    if kind == "ip_address":
        ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
        choices = [
            range(256) if padding else ranges_by_width[len(octet)]
            for octet in value.split(".")
        ]
        return ".".join(str(octets[next(rng) % len(octets)]) for octets in choices)
    if kind == "card":
        digits = value[0] + _scramble(value[1:-1] + "0" * padding, rng)
        return digits + luhn_check_digit(digits)
    if kind == "iban":
        account = _scramble(value[4:].lower() + "0" * padding, rng).upper()
        return value[:2] + iban_check_digits(value[:4] + account) + account
    return str(2 + next(rng) % 7) + _scramble(value[1:] + "0" * padding, rng)


def write_like(kind: str, surrogate: str, written: str) -> str:
    """Format ``surrogate`` with the casing and separators of the original mention."""
    if kind == "ip_address":
        return surrogate
    if kind == "given_name":
        return surrogate.capitalize()
    if kind in ("email", "surname"):
        template = written.ljust(len(surrogate))
        return "".join(
            new.upper() if old.isupper() else new
            for new, old in zip(surrogate, template)
        )
    characters = iter(surrogate)
    return "".join(
        [*(next(characters) if old.isalnum() else old for old in written), *characters]
    )
