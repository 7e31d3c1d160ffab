"""Generate keyed, format-preserving surrogates for personal data.

An *entity* is a kind and a canonical value, written "kind:value" and shared by all its mentions.
Its surrogate is another entity, derived from a keyed hash and then formatted to match each mention.
"""

import hashlib
import hmac
import string
import unicodedata
from collections.abc import Sequence
from ipaddress import IPv6Address

from clickodds.llm.entities import iban_remainder
from clickodds.llm.names import GENDERED_ENDINGS, GIVEN_NAMES

# Each character is replaced by one from the same group, which keeps words pronounceable.
CHARACTER_GROUPS = (
    string.digits,
    "aeiou",
    "bcdfghjklmnprstvwz",
    "аеиоуя",
    "бвгдзклмнпрстф",
    "αεηιοω",
    "βγδκλμνπρστφ",
)

# A surrogate grows by one character after this many collisions, so the search always terminates.
ATTEMPTS_PER_LENGTH = 4


class KeyedRandom:
    """A deterministic HMAC-based generator, seeded by a subject and unpredictable without the key."""

    def __init__(self, key: bytes, subject: str):
        self._key = key
        self._subject = subject
        self._throws = 0

    def choose[T](self, options: Sequence[T]) -> T:
        self._throws += 1
        digest = hmac.digest(
            self._key, f"{self._throws}:{self._subject}".encode(), hashlib.sha256
        )
        return options[int.from_bytes(digest) % len(options)]

    def disguise(self, text: str) -> str:
        return "".join(
            self.choose(_get_substitute_characters(character)) for character in text
        )


def normalize_entity(kind: str, mention: str) -> str:
    """Return a mention's canonical entity, normalizing case, number punctuation and gendered endings."""
    match kind:
        case "card" | "ssn":
            value = _extract_digits(mention)
        case "phone":
            is_national = (
                not mention.startswith("+") and len(_extract_digits(mention)) == 10
            )
            value = "1" * is_national + _extract_digits(mention)
        case "ipv4":
            value = ".".join(str(int(octet)) for octet in mention.split("."))
        case "ipv6":
            groups = IPv6Address(mention).exploded.split(":")
            value = ":".join(f"{int(group, 16):x}" for group in groups)
        case "iban":
            value = mention.replace(" ", "").lower()
        case "given_name":
            value = mention
        case "family_name":
            value = mention.lower().removesuffix(_get_gendered_ending(mention))
        case _:
            value = mention.lower()
    return f"{kind}:{value}"


def generate_surrogate(key: bytes, entity: str, attempt: int) -> str:
    """Generate the candidate surrogate for an entity after `attempt` collisions."""
    kind, _, value = entity.partition(":")
    rng = KeyedRandom(key, f"{attempt}:{entity}")
    pad_length = attempt // ATTEMPTS_PER_LENGTH
    match kind:
        case "given_name":
            surrogate = _next_given_name(key, value)
        case "family_name":
            surrogate = rng.disguise(value + ("an" * pad_length)[:pad_length])
        case "email":
            # Addresses with the same domain get the same surrogate domain.
            local_part, _, domain = value.partition("@")
            host, _, tld = domain.rpartition(".")
            new_host = KeyedRandom(key, f"domain:{domain}").disguise(host)
            surrogate = (
                f"{rng.disguise(local_part + '0' * pad_length)}@{new_host}.{tld}"
            )
        case "phone":
            country_code = value[: 1 if value[0] in "17" else 2]
            surrogate = country_code + rng.disguise(
                value[len(country_code) :] + "0" * pad_length
            )
        case "card":
            # Preserve the card network digit and whether the Luhn checksum is valid.
            payload = value[0] + rng.disguise(value[1:-1] + "0" * pad_length)
            surrogate = payload + str((luhn_sum(value) - luhn_sum(payload + "0")) % 10)
        case "iban":
            country_code = value[:2]
            account = rng.disguise(value[4:] + "0" * pad_length)
            surrogate = f"{country_code}{98 - iban_remainder(f'{country_code}00{account}'):02d}{account}"
        case "street":
            # Addresses on the same street get the same surrogate street name.
            number, *name, street_type = value.split()
            new_name = KeyedRandom(key, f"street:{name}").disguise(" ".join(name))
            new_number = rng.choose("123456789") + rng.disguise(
                number[1:] + "0" * pad_length
            )
            surrogate = f"{new_number} {new_name} {street_type}"
        case "ipv4" if pad_length < 3:
            ranges_by_width = (range(1, 10), range(10, 100), range(100, 256))
            ranges = [
                range(256) if pad_length else ranges_by_width[len(octet) - 1]
                for octet in value.split(".")
            ]
            surrogate = ".".join(str(rng.choose(options)) for options in ranges)
        case "ipv4" | "ipv6":
            # Preserve the first group, which identifies the address type, and any zero groups.
            prefix, *groups = (
                value.split(":") if kind == "ipv6" and not pad_length else ["fd00"] * 8
            )
            ranges = [
                range(16 ** (len(g) - 1), 16 ** len(g)) if g != "0" else [0]
                for g in groups
            ]
            surrogate = ":".join(
                [prefix, *(f"{rng.choose(options):x}" for options in ranges)]
            )
        case _:
            surrogate = rng.disguise(value + "0" * pad_length)
    return f"{kind}:{surrogate}"


def format_surrogate(surrogate: str, like: str) -> str:
    """Format a surrogate with the punctuation, case and gendered ending of the mention `like`."""
    kind, _, value = surrogate.partition(":")
    match kind:
        case "given_name" | "ipv4":
            return value
        case "card" | "ssn" | "phone":
            num_implied_digits = len(
                normalize_entity(kind, like).partition(":")[2]
            ) - len(_extract_digits(like))
            digits = iter(value[num_implied_digits:])
            return "".join(next(digits) if c.isdigit() else c for c in like) + "".join(
                digits
            )
        case "iban":
            characters = iter(value.upper())
            return "".join(c if c == " " else next(characters) for c in like) + "".join(
                characters
            )
        case "ipv6":
            return _format_ipv6(value.split(":"), like)
        case "family_name":
            value += _get_gendered_ending(like)
    case_template = like.ljust(len(value), like[-1])
    return "".join(
        new.upper() if old.isupper() else new for new, old in zip(value, case_template)
    )


def luhn_sum(digits: str) -> int:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(number // 10 + number % 10 for number in weighted_digits)


def _format_ipv6(groups: list[str], like: str) -> str:
    """Match the mention's zero-padding, and its "::" compression if the omitted groups are zero."""
    head, _, tail = (part.split(":") for part in like.partition("::"))
    if "::" not in like:
        parts = [zip(groups, head)]
    elif set(groups[len(head) : -len(tail)]) == {"0"}:
        parts = [zip(groups, head), zip(groups[-len(tail) :], tail)]
    else:
        parts = [zip(groups, groups)]
    formatted = "::".join(
        ":".join(new.zfill(len(old)) for new, old in part) for part in parts
    )
    return formatted.upper() if like.isupper() else formatted


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _get_gendered_ending(name: str) -> str:
    tail = name.lower()[2:]
    return next(
        (
            ending
            for pair in GENDERED_ENDINGS
            for ending in pair
            if tail.endswith(ending)
        ),
        "",
    )


def _next_given_name(key: bytes, name: str) -> str:
    """Return the next name of the same script and gender in a keyed cycle, which avoids collisions."""
    candidates = next(names for names in GIVEN_NAMES.values() if name in names)
    cycle = sorted(
        candidates,
        key=lambda candidate: hmac.digest(key, candidate.encode(), hashlib.sha256),
    )
    return cycle[cycle.index(name) - 1]


def _get_substitute_characters(character: str) -> Sequence[str]:
    """Return the character's group, else nearby letters of the same script and case, else itself."""
    for group in CHARACTER_GROUPS:
        if character in group:
            return group
    if not character.isalpha():
        return character
    start = ord(character) & ~0x3F
    return [
        c
        for c in map(chr, range(start, start + 0x40))
        if _classify_character(c) == _classify_character(character)
    ]


def _classify_character(character: str) -> tuple[str, str, bool]:
    script = unicodedata.name(character, "").partition(" ")[0]
    return (
        script,
        unicodedata.category(character),
        character.upper().lower() == character,
    )
