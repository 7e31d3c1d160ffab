"""Detection of personally identifiable information (PII) in text."""

import re
from typing import NamedTuple

from clickodds.llm.names import GIVEN_NAMES, INTRODUCTIONS, TITLES

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
# Require a global or local IPv6 prefix to avoid matching scoped names in source code.
_IPV6_PREFIX = r"(?:[23][0-9A-Fa-f]|[Ff][C-Ec-e])[0-9A-Fa-f]{2}"
_STREET_SUFFIXES = "Avenue|Boulevard|Drive|Lane|Road|Street"

# Order matters: if two patterns match at the same position, the first takes precedence.
PATTERNS = {
    "email": r"(?<![.%+-])[\w.%+-]++@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}",
    "ipv4": rf"(?:{_OCTET}\.){{3}}{_OCTET}",
    "ipv6": (
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}"
        rf"|{_IPV6_PREFIX}(?!(?::+{_HEXTET}){{7}})(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}"
    ),
    "iban": r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} [0-9]{1,4})",
    "street": rf"[1-9][0-9]{{0,4}} (?:[A-Z][a-z]{{1,30}} ){{1,3}}(?:{_STREET_SUFFIXES})",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "card": r"[0-9]{14,19}|(?:[0-9]{4}[ -]){3}[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9](?:[ .-]?[0-9]){6,11}"
    ),
}

_ENTITY_ALTERNATION = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()
)
_STRUCTURED_PII_RE = re.compile(
    rf"(?<!\w)(?<![0-9]\.)(?:{_ENTITY_ALTERNATION})(?!\w|\.[0-9])"
)

_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_INTRODUCTION_PATTERN = "|".join(INTRODUCTIONS)
_NAME_PREFIX_PATTERN = rf"(?:{'|'.join(TITLES)})\.?|(?i:{_INTRODUCTION_PATTERN})"
_WORD_PATTERN = r"[^\W\d_]++(?:-[^\W\d_]++|'(?!s\b)[^\W\d_]++)*+"
_NAME_RE = re.compile(
    rf"\b(?:(?P<given>{_GIVEN_NAME_PATTERN})(?: [A-Z]\.)?|{_NAME_PREFIX_PATTERN}) "
    rf"(?=(?P<next>{_WORD_PATTERN})(?: (?P<after>{_WORD_PATTERN}))?)"
)

# Cheap column-level prefilter that matches every text containing a mention.
PREFILTER_PATTERN = (
    rf"[0-9@]|[A-Fa-f]:[:A-Fa-f]|{_GIVEN_NAME_PATTERN}|(?:{_NAME_PREFIX_PATTERN}) "
)


class Mention(NamedTuple):
    """A PII span, with offsets in code points and an exclusive end."""

    start: int
    end: int
    kind: str


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping PII mentions in `text`, sorted by start offset."""
    structured_mentions = [
        Mention(*match.span(), match.lastgroup)
        for match in _STRUCTURED_PII_RE.finditer(text)
        if match.lastgroup != "iban" or iban_remainder(match[0]) == 1
    ]
    mentions = []
    for mention in sorted(
        structured_mentions + _find_names(text), key=lambda m: (m.start, -m.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 checksum of an IBAN, which is 1 if its check digits are valid."""
    rotated = (iban[4:] + iban[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rotated)) % 97


def _find_names(text: str) -> list[Mention]:
    """Find person names: a known given name followed by a capitalized word, or up to two capitalized
    words after a title or introduction. Every occurrence of a detected name is returned.
    """
    kind_by_word = {}
    for match in _NAME_RE.finditer(text):
        given_name = match["given"]
        for word in filter(None, [match["next"], not given_name and match["after"]]):
            if (
                not word[0].isupper()
                or len(word) == 1
                or word == given_name
                or word in TITLES
            ):
                break
            kind_by_word[word] = (
                "given_name"
                if re.fullmatch(_GIVEN_NAME_PATTERN, word)
                else "family_name"
            )
            if given_name:
                kind_by_word[given_name] = "given_name"
    words = re.finditer(_WORD_PATTERN, text) if kind_by_word else ()
    return [
        Mention(*word.span(), kind_by_word[word[0]])
        for word in words
        if word[0] in kind_by_word
    ]
