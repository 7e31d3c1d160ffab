"""URL rules, each compiled to a regular expression and the tokens a matching URL must contain.

Rules are matched against a URL's address: the lowercase host plus the path, query and fragment.
"""

import re
from typing import NamedTuple

ALLOW, BLOCK = "allow", "block"
SITE, PATTERN = "site", "pattern"

TOKEN_PATTERN = "[A-Za-z0-9]+"

_ANY_SUBDOMAIN = r"\A(?:[^/?#]*\.)?"
_WILDCARDS = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|\A|\z)"}


class Rule(NamedTuple):
    """A compiled URL rule. The match with the highest `priority` applies, and allow wins ties."""

    name: str
    kind: str
    verdict: str
    priority: int
    regex: str
    tokens: list[str]


RULE_SCHEMA = "name string, kind string, verdict string, priority int, regex string, tokens array<string>"


def site_rule(verdict: str, site: str) -> Rule:
    """A rule such as "example.com/en/": that host or a subdomain, and a path with that prefix.

    The longer of two site rules wins, and any of them wins over a pattern rule.
    """
    host, slash, path = site.partition("/")
    regex = (
        _ANY_SUBDOMAIN
        + re.escape(host.lower())
        + "(?![^/?#])"
        + re.escape(slash + path)
    )
    tokens = _extract_complete_tokens(site + "*" if slash else site)
    return Rule(site, SITE, _validate_verdict(verdict), len(site), regex, tokens)


def pattern_rule(verdict: str, pattern: str) -> Rule:
    """Build an Adblock-style rule that matches anywhere in the address, case-insensitively.

    "*" matches any text, and "^" matches the start, the end or one non-alphanumeric character.
    A leading "||" anchors the pattern to the start of a host label, and a trailing "|" to the end
    of the address.
    """
    body = pattern.removeprefix("||").removesuffix("|")
    has_host_anchor = pattern.startswith("||")
    has_end_anchor = pattern.endswith("|")
    body_regex = "".join(_WILDCARDS.get(char) or re.escape(char) for char in body)
    regex = (
        "(?is)"
        + (_ANY_SUBDOMAIN if has_host_anchor else "")
        + body_regex
        + (r"\z" if has_end_anchor else "")
    )
    tokens = _extract_complete_tokens(
        ("" if has_host_anchor else "*") + body + ("" if has_end_anchor else "*")
    )
    return Rule(pattern, PATTERN, _validate_verdict(verdict), 0, regex, tokens)


def _validate_verdict(verdict: str) -> str:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}")
    return verdict


def _extract_complete_tokens(pattern: str) -> list[str]:
    """Return tokens not adjacent to a wildcard. The others may be part of a longer URL token."""
    tokens = re.findall(f"(?<![A-Za-z0-9*]){TOKEN_PATTERN}(?![A-Za-z0-9*])", pattern)
    return sorted({token.lower() for token in tokens})


# URL patterns that rarely yield useful training text.
BLOCKLIST_PATTERNS = (
    # Advertising and tracking hosts
    "||ads^",
    "||adserver^",
    "||tracker^",
    # Gambling, adult content and spam
    "^casino^",
    "^free-bets^",
    "||adult^",
    "^porn^",
    "^xxx^",
    "^cheap-pills^",
    "||spam^",
    # Forms, carts and downloads
    "/wp-admin/",
    "/wp-login.php^",
    "^add-to-cart=",
    ".exe|",
    ".apk|",
)
BLOCKLIST_RULES = tuple(pattern_rule(BLOCK, pattern) for pattern in BLOCKLIST_PATTERNS)
