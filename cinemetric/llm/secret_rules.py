"""Patterns of secrets, and the trigrams that any match of a pattern must contain."""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long a match or one of its groups must be."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


#: Assignments to telling names, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: What follows the first line of a private key: all up to its last line or, if that is missing, the lines in base64.
#: Possessive repeats keep long keys from exhausting the stack.
_TO_LAST_LINE = r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
_BREAK = r"(?:\r?\n|(?:\\r)?\\n)"
_BASE64_LINES = (
    rf"(?:{_BREAK}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:(?:\s|\\[rn])*+[A-Za-z0-9+/=]{{16,}}+|{_BREAK}[A-Za-z0-9+/=]++(?=[ \t]*(?:[\r\n\\\"']|$)))*+"
)
#: Published formats of well-known services' keys.
SERVICE_RULES = (
    Rule("private_key", rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_TO_LAST_LINE}|{_BASE64_LINES})"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("maps", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

_MAX_SET = 6
_MAX_PATHS = 200

#: A way through a pattern: the literal text just read, and the trigrams before it.
Path = tuple[str, frozenset[str]]


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def _broken(paths: list[Path]) -> list[Path]:
    """The paths after something that isn't literal text."""
    return list({("", grams | _trigrams(text)) for text, grams in paths})


def _members(items: list) -> list[str] | None:
    """The characters of a small set, or None."""
    if all(kind == op.LITERAL or kind == op.RANGE and value[1] - value[0] < _MAX_SET for kind, value in items):
        codes = [c for kind, value in items for c in ([value] if kind == op.LITERAL else range(value[0], value[1] + 1))]
        return [chr(c) for c in codes] if len(codes) <= _MAX_SET else None
    return None


def _follow(paths: list[Path], nodes: list) -> list[Path]:
    for kind, value in nodes:
        if kind == op.LITERAL:
            paths = [(text + chr(value).lower(), grams) for text, grams in paths]
        elif kind == op.IN and (chars := _members(value)):
            paths = list({(text + c.lower(), grams) for text, grams in paths for c in chars})
        elif kind == op.SUBPATTERN:
            paths = _follow(paths, value[3])
        elif kind == op.BRANCH:
            paths = [p for branch in value[1] for p in _follow(paths, branch)]
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            least, most, item = value
            if (least, most) == (0, 1):
                paths = paths + _follow(paths, item)
            else:
                paths = _broken(_follow(paths, item) if least else paths)
        elif kind != op.AT:
            paths = _broken(paths)
        if len(paths) > _MAX_PATHS:
            paths = _broken(paths)
    return paths


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternative sets of lower-case trigrams; a matching text has every trigram of at least one.

    An empty list means that the pattern has matches without a mandatory
    trigram, so that every text must be searched.
    """
    clauses = {grams for _, grams in _broken(_follow([("", frozenset())], _parser.parse(pattern)))}
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted) if all(clauses) else []
