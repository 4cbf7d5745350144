"""Candidate detection and feature extraction for the secret scanner."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

# Any text containing a candidate matches this pattern, so other texts can be skipped.
PREFILTER_PATTERN = r"[=:]|PRIVATE KEY|[\w+/-]{20}"

# These patterns favour recall. The random forest filters out digests, ids and placeholders.
_CANDIDATE_PATTERN = re.compile(
    r"""
    -----BEGIN[A-Z ]{0,20}PRIVATE\ KEY-----\s*+(?P<private_key>[A-Za-z0-9+/=\s\\]{40,}+)
    | ://[^\s:/@]{1,64}+:(?P<url_password>[^\s/@]{4,}+)(?=@)
    | (?<=[\w"'])[ \t]{0,8}(?:=>|:=|[=:])[ \t]{0,8}
      (?: ["'](?!\w+://)(?P<quoted>[^\s"']{6,}+)["']
        | (?!//|\w+://)(?P<assigned>[\w+/.~@%!\#$*^-]{8,}+={0,2}+)(?<![.])(?![\w(]) )
    | (?<![\w+/-])(?P<token>[\w+/-]{20,}+(?:\.[\w+/-]{10,}+)*+={0,2})
    """,
    re.VERBOSE | re.ASCII,
)
KINDS = tuple(_CANDIDATE_PATTERN.groupindex)

_CONTEXT_CHARS = 60

# Common English and programming words, which rarely appear in random strings.
_DICTIONARY = """
    access account action admin api app application auth base build cache change check class client
    code com config content context create current data default description dev document dummy
    element enabled enter env error event example factory false field file filter form format from
    function get group handler header here hidden home host http image index info input insert item
    json key layer list local login main manager message method model module name new none not null
    number object optional options output page pass password path placeholder private process
    production project provider public read redacted release replace report request required
    response result sample secret server service session set settings source src static storage
    string system table test text the this time todo token true type update url user util value
    version view with word your
""".split()
_DICTIONARY_WORD_PATTERN = re.compile(
    "|".join(sorted(_DICTIONARY, key=len, reverse=True))
)

# Context keywords that indicate a secret, a public identifier and a placeholder, respectively.
_CONTEXT_KEYWORDS = [
    frozenset(words.split())
    for words in (
        "apikey auth authorization bearer credential credentials key pass passphrase passwd "
        "password pwd secret token",
        "build checksum commit digest etag fingerprint guid hash id integrity md public rev "
        "revision sha trace uuid version",
        "demo dummy example fake placeholder replace sample your",
    )
]

# Path patterns for config files, tests and docs, and generated files, respectively.
_PATH_PATTERNS = [
    re.compile(pattern, re.IGNORECASE)
    for pattern in (
        r"\.env|conf|credential|deploy|secret|settings",
        r"docs?/|example|fixture|mock|readme|sample|test",
        r"lock|\.min\.|\.sum$|\.svg$|vendor/",
    )
]

# Key and token prefixes used by well-known services.
_ISSUER_PREFIX_PATTERN = re.compile(
    r"AKIA|AIza|eyJ|gh[opsu]_|glpat-|npm_|sk[-_]|xox[abp]-"
)


class Candidate(NamedTuple):
    """A possible secret at ``text[start:end]``, with surrounding context from the same line."""

    start: int
    end: int
    kind: str
    before: str
    value: str
    after: str


def find_candidates(text: str) -> Iterator[Candidate]:
    for match in _CANDIDATE_PATTERN.finditer(text):
        value = match[match.lastgroup].rstrip()
        start = match.start(match.lastgroup)
        end = start + len(value)
        before = text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
        after = text[end : end + _CONTEXT_CHARS].partition("\n")[0]
        yield Candidate(start, end, match.lastgroup, before, value, after)


def extract_features(
    path: str, kind: str, before: str, value: str, after: str
) -> list[float]:
    """Build a feature vector from character statistics, dictionary coverage, path and context."""
    length = max(len(value), 1)
    classes = [_character_class(character) for character in value]
    transitions = Counter(map("".join, pairwise(classes)))
    entropy = -sum(n / length * math.log2(n / length) for n in Counter(value).values())
    words_before = _words(before)
    words_after = _words(after)
    return [
        length,
        entropy,
        entropy / math.log2(length + 1),
        *(classes.count(name) / length for name in "aA0."),
        (transitions["aA"] + transitions["Aa"]) / length,
        (transitions["a0"] + transitions["0a"] + transitions["A0"] + transitions["0A"])
        / length,
        sum(abs(ord(a) - ord(b)) <= 1 for a, b in pairwise(value)) / length,
        sum(map(len, _DICTIONARY_WORD_PATTERN.findall(value.lower()))) / length,
        bool(_ISSUER_PREFIX_PATTERN.match(value)),
        *(kind == name for name in KINDS),
        *(bool(pattern.search(path)) for pattern in _PATH_PATTERNS),
        *(not keywords.isdisjoint(words_before[-2:]) for keywords in _CONTEXT_KEYWORDS),
        *(
            not keywords.isdisjoint(words_before + words_after)
            for keywords in _CONTEXT_KEYWORDS
        ),
    ]


def _character_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "0" if character.isdigit() else "."


def _words(text: str) -> list[str]:
    """Tokenize text into lowercase words, splitting ``snake_case`` and ``camelCase``."""
    return [word.lower() for word in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", text)]
