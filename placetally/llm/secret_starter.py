"""Synthetic training data to bootstrap the secret scanner until reviewed findings are available.

Examples are randomly generated from common credential formats and typical false positives. None of
the values are real credentials.
"""

import random
import string
import uuid

from placetally.llm.secret_candidates import find_candidates

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits

_SECRET_NAMES = (
    "token api_key apiKey secret client_secret access_token auth_token password passwd db_password "
    "secret_key private_key credentials"
).split()
_PUBLIC_NAMES = (
    "commit sha256 md5 checksum digest etag hash revision request_id trace_id uuid integrity "
    "public_key fingerprint build"
).split()
_PLAIN_NAMES = (
    "name title class label note source target color status author summary".split()
)
_WORDS = (
    "your my example insert replace here value default production manager service config user "
    "request handler static session factory table report options string required placeholder "
    "quietly orange harbour between mountain remember overview yesterday"
).split()

_ASSIGNMENTS = (
    '{} = "{}"',
    "{}='{}'",
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
    "{} {}",
)

_ANY_PATHS = ("", "", "forum", "src/app.py", "lib/client.js", "notes.txt")
_SECRET_PATHS = (".env", "config/settings.yml", "deploy/run.sh", "tests/live.py")
_HARMLESS_PATHS = (
    "README.md",
    "docs/setup.md",
    "package-lock.json",
    "go.sum",
    "config/app.yml",
)


def generate_synthetic_findings(count: int = 4000, seed: int = 0) -> list[tuple]:
    """Generate roughly ``count`` rows of ``(path, kind, before, value, after, is_secret)``."""
    rng, findings = random.Random(seed), []
    for _ in range(count):
        is_secret = rng.random() < 0.4
        line = _random_secret_line(rng) if is_secret else _random_harmless_line(rng)
        if rng.random() < 0.5:
            line = f"{_random_phrase(rng, ' ')} {line} {_random_phrase(rng, ' ')}"
        if rng.random() < 0.1:
            line = line.upper()
        path = rng.choice(
            _ANY_PATHS + (_SECRET_PATHS if is_secret else _HARMLESS_PATHS)
        )
        findings += [
            (
                path,
                candidate.kind,
                candidate.before,
                candidate.value,
                candidate.after,
                is_secret,
            )
            for candidate in find_candidates(line)
        ]
    return findings


def _random_secret_line(rng: random.Random) -> str:
    provider_token = rng.choice(
        [
            "AKIA" + _random_string(rng, string.ascii_uppercase + "234567", 16),
            rng.choice(["ghp_", "sk-", "xoxb-", "AIza"])
            + _random_string(rng, _BASE62, 24, 36, 48),
            ".".join(
                "eyJ" + _random_string(rng, _BASE62, 20, 40, 80) for _ in range(3)
            ),
        ]
    )
    password = _random_string(rng, _BASE62 + "!#$%*", *range(10, 21))
    key = _random_string(
        rng, rng.choice([_HEX, _HEX, _BASE62, _BASE62 + "+/"]), 24, 32, 40, 64
    )
    pem_body = "\n".join(
        _random_string(rng, _BASE62 + "+/", 64) for _ in range(rng.randint(1, 12))
    )
    assignments = [
        _random_assignment(rng, _SECRET_NAMES, value)
        for value in (key, key, key, provider_token, password)
    ]
    return rng.choice(
        [
            *assignments,
            provider_token,
            f"Authorization: Bearer {key}",
            f"postgres://app:{password}@db.example/main",
            f"-----BEGIN {rng.choice(['', 'RSA ', 'EC '])}PRIVATE KEY-----\n{pem_body}\n-----END",
        ]
    )


def _random_harmless_line(rng: random.Random) -> str:
    identifier = rng.choice(
        [
            _random_string(rng, _HEX, 32, 40, 64),
            _random_string(rng, _BASE62 + "+/", 27, 43, 86) + "=",
            _random_string(rng, string.digits, *range(8, 25)),
            str(uuid.UUID(int=rng.getrandbits(128))),
        ]
    )
    phrase = _random_phrase(rng, rng.choice(["_", "-", ".", "/", ""]))
    placeholder = rng.choice(
        [
            phrase,
            rng.choice(_WORDS),
            f"<{phrase}>",
            f"${{{phrase.upper()}}}",
            rng.choice("x*0X") * rng.randint(8, 40),
            (_HEX * 3)[1 : rng.randint(9, 41)],
        ]
    )
    return rng.choice(
        [
            _random_assignment(rng, _PUBLIC_NAMES, identifier),
            _random_assignment(
                rng, _PLAIN_NAMES, rng.choice([identifier, placeholder])
            ),
            _random_assignment(rng, _SECRET_NAMES, placeholder),
            _random_assignment(rng, _SECRET_NAMES, placeholder),
            _random_assignment(rng, _WORDS, _random_identifier(rng)),
            identifier,
            phrase,
            f"{phrase}_{rng.randint(1, 2030)}_{rng.choice(_WORDS)}",
            f"postgres://user:{placeholder}@db.example/main",
        ]
    )


def _random_identifier(rng: random.Random) -> str:
    """Generate a code identifier from truncated mixed-case words and an optional numeric suffix."""
    parts = [
        rng.choice([str.lower, str.title, str.upper])(word[: rng.randint(3, 8)])
        for word in rng.sample(_WORDS, rng.randint(2, 4))
    ]
    return rng.choice(["_", ".", ""]).join(parts) + rng.choice(["", "", "2", "64"])


def _random_assignment(rng: random.Random, names: list[str], value: str) -> str:
    return rng.choice(_ASSIGNMENTS).format(rng.choice(names), value)


def _random_string(rng: random.Random, alphabet: str, *lengths: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.choice(lengths)))


def _random_phrase(rng: random.Random, separator: str) -> str:
    words = rng.sample(_WORDS, rng.randint(2, 4))
    return separator.join(words if separator else map(str.title, words))
