"""Synthetic secrets and hard negatives, to bootstrap a scanner before any finding is reviewed.

Every value is random: the formats are public, and none of these is a real credential.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator

from skylift.llm.findings import ProseSampler

_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_BASE64_URL = _ALPHANUMERIC + "-_"

# Service-specific access token prefixes.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-",
    "AIza",
    "npm_",
    "hf_",
)
# Config keys that hold secrets, and config keys that don't.
_SECRET_NAMES = (
    "password",
    "pwd",
    "pass",
    "passphrase",
    "secret",
    "secret_key",
    "private_key",
    "access_key",
    "api_key",
    "auth",
    "credential",
    "token",
)
_NON_SECRET_NAMES = (
    "name",
    "user",
    "title",
    "path",
    "file",
    "host",
    "url",
    "version",
    "mode",
    "class",
    "id",
    "date",
    "note",
    "email",
    "contact",
    "region",
)


def _generate_secrets(sampler: ProseSampler) -> dict[str, str]:
    """Generate one secret of each family that is identifiable by its format alone."""
    random_string = sampler.noise
    return {
        "prefixed": sampler.pick(*_TOKEN_PREFIXES)
        + random_string(_ALPHANUMERIC, 20, 48),
        "base64": random_string(_BASE64, 22, 86) + sampler.pick("", "=", "=="),
        "web_token": ".".join(
            prefix + random_string(_BASE64_URL, 20, 50) for prefix in ("eyJ", "eyJ", "")
        ),
        "random": random_string(_ALPHANUMERIC, 18, 40),
    }


def _generate_password(sampler: ProseSampler) -> str:
    """Generate a password that is identifiable only by its context, such as its config key."""
    words = sampler.word().title() + sampler.word()
    memorable = words + sampler.digits("####") + sampler.pick("!", "#", "")
    lower_case = sampler.noise(string.ascii_lowercase + string.digits, 12, 30)
    return sampler.pick(
        memorable, lower_case, sampler.noise(_ALPHANUMERIC + "!#$%^&*", 8, 20)
    )


def _generate_hard_negatives(sampler: ProseSampler) -> dict[str, str]:
    """Generate one non-secret of each family that resembles a secret in length or character mix."""
    words = [sampler.word() for _ in range(sampler.random.randint(2, 5))]
    number = sampler.noise(string.digits, 1, 4)
    return {
        "uuid": str(uuid.UUID(int=sampler.random.getrandbits(128))),
        "path": f"{sampler.pick('/', '', '//')}{'/'.join(words)}{number}.{sampler.pick('py', 'html')}",
        "host": f"{words[0]}{number}.{sampler.pick('example', words[1])}.{sampler.pick('com', 'org')}",
        "identifier": words[0]
        + "".join(map(str.title, words[1:]))
        + sampler.pick("", number),
        "constant": "_".join([*words, number]).upper(),
        "slug": sampler.pick("-", "_", ".", "").join(words)
        + sampler.pick("-", ".", "")
        + number,
        "release": words[0]
        + sampler.digits(sampler.pick("-#.##.#-rc#", "_v#.#.#.zip", "-20##-##-##")),
        "timestamp": sampler.digits(
            sampler.pick("20##-0#-1#T1#.##.##Z", "20##-0#-2#", "#.#.#.####")
        ),
        "word": "".join(words[:3]),
    }


def _generate_config_context(sampler: ProseSampler, key: str) -> tuple[str, str]:
    key = sampler.pick(key, key, key.upper(), key.title(), f"{sampler.word()}_{key}")
    separator = sampler.pick("=", " = ", ": ", '": ')
    quote = sampler.pick("", '"', "'")
    before = f"{sampler.phrase()}{sampler.pick(' ', '\n')}{key}{separator}{quote}"
    return before, f"{quote}{sampler.pick(' ', '\n', ', ')}{sampler.phrase()}"


def _generate_prose_context(sampler: ProseSampler) -> tuple[str, str]:
    return (
        f"{sampler.phrase()} ",
        f"{sampler.pick(' ', ' ', '. ', '\n')}{sampler.phrase()}",
    )


def _generate_url_context(sampler: ProseSampler) -> tuple[str, str]:
    before, after = _generate_prose_context(sampler)
    contexts = (f"{before}{sampler.word()}@", after), (before, f"@{sampler.word()}.com")
    return sampler.random.choice(contexts)


def generate_findings(
    sampler: ProseSampler, examples_per_family: int
) -> Iterator[tuple[str, str, str, str, int]]:
    """Yield ``examples_per_family`` rows of (family, text before, value, text after, label)."""
    choose = sampler.random.choice

    def make_row(
        family: str, value: str, context: tuple[str, str], label: int
    ) -> tuple:
        return family, context[0], value, context[1], label

    def config_context(*keys: str) -> tuple[str, str]:
        return _generate_config_context(sampler, sampler.pick(*keys))

    for _ in range(examples_per_family):
        for family, value in _generate_secrets(sampler).items():
            header = "Authorization: Bearer ", "\n"
            contexts = [
                config_context(*_SECRET_NAMES),
                config_context(sampler.word()),
                _generate_prose_context(sampler),
                header,
            ]
            yield make_row(family, value, choose(contexts), 1)
        yield make_row(
            "password", _generate_password(sampler), config_context(*_SECRET_NAMES), 1
        )
        url_prefix = (
            f"{sampler.pick('https', 'postgres', 'mysql', 'ftp')}://{sampler.word()}:"
        )
        yield make_row(
            "url_password",
            _generate_password(sampler),
            (url_prefix, f"@{sampler.word()}.com/"),
            1,
        )

        for family, value in _generate_hard_negatives(sampler).items():
            contexts = [
                config_context(*_NON_SECRET_NAMES, sampler.word()),
                _generate_prose_context(sampler),
                _generate_url_context(sampler),
            ]
            yield make_row(family, value, choose(contexts), 0)
        key = sampler.pick(*_SECRET_NAMES)
        masked = sampler.pick("x", "X", "*") * sampler.random.randint(8, 32)
        env_var = f"${{MY_{key.upper()}}}"
        placeholder = sampler.pick(f"your_{key}_here", env_var, f"config.{key}", masked)
        yield make_row("placeholder", placeholder, config_context(key), 0)
