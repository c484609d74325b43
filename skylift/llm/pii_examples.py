"""Synthetic PII and non-PII numbers, to bootstrap a model before any text is annotated.

Every value is random or built from the corpus's words, and belongs to no real person.
"""

from __future__ import annotations

from collections.abc import Iterator

from skylift.llm.findings import ProseSampler
from skylift.llm.span_features import STREET_SUFFIXES, TITLES

AnnotatedText = tuple[str, list[tuple[str, int, int]]]

# Number formats, where "#" stands for a digit.
_PHONE_FORMATS = (
    "+# (###) ###-####",
    "+#-###-###-####",
    "+## ## #### ####",
    "+## # ## ## ## ##",
    "+###########",
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
)
_CARD_FORMATS = (
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
)
_NON_PII_FORMATS = (
    "#",
    "##",
    "###",
    "19##",
    "20##",
    "#.#",
    "#.#.#",
    "#.##.#",
    "##.##",
    "##%",
    "$#,###.##",
    "#,###,###",
    "20##-0#-1#",
    "##/##/20##",
    "1#:##:##",
    "19##-20##",
    "(20##)",
    "pp. ###-###",
    "########",
    "##########",
    "9##.###.3##.##",
    "# ## ###",
    "978-#-##-######-#",
    "+##",
    "## x ##",
)

# Context words that precede a value.
_PII_PREFIXES = {
    "email": ("email:", "contact", "mail to"),
    "ip": ("IP", "host", "from"),
    "card": ("card", "card number:"),
    "phone": ("phone:", "call", "tel.", "fax"),
    "ssn": ("SSN", "SSN:", "social security number"),
    "person": ("by", "Dear"),
    "address": ("at", "address:"),
}
_NON_PII_PREFIXES = ("version", "Version", "page", "order", "No.", "total:", "in")


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _generate_card_number(sampler: ProseSampler, valid: bool) -> str:
    body = sampler.digits(sampler.pick(*_CARD_FORMATS))[:-1]
    digits = "".join(filter(str.isdigit, body))
    return body + sampler.pick(
        *(d for d in "0123456789" if passes_luhn(digits + d) == valid)
    )


def _generate_email(sampler: ProseSampler) -> str:
    user = sampler.word() + sampler.pick(
        "", "", sampler.digits("##"), f".{sampler.word()}"
    )
    host = sampler.word()
    tld = sampler.pick("com", "org", "net", "de")
    at, dot = sampler.random.choice(
        [("@", ".")] * 3 + [(" [at] ", " [dot] "), ("(at)", ".")]
    )
    return f"{user}{at}{host}{dot}{tld}"


def _generate_entities(sampler: ProseSampler) -> dict[str, str]:
    """Generate one value of each PII kind."""
    names = " ".join(
        sampler.word().title() for _ in range(sampler.random.randint(1, 2))
    )
    return {
        "email": _generate_email(sampler),
        "ip": ".".join(str(sampler.random.randrange(256)) for _ in range(4)),
        "card": _generate_card_number(sampler, valid=True),
        "phone": sampler.digits(sampler.pick(*_PHONE_FORMATS)),
        "ssn": sampler.digits("###-##-####"),
        "person": f"{sampler.pick(*TITLES)}{sampler.pick('.', '')} {names}",
        "address": f"{sampler.noise('123456789', 1, 4)} {names} {sampler.pick(*STREET_SUFFIXES)}",
    }


def generate_examples(
    sampler: ProseSampler, examples_per_kind: int
) -> Iterator[AnnotatedText]:
    """Yield short annotated texts: ``examples_per_kind`` of each kind, plus pairs and negatives."""

    def generate_context(*prefixes: str) -> tuple[str, str]:
        before = " ".join(
            filter(None, [sampler.phrase(4), sampler.pick("", sampler.pick(*prefixes))])
        )
        opening, closing = sampler.random.choice(
            [("", "")] * 8 + [("<", ">"), ('"', '"')]
        )
        after = f"{closing}{sampler.pick('', '', '.', ',')} {sampler.phrase(3)}"
        return f"{before} {opening}".lstrip(), after

    for _ in range(examples_per_kind):
        entities = _generate_entities(sampler)
        for kind, value in entities.items():
            before, after = generate_context(*_PII_PREFIXES[kind])
            yield before + value + after, [
                (kind, len(before), len(before) + len(value))
            ]
        (kind_a, value_a), (kind_b, value_b) = sampler.random.sample(
            sorted(entities.items()), 2
        )
        text = f"{value_a}{sampler.pick(' ', ', ')}{value_b}"
        yield text, [
            (kind_a, 0, len(value_a)),
            (kind_b, len(text) - len(value_b), len(text)),
        ]

        numbers = [sampler.digits(sampler.pick(*_NON_PII_FORMATS)) for _ in range(3)]
        for value in [
            *numbers,
            sampler.pick(
                _generate_card_number(sampler, valid=False), f"@{sampler.word()}"
            ),
        ]:
            before, after = generate_context(*_NON_PII_PREFIXES)
            yield before + value + after, []
