"""Parsing and normalization of user-entered names."""

from __future__ import annotations

_OUTER_WHITE_SPACE = r"r'^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z'"


def split_names(text: str) -> str:
    """Split a comma-separated string and trim Unicode whitespace from each element.

    Empty elements are preserved. Empty or null input returns null.
    """
    parts = f"split(nullif({text}, ''), ',', -1)"
    return (
        f"transform({parts}, piece -> regexp_replace(piece, {_OUTER_WHITE_SPACE}, ''))"
    )


def normalize_name(name: str) -> str:
    """Lowercase a name and trim leading and trailing spaces."""
    return f"lower(trim({name}))"
