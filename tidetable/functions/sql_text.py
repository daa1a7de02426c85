"""Helpers for quoting SQL identifiers and literals."""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a single identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted identifiers."""
    return ", ".join(map(identifier, names))


def quote_qualified_name(name: str) -> str:
    """Quote each part of a qualified catalog name such as ``lake.staff``."""
    return ".".join(map(identifier, name.split(".")))


def literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
