"""Plain-SQL statements of what some jobs return, for checking them.

Each ``<name>.sql`` file sits beside the operator module it describes and is
written for DuckDB over the source tables registered as views under their
table names.
"""

from __future__ import annotations

from importlib import resources


def load(package: str, name: str) -> str:
    """Text of ``<name>.sql`` inside ``package`` (for example ``stockroom.operators``)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def available(package: str = "stockroom.operators") -> dict[str, str]:
    """All SQL statements shipped in ``package``, keyed by file stem."""
    out = {}
    for entry in resources.files(package).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
