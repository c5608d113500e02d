"""DuckDB SQL stating what each model returns, used as an independent test of it.

Each ``NAME.sql`` file reads the stored source tables registered as views under
their own names (``listen_log``, ``song_catalog``, ...).
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_queries() -> dict[str, str]:
    return {
        p.name[:-4]: p.read_text(encoding="utf-8")
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    }
