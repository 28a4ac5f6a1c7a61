"""Reference SQL (DuckDB dialect) stating what several results return.

Each file is named after the result it computes and reads the input tables as
views named ``sensor_readings``, ``sensor_descriptions``, ``archive_files`` and
``feed_polls``.  The test suite runs them next to the Spark jobs and compares.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Results that have reference SQL."""
    return sorted(
        p.name.removesuffix(".sql")
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )


def text(name: str) -> str:
    """The reference SQL of result ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
