"""DuckDB SQL stating what some jobs return.

Each ``<job>.sql`` file in this folder computes the same result as the job
of that name, over the feed's tables registered as views under their table
names. The tests run both and compare. ``{max_year}`` stands for the upper
year bound and is filled in before use.
"""

from __future__ import annotations

from importlib import resources

from tunefeed.functions.years import current_year


def load(name: str, max_year: int | None = None) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return text.replace("{max_year}", str(current_year() if max_year is None else max_year))


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def oracle_queries(max_year: int | None = None) -> dict[str, str]:
    return {n: load(n, max_year) for n in names()}
