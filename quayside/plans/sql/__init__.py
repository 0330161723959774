"""Independent reference implementations of the plans in DuckDB SQL, used by tests."""

from __future__ import annotations

from importlib.resources import files


def with_shared_tables(query: str) -> str:
    """Prepend the shared CTEs to ``query`` to make it self-contained."""
    shared_ctes = files(__name__).joinpath("_shared.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"


def plan_sql() -> dict[str, str]:
    """Return each plan's SQL, keyed by plan name. The queries read the published tables as views of the same name."""
    return {
        file.name.removesuffix(".sql"): with_shared_tables(
            file.read_text(encoding="utf-8")
        )
        for file in sorted(files(__name__).iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and not file.name.startswith("_")
    }
