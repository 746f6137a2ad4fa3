"""DuckDB reference statements, stored next to the queries, that define their expected results.

A statement declares its dependencies in a line such as ``-- uses: feature_table``.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every ``.sql`` file, keyed by file stem."""
    topic_dirs = (entry for entry in files(__package__).iterdir() if entry.is_dir())
    sql_files = (
        entry
        for topic_dir in topic_dirs
        for entry in topic_dir.iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }


def resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    direct_deps = re.findall(
        r"\w+",
        " ".join(re.findall(r"^-- uses: (.*)$", definitions()[name], re.MULTILINE)),
    )
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*resolve_dependencies(direct_dep), direct_dep)
        )
    )


def build_statement(name: str) -> str:
    """Build the statement for ``name`` with its dependencies as CTEs, so it needs only the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{definitions()[cte_name]})"
        for cte_name in (*resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
