"""Independent DuckDB reference queries that the tests compare job output against.

Each package stores its queries in `sql/`, one SELECT per file. The placeholder `{name}` resolves to
the result of `name.sql`. The directive `-- read other as name` resolves it to `other.sql` instead,
in that file and all its dependencies. This lets the same rules run against all dumps, the latest
dumps or landed files.
"""

import re
from pathlib import Path

_SQL_ROOT = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")
_SUBSTITUTION = re.compile(r"^-- read (\w+) as (\w+)$", re.MULTILINE)


def load_expected_sql(name: str, *extra_roots: Path) -> str:
    """Expand `name.sql` and its dependencies into one query over the raw and landing tables."""
    files = {
        p.stem: p for root in (_SQL_ROOT, *extra_roots) for p in root.rglob("*.sql")
    }
    query = files[name].read_text(encoding="utf-8")
    substitutions = {alias: target for target, alias in _SUBSTITUTION.findall(query)}
    ctes: dict[str, str] = {}

    def resolve(sql: str) -> str:
        for cte_name in _PLACEHOLDER.findall(sql):
            if cte_name not in ctes:
                path = files[substitutions.get(cte_name, cte_name)]
                ctes[cte_name] = resolve(path.read_text(encoding="utf-8"))
        return _PLACEHOLDER.sub(r"\1", sql)

    ctes["expected"] = resolve(query)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM expected"
