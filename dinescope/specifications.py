"""Reference DuckDB queries that define each job's expected output for the tests.

Queries live in `sql` directories next to the jobs, one file per job, with shared steps under
`sql/steps`. A `-- uses: a, b as c` directive includes other queries as CTEs.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def list_specified_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def load_specification(job: str) -> str:
    """Return a self-contained query that computes the job's expected output from its inputs."""
    ctes: dict[str, str] = {}
    query = _read(job, ctes)
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if ctes else query


def _read(name: str, ctes: dict[str, str]) -> str:
    """Return a query's SQL, recursively adding its dependencies to `ctes` in dependency order."""
    text = next(_PACKAGE_DIR.glob(f"*/sql/**/{name}.sql")).read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(text):
        for entry in line.split(", "):
            dependency, _, alias = entry.partition(" as ")
            if (alias or dependency) not in ctes:
                sql = _read(dependency, ctes)
                ctes[alias or dependency] = sql
    return _USES_PATTERN.sub("", text)
