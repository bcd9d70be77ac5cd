"""Reference implementations of the queries in plain DuckDB SQL.

Each `<query>.sql` is stored next to its Spark implementation and uses the CTEs in `terms.sql`.
The statements favour obvious correctness over performance. No job runs them; the tests use them to
validate Spark's results.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent


def build_statement(query: str) -> str:
    """Combine `query` with the shared CTEs, which read views named after the landing tables."""
    shared_ctes = (_PACKAGE / "terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{query}\n)"


def load_statements(root_dir: Path = _PACKAGE) -> dict[str, str]:
    """Load the full statement for each query in the subdirectories of `root_dir`, keyed by name."""
    paths = sorted(root_dir.glob("*/**/*.sql"))
    return {
        path.stem: build_statement(path.read_text(encoding="utf-8")) for path in paths
    }
