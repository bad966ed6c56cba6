"""Reference SQL (DuckDB dialect) restating what jobs return, one file per job in `sql/`.

`sql/<job>.sql` is a SELECT named for the job it restates. Files whose name
starts with '_' hold shared common table expressions (current version, clean
ratios and companies, the mart chain, parsed landing paths); every query is
run with all of them in front, over the source tables registered as views
under their names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED_ORDER = ["_clean_ratios", "_clean_companies", "_filings_with_kpis", "_parsed_landing_paths"]


def shared_ctes() -> str:
    parts = [(SQL_DIR / f"{name}.cte.sql").read_text(encoding="utf-8").strip() for name in SHARED_ORDER]
    return "WITH " + ",\n".join(parts)


def load_oracle_sql() -> dict[str, str]:
    prefix = shared_ctes()
    return {
        p.stem: f"{prefix}\n{p.read_text(encoding='utf-8').strip()}"
        for p in sorted(SQL_DIR.glob("*.sql"))
        if not p.name.startswith("_")
    }


ORACLE_SQL = load_oracle_sql()
