"""Reading the portfolio tables."""

from finflow.sources.tables import (
    SCHEMAS,
    REQUIRED_COLUMNS,
    table_path,
    read_table,
    require_columns,
    Portfolio,
    load_portfolio_tables,
    portfolio_summary,
)

__all__ = [
    "SCHEMAS",
    "REQUIRED_COLUMNS",
    "table_path",
    "read_table",
    "require_columns",
    "Portfolio",
    "load_portfolio_tables",
    "portfolio_summary",
]
