"""Where invoice lines come from and where results go."""

from shopscope.sources.tables import (
    read_table,
    read_transactions,
    table_path,
    write_table,
)

__all__ = ["read_table", "read_transactions", "table_path", "write_table"]
