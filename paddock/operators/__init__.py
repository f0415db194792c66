"""Reusable DataFrame operators: conforming, ordering, stored tables and upserts."""

from paddock.operators.conform import add_audit_columns, first_per_key
from paddock.operators.ordered import rank_within, running_sum_within
from paddock.operators.tables import (
    create_layer,
    create_typed_table,
    overwrite_partitions,
    read_table,
    register_table,
    reset_layer,
    table_exists,
    write_snapshot,
)
from paddock.operators.upsert import (
    DuplicateKeyError,
    TableLayout,
    check_unique_keys,
    merge_all_columns,
    merge_selected_columns,
)

__all__ = [
    "DuplicateKeyError",
    "TableLayout",
    "add_audit_columns",
    "check_unique_keys",
    "create_layer",
    "create_typed_table",
    "first_per_key",
    "merge_all_columns",
    "merge_selected_columns",
    "overwrite_partitions",
    "rank_within",
    "read_table",
    "register_table",
    "reset_layer",
    "running_sum_within",
    "table_exists",
    "write_snapshot",
]
