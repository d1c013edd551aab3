"""Sources: declared schemas and readers of the ledger export."""

from .readers import (
    Export,
    SchemaMismatch,
    check_schema,
    read_identifications,
    read_ledger,
    read_locations,
    read_source,
    read_terminals,
    read_transaction_types,
    table_path,
)
from .schemas import IDENTIFICATIONS, LEDGER, LEDGER_COLUMNS, LOCATIONS, TERMINALS, TRANSACTION_TYPES

__all__ = [
    "Export",
    "SchemaMismatch",
    "check_schema",
    "read_identifications",
    "read_ledger",
    "read_locations",
    "read_source",
    "read_terminals",
    "read_transaction_types",
    "table_path",
    "IDENTIFICATIONS",
    "LEDGER",
    "LEDGER_COLUMNS",
    "LOCATIONS",
    "TERMINALS",
    "TRANSACTION_TYPES",
]
