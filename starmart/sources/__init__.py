"""Reading sources and storing tables."""

from starmart.sources.files import SOURCE_SCHEMAS, SourceSchemaError, Sources, read_seed, read_source
from starmart.sources.store import TableStore, shared_root

__all__ = [
    "SOURCE_SCHEMAS",
    "SourceSchemaError",
    "Sources",
    "read_seed",
    "read_source",
    "TableStore",
    "shared_root",
]
