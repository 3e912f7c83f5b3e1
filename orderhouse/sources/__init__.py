"""Sources: the raw marketplace exports, read under declared all-string schemas."""

from orderhouse.sources.exports import (
    ARRIVAL_FILE,
    ARRIVAL_ROW,
    EXPORT_COLUMNS,
    STAGING_NAMES,
    ExportSchemaError,
    export_schema,
    read_export,
    read_exports,
)

__all__ = [
    "ARRIVAL_FILE", "ARRIVAL_ROW", "EXPORT_COLUMNS", "STAGING_NAMES", "ExportSchemaError",
    "export_schema", "read_export", "read_exports",
]
