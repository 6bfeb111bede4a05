"""Sources and sinks: named tables, file formats and the shared work folder."""
from logframe.sources.tables import SCHEMAS, read_table, table_path
from logframe.sources.workspace import checkpoint_root, run_folder

__all__ = [
    "SCHEMAS",
    "checkpoint_root",
    "read_table",
    "run_folder",
    "table_path",
]
