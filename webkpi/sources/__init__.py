"""Sources and sinks: raw export batches, CSV reports and the shared work folder."""

from webkpi.sources.batches import (
    batch_paths,
    load_batches,
    load_session_batches,
    read_csv_batch,
    read_parquet_batch,
    union_batches,
)
from webkpi.sources.workspace import new_run_dir, shared_dir

__all__ = [
    "batch_paths", "load_batches", "load_session_batches", "new_run_dir", "read_csv_batch",
    "read_parquet_batch", "shared_dir", "union_batches",
]
