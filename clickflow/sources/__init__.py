"""Table readers and partitioned writers."""

from clickflow.sources.sinks import (
    existing_partition_values,
    spread_over_files,
    sync_partitions,
    write_partitioned,
    write_table,
)
from clickflow.sources.tables import (
    count_rows,
    filter_date,
    filter_day,
    preview_rows,
    read_click_log,
    read_dictionary,
    read_embedding_vectors,
    read_encoded_log,
    read_log_lines,
    read_loss_history,
    read_model_spec,
    read_model_weights,
    read_typed_log,
)

__all__ = [
    "existing_partition_values", "spread_over_files", "sync_partitions",
    "write_partitioned", "write_table", "count_rows", "filter_date", "filter_day",
    "preview_rows", "read_click_log", "read_dictionary", "read_embedding_vectors",
    "read_encoded_log", "read_log_lines", "read_loss_history", "read_model_spec",
    "read_model_weights", "read_typed_log",
]
