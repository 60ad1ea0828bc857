"""Writers: partitioned tables, the per-athlete summary CSV and training JSON lines."""

from liftlog.sinks.files import append_training_jsonl, write_summary_csv
from liftlog.sinks.tables import read_athlete_table, write_athlete_table

__all__ = ["append_training_jsonl", "read_athlete_table", "write_athlete_table", "write_summary_csv"]
