"""Continuous forms of the log jobs (Structured Streaming).

Each stream reads new files from a landing folder with a fixed schema, keeps
its progress (and, for the report, its running group state) in a checkpoint
folder, and writes to a sink that never shows a batch twice: the file sink's
own commit log for flattened rows, and one overwritten partition per batch id
for report updates. Stopping and restarting with the same checkpoint resumes
where it stopped.
"""

from logframe.streaming.labels import label_exposures_stream, read_labels
from logframe.streaming.logs import flatten_ad_log_stream, flatten_rec_log_stream
from logframe.streaming.report import read_report, score_report_stream

__all__ = [
    "flatten_ad_log_stream",
    "flatten_rec_log_stream",
    "label_exposures_stream",
    "read_labels",
    "read_report",
    "score_report_stream",
]
