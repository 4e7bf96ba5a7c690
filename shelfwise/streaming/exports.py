"""Ingest CSV exports as they arrive in a watched folder."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.sources.csv_files import assemble_records, read_lines
from shelfwise.sources.exports import ExportLog
from shelfwise.sources.store import Store
from shelfwise.streaming.sinks import batch_writer


def ingest_exports(folder: str, store: Store, **options) -> DataStreamWriter:
    """Ingest each new file into the store's `ExportLog` exactly once. Files must appear atomically.

    `options` are passed to the file source, for example `maxFilesPerTrigger`.
    """

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        ExportLog(store).add(assemble_records(lines), batch_id)

    lines = read_lines(store.spark, folder, streaming=True, **options)
    return batch_writer(lines, store, "exports", process_batch, stateful=False)
