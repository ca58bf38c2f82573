"""Task-level progress checkpoints for side effects that should not be repeated when Spark reruns a task."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

from pricetide.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Journal:
    """A directory in shared storage where each task writes one Parquet file of results per `every` rows.

    Spark commits its own output only when a job succeeds. These files are visible immediately, so they survive
    executor loss and aborted jobs. They are written by PyArrow, which must be able to open `folder` on the executors.
    """

    folder: str
    every: int = 100

    def __post_init__(self) -> None:
        if self.every < 1:
            raise ValueError("an entry needs at least one row")

    @property
    def pattern(self) -> str:
        """The glob pattern matching the entries of all tasks."""
        return f"{self.folder}/task-*/*.parquet"

    def entries(self, partition_id: int) -> Iterator[tuple[int, pa.Table]]:
        """Yield entries from previous task attempts in order, as (cumulative rows processed, new results)."""
        filesystem, task_dir = self._open(partition_id)
        filesystem.create_dir(task_dir)
        names = (
            file_info.base_name
            for file_info in filesystem.get_file_info(fs.FileSelector(task_dir))
        )
        for name in sorted(name for name in names if name.endswith(".parquet")):
            with filesystem.open_input_file(f"{task_dir}/{name}") as entry:
                yield int(name.partition(".")[0]), pq.ParquetFile(entry).read()

    def add(self, partition_id: int, n_processed: int, results: pa.Table) -> None:
        """Write results to a temporary file, then rename it so readers never see a partial entry."""
        filesystem, task_dir = self._open(partition_id)
        temp_path = f"{task_dir}/_{uuid4().hex}"
        pq.write_table(results, temp_path, filesystem=filesystem)
        filesystem.move(temp_path, f"{task_dir}/{n_processed:012d}.parquet")

    def _open(self, partition_id: int) -> tuple[fs.FileSystem, str]:
        uri = re.sub("^s3[an]:", "s3:", f"{self.folder}/task-{partition_id}")
        return fs.FileSystem.from_uri(quote(uri, safe=":/@"))
