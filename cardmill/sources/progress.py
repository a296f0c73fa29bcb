"""Progress tracking for long-running jobs, so that a restart can skip completed parts."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cardmill.sources.files import HadoopDirectory


class ProgressLog:
    """An append-only log of numbered files marking parts as started or finished. A part's latest entry is its status."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = HadoopDirectory(spark, path)

    def finished(self) -> set[str]:
        """Return the parts whose latest attempt completed."""
        completed: set[str] = set()
        for name in self._folder.data_names():
            entry = self._folder.read_json(name)
            completed = (
                completed.union(entry["parts"])
                if entry["finished"]
                else completed.difference(entry["parts"])
            )
        return completed

    @contextmanager
    def working_on(self, parts: Sequence[str]) -> Iterator[None]:
        """Mark the parts as unfinished on entry and as finished if the block succeeds."""
        self._note(parts, finished=False)
        yield
        self._note(parts, finished=True)

    def _note(self, parts: Sequence[str], finished: bool) -> None:
        sequence_number = len(self._folder.data_names())
        self._folder.write_json(
            f"{sequence_number:08d}.json", {"parts": list(parts), "finished": finished}
        )
