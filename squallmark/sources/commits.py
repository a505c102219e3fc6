"""A versioned commit log, stored alongside a table, that tracks its committed data files."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from squallmark.errors import SquallmarkError


class CommitLog:
    """JSON commit files versioned from 1, each holding all the table metadata that readers need.

    Commits are atomic because each file is renamed into place. The latest version is found by
    binary search, so lookup cost is logarithmic in the number of commits and needs no Spark job.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self._number, self._record = 0, {}

    def newest(self) -> dict[str, Any]:
        """Return the latest record committed by any process, or an empty dict if there is none."""
        offset = 1
        while self._files.exists(self._file(self._number + offset)):
            offset *= 2
        candidates = range(self._number + 1, self._number + offset)
        if new_count := bisect_left(
            candidates, True, key=lambda n: not self._files.exists(self._file(n))
        ):
            self._number += new_count
            input_stream = self._files.open(self._file(self._number))
            try:
                self._record = json.loads(bytes(input_stream.readAllBytes()))
            finally:
                input_stream.close()
        return self._record

    def add(self, record: dict[str, Any]) -> None:
        """Commit ``record`` as the version after the last one seen; raise on a write conflict."""
        temp_path = self._path(f"{self._folder}/_{uuid.uuid4().hex}")
        output_stream = self._files.create(temp_path, False)
        try:
            output_stream.write(json.dumps(record).encode())
        finally:
            output_stream.close()
        commit_path = self._file(self._number + 1)
        if self._files.exists(commit_path) or not self._files.rename(
            temp_path, commit_path
        ):
            raise SquallmarkError(
                f"Another writer has committed to {self._folder} meanwhile."
            )
        self._number, self._record = self._number + 1, record

    def _file(self, version: int) -> Any:
        return self._path(f"{self._folder}/{version}.json")
