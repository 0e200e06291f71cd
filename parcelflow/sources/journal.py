"""A journal of requests in a shared folder, so that a restarted task sends none that was answered.

Tasks write one small file before a request leaves and another when its answer has
come. A task that runs again, on whatever machine, reads them first.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ("zone_id", "tile_path", "attempt")
_SENT, _ANSWERED = "sent", "answered"
_SENT_SCHEMA = "zone_id string, tile_path string, attempt int, at timestamp"


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat()


class RequestJournal:
    """The requests of one run; ``folder`` is an absolute path or URI that all tasks can reach."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def _place(self, kind: str, request: tuple) -> tuple[fs.FileSystem, str]:
        system, path = fs.FileSystem.from_uri(self.folder)
        name = hashlib.sha256("\0".join(map(str, request)).encode()).hexdigest()
        return system, f"{path}/{kind}/{name}.json"

    def _write(self, kind: str, request: tuple, values: dict) -> None:
        system, path = self._place(kind, request)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        # A file gets its name when it is complete. Names with a dot in front are no data to Spark.
        folder, _, name = path.rpartition("/")
        part = f"{folder}/.{name}.{hashlib.sha256(_now().encode()).hexdigest()[:8]}"
        with system.open_output_stream(part) as file:
            file.write(json.dumps(dict(zip(KEY, request)) | values).encode())
        system.move(part, path)

    def sending(self, request: tuple) -> None:
        """Record a request, (zone_id, tile_path, attempt), before it leaves."""
        self._write(_SENT, request, {"at": _now()})

    def answered(self, request: tuple, status: int, body: str, received_at: dt.datetime) -> None:
        self._write(_ANSWERED, request, {"status": status, "body": body, "at": received_at.isoformat()})

    def answer_to(self, request: tuple) -> tuple[int, str, dt.datetime] | None:
        """The recorded (status, body, received_at) of a request, None if it has to be sent."""
        system, path = self._place(_ANSWERED, request)
        if system.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with system.open_input_stream(path) as file:
            known = json.loads(file.read())
        return known["status"], known["body"], dt.datetime.fromisoformat(known["at"])

    def requests(self, spark: SparkSession) -> DataFrame:
        """All requests of the run so far: zone_id, tile_path, attempt, sent_at, answered_at (NULL without an answer)."""
        def read(kind: str, at: str) -> DataFrame:
            system, path = fs.FileSystem.from_uri(self.folder)
            system.create_dir(f"{path}/{kind}", recursive=True)
            return spark.read.schema(_SENT_SCHEMA).json(f"{self.folder}/{kind}").withColumnRenamed("at", at)

        return (read(_SENT, "sent_at").join(read(_ANSWERED, "answered_at"), list(KEY), "left")
                .select(*KEY, "sent_at", F.col("answered_at")))
