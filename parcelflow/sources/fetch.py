"""Sending tiles to the transaction search service, and replaying recorded answers.

A transport turns a DataFrame of requests ``(zone_id, tile_path, attempt,
geometry)`` into the same rows with ``status``, ``body`` and ``received_at``.
Network errors have a NULL status and the error text as body. Answers are
written to storage by the caller before they are used, because a Python
source runs again on every action and would spend quota twice. A journal also
keeps single answers, for tasks that die before theirs are written.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass, field

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.sources.journal import RequestJournal

# Fixed search bounds sent with every request: price at most 1e17, dates
# strictly before 2025-08-15, and no buffer around the polygon.
SEARCH_FILTERS = (
    ("valeurfonc[lte]", "100000000000000000"),
    ("datemut[lt]", "2025-08-15"),
    ("buffer", "0"),
)
SEARCH_ENDPOINT = "mutation/search"
MAX_IN_FLIGHT = 100

ANSWER_SCHEMA = ("zone_id string, tile_path string, attempt int, status int, body string, "
                 "received_at timestamp")


class Transport:
    """Answers a DataFrame of tile requests."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        raise NotImplementedError


@dataclass
class HttpTransport(Transport):
    """POSTs ``{"geojson": geometry}`` for each tile to ``{base_url}/{key}/{endpoint}``.

    At most ``max_in_flight`` requests are open at once: each task keeps its
    share of them open and hands every answer on as it arrives. With a
    ``journal``, answers that an earlier attempt of a task or run received are
    taken from there. The key never appears in a table, file or message.
    """

    base_url: str
    api_key: str
    endpoint: str = SEARCH_ENDPOINT
    filters: tuple = SEARCH_FILTERS
    max_in_flight: int = MAX_IN_FLIGHT
    timeout_s: float = 120.0
    journal: RequestJournal | None = None
    opener: Callable = urllib.request.urlopen
    headers: dict = field(default_factory=lambda: {"Content-Type": "application/json",
                                                   "accept": "application/json"})

    def request_url(self) -> str:
        return (f"{self.base_url.rstrip('/')}/{self.api_key}/{self.endpoint}?"
                + urllib.parse.urlencode(list(self.filters)))

    def _ask(self, request) -> pd.DataFrame:
        key = (request.zone_id, request.tile_path, int(request.attempt))
        known = self.journal.answer_to(key) if self.journal else None
        if known is None:
            if self.journal:
                self.journal.sending(key)
            known = post_geometry(self.request_url(), dict(self.headers), request.geometry, self.timeout_s,
                                  self.api_key, self.opener)
            if self.journal and known[0] is not None:
                self.journal.answered(key, *known)
        status, body, received_at = known
        return pd.DataFrame({"zone_id": [key[0]], "tile_path": [key[1]], "attempt": [key[2]],
                             "status": pd.array([status], dtype="Int32"), "body": [body],
                             "received_at": [received_at]})

    def fetch(self, requests: DataFrame) -> DataFrame:
        tasks = min(self.max_in_flight, requests.sparkSession.sparkContext.defaultParallelism)

        def send(batches):
            number = TaskContext.get().partitionId()
            share = self.max_in_flight // tasks + (number < self.max_in_flight % tasks)
            with ThreadPoolExecutor(share) as pool:
                open_ = set()
                for request in (row for pdf in batches for row in pdf.itertuples(index=False)):
                    if len(open_) == share:
                        done, open_ = wait(open_, return_when=FIRST_COMPLETED)
                        yield from (answer.result() for answer in done)
                    open_.add(pool.submit(self._ask, request))
                while open_:
                    done, open_ = wait(open_, return_when=FIRST_COMPLETED)
                    yield from (answer.result() for answer in done)

        return requests.repartition(tasks).mapInPandas(send, ANSWER_SCHEMA)


def post_geometry(url: str, headers: dict, geometry: str, timeout: float, secret: str,
                  opener=urllib.request.urlopen) -> tuple:
    """POST ``{"geojson": geometry}``; returns (status, body, received_at).

    HTTP errors keep their status and body; a network error or an answer that
    was cut off, also that of an HTTP error, has no status and the error's text
    as body, with the key removed.
    """
    payload = json.dumps({"geojson": json.loads(geometry)}).encode()
    req = urllib.request.Request(url, data=payload, headers=headers, method="POST")
    try:
        try:
            with opener(req, timeout=timeout) as resp:
                status, body = resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            with err:
                status, body = err.code, err.read().decode("utf-8", "replace")
    except (urllib.error.URLError, http.client.HTTPException, OSError) as err:
        status, body = None, str(err).replace(secret, "***")
    return status, body, dt.datetime.now(dt.timezone.utc)


class LogReplayTransport(Transport):
    """Answers requests from a recorded fetch log of one run, by a join.

    Re-running an extraction against its own log rebuilds exactly the same
    staging without calling the service. When a tile attempt was logged more
    than once, the latest answer is used; a request the log never saw gets
    a NULL status.
    """

    def __init__(self, log: DataFrame, run_id: int):
        latest = Window.partitionBy("zone_id", "tile_path", "attempt").orderBy(
            F.col("received_at").desc(), F.col("status").desc_nulls_last(), F.col("body").desc())
        # Every round of an extraction looks answers up here; resolve them once.
        self.answers = (log.where(F.col("run_id") == run_id)
                        .withColumn("_k", F.row_number().over(latest)).where(F.col("_k") == 1)
                        .select("zone_id", "tile_path", "attempt", "status", "body", "received_at")
                        .persist())

    def fetch(self, requests: DataFrame) -> DataFrame:
        keys = ["zone_id", "tile_path", "attempt"]
        joined = requests.select(*keys).join(self.answers, keys, "left")
        return joined.select(*keys, "status",
                             F.coalesce("body", F.lit("no answer in the log")).alias("body"),
                             F.coalesce("received_at", F.current_timestamp()).alias("received_at"))
