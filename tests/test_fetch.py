import http.client
import io
import json
import os
import time
import urllib.error
import uuid

import pytest

from parcelflow.sources.fetch import SEARCH_FILTERS, HttpTransport, post_geometry
from parcelflow.sources.journal import RequestJournal

GEOMETRY = json.dumps({"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]})


class _Answer:
    def __init__(self, status, body):
        self.status, self._body = status, body

    def read(self):
        return self._body.encode()

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_url_carries_key_endpoint_and_filters():
    # Made-up service address and key.
    t = HttpTransport(base_url="https://search.example/", api_key="k123")
    url = t.request_url()
    assert url.startswith("https://search.example/k123/mutation/search?")
    assert "valeurfonc%5Blte%5D=100000000000000000" in url and "datemut%5Blt%5D=2025-08-15" in url
    assert "buffer=0" in url and dict(SEARCH_FILTERS)["buffer"] == "0"


def test_post_sends_the_geometry_and_reads_answers():
    seen = {}

    def opener(req, timeout):
        seen["body"] = json.loads(req.data)
        seen["method"] = req.get_method()
        return _Answer(200, '{"features": []}')

    status, body, _ = post_geometry("https://x/k/e", {"accept": "application/json"}, GEOMETRY, 5, "k",
                                    opener)
    assert (status, body) == (200, '{"features": []}')
    assert seen == {"body": {"geojson": json.loads(GEOMETRY)}, "method": "POST"}


def test_http_and_network_errors():
    def refuse(req, timeout):
        raise urllib.error.HTTPError(req.full_url, 403, "Forbidden", {},
                                     io.BytesIO(b'{"message":"Surface 12 km2 du GeoJSON trop grande"}'))

    def fail(req, timeout):
        raise urllib.error.URLError("connection reset by peer while calling https://x/secret-key/e")

    assert post_geometry("https://x/k/e", {}, GEOMETRY, 5, "k", refuse)[:2] == (
        403, '{"message":"Surface 12 km2 du GeoJSON trop grande"}')
    status, body, _ = post_geometry("https://x/secret-key/e", {}, GEOMETRY, 5, "secret-key", fail)
    assert status is None and "secret-key" not in body and "connection reset" in body


def test_cut_off_answer_is_a_network_error():
    def cut(req, timeout):
        raise http.client.IncompleteRead(b"{")

    assert post_geometry("https://x/k/e", {}, GEOMETRY, 5, "k", cut)[0] is None


def test_cut_off_error_answer_is_a_network_error():
    class Cut(io.BytesIO):
        def read(self, *args):
            raise http.client.IncompleteRead(b"{")

    def refuse(req, timeout):
        raise urllib.error.HTTPError(req.full_url, 403, "Forbidden", {}, Cut())

    assert post_geometry("https://x/k/e", {}, GEOMETRY, 5, "k", refuse)[0] is None


def _requests(spark, n):
    return spark.range(n).selectExpr("concat('z', id) AS zone_id", "'' AS tile_path", "1 AS attempt",
                                     f"'{GEOMETRY}' AS geometry")


class SlowService:
    """Answers after a while and notes in a folder when each request was open."""

    def __init__(self, folder, seconds=0.0, dies_at=None):
        self.folder, self.seconds, self.dies_at = folder, seconds, dies_at

    def __call__(self, req, timeout):
        began = time.time()
        if self.dies_at is not None and len(os.listdir(self.folder)) >= self.dies_at:
            os._exit(1)
        time.sleep(self.seconds)
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as file:
            file.write(f"{began} {time.time()}")
        return _Answer(200, '{"features": []}')


def test_requests_are_open_in_parallel_up_to_the_limit(spark, scratch_dir):
    transport = HttpTransport("https://x", "k", max_in_flight=30, opener=SlowService(scratch_dir, 0.5))
    answers = transport.fetch(_requests(spark, 200)).collect()
    assert {r.zone_id for r in answers} == {f"z{i}" for i in range(200)} and {r.status for r in answers} == {200}
    events = []
    for name in os.listdir(scratch_dir):
        began, ended = map(float, open(os.path.join(scratch_dir, name)).read().split())
        events += [(began, 1), (ended, -1)]
    in_flight = most = 0
    for _, change in sorted(events):
        in_flight += change
        most = max(most, in_flight)
    assert 20 <= most <= 30


def test_restarted_fetch_sends_no_answered_request_again(spark, tmp_path):
    (tmp_path / "calls").mkdir()
    journal, calls = RequestJournal(str(tmp_path / "journal")), str(tmp_path / "calls")

    def fetch(service):
        return HttpTransport("https://x", "k", max_in_flight=8, opener=service, journal=journal).fetch(
            _requests(spark, 60)).collect()

    with pytest.raises(Exception):
        fetch(SlowService(calls, 0.02, dies_at=25))
    answered = len(os.listdir(tmp_path / "journal" / "answered"))
    ledger = journal.requests(spark)
    assert 0 < ledger.where("answered_at IS NOT NULL").count() <= answered <= ledger.count() < 60
    sent_before = len(os.listdir(calls))
    assert len(fetch(SlowService(calls))) == 60
    # An answer that came as its task died may not have been recorded; those few are asked again.
    done = journal.requests(spark)
    assert done.count() == done.where("answered_at IS NOT NULL").count() == 60
    assert len(os.listdir(calls)) - sent_before == 60 - answered
    assert len(fetch(SlowService(calls, dies_at=0))) == 60
