"""A fake transport for comparing the live client with join-based replay of recorded responses."""

from collections import Counter
from functools import partial

from restframe import LiveApi
from restframe.protocol.client import Transport
from restframe.protocol.messages import Response
from tests.bruteforce import basics


class Playback(Transport):
    """Transport that replays each request's next recorded response, counting attempts per chain."""

    def __init__(self, rows):
        rows = sorted(rows, key=lambda row: -row["response_id"])
        self._rows = {
            (basics.identity(row["url"], basics.request(row)), row["attempt"]): row
            for row in rows
        }
        self._sent = Counter()

    def begin_chain(self):
        self._sent.clear()

    def send(self, url, request, policy, connection):
        request_key = basics.identity(url, vars(request))
        self._sent[request_key] += 1
        row = self._rows.get((request_key, self._sent[request_key]))
        if row is None:
            return Response()
        headers = dict(row["response_headers"] or ())
        latencies = (row.get("connect_ms"), row.get("read_ms"))
        return Response(
            row["status"],
            *latencies,
            headers.get("location"),
            headers,
            row["body"] or b""
        )


def live(responses, max_tries=None, **options):
    """Return a ``LiveApi`` that replays responses from a small DataFrame or list of rows.

    By default, the API imposes no timeout or retry limit of its own.
    """
    rows = responses if isinstance(responses, list) else responses.toArrow().to_pylist()
    return LiveApi(
        transport=partial(Playback, rows), max_tries=max_tries, timeout_ms=0, **options
    )
