"""Per-task client for the Elasticsearch and OpenSearch bulk and scroll APIs."""

from __future__ import annotations

import http.client
import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from http import HTTPStatus
from urllib.parse import urlsplit

from tillbook.sinks.retry import Retry

_DOCUMENTS_PER_PAGE = 1000
_SCROLL_KEEP_ALIVE = "5m"
_SOURCE_KEY = re.compile(r'"_source"\s*:\s*')


class SearchClusterError(OSError):
    """Raised when a search cluster request fails fully or partially."""


@dataclass(frozen=True)
class SearchCluster:
    """A search cluster client and its connection settings."""

    url: str
    headers: dict[str, str] = field(repr=False)
    actions_per_request: int
    retries: Retry
    connect: Callable[[str], http.client.HTTPConnection] | None

    def apply(self, actions: Sequence[str]) -> None:
        """Send NDJSON bulk actions in batches. Version conflicts are treated as success."""
        with closing(self._open()) as connection:
            for start in range(0, len(actions), self.actions_per_request):
                body = "".join(actions[start : start + self.actions_per_request])
                self.retries.run(
                    partial(self._bulk, connection, body),
                    (OSError, http.client.HTTPException),
                )

    def refresh(self, index: str) -> None:
        """Refresh ``index`` so that all previous writes are searchable."""
        with closing(self._open()) as connection:
            self._post(connection, f"{index}/_refresh?ignore_unavailable=true", "")

    def scroll(
        self, index: str, slice_id: int, num_slices: int
    ) -> Iterator[list[tuple[str, str, int]]]:
        """Yield pages of (id, raw JSON source, version) tuples for one slice of a sliced scroll."""
        path = f"{index}/_search?scroll={_SCROLL_KEEP_ALIVE}&ignore_unavailable=true"
        query = {"size": _DOCUMENTS_PER_PAGE, "sort": ["_doc"], "version": True}
        query |= (
            {"slice": {"id": slice_id, "max": num_slices}} if num_slices > 1 else {}
        )
        with closing(self._open()) as connection:
            while True:
                # Retrying a scroll request could skip a page, so let Spark retry the whole task instead.
                response_body = self._post(connection, path, json.dumps(query))
                page = json.loads(response_body)
                if page["_shards"]["failed"]:
                    raise SearchClusterError(
                        f"some shards did not answer: {page['_shards']}"
                    )
                if not (hits := page["hits"]["hits"]):
                    return
                yield [
                    (hit["_id"], source, hit["_version"])
                    for hit, source in zip(
                        hits, _extract_raw_sources(response_body), strict=True
                    )
                ]
                path, query = "_search/scroll", {
                    "scroll": _SCROLL_KEEP_ALIVE,
                    "scroll_id": page["_scroll_id"],
                }

    def _open(self) -> http.client.HTTPConnection:
        parsed_url = urlsplit(self.url)
        connection_cls = (
            http.client.HTTPSConnection
            if parsed_url.scheme == "https"
            else http.client.HTTPConnection
        )
        return (self.connect or partial(connection_cls, timeout=60))(parsed_url.netloc)

    def _bulk(self, connection: http.client.HTTPConnection, body: str) -> None:
        for item in json.loads(
            self._post(connection, "_bulk", body, "application/x-ndjson")
        )["items"]:
            (result,) = item.values()
            if "error" in result and result["status"] != HTTPStatus.CONFLICT:
                raise SearchClusterError(f"bulk request failed: {result}")

    def _post(
        self,
        connection: http.client.HTTPConnection,
        path: str,
        body: str,
        kind: str = "application/json",
    ) -> str:
        try:
            full_path = f"{urlsplit(self.url).path.rstrip('/')}/{path}"
            connection.request(
                "POST", full_path, body.encode(), {"Content-Type": kind, **self.headers}
            )
            response = connection.getresponse()
            response_body = response.read().decode()
        except (OSError, http.client.HTTPException):
            # Close the connection so that the next request reconnects.
            connection.close()
            raise
        if response.status != HTTPStatus.OK:
            raise SearchClusterError(
                f"request failed with status {response.status}: {response_body}"
            )
        return response_body


def _extract_raw_sources(response_body: str) -> Iterator[str]:
    """Yield each hit's raw ``_source`` JSON. Parsing and reserializing it would change its formatting."""
    decoder, position = json.JSONDecoder(), 0
    while key_match := _SOURCE_KEY.search(response_body, position):
        _, position = decoder.raw_decode(response_body, key_match.end())
        yield response_body[key_match.end() : position]
