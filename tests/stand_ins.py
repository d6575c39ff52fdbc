"""Fakes for a search cluster and Spark's Kafka connector. Both persist the data they receive to a folder."""

import io
import json
import pickle
import sys
import time
import uuid
from datetime import datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tillbook.session import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])


def save(folder, entry):
    Path(folder).mkdir(exist_ok=True)
    temp_path = Path(folder, f"{time.time_ns()}-{uuid.uuid4().hex}")
    temp_path.write_bytes(pickle.dumps(entry))
    temp_path.rename(temp_path.with_suffix(".entry"))


def load_entries(folder):
    """Load the entries saved in a folder, oldest first."""
    return [
        pickle.loads(path.read_bytes()) for path in sorted(Path(folder).glob("*.entry"))
    ]


class FakeSearchConnection:
    """Fake connection that injects the given failures, then persists bulk requests using external versioning."""

    def __init__(self, folder, failures, host):
        self.folder = folder
        self.failures = list(failures)
        self.host = host
        self.status, self.answer = 200, "{}"

    def request(self, method, path, body, headers):
        failure = self.failures.pop(0) if self.failures else None
        self.status = 429 if failure == "busy" else 200
        if failure == "reset":
            raise ConnectionResetError
        if failure:
            self.answer = json.dumps(
                {"items": [{"index": {"status": 503, "error": {}}}]}
            )
        elif path == "/_bulk":
            request = {
                "line": f"{method} {self.host}{path}",
                "headers": headers,
                "body": body.decode(),
            }
            self.answer = json.dumps(
                {"items": list(self.apply(request, self.documents()))}
            )
            save(self.folder, request)
        elif "_search" in path:
            self.answer = self.page(json.loads(body))

    def getresponse(self):
        response = io.BytesIO(self.answer.encode())
        response.status = self.status
        return response

    def close(self):
        self.answer = "{}"

    def documents(self):
        documents = {}
        for request in load_entries(self.folder):
            list(self.apply(request, documents))
        return documents

    def apply(self, request, documents):
        lines = iter(request["body"].split("\n")[:-1])
        for line in lines:
            ((action, metadata),) = json.loads(line).items()
            result = {"status": 200}
            if action == "delete":
                result = (
                    result if documents.pop(metadata["_id"], None) else {"status": 404}
                )
            elif (source := next(lines)) and metadata["version"] >= documents.get(
                metadata["_id"], (0,)
            )[0]:
                documents[metadata["_id"]] = metadata["version"], source
            else:
                result = {
                    "status": 409,
                    "error": {"type": "version_conflict_engine_exception"},
                }
            yield {action: result}

    def page(self, query):
        slice_spec = query.get("slice", {"id": 0, "max": 1})
        slice_id, num_slices, offset = query.get(
            "scroll_id", [slice_spec["id"], slice_spec["max"], 0]
        )
        documents = sorted(self.documents().items())[slice_id::num_slices][
            offset : offset + 25
        ]
        hits = [
            f'{{"_id":"{key}","_version":{version},"_source":{source}}}'
            for key, (version, source) in documents
        ]
        envelope = json.dumps(
            {
                "_scroll_id": [slice_id, num_slices, offset + 25],
                "_shards": {"failed": 0},
            }
        )
        return f'{envelope[:-1]},"hits":{{"hits":[{",".join(hits)}]}}}}'


class FakeKafkaConnector(DataSource):
    """Fake Kafka connector that treats the bootstrap servers option as a folder path.

    As with the real connector, a rejected message fails the entire write task.
    """

    @classmethod
    def name(cls):
        return "kafka_stand_in"

    def schema(self):
        headers = "array<struct<key string, value binary>>"
        return f"key binary, value binary, headers {headers}, partition int, offset bigint, timestamp timestamp"

    def reader(self, schema):
        return _FakeKafkaReader(
            Path(self.options["kafka.bootstrap.servers"], self.options["subscribe"])
        )

    def writer(self, schema, overwrite):
        folder = Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        return _FakeKafkaWriter(folder, self.options.get("refuse"))


class _FakeKafkaReader(DataSourceReader):
    def __init__(self, folder):
        self.folder = folder

    def read(self, partition):
        for offset, message in enumerate(load_entries(self.folder)):
            yield *message, 0, offset, datetime(2025, 1, 15)


class _FakeKafkaWriter(DataSourceWriter):
    def __init__(self, folder, refused_text):
        self.folder = folder
        self.refused_text = refused_text

    def write(self, iterator):
        for row in iterator:
            if self.refused_text and self.refused_text in row.value:
                raise OSError("made-up refusal")
            save(
                self.folder,
                (row.key.encode(), row.value.encode(), list(map(tuple, row.headers))),
            )
        return WriterCommitMessage()
