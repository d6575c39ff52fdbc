"""Tests for bulk requests and the search index."""

import json

import pytest

from tests import plain_python
from tests.support import (
    make_df,
    get_physical_plan,
    read_table,
    make_record,
    run_sql,
    collect_sorted_tuples,
)
from tillbook.analytics.reconcile import reconcile_index
from tillbook.operators.encode import encode_documents
from tillbook.plans.consumer import stream_document_index
from tillbook.plans.documents import repair_document_index
from tillbook.plans.documents_sql import RECONCILE_INDEX_WITH_TABLE
from tillbook.session import temporary_settings
from tillbook.sinks.index import TOKEN_CONF_KEY, FolderIndex, HttpIndex, open_index
from tillbook.sinks.table import Batch
from tillbook.sources.tables import InputReader


def parse_json_members(document):
    return json.loads(document, object_pairs_hook=list)


def test_folder_index_upsert_avoids_python_udfs(spark, tmp_path, monkeypatch):
    index = FolderIndex(spark, str(tmp_path))
    plans = []
    monkeypatch.setattr(
        index.table, "upsert_unique", lambda df, *_: plans.append(get_physical_plan(df))
    )
    index.upsert(
        encode_documents(make_df(spark, [make_record(1)]), "arrival_seq"),
        Batch("job", 0),
        ["arrival_seq"],
    )
    assert "Arrow" not in plans[0] and "Python" not in plans[0]


def test_open_index_selects_backend_from_destination(spark, tmp_path):
    assert isinstance(open_index(spark, "https://search.invalid"), HttpIndex)
    assert isinstance(open_index(spark, str(tmp_path)), FolderIndex)
    assert [path.name for path in tmp_path.iterdir()] == ["transactions"]


def test_session_token_sets_authorization_header(spark, monkeypatch):
    monkeypatch.setattr(
        "tillbook.sinks.index.HttpIndex", lambda spark, url, headers: headers
    )
    # Dummy token, not a real credential.
    with temporary_settings(spark, {TOKEN_CONF_KEY: "ApiKey xyzzy"}):
        assert open_index(spark, "https://search.invalid") == {
            "Authorization": "ApiKey xyzzy"
        }


def test_stream_upserts_full_documents_and_preserves_unmatched_documents(
    spark, data_dir
):
    expected = {
        row["document_id"]: (row["document_json"], "stored", None, None)
        for row in read_table(data_dir, "stored_documents")
    }
    for key, fields in plain_python.get_latest_messages(
        read_table(data_dir, "transaction_messages")
    ).items():
        document = plain_python.to_json_members(fields)
        expected[key] = (
            document,
            "stream",
            fields["total_sales"],
            dict(document)["transactionDate"],
        )

    rows = collect_sorted_tuples(stream_document_index(spark, data_dir))
    assert len(rows) == len(expected)
    assert {
        key: (parse_json_members(text) if origin == "stream" else text, origin, *rest)
        for key, text, origin, *rest in rows
    } == expected


def test_repair_rewrites_only_mismatched_documents_and_passes_reconciliation(
    spark, data_dir
):
    mismatched_ids = set(
        run_sql(data_dir, RECONCILE_INDEX_WITH_TABLE)["transaction_id"].to_pylist()
    )
    stored_documents = {
        row["document_id"]: row["document_json"]
        for row in read_table(data_dir, "stored_documents")
    }
    expected = {
        key: (
            plain_python.to_json_members(row)
            if key in mismatched_ids
            else stored_documents[key]
        )
        for row in read_table(data_dir, "stored_transactions")
        for key in [row["transaction_id"]]
    }
    index_df = repair_document_index(spark, data_dir)
    actual = [
        (key, parse_json_members(text) if repaired else text)
        for key, text, repaired in collect_sorted_tuples(index_df)
    ]
    assert actual == sorted(expected.items())
    assert reconcile_index(
        InputReader(spark, data_dir).transactions(), index_df
    ).isEmpty()
