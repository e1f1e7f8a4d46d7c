"""Round trips through the relational and document sinks (made-up rows)."""

import json
import os
import tempfile
from tallyflow.sinks.documents import document_sink, read_documents


def test_documents_keep_nulls_and_append(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="docs-"), "users")
    users = spark.createDataFrame([(1, "bj"), (2, None)], "id int, name string")
    document_sink(users, target, batch_size=1)
    document_sink(users, target, batch_size=1)
    docs = [json.loads(r.doc) for r in read_documents(spark, target).collect()]
    assert len(docs) == 4
    assert {"id": 2, "name": None} in docs
