import hashlib
import math
import random
import re
import string

import pytest

from tests.llm.corpora import read_sample_rows
from tillmark.llm import jobs

# All credentials in this file are fake test values.
HEX_SECRET = "9f3b7c1de48a0526bd91f7e3c04a8d65"
BASE64_SECRET = "q7Zp2LxV9mKc4TbR8wYs1NdH6gJf3UeA"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def find_pattern_spans(text: str) -> list[tuple]:
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_hashes_known_pattern_spans_without_python_udfs_or_shuffle(spark, corpus):
    result_df = jobs.document_secrets(spark, corpus)
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for document in read_sample_rows(corpus, "documents"):
        spans, row = (
            find_pattern_spans(document["text"]),
            rows_by_id[document["doc_id"]],
        )
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert set(serialised_spans) <= set(row.spans.split(","))
