import json
import uuid

import pytest
from scanledger.sources.responses import read_responses
from scanledger.sources.tables import load
from tests.builders import rows, write_tree


def make_json_line(seq, **overrides):
    defaults = {
        "run_id": 1,
        "level": "PATIENT",
        "status": 65280,
        "received_at": "2024-03-10T02:30:00.000001",
    }
    return json.dumps(
        {"seq": seq, **defaults, "tags": {"Empty": "", "Null": None}, **overrides}
    )


def test_read_responses_skips_malformed_json_lines_with_warning(
    spark, tmp_path, caplog
):
    landing_dir = write_tree(
        tmp_path, {"a.jsonl": f"{make_json_line(1)}\n{make_json_line(2)[:40]}".encode()}
    )
    assert rows(read_responses(spark, landing_dir, "json"), "seq") == [(1,)]
    assert "left out 1 broken lines" in caplog.text
