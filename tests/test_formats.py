"""Jobs read CSV, whole-file JSON and JSON-lines exports as they read Parquet."""

from __future__ import annotations

import json
import tempfile
from silverline.plans.silver import silver_frame

# A made-up department whose text holds what CSV must quote.
TEXT = 'first line\nsecond, with "quotes" and \\ and ü'


def test_json_documents_and_lines_give_the_same_tasks(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [{"id": f"t{i}", "project_id": "p", "assigned_to": "e", "name": TEXT, "actual_hours": i} for i in range(3)]
    with open(f"{folder}/tasks.json", "w") as f:
        json.dump(rows, f, indent=1)
    with open(f"{folder}/tasks.jsonl", "w") as f:
        f.writelines(json.dumps(r) + "\n" for r in rows)
    for kind in ("json", "jsonl"):
        got = silver_frame(spark, folder, "tasks", formats={"tasks": kind}).collect()
        assert sorted((r.id, r.name, r.actual_hours, r.status) for r in got) == [
            ("t0", TEXT, 0, "Unknown"), ("t1", TEXT, 1, "Unknown"), ("t2", TEXT, 2, "Unknown")]
