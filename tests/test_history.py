"""Record versions against a plain reading of the lines."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.plans import history
from tillroll.tables import table_path

from . import feed_plain as plain
from .compare import rows_of
from .conftest import data_root

COLUMNS = ["feed", "record_key", "version", "from_line", "to_line", "line"]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_versions_equal_a_plain_reading(spark, scratch_dir, name):
    path = table_path(f"{data_root()}/{name}", "feed_lines")
    records: dict[tuple, list] = {}
    for r in sorted(pq.read_table(path).to_pylist(), key=lambda r: (r["line_id"], r["line"])):
        status, _, row = plain.judge(r["feed"], r["line"])
        if r["feed"] != "sales" and status == "loaded" and row[0] is not None:
            found = records.setdefault((r["feed"], str(row[0])), [])
            if not found or found[-1][0] != row:
                found.append((row, r["line_id"], r["line"].removesuffix("\r")))
    want = Counter()
    for key, found in records.items():
        ends = [line_id for _, line_id, _ in found[1:]] + [None]
        want.update((*key, i + 1, line_id, end, line) for i, ((_, line_id, line), end) in enumerate(zip(found, ends)))
    lines = spark.read.parquet(path)
    whole = history.continue_history(lines, f"{scratch_dir}/whole")
    assert rows_of(whole.select(*COLUMNS)) == want
    middle = lines.agg(F.expr("median(line_id)")).first()[0]
    first = history.continue_history(lines.where(F.col("line_id") <= middle), f"{scratch_dir}/first")
    second = history.continue_history(lines.where(F.col("line_id") > middle), f"{scratch_dir}/second", first)
    assert rows_of(second.select(*COLUMNS)) == want


def test_versions_by_hand(spark, scratch_dir):
    # Made-up lines: the price returns to an earlier one, 04.0 is the same as 4, a field becomes empty.
    lines = ["7,Tofu,4", "07,Tofu,04.0\r", "7,Tofu,5", "7,Tofu,4", "7,Tofu,", "7,Tofu,", "7,,", "x,Tofu,1", ",Tofu,1"]
    frame = spark.createDataFrame([(i, "menu", x, None) for i, x in enumerate(lines)], "line_id bigint, feed string, line string, received_at timestamp_ntz")
    rows = history.continue_history(frame, scratch_dir).orderBy("version").collect()
    assert [(r.record_key, r.from_line, r.to_line) for r in rows] == [("7", 0, 2), ("7", 2, 3), ("7", 3, 4), ("7", 4, 6), ("7", 6, None)]
