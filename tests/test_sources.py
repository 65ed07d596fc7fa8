"""File readers and catalog helpers on small files and tables built here."""

from __future__ import annotations

import datetime as dt
import os

from tillroll.sources import catalog, files


def _write(path: str, text: str, encoding: str = "utf-8") -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text.encode(encoding))
    return path


def test_csv_typed_keeps_every_line(spark, scratch_dir):
    # Made-up sales file with CRLF line ends, a .txt extension and a bad date.
    path = _write(f"{scratch_dir}/sales.txt",
                  "customer_id,order_date,product_id\r\nA,2021-01-01,1\r\nB,01/02/2021,2\r\n"
                  "C,2021-01-03,x\r\n")
    rows = files.csv_typed(spark, path, "customer_id string, order_date date, product_id bigint") \
        .orderBy("customer_id").collect()
    assert [tuple(r) for r in rows] == [("A", dt.date(2021, 1, 1), 1), ("B", None, 2),
                                        ("C", dt.date(2021, 1, 3), None)]


def test_csv_inferred_and_strings(spark, scratch_dir):
    path = _write(f"{scratch_dir}/members.csv",
                  "customer_id,join_date\nA,2021-01-07\nB,2021-01-09\n")
    inferred = files.csv_inferred(spark, path)
    assert dict(inferred.dtypes)["join_date"] == "date"
    strings = files.csv_strings(spark, path, {"join_date": "date"})
    assert [tuple(r) for r in strings.orderBy("customer_id").collect()] == \
        [("A", dt.date(2021, 1, 7)), ("B", dt.date(2021, 1, 9))]


def test_delimited_latin1_keeps_zip_zeros(spark, scratch_dir):
    # Made-up customer line in Latin-1 with a leading-zero zip code.
    path = _write(f"{scratch_dir}/customer", "7|Peña|Ruiz|00074\n", encoding="latin-1")
    df = files.delimited(spark, path, "customer_id bigint, fname string, lname string, zip string",
                         encoding="ISO-8859-1")
    assert [tuple(r) for r in df.collect()] == [(7, "Peña", "Ruiz", "00074")]


def test_delimited_timestamps(spark, scratch_dir):
    path = _write(f"{scratch_dir}/orders", "1|2021-10-30 08:15:00.0|5|CLOSED\n")
    df = files.delimited(spark, path, "order_id bigint, order_date timestamp_ntz, "
                                      "order_customer_id bigint, order_status string")
    assert df.first().order_date == dt.datetime(2021, 10, 30, 8, 15)


def test_catalog_append_and_replace(spark, scratch_dir):
    db = "catalog_test_db"
    catalog.create_database(spark, db, f"{scratch_dir}/db", use=False)
    catalog.create_table(spark, f"{db}.members", [("customer_id", "string"), ("join_date", "date")],
                         "orc")
    rows = spark.createDataFrame([("A", dt.date(2021, 1, 7))], "c string, d date")
    catalog.append_table(rows, f"{db}.members")
    catalog.append_table(rows, f"{db}.members")
    assert catalog.table_scan(spark, f"{db}.members").count() == 2
    catalog.replace_table(rows.toDF("customer_id", "join_date"), f"{db}.copy",
                          location=f"{scratch_dir}/copy")
    catalog.replace_table(rows.toDF("customer_id", "join_date"), f"{db}.copy",
                          location=f"{scratch_dir}/copy")
    assert catalog.table_scan(spark, f"{db}.copy").count() == 1
    listing = catalog.describe(spark.table(f"{db}.members"), "members")
    assert listing == [("members", "customer_id", 1, "string"), ("members", "join_date", 2, "date")]


def test_sql_views_chain_with_dataframe_calls(spark):
    purchases = spark.createDataFrame([("A", 1), ("A", 1), ("B", 2)], "customer_id string, product_id bigint")
    df = catalog.sql_views(spark, """
        WITH counts AS (SELECT customer_id, product_id, COUNT(*) AS n FROM p GROUP BY 1, 2)
        SELECT customer_id, MAX(n) OVER (PARTITION BY customer_id) AS top FROM counts
        WHERE n >= :least""", {"least": 1}, p=purchases)
    assert sorted(tuple(r) for r in df.where("top > 1").collect()) == [("A", 2)]


def test_command_line_runs_a_job(spark, sf001, scratch_dir):
    from tillroll.__main__ import find_job, main
    assert find_job("customer_spend").__name__ == "customer_spend"
    main(["top_product", sf001, "--out", f"{scratch_dir}/top"])
    assert spark.read.parquet(f"{scratch_dir}/top").count() == 1


def test_csv_lines_inferred_types_and_names(spark, scratch_dir):
    lines = spark.createDataFrame(
        [("customer_id,join_date",), ("A,2021-01-07",), ("B,2021-01-09",),
         ("customer_id,join_date",)], "text string")
    df = files.csv_lines_inferred(lines, "customer_id,join_date", f"{scratch_dir}/lines")
    assert df.columns == ["customer_id", "join_date"]
    assert dict(df.dtypes)["join_date"] == "date"
    assert sorted(r.customer_id for r in df.collect()) == ["A", "B"]


def test_hourly_arrivals_batch(spark):
    import datetime as dt

    from tillroll.operators.feeds import hourly_arrivals
    rows = [(1, "sales", dt.datetime(2021, 1, 1, 10, 5), "a"),
            (2, "sales", dt.datetime(2021, 1, 1, 10, 55), "b"),
            (3, "menu", dt.datetime(2021, 1, 1, 11, 0), "c")]
    df = spark.createDataFrame(rows, "line_id long, feed string, received_at timestamp_ntz, "
                                     "line string")
    got = {(r.feed, r.lines) for r in hourly_arrivals(df).collect()}
    assert got == {("sales", 2), ("menu", 1)}
