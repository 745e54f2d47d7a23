"""Upload-log checks, current versions, streaming and incremental loading."""

from __future__ import annotations

import datetime as dt

from servicebay.operators.exports import current_versions, export_headers, upsert_versions, validate_files
from servicebay.schema import VISIT_TEXT_COLUMNS, VISIT_TEXT_SCHEMA
from servicebay.sources.exports import EXPORT_FILES_SCHEMA
from servicebay.sources.stage import read_stage_table, write_stage_table

T0 = dt.datetime(2024, 1, 1, 12, 0)


def _files(spark, rows):
    return spark.createDataFrame(rows, EXPORT_FILES_SCHEMA)


def _line(file_id, line_no, **cells):
    values = {c: None for c in VISIT_TEXT_COLUMNS}
    values.update(cells)
    return (file_id, line_no, T0, *[values[c] for c in VISIT_TEXT_COLUMNS])


def test_headers_and_file_report(spark):
    files = _files(
        spark,
        [
            (1, "HRB", "a.csv", T0, dt.date(2024, 1, 1), dt.date(2024, 1, 31), [" Job Card No ", "Return Visit ?", None], 3),
            (2, "HRB", "b.csv", T0, dt.date(2024, 1, 1), dt.date(2024, 1, 31), ["Customer_ID"], 1),
            (3, "PLM", "c.csv", T0, dt.date(2024, 1, 1), dt.date(2024, 1, 31), ["Date"], 2),
        ],
    )
    heads = {(r["file_id"], r["position"]): (r["column_name"], r["known"]) for r in export_headers(files).collect()}
    assert heads[(1, 1)] == ("Job_Card_No", True)
    assert heads[(1, 2)] == ("Return_Visit_", False)
    assert heads[(1, 3)] == (None, False)
    # File 1 landed line 1 twice and line 2 once; file 9 is not in the log.
    lines = spark.createDataFrame([_line(1, 1), _line(1, 1), _line(1, 2), _line(2, 1), _line(9, 1)], VISIT_TEXT_SCHEMA)
    report = {r["file_id"]: r for r in validate_files(files, lines).collect()}
    assert (report[1]["landed_lines"], report[1]["repeated_lines"], report[1]["missing_lines"]) == (2, 1, 1)
    assert (report[1]["unknown_headers"], report[1]["is_valid"]) == (2, False)
    assert report[2]["is_valid"] is True
    assert (report[3]["landed_lines"], report[3]["missing_lines"]) == (0, 2)
    assert 9 not in report


def test_current_versions_precedence_and_idempotence(spark):
    jan, feb = dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    resent_at, fixed_at = T0 + dt.timedelta(days=90), T0 + dt.timedelta(days=30)
    tagged = spark.createDataFrame(
        [
            (1, 1, "HRB/1", "open", jan, T0),  # original upload
            (2, 1, "HRB/1", "open", jan, resent_at),  # re-send of it, arriving last
            (3, 5, "HRB/1", "closed", feb, fixed_at),  # correction in a later period's file
            (1, 2, "HRB/2", "x", jan, T0),
        ],
        "file_id bigint, line_no int, Job_Card_No string, Status string, _period_end date, _file_received_at timestamp",
    )
    current = {r["Job_Card_No"]: (r["file_id"], r["Status"]) for r in current_versions(tagged).collect()}
    # The correction in the later period wins over the later re-send of the original.
    assert current == {"HRB/1": (3, "closed"), "HRB/2": (1, "x")}
    once = current_versions(tagged)
    twice = upsert_versions(once, tagged)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_stage_table_optional_read(spark, tmp_path):
    from servicebay.schema import CLEAN_VISIT_SCHEMA

    empty = read_stage_table(spark, str(tmp_path / "never_written"), CLEAN_VISIT_SCHEMA, optional=True)
    assert empty.count() == 0 and empty.schema == CLEAN_VISIT_SCHEMA
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 3, 4, 5, 123456))], "a int, b timestamp_ntz")
    write_stage_table(df, str(tmp_path / "t"))
    back = read_stage_table(spark, str(tmp_path / "t"), df.schema)
    assert back.collect() == df.collect() and back.schema == df.schema


def test_read_visit_csv_cleans_headers_and_tokens(spark, tmp_path):
    from servicebay.sources.csv import read_visit_csv

    path = tmp_path / "export.csv"
    # A made-up branch export with messy header cells and a quoted multi-line note.
    path.write_text(
        ' Customer ID ,Date,Service Cost ,Return Visit?,Mechanic Notes\n'
        'C-000000001,01/02/2024,"45,000",Yes,"line one\nline two"\n'
        'C-000000002,N/A,NaN,  ,\n',
        encoding="utf-8",
    )
    df = read_visit_csv(spark, str(path), multi_line=True)
    assert df.columns == ["Customer_ID", "Date", "Service_Cost", "Return_Visit", "Mechanic_Notes"]
    rows = df.collect()
    assert rows[0]["Service_Cost"] == "45,000" and rows[0]["Mechanic_Notes"] == "line one\nline two"
    assert rows[1]["Date"] is None and rows[1]["Service_Cost"] is None
