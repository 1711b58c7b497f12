import re

import pytest
from pyspark.sql.functions import col

from tenderlake.plans.curated import incremental, queries
from tenderlake.plans.curated.star import COLUMNS, open_star
from tenderlake.plans.demand.queries import segment_kpis, segment_price_ratios
from tenderlake.plans.quality.queries import curated_null_profile
from tenderlake.sources.published import PartitionedTable
from tenderlake.sources.warehouse import Export, Warehouse
from tests import made_up
from tests.compare import assert_same_rows, assert_same_table, run_reference_query

TYPE_NAMES = {
    "int32": "int",
    "int64": "bigint",
    "bool": "boolean",
    "date32[day]": "date",
}


@pytest.mark.parametrize("export", ["dirty_dir", "empty_dir"])
def test_null_profile_lists_every_column(spark, request, export):
    folder = request.getfixturevalue(export)
    expected = []
    for table_name in COLUMNS:
        table = run_reference_query(table_name, folder)
        for field in table.schema:
            data_type = TYPE_NAMES.get(str(field.type), str(field.type))
            counts = table.num_columns, table.num_rows, table[field.name].null_count
            expected.append((table_name, field.name, data_type, *counts))
    assert_same_rows(curated_null_profile(spark, folder).collect(), expected)


def test_merge_reports_only_changed_lines_and_is_idempotent(spark, dirty_dir, tmp_path):
    def get_lines_by_key(condition):
        lines = run_reference_query(
            "fact_tender_lines", dirty_dir, condition
        ).to_pylist()
        return {(line["tender_no"], line["line_no"]): line for line in lines}

    old = get_lines_by_key("period < '202609'")
    new = get_lines_by_key("TRUE")
    output_columns = ("tender_status", "quantity", "line_amount", "awarded")
    expected = [
        (
            *key,
            "update" if key in old else "insert",
            *(line[column] for column in output_columns),
        )
        for key, line in new.items()
        if line != old.get(key)
    ]
    assert {row[2] for row in expected} == {"insert", "update"} and len(expected) < len(
        new
    )
    changes_df = queries.merge_tender_lines(spark, dirty_dir, str(tmp_path))
    assert_same_rows(changes_df.collect(), expected)
    assert queries.merge_tender_lines(spark, dirty_dir, str(tmp_path)).isEmpty()


def test_merge_backfills_skipped_months(spark, dirty_dir, tmp_path):
    read_staging = Export(spark, dirty_dir).read
    table = incremental.get_or_create_fact_table(
        Warehouse(spark, str(tmp_path)), read_staging, before="202608"
    )
    incremental.merge_period(table, read_staging, "202609")
    assert_same_table(
        table.read().drop("published_month"),
        run_reference_query("fact_tender_lines", dirty_dir),
    )
    with pytest.raises(ValueError, match="already holds"):
        incremental.merge_period(table, read_staging, "202608")


def test_merge_of_empty_export_reports_no_changes(spark, empty_dir):
    assert queries.merge_tender_lines(spark, empty_dir).isEmpty()


def test_tender_lines_scan_prunes_columns_and_pushes_down_filter(
    spark, sample_dir, capsys
):
    lines_df = open_star(spark, sample_dir).tender_lines(
        "tender_no", "published_on", "product_code"
    )
    lines_df.filter(col("tender_no") == "T1").explain("formatted")
    plan = capsys.readouterr().out
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert "product_code" in read_schemas and "published_on" in read_schemas
    assert "description" not in read_schemas and "tender_title" not in read_schemas
    assert plan.count("EqualTo(tender_no,T1)") == 2


def test_awarded_flag_adds_no_shuffle(strained_spark, sample_dir, capsys):
    def count_shuffles(*columns):
        open_star(strained_spark, sample_dir).tender_lines(
            "quantity", *columns
        ).explain()
        return capsys.readouterr().out.count("Exchange")

    assert count_shuffles("awarded") == count_shuffles() == 3


def test_merge_reverts_rows_missing_from_reloaded_month(spark, tmp_path):
    def run_merge(export_name, *lines):
        staging_tables = {
            "stg_tenders": [
                made_up.make_staging_row("stg_tenders", "202608", tender_no=tender)
                for tender in "AB"
            ],
            "stg_tender_lines": [
                made_up.make_staging_row(
                    "stg_tender_lines",
                    period,
                    tender_no=tender,
                    line_no=line,
                    quantity=qty,
                )
                for period, tender, line, qty in [("202608", "A", "1", "5"), *lines]
            ],
        }
        export_dir = made_up.write_export(tmp_path / export_name, staging_tables)
        changes_df = queries.merge_tender_lines(
            spark, export_dir, str(tmp_path / "warehouse")
        )
        return sorted((*row[:3], row.quantity) for row in changes_df.collect())

    run_merge(
        "first",
        ("202609", "A", "1", "6"),
        ("202609", "A", "2", "7"),
        ("202609", "B", "1", "8"),
    )
    changes = run_merge("second", ("202609", "B", "1", "8"))
    assert changes == [("A", "1", "update", 5.0), ("A", "2", "delete", 7.0)]
    assert run_merge("third", ("202609", "B", "1", "8")) == []


def test_merge_reads_only_partitions_of_affected_tenders(spark, tmp_path, monkeypatch):
    headers = [("202608", "A", "2026-01-05"), ("202608", "B", "2026-02-05")]
    lines = [("202608", "A", "1"), ("202608", "B", "1"), ("202609", "A", "2")]
    months_read = set()
    original_read_folders = PartitionedTable.read_folders

    def spy_read_folders(table, folders):
        months_read.update(folder[-6:] for folder in folders)
        return original_read_folders(table, folders)

    def run_merge(export_name, *revised_headers):
        staging_tables = {
            "stg_tenders": [
                made_up.make_staging_row(
                    "stg_tenders", period, tender_no=tender, published_on=day
                )
                for period, tender, day in [*headers, *revised_headers]
            ],
            "stg_tender_lines": [
                made_up.make_staging_row(
                    "stg_tender_lines", period, tender_no=tender, line_no=line
                )
                for period, tender, line in lines
            ],
        }
        export_dir = made_up.write_export(tmp_path / export_name, staging_tables)
        changes_df = queries.merge_tender_lines(
            spark, export_dir, str(tmp_path / "warehouse")
        )
        return sorted(row[:3] for row in changes_df.collect())

    monkeypatch.setattr(PartitionedTable, "read_folders", spy_read_folders)
    changes = run_merge("moved", ("202609", "A", "2026-03-05"))
    assert changes == [("A", "1", "update"), ("A", "2", "insert")] and months_read == {
        "202601"
    }
    assert run_merge("moved back") == [("A", "1", "update"), ("A", "2", "update")]
    assert months_read == {"202601", "202603"}
