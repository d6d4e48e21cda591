"""CSV files in and out: columns by name, text ids, and values that a careless writer would change."""

import datetime as dt

import pytest

from shopseg.plans.features import prepare_features_from_csv
from shopseg.schemas import FEATURES, SALES_SCHEMA
from shopseg.sources.tables import ROWS_PER_FILE, read_partner_sales, read_sales_csv, write_csv


def test_texts_and_timestamps_come_back_unchanged(spark, tmp_path):
    # Made-up file names that need quoting.
    names = ["  spaces  ", "", "two\nlines", 'a "quoted", name', "back\\slash\\", "plain"]
    rows = [(i, None, 2024, 5, 0.1 + i, dt.datetime(2024, 6, 1, 1, 2, 3, 456789), name)
            for i, name in enumerate(names)]
    write_csv(spark.createDataFrame(rows, SALES_SCHEMA).coalesce(1), str(tmp_path / "sales"))
    back = read_sales_csv(spark, str(tmp_path / "sales"))
    assert back.schema == SALES_SCHEMA
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_a_long_table_is_spread_over_files(spark, tmp_path):
    write_csv(spark.range(ROWS_PER_FILE + 1).coalesce(1), str(tmp_path / "ids"))
    rows = sorted(len(part.read_text().splitlines()) - 1 for part in (tmp_path / "ids").glob("part-*.csv"))
    assert rows == [1, ROWS_PER_FILE]


def test_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("note,month,shop_id,sales_qty,year,product_id\n"
                                        "x,1,007,2.5,2024,A1\ny,2,,NaN,2024,\n")
    rows = [tuple(r) for r in read_partner_sales(spark, str(tmp_path / "sales.csv")).collect()]
    assert rows[0] == ("007", 2024, 1, "A1", 2.5)
    assert rows[1][:4] == (None, 2024, 2, None) and rows[1][4] != rows[1][4]


def test_missing_column_is_an_error(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("shop_id,year,month,sales_qty\n1,2024,1,2\n")
    with pytest.raises(ValueError, match="product_id"):
        read_partner_sales(spark, str(tmp_path / "sales.csv"))


def test_features_of_text_ids_replace_the_earlier_file(spark, tmp_path):
    lines = [f"{shop},{2024},{m},p{m % 2},{m}" for shop in ("007", "7") for m in range(1, 13)]
    source, target = tmp_path / "sales.csv", str(tmp_path / "features")
    for kept in (lines, lines[:12]):
        source.write_text("\n".join(["shop_id,year,month,product_id,sales_qty", *kept]) + "\n")
        table = prepare_features_from_csv(spark, str(source), target)
        assert table.columns == ["shop_id", *FEATURES]
        assert {r["shop_id"]: r["avg_sales_qty_month_3"] for r in table.collect()} == (
            {"007": 3.0, "7": 3.0} if kept is lines else {"007": 3.0})
