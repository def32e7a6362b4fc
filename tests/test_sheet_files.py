"""Sheet CSV files and bag selection."""

import os
import tempfile

from gatekeep.operators.sheets import select_bags, sheet_by_bag
from gatekeep.sources.sheet_files import read_inventory_sheet


def test_read_sheet_csv(spark):
    folder = tempfile.mkdtemp(prefix="sheet-")
    # Made up for the test: padded labels, a trailing delimiter, a quoted line
    # break, placeholder cells and a non-canonical key.
    body = (
        " Bag Number ,Notes, Weekend ,Red Lot,Cash,\n"
        '100123,"two\nlines",12,N/A,50,\n'
        "100123.0,,14,3,,\n"
        "7,ok, 12.5 ,n/a,-3,\n"
    )
    with open(os.path.join(folder, "counted.csv"), "w", encoding="utf-8") as fh:
        fh.write(body)
    df = read_inventory_sheet(spark, folder)
    assert df.columns == ["sheet_row", "bag_number", "notes", "weekend", "red_lot", "cash"]
    rows = df.orderBy("sheet_row").collect()
    assert [r.sheet_row for r in rows] == [2, 3, 4]
    assert rows[0].notes == "two\nlines" and rows[0].red_lot is None
    first = {r.bag: r for r in sheet_by_bag(df, ["weekend", "red_lot", "cash"]).collect()}
    assert (first["100123"].weekend, first["100123"].cash) == (12, 50)
    assert (first["7"].weekend, first["7"].red_lot, first["7"].cash) == (12, 0, -3)


def test_select_bags(spark, small):
    sheet = spark.read.parquet(f"{small}/bag_counts.parquet")
    some = [r.bag for r in sheet_by_bag(sheet, []).limit(3).collect()]
    chosen = select_bags(sheet, some)
    got = {r.bag for r in sheet_by_bag(chosen, []).collect()}
    assert got == set(some)
    assert select_bags(sheet, []).count() == 0
