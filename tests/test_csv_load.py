"""CSV exports load completely; bad records are set aside with their reason."""

import os

from mercado.sources.csv_load import load_csv_table, load_report


def _write(folder, text):
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w", newline="", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_bad_records_go_to_quarantine(spark, scratch):
    """A made-up export with other column order, an unknown column and bad records."""
    path = _write(f"{scratch}/in", 'price,order_id,note,order_item_id,freight_value\n'
                  '1.50,a,x,1,\n'
                  '1.505,b,x,1,2.00\n'       # a digit too many
                  'cheap,c,x,one,2.00\n'     # no numbers
                  '3.00,d,x\n'               # fields missing
                  '3.00,e,x,3,1.00,more\n'   # a field too many
                  '-4,"f ""q""\r\n, g",,4,0\n')
    table = load_csv_table(spark, path, "order_lines", f"{scratch}/out")
    rows = {r.order_id: r for r in table.rows.collect()}
    assert set(rows) == {"a", 'f "q"\r\n, g'}
    assert rows["a"].freight_value is None and rows["a"].seller_id is None and str(rows["a"].price) == "1.50"
    assert sorted(r.reason for r in table.quarantine.collect()) == [
        "fields", "fields", "order_item_id,price", "price"]
    assert any("cheap" in r.record for r in table.quarantine.collect())


def test_report_counts_differing_rows_with_repeats(spark, scratch):
    schema = "review_id string, order_id string, review_score long"
    path = _write(f"{scratch}/in", 'review_id,order_id,review_score\n1,"",5\n1,"",5\n2,,4\n 3 ,\\é🙂,x\n')
    loaded = load_csv_table(spark, path, "order_reviews", f"{scratch}/out")
    # The source has the first row once, and NULL and empty text swapped in another.
    source = loaded.rows.limit(0).unionByName(
        spark.createDataFrame([("1", "", 5), ("2", "", 4)], schema), allowMissingColumns=True)
    row = load_report({"order_reviews": (source, loaded)}).first()
    assert (row.rows_loaded, row.rows_rejected, row.rows_differing, row.text_chars) == (3, 1, 3, 3)
    again = load_report({"order_reviews": (loaded.rows, loaded)}).first()
    assert again.rows_differing == 0
