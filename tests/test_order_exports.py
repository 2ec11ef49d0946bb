"""CSV exports as a shop would write them, damaged records included."""

from reelcart.sources.files import read_order_exports

HEADER = "Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address\n"


def test_fields_and_damaged_records(spark, tmp_path):
    for month, text in {"jan.csv": '1,"Cable, 2 m",1,3.5,01/02/19 10:00,"1 Main St, Boston, MA 02215"\n2,cut\n,,,,,\n' + HEADER,
                        "feb.csv": '3,"a ""b""\nc", 1 ,"",x,y\n4,a,b,c,d,e,f\n'}.items():
        folder = tmp_path / f"source_file={month}"
        folder.mkdir()
        (folder / "part-0.csv").write_text(HEADER + text)
    rows = {tuple(r) for r in read_order_exports(spark, str(tmp_path)).collect()}
    assert rows == {
        ("jan.csv", "1", "Cable, 2 m", "1", "3.5", "01/02/19 10:00", "1 Main St, Boston, MA 02215", None),
        ("jan.csv", None, None, None, None, None, None, "2,cut"),
        ("jan.csv", None, None, None, None, None, None, None),
        ("jan.csv", *HEADER.strip().split(","), None),
        ("feb.csv", "3", 'a "b"\nc', " 1 ", "", "x", "y", None),
        ("feb.csv", None, None, None, None, None, None, "4,a,b,c,d,e,f"),
    }
