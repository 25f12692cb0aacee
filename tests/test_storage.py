import os
from legislake.plans.ingest import BillIngest
from legislake.sources.docs import read_table


def file_times(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names}


def test_file_tree_source_feeds_the_same_ingest(spark, scratch):
    from helpers import bill_json, bill_xml

    from legislake.sources.docs import read_file_tree

    # Made-up files written as a folder tree.
    files = {
        "congress/data/118/bills/hr/hr5/fdsys_billstatus.xml": bill_xml(number="5"),
        "congress/data/118/bills/hr/hr5/data.json": bill_json(number="5", congress="118", status="PASSED"),
        "congress/data/101/bills/s/s7/data.json": bill_json(number="7", bill_type="s"),
    }
    for rel, text in files.items():
        full = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8") as fh:
            fh.write(text)
    tree = read_file_tree(spark, scratch)
    assert sorted(r.path for r in tree.collect()) == sorted(files)
    bills = {(r.billtype, r.billnumber): r.bill_status for r in BillIngest(tree).bills.collect()}
    assert bills == {("hr", 5): "passed", ("s", 7): "referred"}
