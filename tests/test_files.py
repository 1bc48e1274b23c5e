"""File scanners on made-up files: line order across file blocks, gzip, CRLF, CSV exports."""

import gzip
import os

from tidewatch.sources import files


def test_line_numbers_survive_file_splits(spark, scratch):
    # made-up log files: one large enough to be split into many blocks, one gzip, one with CRLF endings
    root = os.path.join(scratch, "logs")
    os.makedirs(os.path.join(root, "a", "gw1"))
    os.makedirs(os.path.join(root, "b", "gw2"))
    big = [f"line {i} " + "x" * (i % 50) for i in range(6000)]
    with open(os.path.join(root, "a", "gw1", "auth.log"), "w") as f:
        f.write("\n".join(big) + "\n")
    with gzip.open(os.path.join(root, "b", "gw2", "auth.log.gz"), "wt") as f:
        f.write("first\n\n  third  \n")
    with open(os.path.join(root, "b", "gw2", "auth.log.1"), "w", newline="") as f:
        f.write("one\r\ntwo\r\n")
    with open(os.path.join(root, "b", "gw2", "notes.txt"), "w") as f:
        f.write("skip me\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = {(r.file_path, r.line_no): r.value for r in files.read_log_files(spark, root, "auth.log*").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("a/gw1/auth.log", i + 1): v for i, v in enumerate(big)}
    want.update({("b/gw2/auth.log.gz", 1): "first", ("b/gw2/auth.log.gz", 2): "", ("b/gw2/auth.log.gz", 3): "  third  ",
                 ("b/gw2/auth.log.1", 1): "one\r", ("b/gw2/auth.log.1", 2): "two\r"})
    assert got == want


def test_firewall_csv_reader(spark, scratch):
    # made-up firewall export with a repeated header, a padded action, a float port and malformed rows
    path = os.path.join(scratch, "fw")
    os.makedirs(path)
    header = ("Source Port,Destination Port,NAT Source Port,NAT Destination Port,Action,Bytes,Bytes Sent,"
              "Bytes Received,Packets,Elapsed Time (sec),pkts_sent,pkts_received")
    rows = [header, "1,22,0,0, Deny ,10,10,0,1,0.0,1,0", "", header, "443.0,80,0,0,allow,5,5,0,1,1.5,1,0",
            "2,22,0,0,drop,n/a,1,1,1,1,1,1", "3,22,0,0,drop,1,1,1,1,1,1", "1.5,22,0,0,drop,1,1,1,1,1,1,1"]
    with open(os.path.join(path, "fw-export-000.csv"), "w", newline="") as f:
        f.write("\r\n".join(rows) + "\r\n")
    got = sorted((r.source_port, r.destination_port, r.action, r.bytes, r.elapsed_time_sec)
                 for r in files.read_firewall_csv(spark, path).collect())
    assert got == [(1, 22, "Deny", 10, 0.0), (443, 80, "allow", 5, 1.5)]
