"""Prose cleaning and contacts; inbox file selection and decoding."""

from pagemill.plans import documents as DOC
from pagemill.sources.inbox import scan_inbox


def test_document_contacts(spark):
    # made-up prose with contacts
    docs = spark.createDataFrame(
        [
            (1, "Call +1 (743) 555-3824 or 743-555-1111, fax 743.555.2222; mail a.b@corp.io or x@example.com"),
            (2, None),
            (1, "again 1 555-555-5555"),
        ],
        "doc_id long, text string",
    )
    got = sorted((r["doc_id"], r["kind"], r["value"], r["position"]) for r in DOC.document_contacts(docs).collect())
    assert got == [
        (1, "email", "a.b@corp.io", 1),
        (1, "phone", "+1 (743) 555-3824", 1),
        (1, "phone", "1 555-555-5555", 1),
        (1, "phone", "743-555-1111", 2),
        (1, "phone", "743.555.2222", 3),
    ]


def test_clean_document_text(spark):
    docs = spark.createDataFrame([(1, "<b>Acme</b>  &amp; Co"), (2, None), (2, "A + B")], "doc_id long, text string")
    assert sorted(tuple(r) for r in DOC.clean_document_text(docs).collect()) == [(1, "Acme & Co"), (2, ""), (2, "A  B")]


def test_scan_inbox(spark):
    # made-up inbox files, one with invalid UTF-8 and CRLF line ends
    files = spark.createDataFrame(
        [
            ("inbox/a.html", bytearray(b"<p>ok\r\nline\rx</p>")),
            ("inbox/B.HTML", bytearray(b"<p>caf\xc3\xa9 \xff\xfebad</p>")),
            ("inbox/_skip.html", bytearray(b"<p>x</p>")),
            ("inbox/c.htm", bytearray(b"<p>x</p>")),
            ("inbox/d.txt", bytearray(b"x")),
            ("inbox/e.html", bytearray(b"")),
        ],
        "file_name string, content binary",
    )
    got = {r["source_file"]: (r["text"], r["valid_utf8"]) for r in scan_inbox(files).collect()}
    assert got == {"a.html": ("<p>ok\nline\nx</p>", True), "B.HTML": ("<p>café bad</p>", False)}


def test_read_page_folder_and_seed_csv(spark, scratch_dir):
    import os

    from pyspark.sql import types as T

    from pagemill.sources.inbox import read_page_folder
    from pagemill.sources.tables import read_seed_csv

    folder = os.path.join(scratch_dir, "saved")
    os.makedirs(folder)
    # made-up saved page files, one with a byte that is not UTF-8
    open(os.path.join(folder, "orgsearch_page_12.html"), "wb").write(b"<p>ok</p>")
    open(os.path.join(folder, "orgsearch_page_2.HTML"), "wb").write(b"<p>bad \xff byte</p>")
    open(os.path.join(folder, "notes.txt"), "wb").write(b"x")
    pages = {r["source_file"]: r for r in read_page_folder(spark, folder, "org_search").collect()}
    assert set(pages) == {"orgsearch_page_12.html", "orgsearch_page_2.HTML"}
    assert pages["orgsearch_page_12.html"]["page_no"] == 12
    assert pages["orgsearch_page_2.HTML"]["html"] == "<p>bad  byte</p>"
    strict = read_page_folder(spark, folder, "org_search", skip_invalid=True).collect()
    assert [r["source_file"] for r in strict] == ["orgsearch_page_12.html"]

    csv_path = os.path.join(scratch_dir, "seeds.csv")
    open(csv_path, "w").write("seed_id,institution,position\n1,Summit State University,Recruiter\n2,,product manager \n")
    schema = T.StructType(
        [T.StructField("seed_id", T.LongType()), T.StructField("institution", T.StringType()), T.StructField("position", T.StringType())]
    )
    rows = sorted(tuple(r) for r in read_seed_csv(spark, csv_path, schema).collect())
    assert rows == [(1, "Summit State University", "Recruiter"), (2, "", "product manager ")]


def test_genuine_replacement_characters_survive_the_repair(spark):
    files = spark.createDataFrame([("inbox/a.html", bytearray("x�y".encode() + b"\xffz"))], "file_name string, content binary")
    row = scan_inbox(files).first()
    assert (row["text"], row["valid_utf8"]) == ("x�yz", False)
