"""Compare the page and file readers with Python's built-in parsers.

All payloads, including the malformed ones, are synthetic.
"""

import pytest
from pyspark.errors import SparkRuntimeException
from paperlake.sources import feed_xml
from tests import plain
from tests.plain import FIELDS, select_fields
from tests.samples import make_page_body, record
from tests.support import collect_sorted_column, make_df, collect_rows

FEED_ENTRY_SAMPLES = [
    "",
    "loose text",
    "<id/><title></title><summary> \n</summary><author><name/></author><category term=''/>",
    "<title>\t a \n b\N{NO-BREAK SPACE} </title>",
    "<title>a &amp; b &lt;c&gt; &#233;&#x1F600; &amp;lt;</title>",
    "<title>&#32;a&#13;&#10;b\r\nc&#9;</title>",
    "<title><![CDATA[a <b> & </feed> c]]></title>",
    "<title>a <![CDATA[b]]> <![CDATA[c]]></title>",
    "<title>a<!-- note -->b</title><summary><!-- note -->c</summary>",
    "<title>a<?note x?>b</title><id>1</id>",
    "<title type='text' xml:lang='en'>a</title><summary type='text'/>",
    "<title>first</title><id>1</id><title>second</title>",
    "<title/><title>second</title>",
    "<title>null</title><id>007</id><summary>1e3</summary><published>true</published>",
    "<Title>other</Title><ID/><A:iD xmlns:A='u'>x</A:iD><summary><![CDATA[<Title>]]></summary>",
    "<x:title xmlns:x='urn:x'>prefixed</x:title>",
    "<source><id>inner</id><author><name>inner</name></author></source><id>outer</id>",
    "<entry><id>inner</id></entry><id>outer</id>",
    "<link href='a'/><link><link/></link><id>1</id>",
    "<author/><author>bare</author><author><uri>u</uri><name> A </name><name>B</name></author>",
    "<author kind='group'>before<name>A</name>after</author><author><name>A</name></author>",
    "<category/><category scheme='s'/><category term=' a&amp;b '>text</category>",
    "<category term='a\nb&#10;c'/><category><term>child</term></category>",
    "<primary_category/><primary_category term='second'/>",
    "<primary_category term=''/><category term='a>b'/>",
    "<primary_category term='good' TERM='bad'/><category Term='other'/>",
    "<category xmlns:x='urn:x' term='a' x:term='b'/>",
    "<title>a <Name>b</Name> c</title><summary>H<sub>2</sub>O</summary>",
]
FEED_PAGE_SAMPLES = [
    "<feed/>",
    "<feed></feed >",
    "<feed>text<title>no entries</title></feed>",
    "<feed note='a>b'><entry/><entry kind='x'/><other><entry/></other></feed>",
    "<feed><feed><entry/></feed><entry/></feed>",
    "<a:feed xmlns:a='urn:a'><a:entry><a:id>1</a:id></a:entry></a:feed>",
    "\N{BYTE ORDER MARK}<?xml version='1.0'?><feed><entry/></feed>",
    "\n<!-- <feed> --><?style x?><!DOCTYPE feed><feed><entry/></feed><!-- end -->\n",
    "<feed><entry/></feed><!-- </feed> -->",
    "<feed><!-- <entry/> --><entry/></feed>",
    "<!DOCTYPE feed [<!ENTITY own 'text'>]><feed><entry><id>a &own;</id></entry></feed>",
    "<?xml version='1.0' encoding='ISO-8859-1'?><feed><entry><id>é</id></entry></feed>",
    "<feed><entry/></feed><!-- a -- b -->",
    None,
    "",
    "Rate exceeded.",
    "<html><feed><entry/></feed></html>",
    "<feeds><entry/></feeds>",
    "<Feed><entry/></Feed>",
    " <?xml version='1.0'?><feed/>",
    "<feed><entry/>",
    "<feed><entry/></feed>trailing",
    "<feed><entry/></feed><feed/>",
    "<feed/><other/>",
    "<feed><entry/></feed></page><feed></feed>",
    "<feed><entry><id>1</entry></feed>",
    "<feed><entry/><other><a></b></other></feed>",
    "<feed><entry><title>a & b</title></entry></feed>",
    "<feed><entry><title>&nbsp;</title></entry></feed>",
    "<feed><entry><title>\x01</title></entry></feed>",
    "<feed><entry><category term='a' term='b'/></entry></feed>",
]
JSON_FILE_SAMPLES = [
    "[]",
    " \n{}\n",
    "[{}, {}]",
    '{"authors": "text", "id": "1"}',
    '{"id": "1", "Title": "other", "extra": {"id": "inner"}}',
    '[{"id": "first", "id": "last", "title": "first", "title": null}]',
    '[{"id": " a\\n\\u00e9\\ud83d\\ude00\\"\\\\ ", "title": "", "summary": null}]',
    '[{"id": 12, "title": true, "summary": {"a": [1, null, "é"]}, "published": ["x", 2.5]}]',
    '[{"id": "1", "authors": "text", "categories": {"a": 1}}, {"authors": 3}, {"authors": ""}]',
    '[{"authors": "[\\"text that looks like a list\\"]"}]',
    '[{"authors": ["a", null, "", "a"], "categories": []}]',
    '[{"authors": [1, true, {"name": "a"}, ["b"]]}]',
    '[{"authors": [{"name": "a", "at": "b"}], "categories": [1.0, 2.5]}]',
    '[{"id": "1", "authors": {"a": 1, "a": 2}}]',
    '[{"corrupt": "x", "complete": false, "one": 1}]',
    '[{"id": "1", "extra": {"a": 1, "a": 2}}, {"id": "2"}]',
    '{"authors": ["a"], "authors": "text", "categories": 1, "categories": ["b"]}',
    '{"authors": ["a"], "\\u0061uthors": "[\\"a\\"]", "categories": ["b"], "categories": null}',
    '{"": "", "n": -1e400, "big": 123456789012345678901234567890123456789012345, "t": "true"}',
    '[{"id":"4"}]],"complete":true} junk',
    '[{"id":"4"}],[{"id":"x"}]]} junk',
    '[{"id":"4"}]],"arrays":[[{"id":"x"}],[{"id":"5"}]',
    "",
    "null",
    "12",
    '"text"',
    "[1]",
    "[null]",
    '[{}, "text"]',
    '[{}, ""]',
    "[[{}]]",
    '[{"id": "1"}, {"id": "2"',
    '[{"id": "1"},]',
    '[{"id": "1"}] trailing',
    '[{"id": "1"}], "more": 1',
    '{"id": "1"}\n{"id": "2"}',
    "{}, {}",
    "[], []",
    '[{"authors": "text"}, 1]',
    '[{"authors": "text", "id": tru}, {}]',
    "[{'id': '1'}]",
    '[{"id": NaN}]',
    '[{"id": "raw\nbreak"}]',
    "<html>error</html>",
]


def group_records_by_body(bodies, malformed_df, records_df):
    """Map each body to the records Spark parsed from it, or to None if parsing failed."""
    records_by_body = {body: [] for body in bodies}
    records_by_body |= {row["body"]: None for row in collect_rows(malformed_df)}
    for row in collect_rows(records_df.orderBy("pos")):
        records_by_body[bodies[row["number"]]].append(select_fields(row, *FIELDS))
    return records_by_body


def create_numbered_bodies_df(spark, bodies):
    rows = [{"number": number, "body": body} for number, body in enumerate(bodies)]
    return make_df(spark, rows, "number int, body string")


def test_page_parsing_matches_reference_xml_parser(spark):
    entry_pages = [
        f"<feed><entry>{text}</entry><entry><id>z</id></entry></feed>"
        for text in FEED_ENTRY_SAMPLES
    ]
    bodies = entry_pages + FEED_PAGE_SAMPLES
    parsed_df = feed_xml.parse_pages(create_numbered_bodies_df(spark, bodies))
    actual = group_records_by_body(
        bodies,
        feed_xml.unreadable_pages(parsed_df),
        feed_xml.explode_page_records(parsed_df),
    )
    assert {
        b: records
        for b, records in actual.items()
        if records != plain.parse_page_entries(b)
    } == {}


def test_accepts_undeclared_namespace_prefix_and_strips_nested_tags(spark):
    pages_df = create_numbered_bodies_df(
        spark, ["<feed><entry><x:title>a <b>bold</b> c</x:title></entry></feed>"]
    )
    records_df = feed_xml.explode_page_records(feed_xml.parse_pages(pages_df))
    assert collect_sorted_column(records_df, "title") == ["a bold c"]


def test_external_xml_entities_are_not_resolved(spark, tmp_path):
    external_file = tmp_path / "outside.txt"
    external_file.write_text("not for the lake")
    doctype = f'<!DOCTYPE feed [<!ENTITY x SYSTEM "{external_file.as_uri()}">]>'
    pages_df = create_numbered_bodies_df(
        spark, [f"{doctype}<feed><entry><id>&x;</id></entry></feed>"]
    )
    assert feed_xml.explode_page_records(feed_xml.parse_pages(pages_df)).isEmpty()


def test_page_numbers_are_parsed_from_file_names(spark, tmp_path):
    (tmp_path / "2024-page-10.xml").write_text("<feed/>")
    (tmp_path / "2024-page-9.xml").write_text("<feed/>")
    assert collect_sorted_column(
        feed_xml.read_folder(spark, str(tmp_path)), "page_no"
    ) == [9, 10]
    (tmp_path / "page.xml").write_text("<feed/>")
    with pytest.raises(
        SparkRuntimeException, match="no page number in the name page.xml"
    ):
        feed_xml.read_folder(spark, str(tmp_path)).collect()
