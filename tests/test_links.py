"""Test link extraction on synthetic pages, and against the standard library's HTML parser on the sample pages."""

import json
from html.parser import HTMLParser

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playshelf.catalog.tags import TAG_LINKS, count_links
from playshelf.functions.links import LinkSelector, scan_links
from tests.support import assert_rows_equal, run_reference_sql, make_df, collect_records

TAG_CONTAINER_HTML = '<div class="p-r-30">'


def make_tag_link(text: str) -> str:
    return f'<a href="/tag/x">{text}</a>'


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            f"{make_tag_link('before')}{TAG_CONTAINER_HTML}{make_tag_link('in')}</div>{make_tag_link('after')}",
            ["in"],
        ),
        (make_tag_link("no box"), []),
        (
            f"{TAG_CONTAINER_HTML}{make_tag_link('first')}</div>{TAG_CONTAINER_HTML}{make_tag_link('second')}</div>",
            ["first"],
        ),
        (
            f"{TAG_CONTAINER_HTML}<div><div>{make_tag_link('deep')}</div></div>{make_tag_link('still in')}</div>{make_tag_link('out')}",
            ["deep", "still in"],
        ),
        (
            f"{TAG_CONTAINER_HTML}{make_tag_link('a')}<p>{make_tag_link('never closed')}",
            ["a", "never closed"],
        ),
        (
            f'<div class="p-r-300">{make_tag_link("no")}</div><div class="wide\tp-r-30 x">{make_tag_link("yes")}</div>',
            ["yes"],
        ),
        (
            f'<div class="P-R-30" data-class="p-r-30">{make_tag_link("no")}</div><p class="p-r-30">{make_tag_link("no")}</p>',
            [],
        ),
        (
            "<DIV CLASS=p-r-30><A HREF=/tag/x>Loud</A><a href='https://a.example/tag/'>far</a></DIV>",
            ["Loud", "far"],
        ),
        (
            f'{TAG_CONTAINER_HTML}<a href="/dev/x">maker</a><a name="/tag/x">mark</a><a title="a>b" href="/tag/x">c</a>',
            ["c"],
        ),
        (
            f"<!-- {TAG_CONTAINER_HTML} -->{TAG_CONTAINER_HTML}<!-- </div>{make_tag_link('a')} --><script>'</div>{make_tag_link('b')}'</script>{make_tag_link('c')}",
            ["c"],
        ),
        (
            TAG_CONTAINER_HTML + make_tag_link("<b>Rock</b> &amp; <i>Roll</i>&#33;"),
            ["Rock & Roll!"],
        ),
        (
            TAG_CONTAINER_HTML + make_tag_link(" 1 < 2 ") + make_tag_link(""),
            [" 1 < 2 ", ""],
        ),
        (
            f'{TAG_CONTAINER_HTML}<a href="/tag/x">one<a href="/tag/y">two</div>three',
            ["one", "two"],
        ),
    ],
)
def test_extracts_links_matching_selector(html, texts):
    assert scan_links(html, TAG_LINKS) == texts


@given(
    st.lists(
        st.sampled_from(
            [
                TAG_CONTAINER_HTML,
                "</div>",
                make_tag_link("t"),
                "<a",
                "</a>",
                "<!--",
                "<script>",
                '="',
                "&",
                "<",
                ">",
            ]
        )
    )
)
def test_scan_links_handles_malformed_html(fragments):
    assert len(scan_links("".join(fragments), TAG_LINKS)) <= fragments.count(
        make_tag_link("t")
    )


class TagLinkParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.texts = []
        self.depth = None
        self.in_link = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if tag == "div" and self.depth:
            self.depth += 1
        elif (
            tag == "div"
            and self.depth is None
            and "p-r-30" in attributes.get("class", "").split()
        ):
            self.depth = 1
        elif tag == "a" and self.depth:
            self.in_link = "/tag/" in attributes.get("href", "")
            self.texts += [""] * self.in_link

    def handle_endtag(self, tag):
        if tag == "div" and self.depth:
            self.depth -= 1
        elif tag == "a":
            self.in_link = False

    def handle_data(self, data):
        if self.in_link and self.depth:
            self.texts[-1] += data


def test_scan_links_matches_stdlib_parser(large_archive):
    lines = collect_records(run_reference_sql(large_archive, "checked_lines"))
    pages = [
        json.loads(line["value"])
        for line in lines
        if line["source"] == "pages" and not line["reason"]
    ]
    assert pages
    for html in pages:
        assert scan_links(html, TAG_LINKS) == TagLinkParser(html).texts


def test_link_texts_are_normalised_to_tags(spark):
    texts = ["Co-op Play", "CO OP-PLAY", " ÉCLAIR ", "ΟΔΟΣ", ""]
    html = (
        "<nav>"
        + "".join(f"<a href>{text}</a>" for text in texts)
        + "<a>no address</a></nav>"
    )
    pages_df = make_df(
        spark,
        [(1, html), (2, None), (3, "<p>no navigation</p>")],
        "page_id bigint, html string",
    )
    expected = [(1, "co_op_play", 2), (1, "_éclair_", 1), (1, "οδος", 1)]
    assert_rows_equal(count_links(pages_df, "page_id", LinkSelector("nav")), expected)
