import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.html_text import extract_main_text, extract_page_text
from tests.llm.corpora import generate_text, table

BLOCKS = [
    "A headline",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 80),
    generate_text(3, 40),
    "End.",
]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 5)}</a>' for n in range(6))
NOISE = generate_text(4, 12)
TIRADE = generate_text(5, 400)
TAG_SOUP_FRAGMENTS = [
    "<p>",
    "</p>",
    "<td>",
    "<tr>",
    "<article>",
    "</div>",
    "<div>",
    "<a href>",
    "<",
    " x",
]

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><head><title>Site</title><style>p{{}}</style></head>
        <script>if (a<b) write("<p>{NOISE}</p>")</script><header>{NOISE}</header>
        <nav><ul>{LINKS}</ul></nav><!-- <p>{NOISE} --><article>{BODY}</article>
        <aside>{TIRADE}</aside><form>{NOISE}<button>Go</button></form><footer>{NOISE}""",
    "labelled": f"""<body class="has-sidebar"><div id=cookieNotice>{NOISE}</div>
        <div class="post tag-social">{BODY}<div class='ad wide'>{NOISE}</div></div>
        <div id="comments"><article><p>{TIRADE}</p></article></div>""",
    "unlabelled": f"""<div><ul>{LINKS}</ul></div><div>{NOISE}</div><div>{BODY}</div>
        <div><div><p>{NOISE}</p></div><div><p>{NOISE}</p></div></div><div>{NOISE}</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{"<br><br>".join(BLOCKS)}<p></p>
        <td><p>{NOISE}<tr><td>{NOISE}</table>""",
    "divs as paragraphs": f"""<div><div>{"</div><div>".join(BLOCKS)}</div></div>
        <div><div>{NOISE}</div></div>""",
    "within a form": f"<form><article>{BODY}</article><p>{NOISE}</p></form>",
    "unlabelled tirade": f"<article>{BODY}</article><div><p>{TIRADE}</p></div>",
    "own header and links": f"""<article><header><h1><a href="/">{BLOCKS[0]}</a></h1></header>
        <div><div><p>{"<p>".join(BLOCKS[1:-1])}</div></div><ul>{LINKS}</ul><p>End.</article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]) == "\n".join(BLOCKS)


@pytest.mark.parametrize("longest", [120, 5000])
@pytest.mark.parametrize("container", ["<div>", "<div class=story>"])
def test_keeps_siblings_of_long_section(longest, container):
    sections = [generate_text(1, 40), generate_text(2, longest), generate_text(3, 40)]
    page = "".join(f"{container}<p>{section}</p></div>" for section in sections)
    assert extract_page_text(f"{page}<div><p>{NOISE}</p></div>") == "\n".join(sections)


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<P title='a>b'> 1 &lt; 2\n&amp;amp; t<B>wo</B>&#33; a < b",
            "1 < 2 &amp; two! a < b",
        ),
        (
            "<p><b>unclosed<br><p>see <a href=x>this</a> page</i>",
            "unclosed\nsee this page",
        ),
        ("<p class=ad>buy<p>text<span hidden>secret</span><p>cut <a hr", "text\ncut"),
        ("<pre><span class=comment># why</span></pre>", "# why"),
        (f"<nav>{NOISE}</nav><ul>{LINKS}</ul>", ""),
        (f"&#{'9' * 5000};", "�"),
    ],
    ids=["references", "unclosed", "hidden", "code", "no article", "huge reference"],
)
def test_handles_malformed_and_edge_case_html(page, text):
    assert extract_page_text(page) == text


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(TAG_SOUP_FRAGMENTS)))
def test_tag_soup_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in extract_page_text("".join(fragments)).splitlines()
    )


def test_extracts_text_for_every_row(spark):
    paragraphs = [generate_text(n, 50) for n in range(3000)]
    rows = [(1, "u", "<p>one"), (1, "u", "<p>one"), (None, None, None), (2, "v", "")]
    rows.append((3, "w", "<div>" * 3000 + "<p>".join(paragraphs)))
    pages = table(spark, "page_id long, url string, html string", rows)
    assert [tuple(row) for row in extract_main_text(pages).collect()] == [
        (1, "u", "one"),
        (1, "u", "one"),
        (None, None, ""),
        (2, "v", ""),
        (3, "w", "\n".join(paragraphs)),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
