"""Tests for main-text extraction across layouts with boilerplate. All pages, including malformed ones, are synthetic."""

import html
import random
import re
import time
from itertools import count

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatewind.llm import queries
from gatewind.llm.html_blocks import parse_html
from gatewind.llm.main_text import ScoredTree, extract_main_text, extract_main_blocks
from gatewind.llm.tables import read_table
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.samples import make_df
from tests.support import final_plan, collect_sorted


def sentence(seed: float, clauses: int = 3) -> str:
    return ", ".join(random_text(9, seed + clause) for clause in range(clauses)) + "."


def wrap_in_tag(tag: str, texts: list[str]) -> str:
    return "".join(f"<{tag}>{text}</{tag.split()[0]}>" for text in texts)


LINKS = wrap_in_tag(
    "ul",
    [wrap_in_tag("li", [f'<a href="/{n}">{sentence(n, 1)}</a>' for n in range(12)])],
)
COMMENTS_HTML = wrap_in_tag("p", [sentence(n, 5) for n in range(50, 70)])
BOILERPLATE = [
    f"<nav>{LINKS}</nav>",
    f"<div>{LINKS}</div>",
    f"<header><h1>Site</h1><p>{sentence(1)}</p></header>",
    f"<footer>{COMMENTS_HTML}</footer>",
    f"<aside>{COMMENTS_HTML}</aside>",
    f'<section id="comments"><article>{COMMENTS_HTML}</article></section>',
    f'<div class="post-comments"><div class="content">{COMMENTS_HTML}</div></div>',
    f"<div class='cookieNotice'><p>{sentence(2)}</p><button>OK</button></div>",
    f"<DIV CLASS=ad>{sentence(3)}</DIV>",
    f'<div role="complementary">{COMMENTS_HTML}</div>',
    f'<div itemprop="comment">{COMMENTS_HTML}</div>',
    f'<section aria-label="Reader comments">{COMMENTS_HTML}</section>',
    f'<div data-ad-slot="1"><p>{sentence(5)}</p></div><a class="skip-link" href="#top">Skip to content</a>',
    f'<div style="color: red; display : none">{COMMENTS_HTML}</div>',
    f"<form><label>Mail</label><input value='a>b'><textarea><p>{sentence(4)}</p></textarea></form>",
    '<script>if (a < b) write("</p><p>no, no</p>")</script><style>p > b {}</style><!-- <p>old, text</p> -->',
]
LAYOUTS = [
    "<article><h1>{title}</h1>{first}{inside}{rest}</article>",
    "<main><article><header><h1>{title}</h1></header><section>{first}</section><div>{rest}</div></article></main>",
    "<div><article><h1>{title}</h1>{first}{rest}</article></div><p>We bake cookies, and eat them.</p><div>Sale</div>",
    "<div><h1>{title}</h1>{first}{inside}{rest}</div>",
    "<div><h1>{title}</h1><div class=part>{first}</div>{inside}<div class=part>{rest}</div></div>",
    "<div><h2>{title}</h2>{first}<div><div><div>{rest}</div></div></div></div>",
    "<div class=post><div><h1>{title}</h1></div>{inside}<div class=body>{first}{rest}</div></div>",
    "<div><h1><a href=/self>{title}</a></h1>{inside}<div class=entry>{first}{rest}</div></div>",
    "<article><div><h1><a href=/self>{title}</a></h1></div>{first}<div>Advertisement</div>{rest}</article>",
    "<div class='post has-sidebar category-ads'><h1>{title}</h1>{first}<blockquote>{rest}</blockquote></div>",
    f"<table><tr><td>{LINKS}<td><h1>{{title}}</h1>{{first}}{{rest}}</table>",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_from_boilerplate(layout):
    rng = random.Random(layout)
    for _ in range(40):
        title, *paragraphs = [
            random_text(4, rng.random()),
            *(sentence(rng.random()) for _ in range(rng.randint(2, 12))),
        ]
        first = wrap_in_tag("p", paragraphs[:1])
        rest = wrap_in_tag("p", paragraphs[1:])
        article = layout.format(
            title=title, first=first, rest=rest, inside=rng.choice(BOILERPLATE[3:])
        )
        before, after = ("".join(rng.sample(BOILERPLATE, 4)) for _ in range(2))
        page = f"<html><head><title>{title}</title></head><body class=menu>{before}{article}{after}</body></html>"
        assert extract_main_blocks(page) == [title, *paragraphs], page


@pytest.mark.parametrize("paragraphs", [1, 3, 12])
def test_excludes_unlabeled_notices_and_comment_thread_longer_than_article(paragraphs):
    blocks = ["Headline", *(sentence(n) for n in range(paragraphs))]
    comments = wrap_in_tag(
        "div",
        [f"<div>reader{n} wrote:</div><p>{sentence(n, 6)}</p>" for n in range(15)],
    )
    article = f"<h1>{blocks[0]}</h1>{wrap_in_tag('p', blocks[1:])}"
    sections = [
        LINKS,
        f"<p>{sentence(77, 2)}</p>",
        article,
        f"<h3>Opinions</h3>{comments}",
        "Made Up Ltd, 2024",
    ]
    assert extract_main_blocks(wrap_in_tag("div", sections)) == blocks


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<h2 id=related-work>Related <i>work</i></h2><p>Much",
            ["Related work", "Much"],
        ),
        (
            "<section id=sharing_data><h2>Sharing data</h2><p>How</section>",
            ["Sharing data", "How"],
        ),
        (
            "<section><h2>Comments</h2><p>They start with #</section>",
            ["Comments", "They start with #"],
        ),
        (
            "<section><h2>2.1 Comments</h2><p>They end a line</section>",
            ["2.1 Comments", "They end a line"],
        ),
        (
            "<pre>x = 1 <span class='token comment'># one</span><button>Copy</button></pre>",
            ["x = 1 # one"],
        ),
        ("<section id=related-posts><h2>Related posts</h2><p>More</section>", []),
        ("<div id=summer-sale class=ad><h2>Summer sale</h2><p>Buy</div>", []),
        (f"<section><h2>Comments</h2><article>{COMMENTS_HTML}</article></section>", []),
        (f"<div><h3>20 Kommentare</h3>{COMMENTS_HTML}</div>", []),
        ("<div><h3>Leave a reply</h3><p>Be kind</p><form><input></form></div>", []),
        (
            f"<h3>20 comments</h3><h4>Ann</h4>{COMMENTS_HTML}<h3>Sources</h3><p>Books",
            ["Sources", "Books"],
        ),
        (f"<div><h3>20 replies</h3></div><ol><li>{COMMENTS_HTML}</ol>", []),
        (f"<div><h3>20 thoughts on &ldquo;Title&rdquo;</h3>{COMMENTS_HTML}</div>", []),
        ("<div><h3>5 thoughts on tea</h3><p>Hot</div>", ["5 thoughts on tea", "Hot"]),
        (
            f"<section><article><footer>By Ann</footer>{COMMENTS_HTML}</article></section>",
            [],
        ),
        ("<article><h2>Update</h2><p>News</article>", ["Update", "News"]),
        ("<section aria-label='Sharing data'><p>How</section>", ["How"]),
        ("<h2>Use<a class=headerlink href=#use>#</a></h2>", ["Use"]),
        (
            "<p class='hidden md:block'>On wide screens<p class=hidden>Nowhere",
            ["On wide screens"],
        ),
        (
            "<div>See <a href=/r>the whole report</a>.</div><div><a href=/>Home</a></div>",
            ["See the whole report."],
        ),
    ],
    ids=count(),
)
def test_headings_distinguish_article_sections_from_boilerplate(markup, blocks):
    page = f"<article><h1>Title</h1><p>{sentence(0)}</p>{markup}</article>"
    assert extract_main_blocks(page) == ["Title", sentence(0), *blocks]


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=layout-sidebar><article><h2>Title</h2>{}</article><div class=sidebar><p>About us</div></div>",
        f"<article class='post comments-open'><h1>Title</h1>{{}}</article><div id=comments>{COMMENTS_HTML}</div>",
        "<div class=sidebar-right><div class=content><h2>Title</h2>{}</div><div class=sidebar><p>About us</div></div>",
        "<div aria-hidden=true><main><h1>Title</h1>{}</main></div><div role=dialog><p>Accept?</div>",
    ],
    ids=["wrapper", "article", "columns", "behind a dialog"],
)
def test_keeps_article_when_container_has_boilerplate_attributes(layout):
    paragraphs = [sentence(0), sentence(1)]
    assert extract_main_blocks(
        BOILERPLATE[2] + layout.format(wrap_in_tag("p", paragraphs))
    ) == ["Title", *paragraphs]


@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize("between", ["<p>", "<br><br>"])
def test_keeps_article_when_form_wraps_whole_page(heading, between):
    blocks = ["Title", *map(sentence, range(3))]
    article = f"<div><{heading}>Title</{heading}>{between.join(blocks[1:])}</div>"
    assert (
        extract_main_blocks(
            f"<form>{BOILERPLATE[0]}{article}<footer>Imprint</footer></form>"
        )
        == blocks
    )
    assert (
        extract_main_blocks(
            f"<form><{heading}>Log in</{heading}>{between}Forgot your password?</form>"
        )
        == []
    )


@pytest.mark.parametrize("section", ["section", "div class=section"])
@pytest.mark.parametrize(
    "longest", ["{}", "<div>{}</div>", "<{section}><h3>Detail</h3>{}</{end}>"]
)
def test_keeps_short_sections_next_to_long_section(section, longest):
    long_body = longest.format(
        wrap_in_tag("p", [*map(sentence, range(12))]),
        section=section,
        end=section.split()[0],
    )
    sections = [
        "<h2>Aim</h2><p>Short.</p>",
        f"<h2>Method</h2>{long_body}",
        "<h2>Result</h2><p>Shorter.</p>",
    ]
    article = f"<main><h1>Title</h1>{wrap_in_tag(section, sections)}</main>"
    assert extract_main_blocks(
        f"{article}<div><h2>About</h2><p>Us.</div>"
    ) == re.findall(">([^<]+)<", article)


def test_keeps_lead_and_body_after_comment_count_heading():
    body = [*map(sentence, range(6))]
    header = (
        "<div><h1>Title</h1></div><h4>3 comments</h4><div class=lead><p>In short.</div>"
    )
    page = (
        f"<div class=post>{header}<div class=body>{wrap_in_tag('p', body)}</div></div>"
    )
    assert extract_main_blocks(page) == ["Title", "In short.", *body]


def test_teasers_do_not_outscore_short_article():
    teasers = wrap_in_tag(
        "article",
        [f"<h3><a href=/{n}>Other</a></h3><p>{sentence(n)}" for n in range(1, 9)],
    )
    assert extract_main_blocks(
        f"<div><h1>Title</h1><p>{sentence(0)}</div><div>{teasers}</div>"
    ) == ["Title", sentence(0)]


def test_scores_propagate_to_ancestors_and_are_discounted_by_link_density():
    long_text = "a, b, " + "c" * 194
    link = f"<a href=/>{'d' * 50}</a>"
    tree = ScoredTree(
        parse_html(
            f"<div><div><p>{long_text}</p><p>{link}</p></div></div><div><p>short</p></div>"
        )
    )
    inner_score = 1 + 2 + 2
    body_score = (inner_score / 6 + 5 / 25 / 2) * (1 - 50 / 255)
    assert tree.scores == pytest.approx(
        [body_score, inner_score / 2 * 0.8, inner_score * 0.8, 0, 0, 0, 5 / 25, 0]
    )


def test_selects_highest_score_without_semantic_hints_and_first_on_tie():
    def make_column(seed: int, num_paragraphs: int) -> str:
        return f"<div><span>Note</span><div>{wrap_in_tag('p', [f'{seed} {sentence(0)}'] * num_paragraphs)}</div></div>"

    assert {
        block[0]
        for block in extract_main_blocks(
            make_column(1, 3) + make_column(2, 9) + f"<div>{LINKS * 9}</div>"
        )
    } == {"2"}
    assert {
        block[0] for block in extract_main_blocks(make_column(1, 3) + make_column(2, 3))
    } == {"1"}


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a &amp;amp; &lt;b&gt; &#233;&#xE9;&eacute; &copy x &bogus; 1 < 2",
            ["a &amp; <b> ééé © x &bogus; 1 < 2"],
        ),
        (
            "<p> one\n\ttwo&nbsp; th<b>re</b>e<br>four <p><p>five",
            ["one two three four", "five"],
        ),
        ("<div>one<br> <br>two<hr>three</div>", ["one", "two", "three"]),
        ("<p>one</br>two", ["one two"]),
        ("<div><b><p>one</b> two</p></span></div></div>", ["one two"]),
        (
            "<div><ul><li>one<ul><li>two</ul><li>three</ul><h2>four</h3>five",
            ["one", "two", "three", "four", "five"],
        ),
        (
            "<p>See <a href=/x/>this page</a>.<span class=ad>Buy</span><svg/> Now",
            ["See this page. Now"],
        ),
        (
            "<a name=top><div><p>An anchor is no link</p></div>",
            ["An anchor is no link"],
        ),
        (
            "<form><nav>Home</nav><div><h1>Title</h1><p>one</p><p>two</p></div></form>",
            ["Title", "one", "two"],
        ),
        ("\ufeffno markup at all", ["no markup at all"]),
        ("<p>cut off<a href='x", ["cut off"]),
        ("<p>cut off<script>var x", ["cut off"]),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", ["\ufffd A"]),
        (f"<nav>Home</nav>{LINKS}<footer>Imprint</footer>", []),
    ],
)
def test_handles_entities_whitespace_and_malformed_markup(markup, blocks):
    assert extract_main_blocks(markup) == blocks


@settings(deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"])), max_size=6))
def test_escaped_paragraphs_round_trip(paragraphs):
    page = f"{BOILERPLATE[0]}<article>{wrap_in_tag('p', [*map(html.escape, paragraphs)])}</article>{BOILERPLATE[3]}"
    assert extract_main_blocks(page) == [
        " ".join(text.split()) for text in paragraphs if text.split()
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p>,</p>,<a href=x>,</a>,<a>,<li>,</ul>,<b>,</b>,<div>,</div>,x, ,<,&".split(
                ","
            )
        )
    )
)
def test_tag_soup_yields_non_empty_trimmed_blocks(fragments):
    assert all(
        block and block == block.strip()
        for block in extract_main_blocks("".join(fragments))
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<b>x", "<li><ul>x", "<i></u>", "<a b='", "<a ", "<!--", "<", "&"],
)
def test_pathological_pages_are_processed_in_linear_time(piece):
    start_time = time.process_time()
    extract_main_blocks(piece * 40_000)
    assert time.process_time() - start_time < 5


def test_extracts_full_text_for_every_row_without_shuffle(spark):
    paragraphs = [sentence(n) for n in range(5000)]
    pages = [None, "", " \n", "<p>twice", "<p>twice", wrap_in_tag("p", paragraphs)]
    pages_df = make_df(
        spark,
        "html string, text string",
        [{"html": page, "text": "old"} for page in pages],
    )
    extracted_df = extract_main_text(with_conflicting_columns(pages_df))
    assert extracted_df.columns == with_conflicting_columns(pages_df).columns
    assert collect_sorted(extracted_df, "text") == sorted(
        (text,) for text in ["", "", "", "twice", "twice", "\n\n".join(paragraphs)]
    )
    assert "Exchange" not in final_plan(extracted_df)
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_sample_page_texts_match_article_element(spark, medium_tables):
    expected = []
    for page_id, url, page in collect_sorted(read_table(spark, medium_tables, "pages")):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<br?>", " ", part)).split())
            for part in parts
        ]
        expected.append(
            (page_id, url, text := "\n\n".join(filter(None, blocks)), len(text))
        )
    assert collect_sorted(queries.page_texts(spark, medium_tables)) == expected
