import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightlens.llm.dom import parse_html
from freightlens.llm.html_text import extract_main_text
from freightlens.llm.queries import extract_page_articles
from freightlens.llm.tree_matching import Matcher
from freightlens.llm.wrappers import extract_main_texts
from tests.builders import collect_by_key, create_df
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
NOTICE = generate_text(999, 30)

# Page templates wrapping a title and paragraphs. Only the first has semantic tags and class names.
LAYOUTS = [
    "<header><h1>Site</h1></header><nav>{links}</nav><div class='page has-sidebar'><main><article>"
    "<header><h1>{title}</h1></header>{body}<div class=adSlot>{advert}</div><footer>Tags</footer>"
    "</article><section id=comments><article><p>{comment}</article></section></main>"
    "<aside>{advert}</aside></div><form><label>Mail<input></label></form>",
    "<div class=a>{links}</div><div class=b>{advert}</div><div class=c><div class=d>"
    "<h1>{title}</h1>{body}<p>{notice}</p><ul>{links}</ul></div><div class=e>"
    "<div class=f><p>{comment}</div><div class=f><p>{advert}</div></div></div>"
    "<div class=g><p>{notice}<p>{notice} {notice}</div>",
    "<table><tr><td>{links}<tr><td>{advert}<td><h2>{title}</h2>{body}<tr><td>{notice}</table>",
    "<form><div><div>{links}</div><div><h1>{title}</h1></div><div>{body}"
    "<div class=x>{notice}</div></div><div><p>{comment}</div></div></form>",
]


def generate_site(layout, num_pages):
    """Yield (HTML, article text) pairs. The first article is shorter than its boilerplate."""
    for n in range(num_pages):
        title = generate_text(n, 5)
        paragraphs = [
            generate_text(100 * n + k, 60 if n else 30) for k in range(1 + n % 4)
        ]
        markup = layout.format(
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            links="".join(
                f"<li><a href=/{k}>{generate_text(7 * n + k, 3)}</a>"
                for k in range(3 + n % 3)
            ),
            advert=generate_text(5_000 + n, 12 if n else 45),
            comment=generate_text(6_000 + n, 25),
            notice=NOTICE,
        )
        yield markup, " ".join([title, *paragraphs])


def alone(markup):
    return extract_main_texts([parse_html(markup)])[0]


def test_tree_matching_preserves_order_and_ancestry_and_collapses_repeats():
    matcher = Matcher()
    match = lambda *pages: matcher.match(
        *(matcher.shape(parse_html(page)) for page in pages)
    )
    assert match("<h1></h1><p></p><ul></ul>", "<ul></ul><h1></h1><p></p>") == (
        3,
        {0: 1, 1: 2},
    )
    assert match("<div><p></p></div>", "<section><p></p></section>") == (1, {})
    assert match("<p>a" * 3, "<h1>b</h1>" + "<p>c" * 30) == (3, {0: 1})
    assert match("<div><p>a</div>", "<div></div><div><p>b</div>") == (4, {0: 1})


def test_tree_matching_aligns_blocks_at_large_offsets():
    matcher = Matcher()
    blocks = "<div><p>a</div><ul><li>b</ul>"
    left = matcher.shape(parse_html("<p>c</p><h2>d</h2>" * 100 + blocks))
    right = matcher.shape(parse_html(blocks + "<pre>e</pre><h3>f</h3>" * 100))
    assert matcher.match(left, right) == (7, {200: 0, 201: 1})


@pytest.mark.parametrize("seed", range(5))
def test_wide_node_match_size_equals_brute_force(seed):
    def max_match_size(a, b):
        if a.tag != b.tag:
            return 0
        row = [0] * (len(b.children) + 1)
        for child_a in a.children:
            prev_row, row = row, [0]
            for j, child_b in enumerate(b.children):
                row.append(
                    max(
                        row[j],
                        prev_row[j + 1],
                        prev_row[j] + max_match_size(child_a, child_b),
                    )
                )
        return row[-1] + 1

    rng, matcher = random.Random(seed), Matcher()
    blocks = [
        "<p>a</p>",
        "<h2>b</h2>",
        "<div>c</div>",
        "<div><p>d</p>e</div>",
        "<ul><li>f</ul>",
    ]
    generate_page = lambda: "".join(rng.choices(blocks, k=rng.randint(60, 150)))
    padding = "<pre>g</pre><h3>h</h3>" * 20 * seed
    a, b = (
        matcher.shape(parse_html(page))
        for page in (generate_page(), padding + generate_page())
    )
    match_size, alignment = matcher.match(a, b)
    assert match_size == max_match_size(a, b)
    assert match_size == 1 + sum(
        max_match_size(a.children[i], b.children[j]) for i, j in alignment.items()
    )
    assert [alignment[i] for i in sorted(alignment)] == sorted(set(alignment.values()))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_site_wrapper_extracts_only_article_text(layout):
    pages, articles = zip(*generate_site(layout, 8))
    assert extract_main_texts([parse_html(page) for page in pages]) == list(articles)


def test_template_detection_requires_multiple_pages():
    page, article = next(generate_site(LAYOUTS[1], 1))
    assert alone(page) != article


def test_duplicate_articles_are_not_treated_as_boilerplate():
    article = f"<div><h1>Title</h1><p>{generate_text(0, 200)}</div>"
    pages = [f"<div>{generate_text(n, 5)}</div>{article}" for n in range(9)]
    assert (
        extract_main_texts([parse_html(page) for page in pages])
        == [f"Title {generate_text(0, 200)}"] * 9
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        ("", ""),
        ("<nav>only a menu</nav>", ""),
        ("just 1 < 2 text", "just 1 < 2 text"),
        ("<p> a\n\tb&nbsp;&amp;lt; &#233;&#x1F600; </p>", "a b &lt; é😀"),
        ("<P>un<b>broken</b><BR>line<p>next", "unbroken line next"),
        (
            "<title>t</title><script>a='</p>'</script><!-- <p>x --><p title='a>b'>kept<a hr",
            "kept",
        ),
        ("<p>a <span class=ad><span>b</span> c</span> d<p hidden>e", "a d"),
        ("<p>&#" + "9" * 5_000 + ";", "�"),
        ("<article><h1>a</h1>" + "<div>b" * 3_000, "a" + " b" * 3_000),
        ("<p>a</p><h2>b</h2>" * 3_000, " ".join("ab" * 3_000)),
    ],
    ids=range(10),
)
def test_extracted_text_matches_browser_rendering(markup, text):
    assert alone(markup) == text


@settings(deadline=None, max_examples=200)
@given(st.data())
def test_malformed_html_yields_whitespace_normalized_text(data):
    tags = "p div a article h1 main nav td tr li span form svg".split()
    tokens = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "<{} id=ad>", "</{}>")
    ]
    html_strategy = st.lists(
        st.sampled_from(tokens) | st.text("ab <>&\n"), max_size=30
    ).map("".join)
    for text in extract_main_texts(
        [
            parse_html(markup)
            for markup in data.draw(st.lists(html_strategy, max_size=4))
        ]
    ):
        assert text == " ".join(text.split())


def test_splits_large_host_and_preserves_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    indexed_pages = enumerate(generate_site(LAYOUTS[1], 90))
    cases = [(n, f"https://Big.example:80/{n}", *page) for n, page in indexed_pages]
    cases += [
        cases[0],
        (None, None, None, ""),
        (None, "no host", f"<p>{long_text}", long_text),
    ]
    pages = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, cases), "host", "text", "cohort", "cohorts"
    )
    actual = map(tuple, extract_main_text(pages, cohort_pages=30).collect())
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert extract_main_text(create_df(spark, PAGES_SCHEMA, [])).collect() == []


def extract_texts_by_host(spark, pages_by_host, **limits):
    pages = [
        (host, markup) for host, markups in pages_by_host.items() for markup in markups
    ]
    rows = [
        (n, f"https://{host}.example/{n}", markup)
        for n, (host, markup) in enumerate(pages)
    ]
    texts = collect_by_key(
        extract_main_text(create_df(spark, PAGES_SCHEMA, rows), **limits),
        "page_id",
        "text",
    )
    return {
        host: [texts[n] for n, page in enumerate(pages) if page[0] == host]
        for host in pages_by_host
    }


def test_rare_layout_in_large_host_is_learned_from_all_its_pages(spark):
    pages, articles = zip(
        *generate_site(LAYOUTS[2], 120), *generate_site(LAYOUTS[1], 6)
    )
    assert extract_texts_by_host(spark, {"big": pages}, cohort_pages=10) == {
        "big": list(articles)
    }


def test_cohort_extraction_matches_deduplicated_per_host_extraction(spark):
    pages_by_host = {
        "mixed": [page for layout in LAYOUTS for page, _ in generate_site(layout, 7)],
        "copied": [page for page, _ in generate_site(LAYOUTS[1], 3)] * 8,
        "small": ["<p>one", "<p>two"],
    }
    actual = extract_texts_by_host(spark, pages_by_host, cohort_bytes=4_000)
    for host, pages in pages_by_host.items():
        distinct_pages = list(dict.fromkeys(pages))
        expected = dict(
            zip(
                distinct_pages,
                extract_main_texts([parse_html(page) for page in distinct_pages]),
            )
        )
        assert actual[host] == [expected[page] for page in pages]


def test_query_extracts_article_element_from_every_sample_page(spark, small_tables):
    expected = {}
    for page in pq.read_table(f"{small_tables}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected[page["page_id"]] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    assert (
        collect_by_key(extract_page_articles(spark, small_tables), "page_id", "text")
        == expected
    )
