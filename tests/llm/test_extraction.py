"""Test main-text extraction. All sites and pages are synthetic."""

import html
import re
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.extraction import extract_main_text, find_shared_lines
from quotemill.llm.markup import FURNITURE, parse_page
from tests.llm.support import (
    PAGES_SCHEMA,
    collect_by_id,
    make_df,
    generate_random_words,
    read_table_rows,
)
from tests.support import collect_sorted_rows


def generate_paragraphs(seed):
    return [
        " ".join(generate_random_words(12, f"{seed} {index}")) for index in range(3)
    ]


def make_unlabelled_page(section, blocks):
    """Build a page without semantic markup, so boilerplate is only detectable by repetition across pages."""
    lines = [
        f"Welcome to {section}",
        "Home | About",
        *blocks,
        "We bake biscuits for you.",
        f"More from {section}",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def test_page_texts_returns_exact_article_text(spark, generated):
    expected = []
    for page in read_table_rows(generated, "pages"):
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(
        queries.page_texts(spark, generated), "page_id", "url", "text", "n_chars"
    ) == sorted(expected)


def test_diffing_alone_removes_section_boilerplate_across_partitions(
    spark, planned_tasks
):
    urls = [f"https://Big.invalid/{'abc'[n % 3]}/{n * 7919 % 1000}" for n in range(600)]
    rows = [
        (n, url, make_unlabelled_page("abc"[n % 3], generate_paragraphs(n)))
        for n, url in enumerate(urls)
    ]
    rows_by_id = collect_by_id(
        extract_main_text(make_df(spark, PAGES_SCHEMA, rows), trust_markup=False),
        "page_id",
    )
    for n, url in enumerate(urls):
        max_prefix_length = max(
            len(commonprefix([url, other])) for other in urls if other != url
        )
        assert (
            len(commonprefix([url, urls[rows_by_id[n].partner_id]]))
            == max_prefix_length
        )
        assert (rows_by_id[n].text, rows_by_id[n].n_shared) == (
            "\n\n".join(generate_paragraphs(n)),
            4,
        )


def test_pages_per_task_controls_partition_count_without_changing_results(spark):
    rows = [
        (
            n,
            f"https://big.invalid/{n * 7919 % 2000}",
            make_unlabelled_page("it", generate_paragraphs(n)),
        )
        for n in range(1200)
    ]
    few_tasks_df, many_tasks_df = (
        extract_main_text(make_df(spark, PAGES_SCHEMA, rows), pages_per_task=size)
        for size in (1200, 48)
    )
    assert many_tasks_df.rdd.getNumPartitions() == max(
        25, few_tasks_df.rdd.getNumPartitions()
    )
    assert collect_sorted_rows(many_tasks_df) == collect_sorted_rows(few_tasks_df)


def test_keeps_duplicates_and_quotations_but_removes_in_article_boilerplate(spark):
    def make_article_html(page_id):
        blocks = "".join(
            f"<p>{block}"
            for block in [*generate_paragraphs(page_id), "A passage that both quote."]
        )
        return f"<div class=ad>Offer {page_id}</div><article><h1>News</h1>{blocks}<div class=x>Tell a friend</div>"

    rows = [
        (
            n,
            f"http://copies.invalid/{n}",
            make_unlabelled_page("it", generate_paragraphs(n // 3)),
        )
        for n in range(4)
    ]
    rows += [(n, f"http://quotes.invalid/{n}", make_article_html(n)) for n in (4, 5)]
    expected = [generate_paragraphs(n // 3) for n in range(4)]
    expected += [
        ["News", *generate_paragraphs(n), "A passage that both quote."] for n in (4, 5)
    ]
    result_df = extract_main_text(make_df(spark, PAGES_SCHEMA, rows))
    assert collect_sorted_rows(result_df, "page_id", "text") == list(
        enumerate(map("\n\n".join, expected))
    )


def test_removes_paragraph_repeated_in_every_article_of_host(spark):
    def make_article_html(page_id):
        blocks = "".join(
            f"<p>{block}"
            for block in [*generate_paragraphs(page_id), "Support our work."]
        )
        return f"<main><h1>Story {page_id}</h1>{blocks}<div><h3>Elsewhere</h3></div></main>"

    result_df = extract_main_text(
        make_df(
            spark,
            PAGES_SCHEMA,
            [(n, f"http://a.invalid/{n}", make_article_html(n)) for n in range(5)],
        )
    )
    assert collect_sorted_rows(result_df, "page_id", "text") == [
        (n, "\n\n".join([f"Story {n}", *generate_paragraphs(n)])) for n in range(5)
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_detects_boilerplate_by_share_of_distinct_articles_per_host(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("nothing_fits_broadcast")
    articles = [
        (
            "quotes",
            [*generate_paragraphs(n), *["A passage that a third quote."] * (n < 10)],
            n != 20,
        )
        for n in range(30)
    ]
    articles += [("reprints", generate_paragraphs(max(n, 59)), True) for n in range(64)]
    articles += [("mirror", generate_paragraphs(0), False)] * 8
    rows, expected = [], []
    for n, (host, blocks, has_boilerplate) in enumerate(articles):
        body = (
            "".join(f"<p>{block}" for block in blocks[:-1])
            + f"<ul><li>{blocks[-1]}</ul>"
        )
        markup = f"<article><h1>Story {n}</h1>{body}{'<p>Support our work.' * has_boilerplate}</article>"
        rows.append((n, f"http://{host}.invalid/{n:03}", markup))
        expected.append((n, "\n\n".join([f"Story {n}", *blocks])))
    assert (
        collect_sorted_rows(
            extract_main_text(make_df(spark, PAGES_SCHEMA, rows)), "page_id", "text"
        )
        == expected
    )


def test_partner_search_skips_duplicates_near_duplicates_and_blank_pages(spark):
    def make_page(blocks, title):
        return (
            f"<title>{title}</title>{make_unlabelled_page('it', blocks)}"
            if blocks
            else None
        )

    base_article = [letter * 100 for letter in "abcdefg"]
    # Variants are near-duplicates of the base article, so its search must skip them all. They count as distinct from each other.
    variants = [
        [*base_article[:n], str(n) * 100, *base_article[n + 1 :]] for n in range(7)
    ]
    articles_by_host = {
        "copies": [generate_paragraphs(0)] * 20,
        "versions": [[*generate_paragraphs(0), f"Seen {n} times"] for n in range(20)],
        "blanks": [[]] * 5 + [generate_paragraphs(0)] + [[]] * 5,
        "edits": [base_article, *variants],
    }
    rows, expected = [], []
    for host, articles in articles_by_host.items():
        partner_id = len(rows) + len(articles)
        for blocks in articles:
            if blocks not in variants:
                expected.append(
                    (len(rows), "\n\n".join(blocks), partner_id if blocks else None)
                )
            rows.append(
                (
                    len(rows),
                    f"http://{host}.invalid/a?visit={len(rows):03}",
                    make_page(blocks, "One"),
                )
            )
        rows.append(
            (
                partner_id,
                f"http://{host}.invalid/z",
                make_page(generate_paragraphs(1), "Another"),
            )
        )
    rows_by_id = collect_by_id(
        extract_main_text(make_df(spark, PAGES_SCHEMA, rows)), "page_id"
    )
    assert [
        (n, rows_by_id[n].text, rows_by_id[n].partner_id) for n, _, _ in expected
    ] == expected


def test_returns_one_row_per_edge_case_input(spark):
    def make_long_page_lines(page_id):
        return [f"{page_id} {n}" if n % 10 else f"common {n}" for n in range(30_000)]

    rows = [
        (None, None, "<p>same</p>a"),
        (1, None, "<p>same</p>b"),
        (2, "http://a.invalid/", None),
        (3, "::", ""),
    ]
    rows += [(4, "http://a.invalid/x", "<nav>menu</nav>same<p>😀")] * 2
    rows += [
        (n, f"http://long.invalid/{n}", "<p>".join(make_long_page_lines(n)))
        for n in (5, 6)
    ]
    long_page_texts = [
        "\n\n".join(line for line in make_long_page_lines(n) if "common" not in line)
        for n in (5, 6)
    ]
    texts = [
        "same\n\na",
        "same\n\nb",
        "",
        "",
        "same\n\n😀",
        "same\n\n😀",
        *long_page_texts,
    ]
    expected = [
        (page_id, url, text, len(text))
        for (page_id, url, _), text in zip(rows, texts, strict=True)
    ]
    assert (
        collect_sorted_rows(
            extract_main_text(make_df(spark, PAGES_SCHEMA, rows)),
            "page_id",
            "url",
            "text",
            "n_chars",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        (
            "<title>T</title><style>p{}</style><script>a='</p>'</script><!-- c --><p>x",
            ["x"],
        ),
        (
            "<p> a&amp;b &lt;p&gt;\n&#233;&#x1F600;&nbsp; c<b>d</b>e </p>",
            ["a&b <p> é😀 cde"],
        ),
        (
            "<p><b>one<br>line<br> <br>two<p>3<ul><li>4<li>5</ul>",
            ["one line", "two", "3", "4", "5"],
        ),
        (
            "<header><h1>Site</h1></header><main><header><h1>Title</h1>by me</header>text</main>tail",
            ["Title", "text"],
        ),
        (
            "<p>text<aside>a</aside><form>b</form><div id=cookieNotice>c</div><div role=navigation>d</div>",
            ["text"],
        ),
        (
            "<article><p>text</article><div class=comments><article><p>first!</article></div>",
            ["text"],
        ),
        (
            "<h1>Title</h1><div>Sale</div><article>most of the text</article>",
            ["Title", "most of the text"],
        ),
        (
            "<form><div class='sidebar-right'><h1>Title</h1><p>text</div></form>",
            ["Title", "text"],
        ),
        (
            "<ul><li><a href=a>Home</a><li><a href=b>Shop</a></ul><p>see <a href=c>this</a> now",
            ["see this now"],
        ),
        (
            "<p>a<span hidden>b<span>c</span></span>d<div style='display: none'><p>e</div>",
            ["ad"],
        ),
        (
            "<div><span class=ad>buy</span><p>x <span class=comment># y</span></div>",
            ["x # y"],
        ),
        ("<p>text</b></div><![bad]><p class='cut off", ["text"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(13),
)
def test_parse_page_separates_content_from_boilerplate(markup, expected):
    assert [
        line.text for line in parse_page(markup)[1] if line.zone != FURNITURE
    ] == expected


@settings(deadline=None, max_examples=500, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!&#;=[]-'\" x9",
                "p",
                "a",
                "div",
                "script",
                "<![",
                "<!--",
                "&#",
                "9" * 5000,
            ]
        )
    )
)
def test_parse_page_handles_malformed_html(fragments):
    assert all(
        line.text == " ".join(line.text.split())
        for line in parse_page("".join(fragments))[1]
    )


@settings(deadline=None, max_examples=500, derandomize=True, database=None)
@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_shared_lines_form_longest_common_subsequence(left, right):
    lcs_lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lcs_lengths[i + 1][j + 1] = (
                lcs_lengths[i][j] + 1
                if a == b
                else max(lcs_lengths[i][j + 1], lcs_lengths[i + 1][j])
            )
    shared_lines = [
        line
        for line, is_shared in zip(left, find_shared_lines(left, right), strict=True)
        if is_shared
    ]
    right_iter = iter(right)
    assert len(shared_lines) == lcs_lengths[-1][-1] and all(
        line in right_iter for line in shared_lines
    )
