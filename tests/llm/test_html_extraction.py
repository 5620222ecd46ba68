"""Tests for HTML line extraction, line alignment and page pairing, using synthetic pages."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latewatch.llm.html_extraction import extract_main_text
from latewatch.llm.html_lines import lcs_indices, extract_content_lines
from tests.llm.support import PAGES, rows, with_conflicting_columns
from tests.support import assert_same_rows


def make_html_page(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<p> a &amp;\n b&#233;<b>c</b> <p><i>d<br>e", ["a & b\xe9c", "d", "e"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->text",
            ["text"],
        ),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            "<div class='top-ad'>x</div><div id=comments><article>c</article></div>a",
            ["a"],
        ),
        (
            "<div class='has-sidebar'>a</div><p class=notice>n<p>b<p hidden>c",
            ["a", "b"],
        ),
        (
            "x<main>y<article><header><h1>t</h1></header>a<footer>f</article></main>",
            ["t", "a"],
        ),
        ("<form>x<main>a</main></form>", ["a"]),
        ("<ul><li><a href=/>Home</a><li>see <a href=/>this</a></ul>", ["see this"]),
        ("<![if odd]>a</b></div><p", ["a"]),
        ("<b>" * 100_000 + "deep", ["deep"]),
    ],
    ids=range(10),
)
def test_extracts_content_lines(html, lines):
    assert extract_content_lines(html)[0] == lines


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(*[st.lists(st.integers(0, 4), max_size=25)] * 2)
def test_lcs_indices_form_longest_common_subsequence(a, b):
    lcs_lengths = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            lcs_lengths[i + 1][j + 1] = max(
                lcs_lengths[i][j] + (x == y),
                lcs_lengths[i][j + 1],
                lcs_lengths[i + 1][j],
            )
    indices, b_iter = lcs_indices(a, b), iter(b)
    assert len(indices) == lcs_lengths[-1][-1] and indices == sorted(set(indices))
    assert all(a[index] in b_iter for index in indices)


@pytest.mark.parametrize("ranges", [1, 25])
def test_removes_boilerplate_per_site_section(spark, configure, ranges):
    configure("spark.sql.shuffle.partitions", ranges)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    pages = [
        (
            n,
            f"http://A.test/{n // 2:02}/{n}",
            make_html_page(f"Menu {n // 2}", f"Story number {n}", "Legal"),
        )
        for n in range(60)
    ]
    pages.append((99, "http://other.test/00/0", make_html_page("Menu 0", "Legal")))
    expected = [(n, f"Story number {n}", 2) for n in range(60)] + [
        (99, "Menu 0\nLegal", 0)
    ]
    texts_df = extract_main_text(rows(spark, PAGES, pages))
    assert_same_rows(texts_df.select("page_id", "text", "n_shared_lines"), expected)


@pytest.mark.parametrize(
    ("is_trusted", "ending"), [(True, "\nFree to share."), (False, "")]
)
def test_trust_articles_keeps_shared_article_lines(spark, is_trusted, ending):
    pages = [
        (n, f"http://a.test/{n}", f"<article>Story {n}<p>Free to share.")
        for n in (1, 2)
    ]
    texts_df = extract_main_text(rows(spark, PAGES, pages), trust_articles=is_trusted)
    assert_same_rows(texts_df.select("text"), [(f"Story {n}{ending}",) for n in (1, 2)])


def test_handles_edge_case_rows(spark):
    many_lines = [f"line {i}" for i in range(50_000)]
    cases = [
        (
            1,
            "http://a.test/1",
            make_html_page("Menu", "One \U0001f600"),
            "One \U0001f600",
        ),
        (
            1,
            "http://a.test/1",
            make_html_page("Menu", "One \U0001f600"),
            "One \U0001f600",
        ),
        (2, "http://a.test/2", make_html_page("Menu", "Two"), "Two"),
        (3, "http://a.test/2/print", make_html_page("Menu", "Two"), "Two"),
        (
            None,
            "http://a.test/3",
            make_html_page("Menu", *many_lines),
            "\n".join(many_lines),
        ),
        (4, "http://a.test/4", None, ""),
        (5, "http://a.test/5", "", ""),
        (6, None, make_html_page("Menu", "Six"), "Menu\nSix"),
        (7, "no address", make_html_page("Menu", "Seven"), "Menu\nSeven"),
    ]
    texts_df = extract_main_text(with_conflicting_columns(rows(spark, PAGES, cases)))
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_same_rows(texts_df.drop("n_shared_lines"), expected)
