"""Tests for main-text extraction. All inline HTML pages are synthetic."""

import html
import re
from collections import Counter
from functools import cache

import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from tests.llm.support import table, thorough_settings
from tests.support.plans import settings, get_shuffled_columns
from trainyard.llm import page_differencing, page_partners, queries
from trainyard.llm.alignment import lcs_positions, is_unmatched_weight_below
from trainyard.llm.page_differencing import extract_main_text, select_main_lines
from trainyard.llm.page_lines import page_lines

COLUMNS = "page_id long, url string, html string"


def story(number):
    return [
        f"Headline number {number}",
        f"The text of story {number} is here.",
        f"It ends with {number}.",
    ]


def make_non_semantic_page(section, lines):
    """Build a page with no semantic markup to distinguish boilerplate from main text."""
    paragraphs = "".join(f"<p>{line}" for line in lines)
    return f"<div>Welcome to {section}</div><div>{paragraphs}<p>Share this story</div><div>Imprint</div>"


def extract_pages_by_id(spark, rows, **options):
    pages_df = table(spark, COLUMNS, rows, "text", "host", "place", "lines")
    return {
        row.page_id: row for row in extract_main_text(pages_df, **options).collect()
    }


@thorough_settings
@for_all(st.text("abcd", max_size=25), st.text("abce", max_size=25))
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        if a[0] == b[0]:
            return 1 + lcs_length(a[1:], b[1:])
        return max(lcs_length(a[1:], b), lcs_length(a, b[1:]))

    positions = lcs_positions(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[position] in right_iter for position in positions
    )
    assert len(positions) == lcs_length(left, right)


@thorough_settings
@for_all(
    st.lists(st.tuples(st.sampled_from("abcd"), st.integers(1, 9)), max_size=7),
    st.text("abce"),
)
def test_unmatched_weight_uses_max_weight_common_subsequence(left, right):
    def min_unmatched(items, target):
        if not items:
            return 0
        (item, weight), *tail = items
        skip_cost = weight + min_unmatched(tail, target)
        return (
            min(skip_cost, min_unmatched(tail, target.partition(item)[2]))
            if item in target
            else skip_cost
        )

    minimum = min_unmatched(left, right)
    assert is_unmatched_weight_below(
        left, right, minimum + 1
    ) and not is_unmatched_weight_below(left, right, minimum)


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a &amp;\n <b>b</b>c&#33; &lt;i&gt;<br>d<p>e", ["a & bc! <i>", "d", "e"]),
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- <p>no -->yes',
            ["yes"],
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>a</aside><form>f</form><footer>f</footer>",
            ["text"],
        ),
        (
            '<p class="cookie-notice">c<p>text<div id="comments"><article><p>reader</article></div>',
            ["text"],
        ),
        (
            "<div>x</div><article><header><h1>T</h1></header><p>text<footer>by</footer></article>",
            ["T", "text"],
        ),
        (
            '<article><p>one<div class="ad">buy</div><p>two <a href="/">link</a>',
            ["one", "two link"],
        ),
        (
            '<div class="has-sidebar"><p>text</p><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul>',
            ["text"],
        ),
        (
            '<form><main><p>text<span hidden>no</span><p style="display: none">no</main></form>',
            ["text"],
        ),
        (
            "<form><nav>n</nav><article><h1>T</h1><p>text<form>f</form></article></form>",
            ["T", "text"],
        ),
        (
            '<div class="right-sidebar"><article class="comments-open"><h1>T</h1><p class="ad">buy<p>text',
            ["T", "text"],
        ),
        ("<aside><article><h1>teaser</h1></article></aside>", []),
        ('<div id="comments"><article><p>reader</article></div>', []),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></b><![odd]>d",
            ["a", "b", "c", "d"],
        ),
    ],
)
def test_selects_main_lines_from_markup_only(page, expected):
    assert select_main_lines(page_lines(page), set()) == expected


@thorough_settings
@for_all(
    st.lists(
        st.sampled_from(
            [*"<>/&#;![]-?=\"' x9\n", "<p>", "<div ", "</div>", "<script>", "<!--"]
        )
    )
)
def test_handles_malformed_markup(fragments):
    assert all(
        line.text == " ".join(line.text.split()) != ""
        for line in page_lines("".join(fragments))
    )


def test_handles_oversized_character_references():
    assert select_main_lines(
        page_lines(f"<p>a&#{'9' * 5000};b&#{'0' * 5000}65;"), set()
    ) == ["a\ufffdbA"]


def test_removes_section_templates_across_range_partitions(spark):
    sections = ["news", "sport", "travel"]
    rows = [
        (
            n,
            f"https://Hot.example:80/{sections[n % 3]}/{n}#top",
            make_non_semantic_page(sections[n % 3], story(n)),
        )
        for n in range(90)
    ]
    single_range, multi_range = (
        extract_pages_by_id(spark, rows, ranges=ranges) for ranges in (1, 30)
    )
    assert single_range == multi_range
    assert all(
        row.text == "\n".join(story(n)) and row.partner_id % 3 == n % 3
        for n, row in multi_range.items()
    )


def test_preserves_shared_text_in_articles_between_unique_lines_and_in_duplicates(
    spark,
):
    quote = "A sentence that both pages quote."
    lines_by_id = {n: [*story(n)[:2], quote, story(n)[2]] for n in (1, 2)}
    rows = [
        (n, f"http://a.example/{n}", make_non_semantic_page("a", lines))
        for n, lines in lines_by_id.items()
    ]
    article = "<article><p>{}<p>{}<div>Print this page</div></article>"
    rows += [
        (n, f"http://b.example/{n}", article.format(story(n)[1], quote)) for n in (3, 4)
    ]
    rows += [
        (n, f"http://c.example/story?from={n}", make_non_semantic_page("c", story(5)))
        for n in (5, 6)
    ]
    rows += [(7, "http://c.example/tale", make_non_semantic_page("c", story(7)))]
    actual = {
        key: row.text.split("\n")
        for key, row in extract_pages_by_id(spark, rows).items()
    }
    assert (actual[1], actual[2], actual[3]) == (
        lines_by_id[1],
        lines_by_id[2],
        [story(3)[1], quote],
    )
    assert actual[5] == story(5) and actual[6] == story(5)


@pytest.mark.parametrize("ranges", [1, 16])
def test_partner_search_skips_consecutive_duplicates(spark, ranges):
    scenarios = {
        "refetched": lambda n: ("story", story(5)),
        "tracked": lambda n: (f"story?ref={n}", story(5)),
        "counted": lambda n: (f"story?ref={n}", [*story(5), f"{n} views"]),
        "rewritten": lambda n: ("story", story(n)),
        "gaps": lambda n: (f"story/{n}", story(n) if n % 40 == 0 else None),
    }
    rows, expected = [], {}
    for index, (host, make_fetch) in enumerate(scenarios.items(), 1):
        first_id = 1000 * index
        fetches = {n: make_fetch(n) for n in range(first_id, first_id + 60)}
        fetches[index] = ("tale" if index % 2 else "essay", story(7))
        for key, (path, lines) in fetches.items():
            rows.append(
                (
                    key,
                    f"http://{host}.example/{path}",
                    lines and make_non_semantic_page(host, lines),
                )
            )
            expected[key] = "\n".join(lines or [])
    assert {
        key: row.text
        for key, row in extract_pages_by_id(spark, rows, ranges=ranges).items()
    } == expected


def test_versions_of_same_page_are_not_paired_across_url_variants(spark):
    edited = [*story(1)[:2], "This ending was written a day later."]
    fetches = [
        ("a", story(1)),
        ("a?ref=x", story(1)),
        ("a?ref=x", edited),
        ("b", story(2)),
    ]
    rows = [
        (n, f"//a.example/{path}", make_non_semantic_page("a", lines))
        for n, (path, lines) in enumerate(fetches)
    ]
    actual = extract_pages_by_id(spark, rows)
    assert [actual[n].text.split("\n") for n in range(4)] == [
        lines for _, lines in fetches
    ]


@pytest.mark.parametrize("ranges", [1, 12])
def test_nearest_partner_search_skips_near_duplicates_with_multiline_differences(
    spark, ranges
):
    # These pages are pairwise near-duplicates, but the intersection of three is not a near-duplicate of any.
    notes = ["A first note", "A second note", "A third note"]
    lines_by_id = {
        n: [*story(0), *notes[: n % 3], *notes[n % 3 + 1 :], str(n)]
        for n in range(100, 160)
    }
    lines_by_id |= {n: story(n) for n in range(160, 190)}
    rows = [
        (n, f"http://a.example/{n}", make_non_semantic_page("a", lines))
        for n, lines in lines_by_id.items()
    ]
    actual = extract_pages_by_id(spark, rows, ranges=ranges)
    assert {n: row.text.split("\n") for n, row in actual.items()} == lines_by_id
    assert {actual[n].partner_id for n in range(100, 160)} == {160}


def test_handles_edge_case_rows(spark):
    lines = [f"Line {number}" for number in range(50_000)]
    rows = [
        *[
            (1, None, "<p>no address"),
            (2, "http://a.example/2", None),
            (3, "http://a.example/3", ""),
        ],
        *[(4, "not a url", "plain text"), (None, "http://b.example", "<p>no key")],
        *[
            (5, "http://c.example/5", make_non_semantic_page("c", lines)),
            (6, "http://c.example/6", make_non_semantic_page("c", [])),
        ],
        *[(7, "http://d.example/", "<p>A page that was fetched twice")] * 2,
    ]
    actual = (
        extract_main_text(table(spark, COLUMNS, rows))
        .where("page_id IS DISTINCT FROM 6")
        .collect()
    )
    expected = [
        "no key",
        "no address",
        "",
        "",
        "plain text",
        "\n".join(lines),
        *["A page that was fetched twice"] * 2,
    ]
    assert [
        row.text for row in sorted(actual, key=lambda row: row.page_id or 0)
    ] == expected
    assert extract_pages_by_id(spark, []) == {}


def test_null_or_duplicate_keys_preserve_per_row_text_and_partner(spark):
    first, second, third = (make_non_semantic_page("a", story(n)) for n in (1, 2, 3))
    rows = [
        *[(1, "//a.example/1", first)] * 2,
        *[
            (1, "//a.example/2", second),
            (None, "//a.example/3", third),
            (None, None, None),
        ],
        *[(4, "//a.example/4", None), (5, None, first)],
    ]
    all_lines = ["Welcome to a", *story(1), "Share this story", "Imprint"]
    expected = [
        *[(1, "//a.example/1", "\n".join(story(1)), 1, 6, 3)] * 2,
        (1, "//a.example/2", "\n".join(story(2)), 1, 6, 3),
        (None, "//a.example/3", "\n".join(story(3)), 1, 6, 3),
        (None, None, "", None, 0, 0),
        (4, "//a.example/4", "", None, 0, 0),
        (5, None, "\n".join(all_lines), None, 6, 0),
    ]
    actual = extract_main_text(table(spark, COLUMNS, rows).repartition(3)).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_each_page_is_parsed_once(spark, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)

    def page_lines_spy(page):
        parse_count.add(1)
        return page_lines(page)

    monkeypatch.setattr(page_differencing, "page_lines", page_lines_spy)
    rows = [
        (n, f"//a.example/{n}", make_non_semantic_page("a", story(n)))
        for n in range(20)
    ]
    assert (
        len(extract_pages_by_id(spark, rows, ranges=1))
        == parse_count.value
        == len(rows)
    )


def test_text_is_not_shuffled_when_broadcast_is_disabled(spark):
    rows = [
        (n, f"//a.example/{n}", make_non_semantic_page("a", story(n)))
        for n in range(20)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = extract_main_text(table(spark, COLUMNS, rows), ranges=1)
        texts = {row.page_id: row.text.split("\n") for row in result_df.collect()}
    assert texts == {n: story(n) for n in range(20)}
    assert all(
        {"html", "texts", "url"}.isdisjoint(columns)
        for columns in get_shuffled_columns(result_df)
    )


def test_cross_range_search_shuffles_line_hashes_once(spark, monkeypatch):
    shuffle_counts = []
    original_search = page_partners._search_elsewhere

    def search_spy(*args):
        result_df = original_search(*args)
        shuffle_counts.append(
            sum("hashes" in columns for columns in get_shuffled_columns(result_df))
        )
        return result_df

    monkeypatch.setattr(page_partners, "_search_elsewhere", search_spy)
    rows = [
        (n, f"//a.example/{n}", make_non_semantic_page("a", story(n)))
        for n in range(20)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert extract_pages_by_id(spark, rows, ranges=4) == extract_pages_by_id(
            spark, rows, ranges=1
        )
    assert shuffle_counts == [1]


def test_main_texts_query_extracts_each_article(spark, corpus_folder, given):
    def extract_article(page):
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page, re.S)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (p["page_id"], p["url"], text := extract_article(p["html"]), len(text))
        for p in given("pages")
    ]
    result_df = queries.main_texts(spark, corpus_folder).select(
        "page_id", "url", "text", "n_chars"
    )
    assert sorted(result_df.collect()) == sorted(expected)
