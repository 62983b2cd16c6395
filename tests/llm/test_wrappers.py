import html
import random
import re

import pytest

from ledgerloom.llm.dom import parse_page
from ledgerloom.llm.jobs import page_texts
from ledgerloom.llm.wrappers import extract_main_text, extract_host_texts, match_trees
from tests.llm.corpus import documents, generate_words
from tests.support import assert_rows_equal, read_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def unmarked_page(number):
    """Return a synthetic page with no semantic tags or class names, and its expected article text."""
    rng = random.Random(number)
    title, teaser, *paragraphs = (
        " ".join(generate_words(rng, size)) for size in (4, 8, *[25] * (2 + number % 3))
    )
    optional_notice = "<div class=z><p>This site is closed on Sunday.</p></div>" * (
        number % 2
    )
    page = f"""<body><div class=a><h1>The Daily Page</h1><a href=/>Home</a> <a href=/x>News</a></div>{optional_notice}
        <div class=b><div class=c><h1>{title}</h1><p>{"<p>".join(paragraphs)}<p>Thanks for reading.
        <div class=d>Tell your friends.</div></div><div class=e><p>{teaser}</p></div></div>
        <div class=f><p>{"All rights reserved. " * 60}</p></div>"""
    return page, "\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a  <b>b\n c</b>d &amp;&#x41;&nbsp;&lt;i&gt;<p>e<br>f",
            "a b cd &A <i>\ne\nf",
        ),
        (
            "<title>t</title><script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>c --><p title='a>b'>1 < 2",
            "1 < 2",
        ),
        (
            "<nav>m</nav><article><header><h1>T</h1>by me</header><p>x<aside>y</aside><p>z</article>end",
            "T\nx\nz",
        ),
        (
            "<main><p>x <span class=ad>buy <span>it</span></span>y<form>q</form><div id=userComments>c</div>",
            "x y",
        ),
        (
            "<form><div class=with-sidebar><article><h1>T</h1><ul><li>a<li>b</ul><table><td>c<td>d",
            "T\na\nb\nc\nd",
        ),
        (
            "<div><section><p>a long first part</section><section><p>b</section></div>",
            "a long first part\nb",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("just text <p", "just text"),
    ],
    ids=range(8),
)
def test_single_page_extraction_uses_markup_heuristics(page, text):
    assert extract_host_texts([page]) == [text]


@pytest.mark.parametrize("depth", [1, 98, 99, 150, 5000])
@pytest.mark.parametrize(
    "page",
    [
        "<h1>T</h1><p>x<nav><ul><li>m</ul></nav><aside>a</aside><p>y<div class=comments><p>c</div><footer>f</footer>",
        "<h1>T</h1><p>x<div hidden><div>h</div>h</div><p style='display: none'>h<p>y",
        "<form><div class=with-sidebar><nav>m</nav><article><header><h1>T</h1>by me</header>x<aside>a</aside>y",
    ],
    ids=["furniture", "hidden", "framed"],
)
def test_markup_heuristics_apply_at_any_depth(page, depth):
    assert extract_host_texts(["<div>" * depth + page]) == ["T\nx\ny"]


@pytest.mark.parametrize("frame", ["<div class=with-sidebar>", "<main><article>"])
def test_extracts_article_from_deeply_nested_containers(frame):
    pages = [
        frame * 3000 + f"<main><h1>T{page_id}</h1><nav>m</nav><p>x{page_id}"
        for page_id in range(2)
    ]
    assert extract_host_texts(pages) == ["T0\nx0", "T1\nx1"]


def test_tree_matching_preserves_ancestry_and_order():
    left_tree = parse_page("<section><div>a</div><ul></ul></section><table></table>")
    right_tree = parse_page("<table></table><section><ol></ol><div>b</div></section>")
    assert match_trees(left_tree, right_tree) == (4, [(0, 1, [(0, 1, [(0, 0, [])])])])


def test_removes_shared_template_but_keeps_article_of_duplicate_pages():
    pages, texts = zip(*map(unmarked_page, [*range(10), *[3] * 30]))
    assert extract_host_texts(list(pages)) == list(texts)
    assert "All rights reserved" in extract_host_texts([pages[0]])[0]


def test_aligns_very_wide_pages():
    lines_per_page = [
        [f"line {line_num} of page {page_id}" for line_num in range(3000)]
        for page_id in range(3)
    ]
    pages = [
        "<article>" + "".join(f"<div>{line}</div>" for line in lines)
        for lines in lines_per_page
    ]
    assert extract_host_texts(pages) == ["\n".join(lines) for lines in lines_per_page]


def test_moved_block_does_not_break_sibling_alignment():
    siblings = "<div class=a>x</div>" * 150
    moved_block = "<div class=z>x</div>"
    match_size, pairs = match_trees(
        parse_page(siblings + moved_block), parse_page(moved_block + siblings)
    )
    assert (match_size, pairs) == (
        301,
        [(index, index + 1, [(0, 0, [])]) for index in range(150)],
    )


@pytest.mark.parametrize("widths", [(3000, 2990), (2990, 3000)])
def test_many_identical_siblings_are_aligned_from_the_start(widths):
    _, pairs = match_trees(*(parse_page("<div></div>" * width) for width in widths))
    assert pairs == [(index, index, []) for index in range(2990)]


@pytest.mark.parametrize("seed", range(5))
def test_wide_tree_match_size_equals_full_dp_table_result(monkeypatch, seed):
    rng = random.Random(seed)

    def make_block():
        return f"<div class={rng.choice('abcdef')}>{'<ul>x</ul>' * rng.randint(0, 4)}</div>"

    left_tree, right_tree = (
        parse_page("".join(make_block() for _ in range(width))) for width in (140, 110)
    )
    match_size, pairs = match_trees(left_tree, right_tree)
    monkeypatch.setattr("ledgerloom.llm.wrappers._LARGEST_TABLE", 140 * 110)
    assert match_size == match_trees(left_tree, right_tree)[0]
    assert match_size == 1 + sum(
        match_trees(left_tree.children[left], right_tree.children[right])[0]
        for left, right, _ in pairs
    )
    assert all(
        pair[0] < next_pair[0] and pair[1] < next_pair[1]
        for pair, next_pair in zip(pairs, pairs[1:])
    )


def test_handles_large_host_and_edge_case_rows(spark):
    cases = [
        (page_id, f"https://Hot.example/{page_id}", *unmarked_page(page_id))
        for page_id in range(150)
    ]
    long_text = " ".join(["word"] * 300_000)
    cases += [
        (200, None, "<p>é", "é"),
        (201, "x.example", None, ""),
        (202, "x.example", "", ""),
        cases[0],
    ]
    cases += [(None, "x.example", f"<p>{long_text}", long_text)]
    result_df = extract_main_text(
        documents(spark, [case[:3] for case in cases], PAGES_SCHEMA),
        pages_per_wrapper=40,
    )
    assert_rows_equal(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )


@pytest.mark.parametrize("pages_per_wrapper", [1, 64, 1000])
def test_detects_template_of_rare_layout_on_large_host(spark, pages_per_wrapper):
    common_pages = [
        (
            f"<article><h1>Title {page_id}</h1><p>Story {page_id}",
            f"Title {page_id}\nStory {page_id}",
        )
        for page_id in range(600)
    ]
    all_pages = [*common_pages, *map(unmarked_page, range(9))]
    cases = [
        (page_id, f"https://hot.example/{page_id}", *page)
        for page_id, page in enumerate(all_pages)
    ]
    pages_df = documents(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    result_df = extract_main_text(pages_df, pages_per_wrapper=pages_per_wrapper)
    assert_rows_equal(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )


@pytest.mark.parametrize("pages_per_wrapper", [2, 64])
def test_distributed_extraction_matches_local_for_hosts_with_many_layouts(
    spark, many_tasks, pages_per_wrapper
):
    rng = random.Random(5)

    def make_block(depth):
        """Generate random markup with so few distinct labels that many alignments are possible."""
        if not depth or rng.random() < 0.3:
            leaf_text = " ".join(generate_words(rng, rng.randint(1, 30)))
            return rng.choice(
                [
                    "<div>A notice</div>",
                    "<div><a href=/>Home</a></div>",
                    f"<div>{leaf_text}<p>Bye</div>",
                ]
            )
        inner_html = "".join(make_block(depth - 1) for _ in range(rng.randint(0, 3)))
        return f"<div class='{rng.choice(['', '', 'a'])}'>{inner_html}</div>"

    cases = []
    for host in ("one.example", "two.example"):
        pages = [make_block(3) + make_block(2) for _ in range(120)]
        pages += [f"<div>{page}</div>" for page in pages[:10]] + [
            page.replace("href", "name") for page in pages[:10]
        ]
        cases += [
            (page_id, f"https://{host}/", *page)
            for page_id, page in enumerate(zip(pages, extract_host_texts(pages)))
        ]
    pages = documents(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    result_df = extract_main_text(pages, pages_per_wrapper=pages_per_wrapper)
    assert_rows_equal(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )


def test_handles_empty_input(spark):
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).collect() == []


def test_extracts_article_element_from_sample_pages(spark, data_dir):
    expected = []
    for page in read_rows(data_dir, "pages"):
        blocks = re.split(
            "<[^>]*>",
            "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or "")),
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(page_texts(spark, data_dir), expected)
