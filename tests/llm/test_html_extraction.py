"""Tests for HTML main-text extraction. All sites, articles and reader comments are synthetic."""

import random
import re
from html import unescape
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest

from sparedock.llm import extract_main_text, html_extraction, induce_wrappers
from sparedock.llm.main_text import main_text, page_wrapper
from sparedock.llm.wrappers import align_trees, pair_weight
from tests.builders import assert_same_rows
from tests.llm.corpus import assert_extra_columns_preserved, documents, generate_text

SCHEMA = "page_id long, url string, html string"

SITE_TEMPLATES = {
    "semantic": (
        "<header><h1>The site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1></header>{body}"
        '<div class="adSlot">{noise}</div><footer>{noise}</footer></article><section id="comments"><article><p>{noise}'
        "</article></section></main><aside>{noise}</aside><form><label>Mail</label></form><footer>{noise}</footer>"
    ),
    # The notices can only be identified as boilerplate by comparing pages.
    "obfuscated": (
        '<div class="x1">{notice}</div><div class="q">{links}</div><div class="k"><div class="z"><h1>{title}</h1>{body}'
        '<div class="u">Tell your friends.</div></div><div class="v">Today: {short}</div></div>'
        '<div class="w">{notice}</div>'
    ),
    "bare": (
        "<div>{links}</div><div>{notice}</div><div><h1>{title}</h1>{body}<p>Thanks for reading.</p></div>"
        "<div>{short}</div>"
    ),
    "outweighed": '<div class="a"><h1>{title}</h1>{body}</div><div class="b"><div class="c"><p>{noise}</div></div>',
    "table": "<table><tr><td>{notice}<tr><td>{links}<td><h1>{title}</h1>{body}<tr><td>Page {short}</table>",
    "apart": '<form><div class="sidebar-layout"><div><h1>{title}</h1></div><div class="c">{body}</div></div></form>',
}


def page(site, page_number):
    """Return the HTML of a synthetic page and its expected main text."""
    title, *paragraphs = (
        generate_text(f"{page_number}-{n}", 30 if n else 4)
        for n in range(2 + page_number % 5)
    )
    html = SITE_TEMPLATES[site].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        links="".join(
            f'<a href="/{n}">{generate_text(page_number + n, 2)}</a> '
            for n in range(3 + page_number % 4)
        ),
        noise=generate_text(f"noise {page_number}", 90),
        short=generate_text(f"short {page_number}", 2),
        notice=generate_text("notice", 300),
    )
    return f"<html><body>{html}</body></html>", " ".join((title, *paragraphs))


def learn_site_wrapper(htmls):
    wrapper, *others = map(page_wrapper, htmls)
    for other in others:
        wrapper.absorb(other)
    return wrapper


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#xE9; &am</p>", "a&b <i> éé &am"),
        (
            "<p> one<b>word</b>\n\t two<br>three<p>four<hr>five",
            "oneword two three four five",
        ),
        (
            '<script>var p="</p><p>";</script><style>p{}</style><title>no</title><!-- <p>no --><p>yes',
            "yes",
        ),
        (
            '<P title="a>b" CLASS=x>1 < 2</P></div></span><p hidden>no<p style="display: none">no',
            "1 < 2",
        ),
        (
            "<article><p>a <span class=ad>x <span>y</span> z</span> b<ul><li>c<li>d</ul>e</article>",
            "a b c d e",
        ),
        (
            '<article><p><a href="/x">only a link</a></p><table><tr><td>1<td>2</table></article>',
            "only a link 1 2",
        ),
        ("<p>cut off<script>never closed", "cut off"),
        ("<p>cut off<a href='", "cut off"),
        ("<div>" * 5000 + "deep", "deep"),
        (
            '<article class="post tag-social comments-open"><p>kept</article><p class="social">no',
            "kept",
        ),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", "\ufffd A"),
        (
            "<div>" * 20_000
            + "<nav>menu</nav><h1>Head</h1><p>Body<footer>foot</footer><form>form",
            "Head Body",
        ),
        (
            '<article><h2 id="market-share">a</h2><section id="side-effects"><p>b</section><p class=share>no',
            "a b",
        ),
        (
            '<article><pre>a <span class="comment"># b</span></pre><p>c <i class="hljs-comment">d</i>',
            "a # b c d",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>a</h1><p>lead</header><p>b</article>",
            "a lead b",
        ),
        (
            "<article><h1>a</h1><p>b</p><div><h3>3 Comments</h3><div><p>First!</div></div></article>",
            "a b",
        ),
        (
            "<article><h1>a</h1><section><h2>Comments</h2><p>start with #</section>",
            "a Comments start with #",
        ),
        ("no markup", "no markup"),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_without_wrapper(html, text):
    assert main_text(html, None) == text


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_wrapper_separates_boilerplate_from_content(site):
    pages = [page(site, page_number) for page_number in range(12)]
    wrapper = learn_site_wrapper(html for html, _ in pages[:10])
    assert [main_text(html, wrapper) for html, _ in pages] == [
        text for _, text in pages
    ]


def test_removing_unmarked_boilerplate_requires_wrapper_induction():
    html, text = page("obfuscated", 1)
    assert main_text(html, None) != text
    assert main_text(html, learn_site_wrapper([html, page("obfuscated", 2)[0]])) == text


def test_duplicates_and_shared_paragraphs_are_not_treated_as_boilerplate():
    html, text = page("semantic", 3)
    assert main_text(html, learn_site_wrapper([html] * 20)) == text
    htmls = [
        f"<article><h1>{n}</h1><p>own {n}</p>{'<p>common</p>' * (n > 0)}</article>"
        for n in range(20)
    ]
    assert main_text(htmls[5], learn_site_wrapper(htmls)) == "5 own 5 common"
    near_duplicates = [
        f"<article><h1>same</h1><p>edit {n}</p></article>" for n in range(3)
    ]
    assert (
        main_text(near_duplicates[0], learn_site_wrapper(near_duplicates))
        == "same edit 0"
    )


@pytest.mark.parametrize("count", [19, 20, 40])
@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>{}</h1><h2>{}</h2><p>{}</p></article>",
        '<article><h1 class="t">{}</h1><div class="c"><p class="lead">{}</p><p>{}</p></div></article>',
        '<div class="z"><h1>{}</h1><h2>{}</h2><p>{}</p></div>',
    ],
    ids=["plain", "classes", "unmarked"],
)
def test_preserves_full_text_of_near_duplicate_articles(layout, count):
    blocks = [
        (
            generate_text(f"title {n % 5}", 4),
            generate_text(f"lead {n % 5}", 12),
            generate_text(f"edit {n}", 40),
        )
        for n in range(count)
    ]
    htmls = [layout.format(*texts) for texts in blocks]
    wrapper = learn_site_wrapper(htmls)
    assert [main_text(html, wrapper) for html in htmls] == list(map(" ".join, blocks))


@pytest.mark.parametrize("articles", [5, 40])
def test_removes_bilingual_boilerplate_even_among_near_duplicates(articles):
    layout = '<article><h1>{}</h1><p>{}</p><div class="u">{}</div></article>'
    notices = ("Tell us.", "Sag es uns.")
    blocks = [
        (generate_text(f"title {n % articles}", 4), generate_text(f"edit {n}", 40))
        for n in range(40)
    ]
    htmls = [layout.format(*texts, notices[n % 2]) for n, texts in enumerate(blocks)]
    wrapper = learn_site_wrapper(htmls)
    assert [main_text(html, wrapper) for html in htmls] == list(map(" ".join, blocks))


@pytest.mark.parametrize("lead_words", [10, 40, 200])
@pytest.mark.parametrize(
    "body",
    [
        "<div class=text><p>{}</p><p>{}</p></div>",
        "<div class=text>{} {}</div>",
        "<div class=text><div class=inner><p>{}</p><p>{}</p></div></div>",
        "<div class=text><div><p>{}</p></div><div><p>{}</p></div></div>",
        "<div class=text><p>{}</p></div><div class=more><p>{}</p></div>",
    ],
    ids=["paragraphs", "bare", "wrapped", "boxed", "two boxes"],
)
def test_extracts_full_article_split_into_intro_and_body(body, lead_words):
    layout = (
        "<div class=intro><h1>{}</h1><p>{}</p></div>"
        + body
        + "<div class=v>{}</div><div class=comments><p>{}"
    )
    word_counts = (4, lead_words, 45, 45, 2, 30)
    blocks = [
        [
            generate_text(f"{n}-{i}", num_words)
            for i, num_words in enumerate(word_counts)
        ]
        for n in range(10)
    ]
    htmls = [layout.format(*texts) for texts in blocks]
    for wrapper in (learn_site_wrapper(htmls), None):
        assert [main_text(html, wrapper) for html in htmls] == [
            " ".join(texts[:4]) for texts in blocks
        ]


def test_tree_alignment_preserves_order_and_prefers_larger_subtree():
    left = page_wrapper("<div><p>1</p></div><div><ul><li>2</ul></div><table></table>")
    (*_, root_matches), *descendants = align_trees(
        left, page_wrapper("<table></table><div><ul><li>3</ul></div>")
    )
    assert (root_matches, len(descendants)) == ([(1, 1)], 4)


def test_tree_alignment_weight_matches_brute_force_maximum():
    def generate_markup(depth):
        tags = rng.choices(["div", "div", "section"], k=rng.randrange(5) * (depth < 3))
        return "".join(
            f"<{tag}>{generate_markup(depth + 1)}</{tag}>" for tag in tags
        ) or rng.choice("xy")

    def compute_max_weight(a, b):
        if a.label != b.label:
            return 0
        matchings_by_size = (
            product(combinations(a.children, size), combinations(b.children, size))
            for size in range(5)
        )
        return pair_weight(a, b) + max(
            sum(map(compute_max_weight, *matching))
            for matchings in matchings_by_size
            for matching in matchings
        )

    rng = random.Random(1)
    for left, right in (
        (page_wrapper(generate_markup(1 - n % 2)), page_wrapper(generate_markup(1)))
        for n in range(100)
    ):
        assert sum(
            pair_weight(a, b) for a, b, _ in align_trees(left, right)
        ) == compute_max_weight(left, right)


@pytest.mark.parametrize("count", [1, 2, 7, 8, 19, 20, 60])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_preserves_constant_headings_and_low_cardinality_cells_for_any_page_count(
    tag, count
):
    layout = f"<{tag}><h1>{{}}</h1><h2>{{}}</h2><table><tr><th>{{}}<tr><td>{{}}</table><p>{{}}</p></{tag}>"
    blocks = [
        (
            f"Dish {n}",
            "Ingredients",
            "Vegan",
            ("yes", "no")[n % 2],
            generate_text(n, 30),
        )
        for n in range(count)
    ]
    wrapper = learn_site_wrapper(htmls := [layout.format(*texts) for texts in blocks])
    assert [main_text(html, wrapper) for html in htmls] == list(map(" ".join, blocks))


def test_removes_boilerplate_of_rare_template_among_many_unrelated_slots():
    def build_nested_divs(seed):
        return (
            "".join(
                f'<div class="{generate_text(f"{seed} {n}", 2).replace(" ", "-")}">'
                for n in range(90)
            )
            + "text"
        )

    (first_html, text), (last_html, _) = page("obfuscated", 1), page("obfuscated", 2)
    assert (
        main_text(
            first_html,
            learn_site_wrapper(
                [first_html, *map(build_nested_divs, range(200)), last_html]
            ),
        )
        == text
    )


def test_wrapper_induction_extracts_sample_pages_without_semantic_markup(
    spark, data_root
):
    rows, expected = [], {}
    for row in pq.read_table(data_root / "sf0.1" / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        expected[row["page_id"]] = " ".join(
            unescape(re.sub("<[^>]*>", " ", article)).split()
        )
        generic_html = re.sub(
            "<(/?)(?:article|aside|footer|header|main|nav|div)[^>]*>",
            r"<\1div>",
            row["html"],
        )
        rows.append((row["page_id"], row["url"], generic_html))
    pages_df = documents(spark, rows, SCHEMA)

    def count_mismatches(wrappers_df):
        return sum(
            row.text != expected[row.page_id]
            for row in extract_main_text(pages_df, wrappers_df).collect()
        )

    assert count_mismatches(None) == 0
    assert count_mismatches(induce_wrappers(pages_df.limit(0))) > 0


@pytest.mark.parametrize(
    "templates", ["aaaaaa", "abcabc", "a" * 25 + "bbb"], ids=["one", "mixed", "late"]
)
def test_removes_boilerplate_from_pages_with_many_slots(templates):
    suffixes = ["".join(letters) for letters in product("jkqvwxz", repeat=4)]
    htmls, texts = [], []
    for page_number, template in enumerate(templates):
        title = generate_text(f"title {page_number}", 4)
        body = generate_text(f"body {page_number}", 30)
        notices = "".join(
            f"<div class={template}{suffix}>Notice {suffix}</div>"
            for suffix in suffixes[:1001]
        )
        htmls.append(
            f"<article><h1>{title}</h1><p>{body}</p><div class={template}>{notices}</div></article>"
        )
        texts.append(f"{title} {body}")
    assert len(list(page_wrapper(htmls[0]).walk())) > 2000
    [batch] = html_extraction._merge_wrappers(
        ("a.test", 0, page_wrapper(html)) for html in htmls
    )
    wrapper = html_extraction._deserialize_wrapper(batch["wrapper"][0].as_py())
    assert [main_text(html, wrapper) for html in htmls] == texts


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_merges_wrappers_across_tasks_and_preserves_edge_case_rows(
    spark, as_large, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(html_extraction, "_OPEN_WRAPPERS", 2)
    monkeypatch.setattr(html_extraction, "_FAN_IN", 2)
    cases = [
        (n, f"http://{site}.test/{n}", *page(site, n))
        for n in range(12)
        for site in SITE_TEMPLATES
    ]
    long_text = generate_text("long", 100_000)
    cases += [
        cases[0],
        (None, None, "<p>no address</p>", "no address"),
        (50, "http://bare.test/none", None, ""),
        (51, "http://empty.test/", "", ""),
        (52, "http://long.test/", "<p>" + long_text.replace(" ", "<p>"), long_text),
    ]
    pages_df = documents(spark, [case[:3] for case in cases], SCHEMA)
    assert_extra_columns_preserved(
        actual := extract_main_text(pages_df, broadcast_bytes=broadcast_bytes).collect()
    )
    assert_same_rows(
        [(row.page_id, row.url, row.html, row.text) for row in actual], cases
    )


def test_precomputed_wrappers_apply_to_unseen_pages(spark):
    rows = [(n, "http://a.test/", page("obfuscated", n)[0]) for n in range(4)]
    wrappers_df = induce_wrappers(documents(spark, rows[:3], SCHEMA))
    assert (
        extract_main_text(documents(spark, rows[3:], SCHEMA), wrappers_df).first().text
        == page("obfuscated", 3)[1]
    )
