"""Templates inferred from made-up pages, and the article text they give back."""

from __future__ import annotations

import random

import pytest

from tests.llm.conftest import rows_of, some_words
from usagelens.llm.wrappers import Part, extract_articles, main_text, page_tree, template_marks

SHELLS = {
    "semantic.example": (
        "<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>var t='</p>';</script></head><body><header>Site"
        "</header><nav><ul><li>a</li><li>b</li></ul></nav><div class=\"ad\">Buy {n}</div><article>{body}<section class='comments'>"
        "<p>First! {n}</p></section></article><aside>See also</aside><footer>&copy; {n}</footer></body></html>"
    ),
    "plain.example": (
        "<html><body><div>The same line everywhere</div><div id=menu1><a>x</a></div><div class='c{n}'><div class=text>{body}</div>"
        "</div><div>Imprint and terms</div><form>Search <input></form></body></html>"
    ),
}


def page(rng: random.Random, shell: str) -> tuple[str, str]:
    paragraphs = [" ".join(some_words(rng, rng.randint(3, 40))) for _ in range(rng.randint(1, 6))]
    marked = "".join(f"<p>{p.replace(' ', rng.choice([' ', chr(10), '<br>', ' <b>', '&#32;']), 1)}" + rng.choice(["", "</p>"]) for p in paragraphs)
    return shell.format(n=rng.randint(1, 9999), body=marked), "\n\n".join(paragraphs)


def test_articles_come_back(spark):
    rng = random.Random(6)
    pages, expected = [], {}
    for i in range(60):
        host = rng.choice(list(SHELLS))
        content, expected[i] = page(rng, SHELLS[host])
        pages.append((i, f"https://{host}/{i}", content, "x"))
    odd = [(None, ""), ("", ""), ("no markup &amp; all", "no markup & all"), ("<p>a<!-- b --> c <p>&lt;d&gt;", "a c\n\n<d>"), ("<article></article>", "")]
    for i, (content, text) in enumerate(odd, 900):
        pages.append((i, [None, "not a url", f"http://host{i}/"][i % 3], content, "x"))
        expected[i] = text
    table = spark.createDataFrame(pages, "page_id long, url string, html string, text string").repartition(5)
    got = {r["page_id"]: r["text"] for r in rows_of(extract_articles(spark, table))}
    assert got == expected


@pytest.mark.parametrize(
    "content, text",
    [
        ('<body class="has-sidebar"><article><p>a b</article>', "a b"),
        ('<body id=header><div class="content no-sidebar"><p>a b</p></div><div class="left-sidebar">c</div>', "a b"),
        ('<article class="post share-enabled"><p>a b</p><div class="share">c</div></article>', "a b"),
        ('<article><svg class="x"/><p>a b</p><svg><text>c</text></svg><p>d</p></article>', "a b\n\nd"),
        ("<header>site</header><article><header><h1>a</h1></header><p>b <math><mi>x</mi></math></p></article>", "a\n\nb x"),
        ('<article><p>a <span class="ad">buy <span>now</span></span>b <i>c</i></p><p>d <span class=ad>e<p>f</article>', "a b c\n\nd e\n\nf"),
    ],
)
def test_layout_names_and_odd_elements(content, text):
    """Made-up pages whose names or elements only look like a sidebar, an advert or hidden content."""
    assert main_text(content, template_marks(page_tree(content))) == text


def test_copies_of_a_page_are_no_template(spark):
    content = "<html><body><h1>One headline</h1><div><p>and its text</p></div></body></html>"
    table = spark.createDataFrame([(i, "http://copies.example/", content) for i in range(9)], "page_id long, url string, html string")
    assert {r["text"] for r in rows_of(extract_articles(spark, table))} == {"One headline\n\nand its text"}


@pytest.mark.parametrize("first", [0, 1])
def test_wrapper_stays_small_and_tells_optional_and_repeated_parts(first):
    contents = ["<div class=a><p>1<p>2</div><ul><li>x</ul>", "<div class=a><p>3</div>"]
    wrapper = page_tree(contents[first])
    for n in range(50):
        wrapper.merge(page_tree(contents[(n + 1 + first) % 2]))
    box, menu = wrapper.parts
    assert (box.label, box.optional, box.parts[0].repeated, box.parts[0].text) == ("div.a", False, True, -1)
    assert (menu.label, menu.optional) == ("ul", True)
    assert Part.load(wrapper.dump()).dump() == wrapper.dump()


def test_empty_table(spark):
    assert extract_articles(spark, spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
