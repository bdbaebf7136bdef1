"""Main text of made-up web pages."""

from __future__ import annotations

import pytest

from haulbill.llm import page_text

SCHEMA = "page_id long, url string, html string, text string"


def _texts(spark, pages: list[tuple[int | None, str | None, str | None]]) -> dict:
    rows = [(*p, "clash") for p in pages]
    return {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (None, []),
        ("", []),
        ("<", ["<"]),
        ("plain &lt;b&gt; &amp;lt;&nbsp; text &am", ["plain <b> &lt; text &am"]),
        ("<nav>menu</nav><article><h1>T</h1><p><b>one<br>two<p>three\n  four</article><footer>f</footer>", ["T", "one two", "three four"]),
        ("<main><p>a<p class='ad'>b<p>c</main>outside", ["a", "c"]),
        ("<article>x<section class=comments><article>no</article></section><script>'</p>'</script>y</article>", ["x", "y"]),
        ("<header>site</header><article><header><h1>T</h1></header>b</article>", ["T", "b"]),
        ("<ul><li><a href='/'>home</a><li><a>news</a></ul><div>Hello <a href=1>big</a> world</div>", ["Hello big world"]),
        ("<table><tr><td>1<td>2<tr><td>3</table>", ["1", "2", "3"]),
        ("<div class='has-sidebar'>kept<div id=siteMenu>menu</div></div><p hidden>no", ["kept"]),
        ('<p>text <a title="open', ["text"]),
        ("<p>1</div>2</p>3<!-- no -->4", ["1", "2", "34"]),
        ("<div>" * 5000 + "deep" + "</p></div>" * 5000, ["deep"]),
    ],
)
def test_blocks(page, expected):
    assert [text for _, text in page_text.blocks(page or "")] == expected


def _site(host: str, n: int, body) -> list[tuple[int, str, str]]:
    return [(i, f"https://{host}/{i}", f"<html><body>{body(i)}</body></html>") for i in range(n)]


def test_what_a_host_repeats_goes(spark):
    own = lambda i: f"Story {i} tells of day {i * 7} at length, in words that no other page has: {i * 31}."
    notice = lambda i: "Reworded once." if i == 5 else "We value your privacy."
    pages = _site("a.example", 60, lambda i: f"<div class=x><p>{notice(i)}</p></div><div class=y><p>{own(i)}</p><p>Bye.</p></div>")
    pages += [(100 + i, f"http://few{i}.example", "<p>We value your privacy.</p>") for i in range(3)]
    found = _texts(spark, pages)
    assert all(found[i] == own(i) for i in range(60))
    assert all(found[100 + i] == "We value your privacy." for i in range(3))


def test_copies_on_one_host_keep_their_text(spark):
    same = "<article><h1>News</h1><p>The same long article on every page of this host.</p><p>It goes on.</p>{}</article>"
    found = _texts(spark, _site("b.example", 40, lambda i: same.format(f"<p>Copy {i}</p>")))
    assert all(found[i] == f"News\nThe same long article on every page of this host.\nIt goes on.\nCopy {i}" for i in range(40))


def test_rows_without_page_url_or_id(spark):
    pages = [(1, None, "<p>a</p>"), (2, "no url", None), (None, "http://c.example", "<p>b</p>")]
    assert _texts(spark, pages) == {1: "a", 2: "", None: "b"}
    assert page_text.page_text_report(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([(1, "http://c.example", "<p>a</p>", "")] * 2, SCHEMA)
    assert [r.n_chars for r in page_text.page_text_report(twice).collect()] == [1, 1]
