"""Main text from made-up sites, whose articles are known."""

from __future__ import annotations

import random
import re
from collections import Counter
from html import unescape

from fleetlens.llm.html_extraction import extract_text, find_site_templates
from tests.builders import make_df
from tests.llm.corpus import random_prose, with_extra_columns
from tests.support import rows


def pages(spark, listed):
    named = [
        {"page_id": n, "url": url, "html": html} for n, (url, html) in enumerate(listed)
    ]
    return make_df(spark, named, "page_id long, url string, html string")


def collect_texts(extracted) -> list[str]:
    return [text for _, text in rows(extracted, "page_id", "text")]


def test_recurrence_alone_removes_an_unmarked_template_from_its_own_host(spark, layout):
    rng = random.Random(0)
    stories = [random_prose(rng, 3) for _ in range(13)]

    def unmarked(n: int) -> str:
        menu = f'<div><a href="/?visit={n}">Home</a> <a>News</a></div>'
        return f"{menu}<div><p>{stories[n]} <b>Note</b><p>Subscribe now</div>"

    site = [(f"https://user@Site.example:8080/{n}", unmarked(n)) for n in range(10)]
    copies = [("http://site.example/again", unmarked(0))] * 30
    elsewhere = [("http://other.example/", unmarked(10)), (None, unmarked(11))]
    crawl = pages(spark, site + copies + elsewhere)
    assert collect_texts(extract_text(crawl)) == [
        *(f"{story} Note" for story in stories[:10] + stories[:1] * 30),
        *(f"Home News\n{story} Note\nSubscribe now" for story in stories[10:12]),
    ]
    later = pages(spark, [("//site.example", unmarked(12))])
    assert collect_texts(extract_text(later, find_site_templates(crawl))) == [
        f"{stories[12]} Note"
    ]


def test_inside_an_article_only_what_nearly_every_page_has_is_template(spark):
    rng = random.Random(1)
    bodies = [[random_prose(rng, 2), *["A pet phrase."] * (n % 2)] for n in range(20)]
    articles = (
        f"<article><p>{'<p>'.join(body)}<p>Tell a friend</article>" for body in bodies
    )
    crawl = pages(spark, [("http://a.example/", html) for html in articles])
    assert collect_texts(extract_text(crawl)) == ["\n".join(body) for body in bodies]


def test_a_section_of_a_large_host_loses_its_template_whatever_its_share(spark):
    sections = [
        ("<div>Section menu</div><p>Story {}", "Story {}"),
        ("<main><p>Story {}<div>Tell a friend</div></main>", "Story {}"),
        ("<article><p>Story {}<p>A pet phrase.</article>", "Story {}\nA pet phrase."),
    ]
    site = list(enumerate(sections * 1000 + [("<p>Story {}", "Story {}")] * 18_000))
    crawl = pages(
        spark, [("http://big.example/", html.format(n)) for n, (html, _) in site]
    )
    expected = {(n, text.format(n)) for n, (_, text) in site}
    assert not expected.symmetric_difference(
        rows(extract_text(crawl), "page_id", "text")
    )


def test_a_page_is_narrowed_only_to_what_holds_its_headline_and_most_of_its_text(spark):
    bodies = {
        "<article>One</article><article>Two</article><article>Three</article>": "One\nTwo\nThree",
        "<main><p>The whole long body<article>Teaser</article>": "The whole long body\nTeaser",
        "<article><h1>Head</h1></article><div>The body follows</div>": "Head\nThe body follows",
        "<article><h1>Head</h1><p>Long part</article><article><p>End": "Head\nLong part\nEnd",
        "<h1>Head</h1><article>The whole long body</article>": "Head\nThe whole long body",
        "<nav>A very long menu</nav>Out<article><h1>Head</h1>Body</article>": "Head\nBody",
    }
    crawl = pages(spark, [(None, html) for html in bodies])
    assert collect_texts(extract_text(crawl)) == list(bodies.values())


MARKUP_CASES = {
    None: "",
    "": "",
    "plain &amp; simple &#x1F600;&nbsp;&copy &am": "plain & simple 😀 © &am",
    "<title>T</title><style>p{}</style><script>a='</p>'</script><!-- c -->x": "x",
    "<p> a\n\tb<i>c</i> <b>d<br><p>e</p>f<ul><li>g<li>h</ul>": "a bc d\ne\nf\ng\nh",
    "<table><tr><td>a<td hidden>b<tr><td>c</table></div>d": "a\nc\nd",
    "<header>Site</header><nav>Menu</nav><div class='top-ad'>Buy</div><p class=shadow>Text"
    "<aside>Side</aside><form>Join</form><div id=cookieNotice>OK</div><footer>End": "Text",
    "Out<main><article><header><h1>Head</h1></header><p>Body<div class=ad>Buy</div>More"
    "<article>A reply</article></article><article>Teaser</article></main>": "Head\nBody\nMore",
    "<article>Brief</article><div class=comments><article>A much longer reply</article>": "Brief",
    "<form><div class=with-sidebar><h1>Head</h1>Body<nav>Menu</nav></div></form>": "Head\nBody",
    "<h2 id=related-work>Work</h2><pre>x <span class=comment># note</span>": "Work\nx # note",
    "<p>a<![foo[ x ]]>b<![ if ]>c<![CDATA[ <p> ]]>": "abc",
    f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;": "\N{REPLACEMENT CHARACTER} A",
    "<div>" * 20_000 + "deep": "deep",
    "<p>line" * 20_000: "\n".join(["line"] * 20_000),
}


def test_markup_and_odd_rows(spark):
    crawl = pages(spark, [("not a url", html) for html in MARKUP_CASES] * 2)
    extracted = extract_text(
        with_extra_columns(crawl, "Text", "host", "template")
    ).toArrow()
    assert collect_texts(extracted) == [*MARKUP_CASES.values()] * 2
    assert all(len(text) == n for text, n in rows(extracted, "text", "n_chars"))
    assert set(rows(extracted, "host", "template")) == {("extra", "extra")}
    assert rows(extract_text(crawl.limit(0))) == []


ARTICLE_CASES = {
    "<h1>Head</h1><div class='no-sidebar'><article><p>Body</article></div>": "Head\nBody",
    "<div class='content has-sidebar'><article><h2>Head</h2>Body</article></div>": "Head\nBody",
    "<div class='content sidebar'><article><h2>Head</h2>Body</article></div>": "Head\nBody",
    "<article class='post tag-social-policy'><h1>Head</h1><p>Body</article>": "Head\nBody",
    "<article class='post category-cookies'><h2>Head</h2><p>Body</article>": "Head\nBody",
    "<main><article class='post sponsored'><h1>Head</h1><p>Body</article></main>": "Head\nBody",
    "<form id=aspnetForm><article><h2>Head</h2><p>Body</article></form>": "Head\nBody",
    "<article><p>Body<section id='related-work'><p>More</section></article>": "Body\nMore",
    "<article><h1>Head</h1><article><p>Body</article></article>": "Head\nBody",
    "<div class=banner><h1>Head</h1><p>Body</div>": "Head\nBody",
    "<div class=sidebar><article><h3>Teaser</h3></article></div><p>Body</p>": "Body",
}


def test_no_name_deletes_an_article_and_comments_never_change_one(spark):
    reply = f"<h1>A reader</h1><p>{random_prose(random.Random(2), 40)}"
    comments = [
        "",
        f"<div class='comment'>{reply}</div>" * 4,
        f"<section id='comments'><article>{reply}</article></section>",
        f"<ol class='comment-list'><li><article class='comment-body'>{reply}</article></ol>",
    ]
    cases = [
        (html, text, added)
        for html, text in ARTICLE_CASES.items()
        for added in comments
    ]
    both_ways = [
        page for html, _, added in cases for page in (html + added, added + html)
    ]
    found = collect_texts(
        extract_text(pages(spark, [(None, html) for html in both_ways]))
    )
    assert found[0::2] == found[1::2] == [text for _, text, _ in cases]


def test_exactly_the_subtrees_that_plain_counting_finds_to_recur_are_deleted(
    spark, layout
):
    rng = random.Random(3)

    def tree(depth: int) -> tuple:
        if depth == 0 or rng.random() < 0.4:
            return (f"w{int(rng.expovariate(0.02))}",)
        return (
            f"w{rng.randrange(2)}",
            *(tree(depth - 1) for _ in range(rng.randint(1, 2))),
        )

    def subtrees(node: tuple) -> set[tuple]:
        return {node}.union(*map(subtrees, node[1:]))

    def markup(node: tuple) -> str:
        return f"<div>{node[0]}{''.join(map(markup, node[1:]))}</div>"

    def lines(node: tuple, template: set[tuple]) -> list[str]:
        inner = [line for child in node[1:] for line in lines(child, template)]
        return [] if node in template else [node[0], *inner]

    pool = [tree(3) for _ in range(60)]
    crawl = []
    expected = []
    for host, n_pages in {"a": 2, "b": 12, "c": 130}.items():
        site = [(f"page{n}", *rng.sample(pool, 2), tree(2)) for n in range(n_pages)]
        counts = Counter(node for page in site for node in subtrees(page))
        template = {node for node, n in counts.items() if n >= max(3, 0.05 * n_pages)}
        crawl += [(f"http://{host}.example/", markup(page)) for page in site]
        expected += ["\n".join(lines(page, template)) for page in site]
    assert collect_texts(extract_text(pages(spark, crawl))) == expected


def test_the_given_pages_give_their_articles_also_without_their_marks(spark, data_root):
    given = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    crawl, expected = [], []
    for _, url, html in rows(given, "page_id", "url", "html"):
        article = re.search(r"<article>(.*?)(</article>|$)", html, re.DOTALL)[1]
        blocks = re.split(r"</?(?:h1|p|br)>", article)
        lines = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        crawl.append((url, article))
        expected.append("\n".join(filter(None, lines)))
    assert collect_texts(extract_text(given)) == expected

    # All pages get the chrome of one, with nothing left to tell it by but its recurrence.
    unmarked = re.sub(r"\b(nav|footer|article)>", "div>", html).replace(
        ' class="ad"', ""
    )
    site = [("http://one.example/", unmarked.replace(article, own)) for _, own in crawl]
    # A line that many articles share now goes too. Their first two lines have tags of their own.
    tagged = [
        tuple((min(n, 2), line) for n, line in enumerate(t.split("\n")))
        for t in expected
    ]
    holders = Counter(block for blocks in set(tagged) for block in set(blocks))
    own = (
        [b[1] for b in blocks if holders[b] < 0.05 * len(set(tagged))]
        for blocks in tagged
    )
    assert collect_texts(extract_text(pages(spark, site))) == list(map("\n".join, own))
