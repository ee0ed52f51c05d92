"""Articles of pages whose elements are named like the parts beside an article."""

import pytest

from cerrado.llm import page_text

WEIGHTS = {"word": 1.0, "link word": -1.0, "<p": 0.0, "</p": 0.0, "<h2": 0.0, "</h2": 0.0, "": -1.0}
# Made-up pages.
BODY = "<h1>The title</h1><p>" + "Words of the article. " * 10 + "</p>"
TEXT = "The title\n" + " ".join(["Words of the article."] * 10)


@pytest.mark.parametrize("wrapper", [
    '<div class="layout has-sidebar">', '<div class="sidebar">', '<div id="page" class="with-comments">', '<form id="search">',
    '<div style="display: none">', '<div class="notice"><div class="social">'])
def test_wrapper_of_the_whole_article(wrapper):
    page = f'<body><nav>Menu</nav>{wrapper}{BODY}<div class="comment-list">A short comment</div></div></form><footer>Imprint</footer>'
    assert page_text.article(page, WEIGHTS) == TEXT


def test_headings_named_after_their_words():
    page = ('<article><h2 id="search">Search</h2><p>How to find things.</p><h2 id="social-policy">Social policy</h2><p>What is paid.</p>'
            '<section id="related"><h2>Related</h2><p>Other work on this.</p></section></article>')
    assert page_text.article(page, WEIGHTS).split("\n") == [
        "Search", "How to find things.", "Social policy", "What is paid.", "Related", "Other work on this."]


@pytest.mark.parametrize("beside", [
    '<p class="notice">Take care<p>', '<ul><li class="ad">Buy this<li>One more point of the list</ul><p>', '<div class="ad"><p>Buy<p>this</div><p>',
    '<table><tr><td class="share">Send<td>A cell with words</table><p>', '<p><span class="ad">Buy this<p>'])
def test_missing_end_tags(beside):
    text = page_text.article(f"<article>{BODY}{beside}The rest of the article.</article>", WEIGHTS)
    assert text.startswith(TEXT) and text.endswith("The rest of the article.")
    assert not any(word in text for word in ("Take care", "Buy", "Send"))


def test_long_comments_stay_out():
    page = f'<body>{BODY}<div id="comments"><p>{"I do not agree at all. " * 30}</p></div>'
    assert page_text.article(page, WEIGHTS) == TEXT


def test_every_frequent_tag_has_a_weight(spark):
    tags = [f"x{i}" for i in range(600)]
    page = "<article>" + "".join(f"<{t}>word</{t}>" for t in tags) + "</article>"
    weights = page_text.region_weights(spark.createDataFrame([(page,)], "html string"))
    assert {f"<{t}" for t in tags} <= weights.keys()


@pytest.mark.parametrize("tag", ['<p class="x"">', "<p title=it's>", "<p 'a' = \"1>0\" b=>", '<p =a "">', "<p\nid=a/b />", '<p a="1"b=\'2\'>'])
def test_stray_quotes_in_tags(tag):
    assert page_text.article(f"<article>{tag}Hello there</article>", WEIGHTS) == "Hello there"


def test_long_broken_tags_are_read_in_linear_time():
    assert page_text.article("<article><p>Hello</p><p " + "a" * 200_000, WEIGHTS) == "Hello"
    assert page_text.article("<article><p>Hello</p><p " + 'a="' * 50_000, WEIGHTS) == "Hello"


@pytest.mark.parametrize("name", ["post-comments", "user-comments", "article-comments", "article-sidebar", "cookie-policy-notice", "my_newsletter_box"])
def test_names_of_several_words(name):
    page = f'<body><div class="content has-sidebar">{BODY}</div><div class="{name}"><p>Something else to read here.</p></div>'
    assert page_text.article(page, WEIGHTS) == TEXT
