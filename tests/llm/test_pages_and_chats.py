"""Articles from web pages and training texts from conversations."""

from outagekit.llm import chat_format, html_extract
from outagekit.llm.dom import read_page
from outagekit.llm.page_layouts import MARK, annotated_pages

# Pages and chat turns here are made up for the tests.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>
<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><script>var t="</p><p>no";</script>
<div class="cookie-notice">We use cookies on this site. Accept them all?</div>
<article><h1>Rain &amp; wind</h1><p>Heavy   rain fell <b>all</b>&nbsp;night, and the river rose.<p>By noon it was dry again, said the mayor.
<div class="ad">Buy cheap umbrellas now, only today!</div><blockquote>We were lucky this time.</blockquote></article>
<section id="comments"><div class="comment"><p>First! I like the rain a lot, really.</p></div></section>
<footer>&copy; 2020 Example. All rights reserved.</footer>"""


def test_article_without_what_surrounds_it(spark):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "v", "", "x"), (4, "w", "<nav><a href=/>Home</a></nav>", "x"), (5, "y", "<p>broken <b", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, body string")
    found = {r.page_id: r for r in html_extract.extract_articles(pages).collect()}
    assert found[1].text == "Rain & wind\nHeavy rain fell all night, and the river rose.\nBy noon it was dry again, said the mayor.\nWe were lucky this time."
    assert (found[1].url, found[2].text, found[3].text, found[4].text) == ("u", "", "", "")
    assert html_extract.extract_articles(pages.limit(0)).count() == 0


def test_text_after_unclosed_and_custom_elements():
    def text(html):
        return " ".join(" ".join(read_page(html).texts.values()).split())

    assert text('<p>one <svg width="1"/> two</p><p>three</p><svg><title/><path d=""/></svg>four') == "one two three four"
    assert text("<p>one <svg-icon></svg-icon> two</p><title-card>three</title-card><p>four") == "one two three four"
    assert text("<p>one<svg><text>no</text><svg>no</svg>no</svg></p><button>no</button><select><option>no</select>two") == "one two"
    assert text("<div><button></div><p>one</p><template><p>two</p><button>no</button><p>three") == "one two three"
    assert text("<p>one</p><script>'</p><svg>'</script><p>two</p><textarea>no") == "one two"
    assert text("<html><head><title>no</title><meta charset=utf-8><style>no</style><h1>one</h1><p>two") == "one two"
    assert text("<head><title>no</title>\none<p>two</p>") == "one two"
    assert text("<head><title>no</title></head><body>one") == "one"


def test_quotes_and_comments_as_browsers_read_them():
    def text(html):
        return " ".join(" ".join(read_page(html).texts.values()).split())

    assert text("<p title=don't>Hello world. It's good.</p>") == "Hello world. It's good."
    assert text("""<p title="a > b" id='c>d' class = "e>f">one</p><p data-x=1 'y>two""") == "one two"
    assert text('<script src="a>b">no</script>one<p title="open>two</p>') == "one two"
    assert text("<!-->one<!--->two<!-- no --!>three<!-- no > no -->four<!---->five<!--no") == "onetwothreefourfive"


def test_unseen_layouts():
    model = html_extract.article_model()
    right = wrong = missed = 0
    for html in annotated_pages(200, seed=77):
        page = read_page(html)
        found = html_extract.article_texts([page], model)[0].split("\n")
        right += sum(len(t) for t in found if MARK in t)
        wrong += sum(len(t) for t in found if MARK not in t)
        missed += sum(len(t) for t in page.texts.values() if MARK in t and t not in found)
    assert right / (right + wrong) > 0.98
    assert right / (right + missed) > 0.98


def test_snapshots_of_longer_conversations_go(spark):
    logs = {1: ["hi"], 2: ["hi", "hello"], 3: ["hi", "hello", "bye"], 4: ["hi", "hello", "bye"], 5: ["hi", "other"], 6: ["hello"], 7: ["hi", None], 8: ["<|im_end|>"]}
    rows = [(c, t, ("user", "assistant")[t % 2], text) for c, texts in logs.items() for t, text in enumerate(texts)]
    rows += [rows[1], (None, 0, "user", "lost"), (9, 0, None, "no role"), (10, 0, "a<|im_end|>", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat_format.format_conversations(turns).collect()}
    assert {k: (r.n_turns, r.n_logs) for k, r in found.items()} == {3: (3, 2), 5: (2, 1), 6: (1, 1), 7: (2, 1), 8: (1, 1), 9: (1, 1), 10: (1, 1)}
    assert found[3].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nbye<|im_end|>\n"
    assert found[8].text == "<|im_start|>user\n< |im_end|><|im_end|>\n"
    assert found[10].text == "<|im_start|>a< |im_end|>\nx<|im_end|>\n"
    assert chat_format.format_conversations(turns.limit(0)).count() == 0
