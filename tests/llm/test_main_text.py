"""Main text of hand-made pages; all page texts are made up for the test."""

from taxiflow.llm import main_text as M
from taxiflow.llm.page_tree import parse

LONG = "The river rose again, as it had every spring, and the mill stood in water up to its second step. Nobody in the valley was surprised."
NEWS = f"""<!DOCTYPE html><html><head><title>Skip me</title><style>p {{}}</style></head><body>
<div id="cookie-notice"><p>We use cookies to make this site better. Accept them all?</p></div>
<header><a href="/">Home</a> The Valley Post</header><nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav>
<!-- <p>commented out</p> --><article class="story"><h1>High&nbsp;water &amp; mud</h1><p>{LONG}
   And so <b>on</b>.<p>&#201;t&eacute; came late. {LONG}<script>var t = "</p>";</script></article>
<section id="comments"><div class="comment"><p>Great read, thanks for this one, I lived there.</p></div></section>
<aside class="sidebar"><h3>Most read</h3><ul><li><a href="/c">Ten mills to see</a></li></ul></aside><footer>&copy; The Valley Post</footer>"""


def test_news_page(spark):
    rows = [(1, "u", NEWS), (2, "u", None), (3, None, ""), (4, "u", "<nav><a href='/'>Home</a></nav>"), (5, "u", NEWS), (6, "u", "<" * 50_000 + "<a \"" * 20_000)]
    got = {r.page_id: r for r in M.page_report(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")).collect()}
    assert got[1].text == f"High water & mud\n{LONG} And so on.\nÉté came late. {LONG}"
    assert got[1].n_chars == len(got[1].text) and got[5].text == got[1].text
    assert (got[2].text, got[3].text, got[4].text, got[2].n_chars) == ("", "", "", 0)


def test_held_out_layouts():
    right = total = 0
    run = M.extractor(M.train())
    pages = M.sample_pages(120, seed=99)
    for page, text in zip(pages, run(M.pa.array([p.replace(M.MAIN, "") for p in pages]))[0], strict=True):
        elements, texts = M.parse(page)
        ours = {b for b, t in texts if M.MAIN in t}
        want = M.blocks([(b, t.replace(M.MAIN, "")) for b, t in texts], [i in ours for i in range(len(elements))]).split()
        got = text.split()
        right += 2 * len(set(want) & set(got))
        total += len(set(want)) + len(set(got))
    assert right / total > 0.95


def test_no_kept_element_below_a_dropped_one():
    kept = M.keep([0, 0, 1, 2, 1], M.np.array([0.0, -5.0, 3.0, 1.0, -1.0]))
    assert kept == [True, False, False, False, False]
    assert M.keep([0, 0, 1, 2, 1], M.np.array([0.0, -5.0, 3.0, 4.0, -1.0])) == [True, True, True, True, False]


def test_text_after_a_self_closed_icon_stays():
    page = '<p>One <svg class="icon" href="/a/b"/>two</p><p>three <svg><path d="M0"/><text>drawn</text></svg>four</p>'
    assert "".join(text for _, text in parse(page)[1]) == "One twothree four"
