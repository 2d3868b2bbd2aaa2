"""The main text of web pages: boosted trees judge every element, a decoding makes the choices agree.

The trees see the density of text, tags and links in an element's subtree, the words of its
attributes, its depth and its siblings. They are trained on pages that ``sample_pages`` lays out
in many ways with known main text. The decoding keeps the set of elements with the greatest
total log-odds in which no element is kept below a dropped one.

Defined results: a null or empty page, and one without main text, gives an empty text; scripts,
styles, comments and the page title are never text.
"""

from __future__ import annotations

import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from taxiflow.llm.boosting import BoostedTrees, fit_trees
from taxiflow.llm.page_tree import features, parse
from taxiflow.llm.text_arrays import map_texts

TRAINING_PAGES = 800
MAIN = "\x02"  # marks main text in training pages

_SPACE = re.compile(r"\s+")


def sample_pages(count: int, seed: int = 11) -> list[str]:
    """Pages laid out at random; each block of main text starts with ``MAIN``."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choice("aeinorstlu") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(low, high)))
        return text.capitalize() + "."

    def named(*names: str) -> str:
        """An element with a telling class or id, or now and then a meaningless one."""
        name = rng.choice(names) if rng.random() < 0.85 else rng.choice(("box", "wrap", "c1", "row", "x-7"))
        return f'div {rng.choice(("class", "id"))}="{name}"'

    def element(tag: str, inner: str) -> str:
        return f"<{tag}>{inner}</{tag.split()[0]}>"

    def links(n: int) -> str:
        return element("ul", "".join(f'<li><a href="#">{words(1, 4)}</a></li>' for _ in range(n)))

    def main_block() -> str:
        size = rng.choice((3, 8, 30, 90, 300))
        kind = rng.random()
        if kind < 0.75:
            return element("p", MAIN + words(1, size) + (f' <a href="#">{words(1, 5)}</a> {words(1, 9)}' if rng.random() < 0.2 else ""))
        if kind < 0.85:
            return element("ul", "".join(element("li", MAIN + words(2, 15)) for _ in range(rng.randrange(1, 6))))
        return element(rng.choice(("h2", "h3", "blockquote", "pre", "div")), MAIN + words(1, size if kind > 0.93 else 8))

    def clutter() -> str:
        kind = rng.randrange(7)
        if kind == 0:
            return element(named("ad", "advert", "sponsored", "promo-box"), words(3, 25))
        if kind == 1:
            return element(named("share", "social-links", "related", "recommended"), links(rng.randrange(2, 7)))
        if kind == 2:
            return element(rng.choice(("form", named("newsletter", "subscribe"))), words(2, 12) + "<input><button>" + words(1, 3) + "</button>")
        if kind == 3:
            return element(named("cookie-notice", "consent", "alert banner"), element("p", words(5, 40)))
        if kind == 4:
            return element(rng.choice(("aside", named("sidebar", "widget"))), element("h3", words(1, 4)) + rng.choice((links(5), element("p", words(5, 40)))))
        if kind == 5:
            return element(rng.choice((named("comments", "comment-list"), 'section id="comments"')), "".join(element('div class="comment"', element("p", words(3, 60))) for _ in range(rng.randrange(1, 8))))
        return element("nav", links(rng.randrange(3, 9)))

    pages = []
    for _ in range(count):
        blocks = [element(rng.choice(("h1", "h1", "h2")), MAIN + words(2, 14))] if rng.random() < 0.8 else []
        blocks += [main_block() for _ in range(rng.choice((0, 1, 2, 4, 9, 20)))] or [element("p", MAIN + words(1, 30))]
        for _ in range(rng.choice((0, 0, 0, 1, 2))):
            blocks.insert(rng.randrange(1, len(blocks) + 1), clutter())
        body = element(rng.choice(("article", "article", "main", named("content", "post", "entry-content", "story", "article-body"), "section", "td")), "".join(blocks))
        if rng.random() < 0.3:
            body = element(rng.choice(("main", "div", named("page", "main"))), body + (clutter() if rng.random() < 0.5 else ""))
        top = [element("nav", links(rng.randrange(2, 9))), element(rng.choice(("header", named("header", "top"))), words(1, 9) + links(3)), clutter()]
        end = [clutter(), element(rng.choice(("footer", named("footer", "legal"))), "&copy; " + words(1, 40)), clutter()]
        pages.append("<html><body>" + "".join(x for x in top if rng.random() < 0.6) + body + "".join(x for x in end if rng.random() < 0.6) + "</body></html>")
    return pages


@cache
def train(pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Trees that tell whether most of an element's text is main text."""
    x, y = [], []
    for page in sample_pages(pages):
        elements, texts = parse(page)
        size, main = np.zeros((2, len(elements)))
        ours: set[int] = {block for block, text in texts if MAIN in text}
        for block, text in texts:
            block = block if block >= 0 else -1 - block
            size[block] += len(text)
            main[block] += len(text) * (block in ours)
        for i in range(len(elements) - 1, 0, -1):
            size[elements[i].parent] += size[i]
            main[elements[i].parent] += main[i]
        some = size > 0
        x.append(features(elements, [(b, t.replace(MAIN, "")) for b, t in texts])[0][some])
        y.append((main > size / 2)[some])
    return fit_trees(np.concatenate(x), np.concatenate(y).astype(float))


def keep(parents: list[int], gain: np.ndarray) -> list[bool]:
    """The best choice of elements in which everything above a kept element is kept."""
    best = gain.tolist()
    for i in range(len(best) - 1, 0, -1):
        if best[i] > 0:
            best[parents[i]] += best[i]
    kept = [True] * len(best)
    for i in range(1, len(best)):
        kept[i] = kept[parents[i]] and best[i] > 0
    return kept


def blocks(texts: list[tuple[int, str]], kept: list[bool]) -> str:
    """The kept texts, white space inside a block made one space, blocks on lines of their own."""
    out, parts = [], []
    for block, text in [*texts, (0, "")]:
        if text:
            if kept[block if block >= 0 else -1 - block]:
                parts.append(text)
        elif parts:
            if line := _SPACE.sub(" ", "".join(parts)).strip():
                out.append(line)
            parts = []
    return "\n".join(out)


def extractor(model: BoostedTrees):
    def run(column: pa.Array) -> list:
        pages = [parse(page or "") for page in column.to_pylist()]
        rows = [features(*page) for page in pages]
        odds = model.log_odds(np.concatenate([r for r, _ in rows])) if rows else np.empty(0)
        out, at = [], 0
        for (elements, texts), (_, own) in zip(pages, rows, strict=True):
            gain = odds[at : at + len(elements)] * (own + 1e-3)
            at += len(elements)
            out.append(blocks(texts, keep([e.parent for e in elements], gain)))
        return [out]

    return run


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of each page; a column of that name gives way."""
    model = pages.sparkSession.sparkContext.broadcast(train())
    return map_texts(pages, html, [StructField(into, StringType())], lambda: extractor(model.value))


def page_report(pages: DataFrame) -> DataFrame:
    """Each page's address, main text and its length in code points."""
    return extract_main_text(pages.select("page_id", "url", "html")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
