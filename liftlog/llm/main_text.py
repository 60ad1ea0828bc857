"""The main text of web pages, by two passes over their blocks.

Markup is cut into blocks of text. The first pass judges each block by itself, from
its length, its share of linked characters and its density of stop words: running
prose is content, lists of links are not. Short blocks say too little; the second
pass gives them the label of the nearest block that was decided, so a one-word
paragraph stays with the article around it and a lone caption goes with the menu.

Elements that never hold the article (navigation, forms, scripts, ...) and elements
whose class or id calls them an advert, notice, comment or the like are left out
before the passes, unless such an element wraps the page's one article. Inside an article
element, a paragraph of prose may be one long link, and prose without stop words, such as a
table read out in cells, counts as undecided rather than as debris.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftlog.sources.tables import read_table

#: Characters from which a block is judged by itself.
LONG_BLOCK = 70
LEAST_STOP_WORDS = 0.2
MOST_LINKED = 0.4
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be been but by for from had has have he her his i in is it its not
    of on or she that the their they this to was we were which will with you
    aber als auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist
    mit nach nicht oder sich sie sind so und von war wie wird zu zum zur
    au aux avec ce ces dans de du elle en est et il ils je la le les leur mais ne nous ou par
    pas plus pour que qui sa se ses son sont sur un une vous
    al como con del el ella ellos esta este la las lo los más no nos para pero por que se ser
    si sin sobre su sus un una y ya""".split()
)

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|title)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^"'>]++|"[^"]*"|'[^']*')*+)(>?)|<[!?][^>]*+>?""",
    re.I | re.S,
)
#: Tags where a quote has no partner: they end at the next angle bracket.
LOOSE_TOKEN = re.compile(TOKEN.pattern.replace("""(?:[^"'>]++|"[^"]*"|'[^']*')*+""", "[^<>]*+"), re.I | re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
ARTICLE_START = re.compile(r"<(main|article)\b([^<>]*+)", re.I)
UNWANTED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal"
    r"|comments?|replies|disqus|sidebar|menu|nav\w*|breadcrumbs?|footer|masthead|share|sharing|social"
    r"|related|recommended|newsletter|subscribe|signup|login|search|pagination|pager|(?<!\S)widget)(?:$|[\s_-])",
    re.I,
)
#: Class names that tell what a wrapper has beside the article, not what it is.
LAYOUT = re.compile(r"(?<!\S)(?:has|with|without|no|layout)[_-]\S+", re.I)
NEVER_ARTICLE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "svg"}
INLINE = set(
    """a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span
    strike strong sub sup time tt u var wbr img""".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
#: What a head may hold; any other element means that the head has ended.
HEAD_PARTS = {"base", "link", "meta"}
#: Elements that end an open one of the same list without an end tag.
SIBLINGS = ({"li"}, {"dt", "dd"}, {"td", "th", "tr"}, {"option", "optgroup"})


class _Block:
    __slots__ = ("linked", "paragraph", "parts", "within")

    def __init__(self, within: bool, paragraph: bool = False) -> None:
        self.parts: list[str] = []
        self.linked = 0
        self.within = within
        self.paragraph = paragraph


class _LeftOut:
    """An element that is left out, and how far it reaches.

    It ends at its end tag, at that of an element around it, or at a start tag that
    HTML doesn't allow inside. One left out for its class alone also ends where the
    page's main element or only article begins, since it is then a wrapper.
    """

    def __init__(self, name: str, around: Counter[str], wrapped: set[str]) -> None:
        self.name, self.around, self.wrapped = name, around, wrapped
        self.inside: Counter[str] = Counter()

    def ends_before(self, name: str, closes: bool) -> bool:
        """Whether this tag lies behind the element."""
        if closes:
            # A paragraph's end tag says little: paragraphs end without one.
            outer = name != self.name and (name != "p" or self.name in INLINE)
            return outer and not self.inside[name] and self.around[name] > 0
        if name in self.wrapped:
            return True
        if self.name == "head":
            return name not in HEAD_PARTS
        if self.name == "p":
            return name not in INLINE and name not in VOID
        return not self.inside.total() and any(self.name in s and name in s for s in SIBLINGS)

    def ends_with(self, name: str, closes: bool) -> bool:
        """Takes in a tag inside the element; true for its own end tag."""
        if not closes:
            self.inside[name] += name not in VOID
        elif self.inside[name]:
            self.inside[name] -= 1
        else:
            return name == self.name
        return False


def _tags(page: str) -> Iterator[re.Match[str]]:
    """Everything in angle brackets, in one pass however broken the page is."""
    tokens, at = TOKEN, 0
    while token := tokens.search(page, at):
        if tokens is TOKEN and token[3] and not token[5]:
            tokens, at = LOOSE_TOKEN, token.start()
            continue
        yield token
        at = token.end()


def _is_unwanted(attributes: str) -> bool:
    names = " ".join("".join(m.groups("")) for m in NAMED.finditer(attributes))
    return bool(UNWANTED.search(LAYOUT.sub(" ", names)))


def _wrapped_elements(page: str) -> set[str]:
    """The element that surely holds the article: main, or an article that is the only one."""
    starts = [m[1].lower() for m in ARTICLE_START.finditer(page) if not _is_unwanted(m[2])]
    if "main" in starts:
        return {"main"}
    return {"article"} if len(starts) == 1 else set()


def _blocks(page: str) -> Iterator[_Block]:
    """Blocks in page order, without those in elements that are left out."""
    left_out: _LeftOut | None = None
    around: Counter[str] = Counter()
    wrapped = _wrapped_elements(page)
    open_articles = in_link = at = 0
    block = _Block(False)
    for token in _tags(page):
        if not left_out and token.start() > at:
            text = html.unescape(page[at : token.start()])
            block.parts.append(text)
            block.linked += len(text.strip()) if in_link else 0
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        closes = bool(token[2])
        if left_out:
            if not left_out.ends_before(name, closes):
                if left_out.ends_with(name, closes):
                    left_out = None
                continue
            left_out = None
        if name == "br":
            block.parts.append(" ")
        if name == "a":
            in_link = not closes
        if name not in INLINE and name != "br":
            yield block
            open_articles = max(0, open_articles + (-1 if closes else 1) * (name in ARTICLE))
            block = _Block(open_articles > 0, name == "p" and not closes)
        if closes:
            around[name] -= around[name] > 0
        if closes or name in VOID or name in ("html", "body"):
            continue
        top = name == "header" and not open_articles
        if name in NEVER_ARTICLE or top:
            if not (name == "svg" and token[4].endswith("/")):
                left_out = _LeftOut(name, around, set())
        elif name not in ARTICLE and _is_unwanted(token[4]):
            left_out = _LeftOut(name, around, set() if open_articles else wrapped)
        else:
            around[name] += 1
    if not left_out:
        block.parts.append(html.unescape(page[at:]))
    yield block


def _label(text: str, block: _Block) -> bool | None:
    """Content, debris, or None for too little to tell."""
    linked = block.linked > MOST_LINKED * len(text)
    if linked and not (block.within and block.paragraph):
        return False
    if len(text) < LONG_BLOCK:
        return False if linked else None
    words = text.lower().split()
    if sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= LEAST_STOP_WORDS * len(words):
        return True
    if linked:
        return False
    return None if block.within else False


def main_text(page: str) -> str:
    """Content blocks of ``page``, white space made single, joined by an empty line."""
    texts, labels, within = [], [], []
    for block in _blocks(page):
        if text := " ".join("".join(block.parts).split()):
            texts.append(text)
            labels.append(_label(text, block))
            within.append(block.within)
    before, after = [], []
    for found, order in ((before, range(len(texts))), (after, reversed(range(len(texts))))):
        last = None
        for k in order:
            last = (k, labels[k]) if labels[k] is not None else last
            found.append(last)
    after.reverse()
    kept = []
    for k, text in enumerate(texts):
        near = [x for x in (before[k], after[k]) if x]
        # Content wins a tie; with nothing decided, only an article's text is content.
        label = min(near, key=lambda x: (abs(x[0] - k), not x[1]))[1] if near else within[k]
        if label or (within[k] and labels[k] is None):
            kept.append(text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    Null html counts as empty. A page without content gives an empty text. Repeated
    rows give equal rows, nulls in the other columns are passed on, further columns
    are not read, and no rows give no rows.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page or "") for page in batch["html"]]
            yield pd.DataFrame(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "text": texts,
                    "n_chars": [len(t) for t in texts],
                }
            )

    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    return pages.mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
