"""Main text of web pages by tag-path ratios.

Text that belongs together hangs on the same path of tags. For every path of a page, the length of
its text and its punctuation are related to how often the path occurs; both are smoothed over the
page and multiplied. Paths above a threshold mark the content, and the innermost section that holds
all of it and the main heading is returned whole, without the parts whose tag or name says that they
are no article. If that section is part of an article element, the whole element is returned.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Paths count as content from this part of the page's mean score on.
THRESHOLD = 0.5
SMOOTHING = np.array([0.1, 0.2, 0.4, 0.2, 0.1])

_TAG = re.compile(r"</?([a-z][^\s/>]*)", re.I)
# Where a value in quotes begins or the tag ends.
_STOP = re.compile(r"[>\"']")
# Elements whose content is no markup, with the tag that ends them.
_RAW = {x: re.compile(rf"</{x}\s*>", re.I) for x in "script style template noscript textarea svg iframe title".split()}
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SECTIONS = frozenset("html body main article section div td".split())
# Elements that never hold the article.
_APART = frozenset("head nav footer aside form button select menu dialog header".split())
_APART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice"
    " nav navigation navbar menu sidebar footer header masthead breadcrumb breadcrumbs comment comments"
    " respond share sharing social related newsletter subscribe popup modal widget toolbar disclaimer"
    " complementary contentinfo search".split()
)
# Words that only say where such a part stands or what it consists of.
_BESIDE = frozenset(
    "site page main top bottom left right global primary secondary"
    " area bar block box buttons items links list posts section slot".split()
)
# An opening tag that ends the open element of the same group.
_CLOSES = {x: {"p"} for x in "p div ul ol table h1 h2 h3 h4 h5 h6 article section pre blockquote form hr".split()}
_CLOSES |= {"li": {"li", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_CLOSES |= {"dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"}}
_LIMITS = frozenset("table ul ol dl article section div body".split())
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


def _names_apart(name: str) -> bool:
    """Whether a whole class name, id or role means a part beside the article: `site-footer`, not `with-sidebar`."""
    words = {x for x in re.split(r"[_-]+", name) if x}
    return not words.isdisjoint(_APART_NAMES) and words <= _APART_NAMES | _BESIDE


def _is_apart(tag: str, attributes: str) -> bool:
    if tag in _APART:
        return True
    if attributes and ("=" in attributes or "hidden" in attributes):
        for name, *values in _ATTRIBUTE.findall(attributes):
            value = "".join(values).lower()
            if name.lower() == "hidden" or (name.lower() == "aria-hidden" and value == "true"):
                return True
            if name.lower() in ("class", "id", "role") and any(map(_names_apart, value.split())):
                return True
    return False


def tokens(page: str) -> Iterator[tuple[str, str, str, bool]]:
    """Text before a tag, and the tag's name, attributes and whether it ends an element.

    Comments, declarations and elements without markup are passed over. The page is read once from
    start to end: what is missing, such as a closing quote, is not looked for again.
    """
    last = {sign: page.rfind(sign) for sign in ">\"'"}
    start = at = 0
    while (at := page.find("<", at)) >= 0 and at < last[">"]:
        name = ""
        if page.startswith("<!--", at):
            end = page.find("-->", at)
            end = len(page) if end < 0 else end + 3
        elif tag := _TAG.match(page, at):
            end, name = tag.end(), tag[1].lower()
            while (stop := _STOP.search(page, end)) and stop[0] != ">":
                # A quote without a partner is a sign like any other.
                end = page.find(stop[0], stop.end()) + 1 if stop.start() < last[stop[0]] else stop.end()
            if not stop:
                break
            attributes, end = page[tag.end() : stop.start()], stop.end()
        elif page[at + 1 : at + 2] in ("!", "?"):
            end = page.find(">", at) + 1
        else:
            at += 1
            continue
        text, closes = page[start:at], page[at + 1] == "/"
        start = at = end
        if name in _RAW and not closes:
            ended = _RAW[name].search(page, end)
            start = at = ended.end() if ended else len(page)
            name = ""
        yield (text, name, attributes, closes) if name else (text, "", "", False)
    yield page[start:], "", "", False


class Page:
    """Blocks of text of a page, in order, and the elements that hold them.

    Elements are numbered as they open; 0 is the page itself. `parents`, `tags` and `paths` tell each
    one's parent, tag and path of tags (equal paths have equal numbers). `blocks` has pairs of element
    and text. Parts that never belong to an article are left out. Missing end tags are supplied as
    browsers do for paragraphs, list items and cells.
    """

    def __init__(self, page: str):
        self.parents, self.tags, self.paths = [0], [""], [0]
        blocks: list[tuple[int, int, str]] = []
        known: dict[tuple[int, str], int] = {}
        # Open elements: number, whether it is apart, and the article's own header around it, if any.
        stack, count = [(0, False, 0)], Counter()
        parts, where, titled = [], stack[0], set()

        def finish() -> None:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                blocks.append((where[0], where[2], text))

        def close(size: int) -> None:
            count.subtract(self.tags[x[0]] for x in stack[size:])
            del stack[size:]

        for text, tag, attributes, closes in tokens(page):
            if text and not stack[-1][1]:
                if not any(map(str.strip, parts)):
                    where = stack[-1]
                parts.append(text)
            if not tag:
                continue
            if tag not in _INLINE:
                finish()
            if closes:
                if count[tag] > 0:
                    close(next(i for i in range(len(stack) - 1, 0, -1) if self.tags[stack[i][0]] == tag))
                continue
            ended = _CLOSES.get(tag, ())
            if any(count[x] > 0 for x in ended):
                for i in range(len(stack) - 1, 0, -1):
                    if (other := self.tags[stack[i][0]]) in ended:
                        close(i)
                    elif other in _LIMITS:
                        break
            if tag in _VOID or attributes.endswith("/"):
                continue
            parent, apart, header = stack[-1]
            if tag == "header" and not apart and (count["article"] > 0 or count["main"] > 0):
                header = len(self.tags)
            elif not apart:
                # A page's own body is never apart, whatever it is called.
                apart = tag not in ("html", "body") and _is_apart(tag, attributes)
            if tag == "h1":
                titled.add(header)
            stack.append((len(self.tags), apart, header))
            count[tag] += 1
            self.parents.append(parent)
            self.tags.append(tag)
            self.paths.append(known.setdefault((self.paths[parent], tag), len(known) + 1))
        finish()
        # Of the headers inside an article, only one with the headline belongs to it.
        self.blocks = [(element, text) for element, header, text in blocks if not header or header in titled]

    def below(self, element: int) -> list[bool]:
        """For every element, whether it is `element` or within it."""
        out = [False] * len(self.tags)
        out[element] = True
        for i in range(element + 1, len(out)):
            out[i] = out[self.parents[i]]
        return out


def main_text(page: str) -> str:
    """The article of a page: its blocks joined by blanks; empty if there is none."""
    read = Page(page)
    if not read.blocks:
        return ""
    paths: dict[int, int] = {}
    elements = [x for x, _ in read.blocks]
    which = np.array([paths.setdefault(read.paths[x], len(paths)) for x in elements])
    sizes = np.array([len(text) for _, text in read.blocks], float)
    signs = np.array([len(_PUNCTUATION.findall(text)) for _, text in read.blocks], float)
    often = np.bincount(which)
    smooth = lambda x: np.convolve(np.pad(x, 2, "edge"), SMOOTHING, "valid")
    score = smooth((np.bincount(which, sizes) / often)[which]) * smooth((np.bincount(which, signs + 1) / often)[which])
    by_path = np.bincount(which, score) / often
    content = np.where(by_path[which] >= THRESHOLD * score.mean(), sizes, 0.0)
    headline = [x == "h1" for x in read.tags]
    depth = [0] * len(headline)
    for i in range(1, len(headline)):
        headline[i] |= headline[read.parents[i]]
        depth[i] = depth[read.parents[i]] + 1
    content = np.where([headline[x] for x in elements], sizes, content)
    held = np.bincount(elements, content, len(headline)).tolist()
    for i in range(len(held) - 1, 0, -1):
        held[read.parents[i]] += held[i]
    enough = [i for i, x in enumerate(held) if x >= content.sum() and read.tags[i] in _SECTIONS]
    section = around = max(enough, key=depth.__getitem__, default=0)
    while around and read.tags[around] not in ("article", "main"):
        around = read.parents[around]
    inside = read.below(around or section)
    return " ".join(text for element, text in read.blocks if inside[element])


def extract_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of `pages` (page_id, url, html).

    Null or empty html gives an empty text. Repeated rows stay repeated; other columns are left out.
    """
    kinds = dict(pages.dtypes)
    types = f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x or "") for x in batch.column(2).to_pylist()]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string())]
            columns.append(pa.array([*map(len, texts)], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, types)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_texts(spark.read.parquet(f"{base_dir}/pages.parquet"))
