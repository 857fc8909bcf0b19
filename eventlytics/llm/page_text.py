"""Main text of web pages, found with a style tree of each site.

The pages of a host are laid over one another: elements on the same path through the page are one
node of the site's tree.  A node's importance is the entropy of its presentation (the order of
the elements in it) and of its content over the pages that have it.  What a site repeats on
every page, such as notices and menus, has little entropy, so its branch is removed from each page.

Element and class names that say what a part is for (``nav``, ``footer``, ``cookie-notice``)
settle its importance beforehand, also on hosts with too few pages to compare.  Inside a
tree, pages with the same remaining text count once, so a much copied article is not taken for a notice.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from eventlytics.session import work_dir

LOW_IMPORTANCE = 0.3
LEAST_PAGES = 3
# Weight of content against presentation: the more presentations a node has, the less its content counts.
CONTENT_WEIGHT = 0.9
ROWS = "host string, page long, node long, style long, content long"

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
DIGITS = re.compile(r"\d+")

# Elements whose end tags are ignored where they would end a block, and all elements that end no block of text.
FORMATS = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
INLINE = FORMATS | set("audio br button canvas iframe img input math noscript object option picture script select style svg template textarea video wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are no nodes of the tree: their text belongs to the part of the page around them.
PARAGRAPHS = set("blockquote body caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr html li p pre summary tbody td tfoot th thead tr".split())
# Elements whose content is no markup: it ends only at their own end tag.
RAW = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.I) for tag in "iframe noembed noframes script style textarea title xmp".split()}
NEVER_TEXT = set(RAW) | set("aside button canvas dialog footer form head menu nav noscript object select svg template".split())
NOISE_WORDS = set(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "dialog foot footer gdpr login menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion "
    "search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar".split())
# Names of parts with the texts of readers or of other pages.
OTHER_WORDS = set("comment comments disqus recommended related replies reply respond".split())
HEADER_WORDS, ARTICLE_WORDS, NEGATIONS = {"header", "masthead"}, {"article", "entry", "post", "story"}, {"has", "no", "with"}
PLAIN, NOISE, OTHER, HEADER, ARTICLE, MAIN = range(6)


@lru_cache(1 << 14)
def nature(tag: str, attributes: str) -> tuple[str, int]:
    """Label of an element in the tree, and what its names say it is for."""
    names = {name.lower(): value.strip("\"'") for name, value in NAMES.findall(attributes)}
    label = DIGITS.sub("0", " ".join([tag, *sorted(names.values())]))
    words = [w.lower() for w in WORD.findall(" ".join(names.values()))]
    said = {word for before, word in zip(["", *words], words) if before not in NEGATIONS}
    if tag in ("html", "body"):
        return label, PLAIN
    if said & OTHER_WORDS:
        return label, OTHER
    if tag in NEVER_TEXT or said & NOISE_WORDS:
        return label, NOISE
    if tag == "main" or names.get("role") == "main":
        return label, MAIN
    if tag == "article":
        return label, ARTICLE
    return label, HEADER if (tag == "header" or said & HEADER_WORDS) and not said & ARTICLE_WORDS else PLAIN


@lru_cache(1 << 16)
def _node(parent: int, label: str, number: int) -> int:
    return xxhash.xxh3_64_intdigest(f"{parent} {number} {label}") >> 1


def _closes(tag: str, open_tag: str) -> bool:
    """True when the start of ``tag`` ends an open element whose end tag may be left out."""
    if open_tag in ("p", "head"):
        return tag not in INLINE and (open_tag == "p" or tag not in VOID | NEVER_TEXT)
    if open_tag in ("dd", "dt"):
        return tag in ("dd", "dt")
    if open_tag in ("td", "th"):
        return tag in ("td", "th", "tr")
    return tag == open_tag and tag in ("li", "option", "tr")


class Page:
    """Elements of a page in order, with their nodes in the site's tree, and the pieces of text in them.

    Reads markup as browsers do where tags are missing or left open, in time proportional to the text.
    """

    def __init__(self, html: str | None):
        self.parents, self.kinds, self.nodes, self.styles, self.groups, self.titles = [0], [PLAIN], [0], [0], [True], [False]
        # (element, text, in a link); an element of -1 ends a block.
        self.pieces: list[tuple[int, str, bool]] = []
        self._numbers: dict[tuple[int, str], int] = defaultdict(int)
        self._stack, self._inner, self._places = [("", 0)], [0], defaultdict(list)
        self._read(html or "")
        self.noise = self._named_noise()

    def _read(self, html: str) -> None:
        at, size = 0, len(html)
        while at < size:
            start = html.find("<", at)
            if start < 0:
                start = size
            self._text(html[at:start])
            if start == size:
                return
            if tag := TAG.match(html, start):
                at, name = tag.end(), tag[2].lower()
                if tag[1]:
                    self._end(name)
                    continue
                self._start(name, tag[3])
                if name in RAW:
                    end = RAW[name].search(html, at)
                    at = end.start() if end else size
            elif html.startswith("<!--", start):
                end = html.find("-->", start + 2)
                at = end + 3 if end >= 0 else size
            elif html[start + 1 : start + 2] in ("!", "?", "/") or html[start + 1 : start + 2].isalpha():
                end = html.find(">", start)
                at = end + 1 if end >= 0 else size
            else:
                self._text("<")
                at = start + 1

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self._stack[-1][1], unescape(text) if "&" in text else text, bool(self._places["a"])))

    def _start(self, tag: str, attributes: str) -> None:
        while _closes(tag, self._stack[self._inner[-1]][0]):
            self._pop(self._inner[-1])
        if tag not in INLINE:
            self.pieces.append((-1, "", False))
        elif tag == "br":
            self._text(" ")
        if tag in VOID:
            return
        parent, element = self._stack[-1][1], len(self.parents)
        label, kind = nature(tag, attributes)
        group = tag not in INLINE and tag not in PARAGRAPHS
        node = self.nodes[parent]
        if tag not in INLINE:
            self.styles[parent] = hash((self.styles[parent], _node(0, label, 0)))
        if group:
            self._numbers[node, label] += 1
            node = _node(node, label, self._numbers[node, label])
        for values, value in zip((self.parents, self.kinds, self.nodes, self.styles, self.groups, self.titles), (parent, kind, node, 0, group, tag == "h1")):
            values.append(value)
        self._places[tag].append(len(self._stack))
        self._inner.append(len(self._stack) if tag not in INLINE else self._inner[-1])
        self._stack.append((tag, element))

    def _end(self, tag: str) -> None:
        if tag not in INLINE:
            self.pieces.append((-1, "", False))
        places = self._places[tag]
        if places and (tag not in FORMATS or places[-1] > self._inner[-1]):
            self._pop(places[-1])

    def _pop(self, place: int) -> None:
        while len(self._stack) > place:
            self._places[self._stack.pop()[0]].pop()
            self._inner.pop()

    def _up(self, values: list) -> list:
        """Sums over elements and all that is inside them."""
        for element in range(len(values) - 1, 0, -1):
            values[self.parents[element]] += values[element]
        return values

    def _down(self, noise: list[bool]) -> list[bool]:
        for element in range(1, len(noise)):
            noise[element] = noise[element] or noise[self.parents[element]]
        return noise

    def _named_noise(self) -> list[bool]:
        """Elements that their names, or nothing but links in them, tell to be no article text."""
        count = len(self.parents)
        titled, holds_main = self._up(list(self.titles)), [0] * count
        for e, kind in enumerate(self.kinds):
            # A wrapper is no menu or notice because of its name when the article itself lies in it.
            holds_main[self.parents[e]] += kind == MAIN or kind == ARTICLE and titled[e] > 0
        holds_main = self._up(holds_main)
        inside = self._down([kind in (MAIN, ARTICLE) for kind in self.kinds])
        text, linked, links = [0] * count, [0] * count, [0] * count
        for element, piece, link in self.pieces:
            if element >= 0 and (size := len(piece) - piece.count(" ")):
                text[element] += size
                linked[element] += size * link
                links[element] += link
        text, linked, links = map(self._up, (text, linked, links))
        noise = self._down([
            kind == OTHER or not holds_main[e] and (kind == NOISE or not inside[e] and (
                kind == HEADER or self.groups[e] and e > 0 and links[e] > 2 and linked[e] == text[e]))
            for e, kind in enumerate(self.kinds)])
        self.around = self._up([kind in (MAIN, ARTICLE) and not noise[e] for e, kind in enumerate(self.kinds)])
        # Where a page marks its article, only that is the main text.
        for wanted in (ARTICLE, MAIN):
            chosen = [kind == wanted and not noise[e] for e, kind in enumerate(self.kinds)]
            if any(c and text[e] for e, c in enumerate(chosen)):
                chosen = self._down(chosen)
                return [n or not c for n, c in zip(noise, chosen)]
        return noise

    def importance_rows(self) -> Iterator[tuple[int, int, int, int]]:
        """(page, node, style, content) for every node with text that its names do not rule out.

        The first is a digest of all such text, so that copies of a page can count once.
        """
        content = [0] * len(self.parents)
        for element, piece, _ in self.pieces:
            if element >= 0 and not self.noise[element] and (piece := " ".join(piece.split())):
                content[element] += xxhash.xxh3_64_intdigest(DIGITS.sub("0", piece))
        content = self._up(content)
        for element in range(1, len(content)):
            if self.groups[element] and content[element]:
                yield tuple(x & (1 << 63) - 1 for x in (content[0], self.nodes[element], self.styles[element], content[element]))

    def text(self, removed: set[int]) -> str:
        """Blocks of the main text, without the branches of the site's tree that are ``removed``.

        Elements marked as the article, and those around them, stay.
        """
        noise = self.noise
        if removed:
            gone = self._down([group and node in removed and not kept for group, node, kept in zip(self.groups, self.nodes, self.around)])
            noise = [a or b for a, b in zip(noise, gone)]
        blocks, block = [], []
        for element, piece, _ in [*self.pieces, (-1, "", False)]:
            if element >= 0:
                if not noise[element]:
                    block.append(piece)
            elif block:
                if words := "".join(block).split():
                    blocks.append(" ".join(words))
                block = []
        return "\n\n".join(blocks)


def _entropy(sums: Column, total: Column) -> Column:
    """Entropy, 0 to 1, of parts of a total, from the sum of each part times its logarithm."""
    return 1 - sums / (total * F.log(total))


def repeated_branches(pages: DataFrame) -> DataFrame:
    """(host, removed): nodes of each host's tree with little importance, from (host, html).

    Counts are combined before every shuffle, so a host with a third of all pages burdens no task.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(host, *row) for host, html in zip(batch["host"], batch["html"]) for row in Page(html).importance_rows()]
            yield pd.DataFrame(rows, columns=["host", "page", "node", "style", "content"])

    n_log_n = lambda n: F.sum(F.col(n) * F.log(n))
    contents = pages.mapInPandas(measure, ROWS).distinct().groupBy("host", "node", "style", "content").agg(F.count("*").alias("n"))
    styles = contents.groupBy("host", "node", "style").agg(n_log_n("n").alias("of_content"), F.sum("n").alias("n"))
    nodes = styles.groupBy("host", "node").agg(
        F.sum("of_content").alias("of_content"), n_log_n("n").alias("of_style"), F.sum("n").alias("pages"), F.count("*").alias("styles"))
    content = F.pow(F.lit(CONTENT_WEIGHT), F.col("styles"))
    importance = (1 - content) * _entropy(F.col("of_style"), F.col("pages")) + content * _entropy(F.col("of_content"), F.col("pages"))
    low = nodes.where(F.col("pages") >= LEAST_PAGES).where(importance < LOW_IMPORTANCE)
    return low.groupBy("host").agg(F.collect_list("node").alias("removed"))


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of (page_id, url, html).

    The text has the blocks of the article in page order with an empty line between them, white space
    inside a block as one space, and character references decoded.  It is empty for null pages and
    those without main text.  Pages without a readable address make up one site.  Repeated
    pages each have a row, and count once in the tree of their site.
    """
    host = F.coalesce(F.lower(F.expr("try_parse_url(url, 'HOST')")), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    # As a written table the trees have a known size, by which Spark chooses how to join them.
    path = work_dir(pages.sparkSession, "site-trees")
    repeated_branches(pages.select("host", "html")).write.parquet(path)
    trees = pages.sparkSession.read.parquet(path)

    @pandas_udf("string")
    def main_text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, removed in batches:
            yield pd.Series([Page(h).text(set() if nodes is None else set(np.asarray(nodes).tolist())) for h, nodes in zip(html, removed)], dtype=object)

    return pages.join(trees, "host", "left").select("page_id", "url", main_text("html", "removed").alias("text"))
