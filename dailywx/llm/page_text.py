"""The main text of web pages, by a tree-structured probability model of their blocks."""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, tags and declarations; one that doesn't end takes the rest of the page, so that no text is read twice.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
SPACE = re.compile(r"\s+")
#: Elements whose content is not markup, or never shown.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
#: Elements inside a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag of the first kind ends an open element of the second kind beside it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that a misplaced end tag or a new block inside can't leave.
SCOPES = {"table", "td", "th", "ul", "ol", "dl", "article", "section", "body", "div", "main", "aside", "nav", "header", "footer", "form"}


class Node:
    """A block element: its parent's number, features, own text and how much of that is in links."""

    __slots__ = ("tag", "parent", "features", "parts", "linked")

    def __init__(self, tag: str, parent: int, attributes: str = ""):
        self.tag, self.parent, self.parts, self.linked = tag, parent, [], 0
        names = {w for _, v in ATTRIBUTE.findall(attributes) for w in re.findall(r"[a-z]+", v.lower())} if attributes else ()
        self.features = [f"tag {tag}", *(f"name {w}" for w in names)]


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The tree of block elements, parents first, and the page's text blocks in order as (node, text).

    A block's text ends where another block begins or ends.  White space in it is one space; character references are
    decoded.  Scripts, styles, comments and the head's title are left out.  Markup may be broken or cut short.
    """
    nodes, open_, blocks, run = [Node("page", -1)], [0], [], []
    at, links, tags_open = 0, 0, Counter()

    def flush() -> None:
        text = SPACE.sub(" ", html.unescape("".join(run))).strip()
        if text:
            blocks.append((open_[-1], text))
            nodes[open_[-1]].parts.append(len(text))
        run.clear()

    def close(tags: set[str], within: set[str]) -> None:
        if not any(tags_open[t] for t in tags):
            return
        for i in range(len(open_) - 1, 0, -1):
            if nodes[open_[i]].tag in tags:
                tags_open.subtract(nodes[n].tag for n in open_[i:])
                del open_[i:]
                return
            if nodes[open_[i]].tag in within:
                return

    while at < len(page):
        found = TOKEN.search(page, at)
        text = page[at:found.start() if found else len(page)]
        if text:
            run.append(text)
            nodes[open_[-1]].linked += len(text) * (links > 0)
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in RAW:
            if not found[1] and not found[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in INLINE:
            links = max(0, links + (-1 if found[1] else 1)) if tag == "a" else links
            if tag == "br":
                run.append(" ")
            continue
        flush()
        links = 0
        if found[1]:
            close({tag}, SCOPES - {tag} if tag not in SCOPES else set())
        elif tag not in VOID:
            close({"p"}, SCOPES)
            close(ENDS.get(tag, set()), SCOPES - {"td", "th"})
            tags_open[tag] += 1
            nodes.append(Node(tag, open_[-1], found[3]))
            open_.append(len(nodes) - 1)
    flush()
    for node in nodes:
        if n := sum(node.parts):
            node.features += [f"size {min(int(math.log2(n)), 8)}", f"links {min(4, 5 * node.linked // n)}"]
    return nodes, blocks


def _scaled(a: float, b: float) -> list[float]:
    """Both as shares of their sum, and never quite 0."""
    total = (a + b) or 1.0
    return [max(a / total, 1e-200), max(b / total, 1e-200)]


class PageModel:
    """Every block element is main text or not, which depends on its parent's state and shows in its features.

    Each link of the tree has a potential: how likely a child has a state and its features, given the parent's state, from
    counts over labelled pages.  Messages go up from the leaves and down again, which gives each element's exact
    probability in the tree.
    """

    def __init__(self, pages: list[tuple[str, str]]):
        pairs = [[1.0, 1.0], [1.0, 1.0]]  # by the parent's state, then the child's
        seen: dict[str, list[list[float]]] = defaultdict(lambda: [[0.0, 0.0], [0.0, 0.0]])
        for page, text in pages:
            nodes, blocks = parse(page)
            left, inside, shown = Counter(text.split("\n")), [0] * len(nodes), [0] * len(nodes)
            for node, block in blocks:
                good = left[block] > 0
                left[block] -= good
                while node >= 0:
                    shown[node] += len(block)
                    inside[node] += good * len(block)
                    node = nodes[node].parent
            truth = [int(i > 0 and 2 * a > b and nodes[i].tag not in ("html", "body")) for i, (a, b) in enumerate(zip(inside, shown))]
            for i, node in enumerate(nodes):
                if i and shown[i]:
                    pairs[truth[node.parent]][truth[i]] += 1
                    for feature in node.features:
                        seen[feature][truth[node.parent]][truth[i]] += 1
        total = sum(map(sum, pairs))
        self.link = [[math.log(n / sum(own)) for n in own] for own in pairs]
        # A feature that a kind of link wasn't seen with is as likely there as anywhere.
        self.features = {
            f: [[math.log((c[p][s] + 2 * sum(map(sum, c)) / total) / (pairs[p][s] + 2)) for s in (0, 1)] for p in (0, 1)]
            for f, c in seen.items()
        }

    def _potential(self, node: Node) -> list[list[float]]:
        known = [self.features[f] for f in node.features if f in self.features]
        logs = [[self.link[p][s] + sum(k[p][s] for k in known) for s in (0, 1)] for p in (0, 1)]
        most = max(map(max, logs))
        return [[math.exp(max(x - most, -300)) for x in own] for own in logs]

    def chances(self, nodes: list[Node]) -> list[float]:
        """The probability of each element to be main text; the page as a whole is not."""
        potentials = [self._potential(n) for n in nodes]
        below, up = [[1.0, 1.0] for _ in nodes], [[1.0, 1.0] for _ in nodes]
        for i in range(len(nodes) - 1, 0, -1):  # children come after their parent
            (a, b), t = below[i], potentials[i]
            up[i] = _scaled(t[0][0] * a + t[0][1] * b, t[1][0] * a + t[1][1] * b)
            above = below[nodes[i].parent]
            above[:] = _scaled(above[0] * up[i][0], above[1] * up[i][1])
        whole = [[1.0, 0.0]]
        for i in range(1, len(nodes)):
            above, t = whole[nodes[i].parent], potentials[i]
            rest = [above[s] / up[i][s] for s in (0, 1)]
            whole.append(_scaled(*(below[i][s] * (rest[0] * t[0][s] + rest[1] * t[1][s]) for s in (0, 1))))
        return [x[1] for x in whole]

    def text(self, page: str) -> str:
        """The page's main text, an empty line between its blocks."""
        nodes, blocks = parse(page)
        chances = self.chances(nodes)
        return "\n\n".join(text for node, text in blocks if chances[node] > 0.5)


def extract_text(
    pages: DataFrame, labelled: DataFrame, most_labelled: int = 2000,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """(page_id, url, text, n_chars) for every row: the main text of the whole page, empty if there is none.

    An empty line stands between blocks.  ``labelled`` has pages (html) with their main text (text), a line for each
    block; up to ``most_labelled`` of them train the model.  A null page is an empty one.
    """
    rows = labelled.select("html", "text").dropna().limit(most_labelled).collect()
    model = pages.sparkSession.sparkContext.broadcast(PageModel([(r["html"], r["text"]) for r in rows]))

    @F.pandas_udf("string")
    def main_text(column: pd.Series) -> pd.Series:
        return column.map(model.value.text)

    found = pages.select(
        pages[id_col].alias("page_id"), pages[url_col].alias("url"), main_text(F.coalesce(pages[html_col], F.lit(""))).alias("text")
    )
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
