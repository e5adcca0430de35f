"""The main text of web pages, by a graphical model over the tree of page elements.

Each block element is main text or not. The model has a potential for what an element looks like
(its tag, its names and those of the elements around it, how much of it is links, how long it is) and one
for how an element's state follows from its parent's. They are fitted together to labelled pages, so that looks that
come together, or many like elements in a list, don't count as evidence many times over. Sum-product messages,
first up and then down the tree, give the probability of every element given the whole page.

The text of elements that are probably main text is returned in page order, a line for each block,
with white space inside a block turned into single spaces. Scripts, styles and markup never are
text. A null or empty page, or one without main text, gives an empty text; nothing is cut off.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.llm.page_examples import labelled_pages

SILENT = {"script", "style", "template", "noscript", "head", "title", "svg", "iframe", "object"}
#: Elements that can stand in a head; any other one ends it, also without an end tag, and so does text.
IN_HEAD = {"base", "basefont", "bgsound", "head", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stand within a line of text; all others are blocks.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: What an element looks like by its tag.
TAGS = {
    "text": "p blockquote pre dd figcaption",
    "heading": "h1 h2 h3 h4 h5 h6 dt caption",
    "list": "ul ol dl li menu",
    "table": "table tbody thead tfoot tr td th",
    "article": "article",
    "main": "main",
    "navigation": "nav",
    "header": "header",
    "footer": "footer",
    "aside": "aside",
    "form": "form fieldset legend label button select option textarea output datalist dialog",
}
GROUP = {tag: group for group, tags in TAGS.items() for tag in tags.split()}
#: Parts of class, id and role names that tell what an element is for.
NAMES = {
    "main": ("article", "content", "post", "entry", "story", "main", "body"),
    "menu": ("nav", "menu", "breadcrumb", "pagination", "sidebar", "header", "footer", "contentinfo", "copyright", "logo", "search", "widget"),
    "comment": ("comment", "disqus", "reply", "replies"),
    "advert": ("advert", "adbox", "adslot", "adunit", "adsense", "promo", "sponsor", "banner", "related", "share", "social", "subscribe", "newsletter"),
    "notice": ("cookie", "consent", "notice", "alert", "popup", "modal", "gdpr"),
}
#: Names that count only as a whole word.
WORDS = {"ad": "advert", "ads": "advert"}
#: Looks that say little about the elements within.
COMMON = {"tag other", "tag text", "tag heading", "tag list", "tag table"}
#: A tag that the page's end cuts off.
UNFINISHED = re.compile(r"<[A-Za-z/!?][^<>]*\Z")
CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
KEEPS_OPEN = {"ul", "ol", "dl", "table", "menu", "select"}


@dataclass
class Node:
    tag: str
    parent: int
    names: frozenset[str] = frozenset()
    label: bool = False
    chars: int = 0
    linked: int = 0
    looks: list[str] = field(default_factory=list)
    within: frozenset[str] = frozenset()


class Tree(HTMLParser):
    """The block elements of a page, parents first, and its pieces of text with the block each lies in."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.nodes, self.texts = [Node("html", -1)], []
        self.open, self.silent, self.links = [0], [], 0
        self.feed(UNFINISHED.sub("", page))
        self.close()
        for node in reversed(self.nodes[1:]):
            self.nodes[node.parent].chars += node.chars
            self.nodes[node.parent].linked += node.linked
        for node in self.nodes:
            share = 0 if 4 * node.linked < node.chars else 1 if 4 * node.linked < 3 * node.chars else 2
            size = 0 if node.chars < 60 else 1
            group = GROUP.get(node.tag, "other")
            node.looks = [f"tag {group}", *(f"named {n}" for n in node.names), f"links {share}", f"size {size}", f"links {share} size {size}"]
            if node.parent >= 0:
                above = self.nodes[node.parent]
                node.within = above.within | {look for look in above.looks if look.startswith(("tag", "named"))} - COMMON
            node.looks += [f"within {look}" for look in sorted(node.within)]
            if node.parent >= 0 and not node.names and not node.within and f"tag {group}" in COMMON:
                node.looks.append(f"plain, links {share} size {size}")

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self._end_head()
        if tag in SILENT:
            self.silent.append(tag)
        if tag == "a":
            self.links = 1
        if self.silent or tag in INLINE or tag in VOID or tag in ("html", "body"):
            if tag == "br":
                self.texts.append((self.open[-1], " "))
            elif tag == "body" and not self.silent:
                self.nodes[0].label = "main" in dict(attrs)
            elif tag == "hr" and not self.silent:
                self.texts.append((-1, ""))
            return
        self._end_open(tag)
        attrs = dict(attrs)
        said = " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).lower()
        names = {kind for kind, parts in NAMES.items() if said and any(p in said for p in parts)}
        names |= {WORDS[w] for w in said.replace("-", " ").replace("_", " ").split() if w in WORDS}
        parent = self.open[-1]
        label = "other" not in attrs and ("main" in attrs or self.nodes[parent].label)
        self.nodes.append(Node(tag, parent, frozenset(names), label))
        self.open.append(len(self.nodes) - 1)

    def _end_head(self) -> None:
        while self.silent and self.silent[-1] == "head":
            self.silent.pop()

    def _end_open(self, tag: str) -> None:
        """Close what the start of a block ends without an end tag: a paragraph, or a list's or table's last part."""
        if self.nodes[self.open[-1]].tag == "p":
            self.open.pop()
        for depth in range(len(self.open) - 1, 0, -1):
            held = self.nodes[self.open[depth]].tag
            if held in CLOSES_ITSELF.get(tag, ()):
                del self.open[depth:]
            elif held in KEEPS_OPEN or tag not in CLOSES_ITSELF:
                break

    def handle_endtag(self, tag):
        if tag in self.silent:
            del self.silent[self.silent.index(tag) :]
        elif tag == "a":
            self.links = 0
        elif not self.silent and tag not in INLINE:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.nodes[self.open[depth]].tag == tag:
                    del self.open[depth:]
                    break

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        if not self.silent:
            at = self.open[-1]
            self.texts.append((at, data))
            size = len(data.strip())
            self.nodes[at].chars += size
            self.nodes[at].linked += size * self.links


@dataclass(frozen=True)
class Model:
    looks: dict[str, tuple[float, float]]  # likelihood of a look of other and of main elements
    follows: tuple[tuple[float, float], tuple[float, float]]  # by the parent's state
    first: tuple[float, float]


def fit(pages: list[str], rounds: int = 150, rate: float = 0.3, decay: float = 0.02) -> Model:
    """The potentials under which the labels of ``pages``, marked as in ``page_examples``, are likeliest.

    Each round compares how often looks and pairs of states occur among the labels with how often the model
    expects them, and moves their weights by the difference.
    """
    trees, weights, moved = list(map(Tree, pages)), Counter(), Counter()
    for _ in range(rounds):
        model, change = _potentials(weights), Counter({key: -decay * w for key, w in weights.items()})
        for tree in trees:
            main, agree = marginals(tree, model)
            for node, p, same in zip(tree.nodes, main, agree, strict=True):
                for look in node.looks:
                    change[look] += node.label - p
                if node.parent >= 0:
                    above = tree.nodes[node.parent].label
                    for state in (False, True):
                        change[state] += (above == node.label == state) - same[state]
        for key, step in change.items():
            moved[key] += step**2
            weights[key] += rate * step / math.sqrt(moved[key] + 1e-9)
    return _potentials(weights)


def _potentials(weights: Counter) -> Model:
    looks = {look: (1.0, math.exp(w)) for look, w in weights.items() if isinstance(look, str)}
    return Model(looks, ((math.exp(weights[False]), 1.0), (1.0, math.exp(weights[True]))), (0.5, 0.5))


@functools.cache
def default_model() -> Model:
    return fit(labelled_pages())


def marginals(tree: Tree, model: Model) -> tuple[list[float], list[tuple[float, float]]]:
    """For every element the probability to be main text, and those to share the state other or main with its parent."""
    nodes, follows = tree.nodes, model.follows
    up = []
    for node in nodes:
        other = main = 1.0
        for look in node.looks:
            a, b = model.looks.get(look, (1.0, 1.0))
            other, main = other * a, main * b
        up.append([other / (other + main), main / (other + main)])
    sent = [(1.0, 1.0)] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        other, main = up[i]
        message = [f[0] * other + f[1] * main for f in follows]
        sent[i] = tuple(message)
        above = up[nodes[i].parent]
        above[0], above[1] = above[0] * message[0], above[1] * message[1]
        total = above[0] + above[1]
        above[0], above[1] = above[0] / total, above[1] / total
    belief, agree = [(0.0, 0.0)] * len(nodes), [(0.0, 0.0)] * len(nodes)
    for i, node in enumerate(nodes):
        if i:
            # What the parent knows without this element's own message.
            a, b = (belief[node.parent][s] / sent[i][s] for s in (0, 1))
            down = [a * follows[0][s] + b * follows[1][s] for s in (0, 1)]
        else:
            down = model.first
        other, main = up[i][0] * down[0], up[i][1] * down[1]
        belief[i] = other / (other + main), main / (other + main)
        if i:
            agree[i] = a * follows[0][0] * up[i][0] / (other + main), b * follows[1][1] * up[i][1] / (other + main)
    return [main for _, main in belief], agree


def main_text(page: str, model: Model) -> str:
    tree = Tree(page)
    main, _ = marginals(tree, model)
    blocks, held, last = [], [], None
    for at, text in [*tree.texts, (None, "")]:
        if at != last:
            blocks.append(" ".join("".join(held).split()))
            held, last = [], at
        if at is not None and at >= 0 and main[at] >= 0.5:
            held.append(text)
    return "\n".join(filter(None, blocks))


def extract(html: Column, model: Model | None = None) -> Column:
    """The main text of a column of whole pages."""
    model = model or default_model()

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page or "", model) for page in pages], dtype=object)

    return extracted(html)
