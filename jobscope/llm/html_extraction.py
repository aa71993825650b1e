"""Main text of web pages by a graphical model over the page's tree.

Every element and every text of a page is a node that either belongs to the main content
or not.  Potentials join each node to its parent and to its own traits: its tag, the
words in its class, id and role, its length, how much of it is link text, and whether it
stands beside the page's article.  Messages pass once from the leaves to the root and once back (sum-product), which gives each
text's exact probability of being content.

The potentials are counted from labelled pages, where the attribute ``data-content``
says ``yes`` or ``no`` for an element and all below it.  ``labelled_pages`` has a set.

Results for odd rows: a null or empty page, and one without content, gives an empty text;
tags left open close with their parent, and end tags without a start are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template head title svg iframe object".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
#: Elements that a start tag closes if one is open, and elements that such a search stops at.
CLOSED_BY = {
    **{b: ("p",) for b in BLOCKS},
    "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "option": ("option",),
    "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p"),
}
SCOPES = frozenset("html body table ul ol dl article section main div td th aside nav footer header form".split())


@dataclass
class Node:
    tag: str
    parent: int
    text: str = ""
    names: tuple[str, ...] = ()
    label: str | None = None
    children: list[int] = field(default_factory=list)


class Tree(HTMLParser):
    """A page's nodes, each after its parent; text nodes have the tag ``#text``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("#root", 0)]
        self.open = [0]
        #: For each tag, how deep its open elements lie, the innermost last.
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.feed(html)
        self.close()

    def add(self, node: Node) -> int:
        self.nodes[node.parent].children.append(len(self.nodes))
        self.nodes.append(node)
        return len(self.nodes) - 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for closed in CLOSED_BY.get(tag, ()):
            self.shut(closed, SCOPES - {closed})
        values = dict(attrs)
        named = " ".join(values.get(k) or "" for k in ("class", "id", "role"))
        names = tuple(dict.fromkeys(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower())))
        label = values.get("data-content") or self.nodes[self.open[-1]].label
        at = self.add(Node(tag, self.open[-1], names=names, label=label))
        if tag not in VOID:
            self.depths[tag].append(len(self.open))
            self.open.append(at)

    def handle_endtag(self, tag: str) -> None:
        self.shut(tag, frozenset())

    def shut(self, tag: str, stops: frozenset[str]) -> None:
        """Closes the innermost open element of the tag and all inside it, unless a stop lies between."""
        if not self.depths[tag]:
            return
        depth = self.depths[tag][-1]
        if any(self.depths[s] and self.depths[s][-1] > depth for s in stops):
            return
        while len(self.open) > depth:
            self.depths[self.nodes[self.open.pop()].tag].pop()

    def handle_data(self, data: str) -> None:
        self.add(Node("#text", self.open[-1], text=data, label=self.nodes[self.open[-1]].label))


def traits(nodes: list[Node]) -> list[list[str]]:
    """What the model sees of each node, as words."""
    chars, linked = [0] * len(nodes), [0] * len(nodes)
    tags = {n.tag for n in nodes}
    frame = next((t for t in ("article", "main") if t in tags), None)
    beside = [frame is not None] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        beside[i] = beside[node.parent] and node.tag != frame
    found: list[list[str]] = [[] for _ in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        node = nodes[i]
        if node.tag == "#text":
            chars[i] = len(node.text.strip())
        if node.tag == "a":
            linked[i] = chars[i]
        if node.tag not in HIDDEN:
            chars[node.parent] += chars[i]
            linked[node.parent] += linked[i]
        found[i] = [f"tag {node.tag}", *(f"name {n}" for n in node.names)]
        if beside[i]:
            found[i].append("beside")
        if node.tag in BLOCKS:
            found[i].append(f"chars {min(5, int(math.log(1 + chars[i], 5)))}")
            found[i].append(f"links {math.ceil(3 * linked[i] / chars[i]) if chars[i] else 0}")
    return found


@dataclass
class Model:
    """Log-potentials: by trait, the weight of being content over not; and of child given parent."""

    weight: dict[str, float]
    step: list[list[float]]


def train(pages: Iterable[str]) -> Model:
    """Counts the potentials from pages labelled with ``data-content``."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    steps, total = [[1.0, 1.0], [1.0, 1.0]], [0, 0]
    for page in pages:
        nodes = Tree(page).nodes
        states = [int(n.label == "yes") for n in nodes]
        for i, own in enumerate(traits(nodes)):
            if i:
                seen[states[i]].update(own)
                total[states[i]] += 1
                steps[states[nodes[i].parent]][states[i]] += 1
    smooth = 0.5
    weight = {
        t: math.log((seen[1][t] + smooth) / (total[1] + 1)) - math.log((seen[0][t] + smooth) / (total[0] + 1))
        for t in seen[0] | seen[1]
    }
    return Model(weight, [[n / sum(row) for n in row] for row in steps])


def marginals(nodes: list[Node], model: Model) -> list[float]:
    """Each node's probability of being content, by messages up and down the tree."""
    (p00, p01), (p10, p11) = model.step
    up = [min(30.0, max(-30.0, sum(model.weight.get(t, 0.0) for t in own))) for own in traits(nodes)]
    sent = [0.0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):  # log-odds that a child sends to its parent
        odds = math.exp(min(up[i], 300.0))
        sent[i] = math.log((p10 + p11 * odds) / (p00 + p01 * odds))
        up[nodes[i].parent] += sent[i]
    belief = [0.0] * len(nodes)
    belief[0] = -30.0  # the page as a whole is not content
    for i in range(1, len(nodes)):
        above = math.exp(max(-300.0, min(belief[nodes[i].parent] - sent[i], 300.0)))
        belief[i] = up[i] + math.log((p01 + p11 * above) / (p00 + p10 * above))
    return [1 / (1 + math.exp(-max(-300.0, min(b, 300.0)))) for b in belief]


def main_text(html: str | None, model: Model) -> str:
    """The content's blocks in page order, one on each line."""
    if not html:
        return ""
    nodes = Tree(html).nodes
    content = marginals(nodes, model)
    blocks: list[list[str]] = [[]]
    hidden = [False] * len(nodes)
    block = [0] * len(nodes)
    last = 0
    for i, node in enumerate(nodes[1:], 1):
        hidden[i] = hidden[node.parent] or node.tag in HIDDEN
        block[i] = i if node.tag in BLOCKS else block[node.parent]
        if block[i] != last:
            blocks.append([])
            last = block[i]
        if node.tag == "br":
            blocks[-1].append(" ")
        elif node.tag == "#text" and not hidden[i] and content[i] > 0.5:
            blocks[-1].append(node.text)
    lines = (" ".join("".join(parts).split()) for parts in blocks)
    return "\n".join(line for line in lines if line)


def extract(html: Column | str, model: Model) -> Column:
    """A page's main text."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(h, model) for h in batch], dtype=object)

    return text(html)
