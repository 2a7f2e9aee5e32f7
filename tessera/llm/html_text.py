"""Main text of web pages by a graphical model on the tree of elements.

Every element and every block of text is a node that is furniture, main text, or
a frame around main text. Potentials tie each node to its parent and to what it
looks like: its tag, the words of its class and id, and for text whether it is
long or a link. Messages passed up the tree and down again give each node its
exact marginal. All potentials are counted on labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.llm.labelled_pages import PAGES

FURNITURE, MAIN, FRAME = range(3)
SMOOTHING = 0.05
LEAST_MARGINAL = 0.5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_NAMED = re.compile(r"\b(class|id|role|main)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt "
                    "ruby s samp small span strike strong sub sup time tt u var wbr "
                    # Formulas run on within their sentence.
                    "math annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover "
                    "mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext "
                    "mtr munder munderover none semantics".split())
_VOID = frozenset("area base col embed hr input link meta param source track".split())
# What an opening tag closes if it is still open, up to the nearest other element.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}


class Node(NamedTuple):
    parent: int
    looks: tuple[str, ...]
    text: str | None
    label: str | None


def parse(page: str) -> list[Node]:
    """The tree of a page, parents before children; text blocks are leaves."""
    nodes = [Node(0, (), None, None)]
    stack = [("", 0)]
    # How many elements of each name are open.
    opened = Counter()
    words: list[str] = []
    linked = links = at = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            size = len(text)
            looks = (f"text {'long' if size > 80 else 'short'} {'linked' if 2 * linked > size else ''}"
                     f"{'©' if '©' in text else ''}",)
            nodes.append(Node(stack[-1][1], looks, text, None))
        words.clear()
        linked = 0

    def close_element() -> str:
        name, _ = stack.pop()
        opened[name] -= 1
        return name

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            words.append(page[at:token.start()])
            linked += (token.start() - at) * (links > 0)
        at = token.end()
        name = (token[3] or "").lower()
        if name in _INLINE:
            links = max(0, links + (-1 if token[2] else 1)) if name == "a" else links
            if name == "br":
                words.append(" ")
        elif name:
            close_block()
            if token[2]:
                if opened[name]:
                    while close_element() != name:
                        pass
                continue
            if stack[-1][0] == "p":
                close_element()
            while stack[-1][0] in _CLOSES.get(name, ()):
                close_element()
            if name in _VOID:
                continue
            looks, label = [f"tag {name}"], None
            for kind, *value in _NAMED.findall(token[4]):
                if kind.lower() == "main":
                    label = "".join(value)
                else:
                    looks += [f"name {word}" for word in _WORD.findall("".join(value).lower())]
            nodes.append(Node(stack[-1][1], tuple(looks), None, label))
            stack.append((name, len(nodes) - 1))
            opened[name] += 1
    words.append(page[at:])
    close_block()
    return nodes


class PageModel(NamedTuple):
    """Potentials of each state: by look, and by the parent's state."""
    looks: dict[str, tuple[float, float, float]]
    below: list[tuple[float, float, float]]


def fit(pages: list[str] = PAGES) -> PageModel:
    """Count the potentials on labelled pages."""
    looks: dict[str, Counter] = defaultdict(Counter)
    states, below = Counter(), [Counter() for _ in range(3)]
    for page in pages:
        nodes = parse(page)
        state = [FURNITURE] * len(nodes)
        for i, node in enumerate(nodes[1:], 1):
            inherited = MAIN if state[node.parent] == MAIN else FURNITURE
            state[i] = {"1": MAIN, "0": FURNITURE}.get(node.label or "", inherited)
        for i in range(len(nodes) - 1, 0, -1):
            if state[i] != FURNITURE and state[nodes[i].parent] == FURNITURE and nodes[nodes[i].parent].label != "0":
                state[nodes[i].parent] = FRAME
        for node, own in zip(nodes[1:], state[1:]):
            states[own] += 1
            below[state[node.parent]][own] += 1
            for look in node.looks:
                looks[look][own] += 1
    share = {look: [(seen[s] + SMOOTHING) / (states[s] + 1) for s in range(3)] for look, seen in looks.items()}
    return PageModel({look: tuple(x / max(values) for x in values) for look, values in share.items()},
                     [tuple((row[s] + SMOOTHING) / (row.total() + 3 * SMOOTHING) for s in range(3)) for row in below])


def marginals(model: PageModel, nodes: list[Node]) -> list[float]:
    """The probability of each node to be main text, by sum-product messages."""
    below = model.below
    up = []
    for node in nodes:
        a = b = c = 1.0
        for look in node.looks:
            seen = model.looks.get(look)
            if seen:
                a, b, c = a * seen[0], b * seen[1], c * seen[2]
        top = max(a, b, c, 1e-300)
        up.append([a / top, b / top, c / top if node.text is None else 0.0])
    sent: list[tuple[float, float, float]] = [(1.0, 1.0, 1.0)] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        a, b, c = up[i]
        x, y, z = (row[0] * a + row[1] * b + row[2] * c + 1e-12 for row in below)
        top = max(x, y, z)
        sent[i] = x / top, y / top, z / top
        parent = up[nodes[i].parent]
        parent[0], parent[1], parent[2] = parent[0] * sent[i][0], parent[1] * sent[i][1], parent[2] * sent[i][2]
        top = max(parent)
        if top < 1e-100:
            parent[:] = [value / max(top, 1e-300) for value in parent]
    # The root is a frame, or furniture throughout; from here on ``up`` becomes the full belief.
    up[0][MAIN] = 0.0
    for i in range(1, len(nodes)):
        belief, message = up[nodes[i].parent], sent[i]
        out = [belief[s] / max(message[s], 1e-12) for s in range(3)]
        own = [up[i][s] * (out[0] * below[0][s] + out[1] * below[1][s] + out[2] * below[2][s]) for s in range(3)]
        total = sum(own) or 1.0
        up[i] = [value / total for value in own]
    return [belief[MAIN] for belief in up]


def main_text(model: PageModel, page: str) -> str:
    nodes = parse(page)
    return "\n".join(node.text for node, p in zip(nodes, marginals(model, nodes)) if node.text and p >= LEAST_MARGINAL)


def extract(model: PageModel, page: Column) -> Column:
    """The main text of a page: its blocks in page order, one to a line, white
    space within a block made one space. Null pages and pages without main text
    give an empty text."""
    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(model, p.as_py() or "") for p in pages), pa.string())

    return texts.asNondeterministic()(page)
