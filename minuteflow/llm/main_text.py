"""Main text of web pages from a tree-structured graphical model over the page's elements.

Every element is a hidden variable: main text or not.  Its own evidence (tag, words of class and id,
length, sentences, share of links, prose beside it) gives a potential, and every parent-child pair has
a potential that lets neighbours agree.  Pages whose tags and class names tell nothing are judged by
the rest.  Messages passed up and then down the tree give each element's exact marginal.
The weights are trained by gradient ascent on labelled pages, where the same messages give the
expected counts.  A text block is main text when its element's marginal exceeds one half.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from minuteflow.config import ship_package
from minuteflow.llm.page_examples import MARK, example_pages

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
COMMENT = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>", re.S)
LOOSE_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*+)([^>]*+)>")
SENTENCE_END = re.compile(r"""[.!?\u2026\u061f](?=["'\u201d\u2019)\]]*(?:\s|$))|[\u0964\u3002\uff01\uff1f]""")
RIGHTS = re.compile("\u00a9|&copy;|&#169;|all rights reserved", re.I)
HIDING_STYLE = re.compile(r"""(?<![^\s"'])style\s*=\s*(?:"[^"]*|'[^']*|[^\s"'>]*)(?:display\s*:\s*none|visibility\s*:\s*hidden)""", re.I)
QUOTED = re.compile(""""[^"]*"|'[^']*'""")
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("script style noscript template textarea title iframe svg select".split())
INLINE = frozenset(("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
                    "sub sup time tt u var br wbr img").split())
# Opening one of these ends an open element of the listed kinds.
ENDS = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
        "option": {"option"}}
SCOPES = frozenset("ul ol table div article section main aside body blockquote dl td".split())
PARTS = frozenset("li dt dd tr td th tbody thead".split())
BROKEN = 20  # tags with unclosed quotes after which a page's quotes no longer count


@dataclass
class Element:
    """One block element: its place in the tree and how much text stands directly inside it."""
    tag: str
    attributes: str
    parent: int
    chars: int = 0
    linked: int = 0
    sentences: int = 0
    rights: bool = False
    hidden: bool = False

    @property
    def prose(self) -> bool:
        """Whether sentences of some length stand directly inside it, mostly outside links."""
        return self.sentences > 0 and self.chars >= 40 and self.linked * 2 <= self.chars


def hides(attributes: str) -> bool:
    """Whether an element's attributes keep it off the page."""
    low = attributes.lower()
    if "hidden" not in low and "none" not in low:
        return False
    return bool(HIDING_STYLE.search(low)) or "hidden" in re.split(r"[\s=/]+", QUOTED.sub(" ", low))


class OpenTags:
    """The open elements, innermost last, with the places of every tag, so that no search walks through them."""

    def __init__(self) -> None:
        self.nodes: list[int] = [0]
        self.tags: list[str] = ["html"]
        self.places: dict[str, list[int]] = {}

    def push(self, node: int, tag: str) -> None:
        self.places.setdefault(tag, []).append(len(self.nodes))
        self.nodes.append(node)
        self.tags.append(tag)

    def close(self, place: int) -> None:
        """End the element at `place` and all inside it; the page itself, at 0, never ends."""
        while place and len(self.nodes) > place:
            self.nodes.pop()
            self.places[self.tags.pop()].pop()

    def last(self, tags) -> int:
        """Place of the innermost open element of these tags, or 0."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Block elements in page order, parents first, and the text blocks as (element, raw text).

    Inline elements belong to the text of their block.  Missing end tags are supplied: a block
    element ends an open paragraph, and list items and table cells end their like.  Text that the
    page hides, by the attribute `hidden` or in its style, is left out.  The time grows with the
    length of the page, however broken its markup is.
    """
    nodes, texts = [Element("html", "", -1)], []
    opened, parts, at = OpenTags(), [], 0
    linked, veil, depth = False, "", 0  # veil: the hidden inline element that text is in, open `depth` times
    last_end, unclosed = page.rfind(">"), 0

    def flush() -> None:
        nonlocal parts
        text = "".join(parts)
        parts = []
        if text and not text.isspace():
            node = nodes[opened.nodes[-1]]
            node.sentences += len(SENTENCE_END.findall(text))
            node.rights |= bool(RIGHTS.search(text))
            texts.append((opened.nodes[-1], text))

    def add(text: str) -> None:
        node = nodes[opened.nodes[-1]]
        if veil or node.hidden:
            return
        parts.append(text)
        node.chars += len(text)
        if linked:
            node.linked += len(text)

    while at < len(page):
        lt = page.find("<", at)
        if lt > last_end and not page.startswith("<!--", lt):
            lt = -1
        if lt != at:
            add(page[at:lt] if lt > 0 else page[at:])
        if lt < 0:
            break
        m = TAG.match(page, lt) if unclosed < BROKEN else None
        if not m:
            m = LOOSE_TAG.match(page, lt) or COMMENT.match(page, lt)
            unclosed += bool(m)
        if not m:
            add("<")
            at = lt + 1
            continue
        at = m.end()
        if not m.lastindex:  # a comment or a declaration
            continue
        tag, closing = m[2].lower(), bool(m[1])
        if tag in UNREAD:
            if not closing and not m[3].endswith("/"):
                end = re.compile(f"</{re.escape(tag)}(?![a-z0-9])", re.I).search(page, at)
                at = page.find(">", end.end()) + 1 if end else 0
                at = at or len(page)
            continue
        if tag in INLINE:
            if tag == veil:
                depth += -1 if closing else 1
                veil = veil if depth else ""
            elif not veil and not closing and tag not in VOID and hides(m[3]):
                veil, depth = tag, 1
            if tag == "a":
                linked = not closing
            elif tag == "br":
                parts.append(" ")
            continue
        flush()
        linked, veil = False, ""
        if tag in VOID:
            continue
        if closing:
            opened.close(opened.last([tag]))
            continue
        if opened.tags[-1] in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
            opened.close(len(opened.nodes) - 1)
        if tag in ENDS:
            alike = opened.last(ENDS[tag])
            if alike >= opened.last(SCOPES - ENDS[tag]):
                opened.close(alike)
        parent = opened.nodes[-1]
        nodes.append(Element(tag, m[3], parent, hidden=nodes[parent].hidden or hides(m[3])))
        opened.push(len(nodes) - 1, tag)
    flush()
    return nodes, texts


def evidence(nodes: list[Element]) -> list[list[str]]:
    """Names of every element's features."""
    beside, above = [0] * len(nodes), [False] * len(nodes)
    for n in nodes[1:]:
        beside[n.parent] += n.prose
    out = []
    for i, node in enumerate(nodes):
        found = ["bias", "tag=" + node.tag, "in=" + nodes[node.parent].tag]
        if node.attributes:
            for groups in NAMES.findall(node.attributes):
                found += ["name=" + w for w in re.split(r"[^a-z]+", "".join(groups).lower()) if w]
        if node.chars:
            found.append(f"size={min(2, int(math.log10(node.chars)))}")
            found.append(f"sentences={min(2, node.sentences)}")
            if node.linked * 2 > node.chars:
                found.append("links")
            if node.rights:
                found.append("rights")
        if i:
            # Prose among the other children of the parent; the parts of a list or table stand where it stands.
            others = beside[node.parent] - node.prose
            above[i] = others > 0 or (node.tag in PARTS and above[node.parent])
            found.append(f"beside={min(2, others)}" if node.tag not in PARTS else f"amid={above[i]}")
            if node.tag in PARTS and node.linked * 2 > node.chars:
                found.append(f"links amid={above[i]}")
        out.append(found)
    return out


Model = tuple[dict[str, float], tuple[float, float]]


def marginals(nodes: list[Element], model: Model, own: list[float] | None = None) -> tuple[list[float], list[tuple[float, float]]]:
    """Probability of main text for every element, and of (both, neither) for every element with its parent.

    Sum-product on the tree, as odds of main text: leaves to root, then root to leaves.
    """
    weights, (both, neither) = model
    pair_both, pair_neither = math.exp(both), math.exp(neither)
    own = own or [sum(weights.get(f, 0.0) for f in found) for found in evidence(nodes)]
    n = len(nodes)
    odds, message = [math.exp(max(-30.0, min(30.0, x))) for x in own], [1.0] * n
    limit = lambda x: max(1e-30, min(1e30, x))
    for i in range(n - 1, 0, -1):
        message[i] = (odds[i] * pair_both + 1) / (odds[i] + pair_neither)
        odds[nodes[i].parent] = limit(odds[nodes[i].parent] * message[i])
    full, joint = odds[:], [(0.0, 0.0)] * n
    for i in range(1, n):
        above = limit(full[nodes[i].parent] / message[i])
        yes_yes, yes_no, no_yes, no_no = above * odds[i] * pair_both, above, odds[i], pair_neither
        total = yes_yes + yes_no + no_yes + no_no
        joint[i] = (yes_yes / total, no_no / total)
        full[i] = limit((yes_yes + no_yes) / (yes_no + no_no))
    return [x / (1 + x) for x in full], joint


def train(pages: list[str], steps: int = 60, rate: float = 1.0, decay: float = 1e-3) -> Model:
    """Weights from pages whose main elements carry the attribute `data-main`.

    An element without text of its own counts as main when any element below it does.  Each step
    moves the weights by the observed minus the expected counts, scaled by AdaGrad.  What only one
    page has, such as a generated class name, tells nothing about others and gets no weight.
    """
    examples = []
    for page in pages:
        nodes, _ = parse(page)
        main = [MARK in n.attributes for n in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            main[nodes[i].parent] |= main[i]
        examples.append((nodes, evidence(nodes), main))
    pages_with = Counter(f for _, features, _ in examples for f in set(chain.from_iterable(features)))
    examples = [(nodes, [[f for f in fs if pages_with[f] > 1] for fs in features], main) for nodes, features, main in examples]
    weights: dict[str, float] = {"both": 0.5, "neither": 0.5}
    seen: dict[str, float] = {}
    for _ in range(steps):
        slope: dict[str, float] = {k: -decay * len(examples) * w for k, w in weights.items()}
        for nodes, features, main in examples:
            model = (weights, (weights["both"], weights["neither"]))
            p, joint = marginals(nodes, model, [sum(weights.get(f, 0.0) for f in fs) for fs in features])
            for i, fs in enumerate(features):
                for f in fs:
                    slope[f] = slope.get(f, 0.0) + main[i] - p[i]
                if i:
                    up = main[nodes[i].parent]
                    slope["both"] += (main[i] and up) - joint[i][0]
                    slope["neither"] += (not main[i] and not up) - joint[i][1]
        for f, g in slope.items():
            seen[f] = seen.get(f, 0.0) + g * g
            weights[f] = weights.get(f, 0.0) + rate * g / (1e-6 + math.sqrt(seen[f]))
    pair = (weights.pop("both"), weights.pop("neither"))
    return weights, pair


def main_text(page: str | None, model: Model) -> str:
    """The page's main text blocks, joined by an empty line; empty for null, empty and text-free pages.

    Character references are decoded, and white space inside a block becomes single spaces.
    """
    if not page:
        return ""
    nodes, texts = parse(page)
    p, _ = marginals(nodes, model)
    blocks = (" ".join((entities.unescape(t) if "&" in t else t).split()) for i, t in texts if p[i] > 0.5)
    return "\n\n".join(b for b in blocks if b)


def extract(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of `pages` (page_id, url, html).

    `labelled` are training pages with marked elements; without them the built-in examples are used.
    Null and empty pages have an empty text.  Every row gives a row, also when ids repeat, and other
    columns are left out.
    """
    spark = pages.sparkSession
    ship_package(spark)
    model = train(labelled or example_pages())

    def run(batches):
        for batch in batches:
            texts = [main_text(x, model) for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(spark.read.parquet(f"{base_dir}/pages.parquet"))
