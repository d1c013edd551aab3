"""Main text of web pages, by minimum-cut labelling of their blocks.

A page is read into blocks of text, and neighbouring blocks of one container
form a section.  A linear classifier looks at a section's containers, its
share of link text and its length; the costs of calling it content or
boilerplate are capacities from and to the two terminals of a graph.  Sections
that follow each other are tied by an edge whose capacity grows with the part
of the DOM path that they share.  The minimum cut is the cheapest labelling,
so a short paragraph inside an article stays with it, and a long advert does
not.
"""

from __future__ import annotations

import math
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text is never read.
SILENT = frozenset("head title script style template noscript iframe object svg annotation annotation-xml canvas audio video select textarea button datalist".split())
#: Elements that can stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var "
    # Formulas.
    "annotation annotation-xml math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts "
    "mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
#: Elements that end when another one of the same kind starts.
UNNESTED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Blocks of flowing text; the element around them is their container.
TEXT_BLOCKS = frozenset("p li h1 h2 h3 h4 h5 h6 blockquote pre dt dd td th tr tbody thead figcaption".split())

CONTENT_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
CONTENT_NAMES = frozenset("article content story post entry main body prose".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disclaimer discussion footer form header hidden legal links login masthead menu modal nav navbar navigation newsletter notice notices "
    "notification pagination pager popup privacy promo promotion recommended related replies reply responses rail search share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription tags teaser toolbar topbar tracking warning widget alert aside gdpr paywall".split()
)
#: Names of places that hold other texts than the page's own, often as articles.
OTHER_TEXTS = frozenset("comment comments discussion replies reply responses related recommended teaser promo promotion sponsored".split())
#: A class that starts like this tells what stands beside or inside an element, not what it is.
BESIDE = ("has-", "with-", "without-", "no-")

#: Weights of the classifier; positive ones speak for content.
BIAS, IN_CONTENT, IN_BOILERPLATE, LINKED, PER_WORD, MOST_WORDS = -0.5, 4.0, -9.0, -3.0, 0.05, 60
TIE = 0.6


class Section(NamedTuple):
    """Neighbouring blocks of one container.

    ``depth`` is the container's, and ``shared`` that of the innermost one
    around both this section and the one before.
    """

    container: int
    depth: int
    shared: int
    evidence: float
    blocks: list[str]
    words: int
    linked: int


class _Open(NamedTuple):
    tag: str
    #: The innermost element around flowing text, and its depth.
    container: int
    depth: int
    #: 1 inside the main part, 0 if nothing tells, -1 inside what is only named like boilerplate, -2 inside other boilerplate.
    part: int


def _part(tag: str, attrs: list[tuple[str, str | None]], around: int) -> int:
    """Which part an element belongs to, given the part around it."""
    labels, hidden = set(), False
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            labels.update(x for x in value.lower().split() if not x.startswith(BESIDE))
        elif name == "hidden" or (name, value) == ("aria-hidden", "true") or name == "style" and "display:none" in (value or "").replace(" ", "").lower():
            hidden = True
    if hidden or around == -2 or tag in BOILERPLATE_TAGS and not (tag == "header" and around == 1):
        return -2
    parts = [set("".join(c if c.isalnum() else " " for c in label).split()) for label in labels]
    names = set().union(*parts)
    if tag not in ("html", "body"):
        if names & OTHER_TEXTS:
            return -2
        # What calls itself content is boilerplate only if another label says nothing else.
        content = tag in CONTENT_TAGS or labels & CONTENT_NAMES
        if any(x and x <= BOILERPLATE_NAMES if content else x & BOILERPLATE_NAMES for x in parts):
            return -2 if around == 1 else -1
    if around <= 0 and tag in CONTENT_TAGS or around == 0 and names & CONTENT_NAMES and tag != "body":
        return 1
    return around


class _Reader(HTMLParser):
    """Collects sections; unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Open("", 0, 1, 0)]
        #: How many elements of each tag are open.
        self.tags: Counter[str] = Counter()
        self.count = self.silent = self.links = 0
        #: Depth of the outermost container reached since the last section.
        self.shared = 1
        self.text: list[str] = []
        self.linked_words = 0
        self.sections: list[Section] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head(tag == "body")
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            if tag != "wbr":
                self.text.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
        closes = UNNESTED.get(tag, ())
        if any(self.tags[x] for x in closes):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag in closes:
                    self.close_to(at)
                    break
                if self.open[at].tag not in INLINE and self.open[at].tag not in TEXT_BLOCKS:
                    break
        around = self.open[-1].part
        if tag in CONTENT_TAGS and (self.tags["nav"] or self.tags["header"]) and around < 0:
            # An article does not start inside a menu: the menu was left open.
            self.close_to(next(at for at, x in enumerate(self.open) if x.tag in ("nav", "header")))
            around = self.open[-1].part
        self.count += 1
        _, container, depth, _ = self.open[-1]
        if tag not in INLINE and tag not in TEXT_BLOCKS:
            container, depth = self.count, depth + 1
        self.open.append(_Open(tag, container, depth, _part(tag, attrs, around)))
        self.tags[tag] += 1
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if not self.tags[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self.close_to(at)
                break

    def close_to(self, at: int) -> None:
        for element in self.open[at:]:
            self.silent -= element.tag in SILENT
            self.links -= element.tag == "a"
            self.tags[element.tag] -= 1
        del self.open[at:]
        self.shared = min(self.shared, self.open[-1].depth)

    def end_head(self, with_children: bool = False) -> None:
        """Close a head that is the innermost open element, or any open head."""
        if self.tags["head"] and (with_children or self.open[-1].tag == "head"):
            self.close_to(next(at for at, x in enumerate(self.open) if x.tag == "head"))

    def handle_data(self, data: str) -> None:
        if self.silent and data.strip():
            self.end_head()
        if not self.silent:
            self.text.append(data)
            if self.links:
                self.linked_words += len(data.split())

    def end_block(self) -> None:
        words = "".join(self.text).split()
        linked, self.text, self.linked_words = self.linked_words, [], 0
        if not words:
            return
        _, container, depth, part = self.open[-1]
        shared, self.shared = min(self.shared, depth), depth
        evidence = BIAS + (IN_CONTENT if part > 0 else IN_BOILERPLATE if part < 0 else 0.0)
        last = self.sections[-1] if self.sections else None
        if last and last.container == container and last.evidence == evidence:
            last.blocks.append(" ".join(words))
            self.sections[-1] = last._replace(words=last.words + len(words), linked=last.linked + linked)
        else:
            self.sections.append(Section(container, depth, shared, evidence, [" ".join(words)], len(words), linked))


def minimum_cut(costs: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The cheapest labelling: True costs a node's first value, False its second, and an edge is paid if its ends differ.

    Fills all shortest paths at once, then all of the next longer ones, until
    none is left (Dinic, 1970); nodes that the source still reaches are True.
    Terminals are close to every node, so long paths are rare.
    """
    source, sink = len(costs), len(costs) + 1
    room: list[dict[int, float]] = [{} for _ in range(len(costs) + 2)]
    for node, (if_true, if_false) in enumerate(costs):
        # Paying the smaller of both first leaves one terminal per node.
        least = min(if_true, if_false)
        room[source][node], room[node][source] = if_false - least, 0.0
        room[node][sink], room[sink][node] = if_true - least, 0.0
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for after, free in room[node].items():
                if free > 1e-9 and after not in level:
                    level[after] = level[node] + 1
                    queue.append(after)
        if sink not in level:
            return [node in level for node in range(len(costs))]
        _fill(room, level, source, sink)


def _fill(room: list[dict[int, float]], level: dict[int, int], source: int, sink: int) -> None:
    """Send flow along all paths that go up one level a step, until each has a full edge."""
    edges, at = [list(out) for out in room], [0] * len(room)
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            steps = list(zip(path, path[1:]))
            flow = min(room[a][b] for a, b in steps)
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
            # Go on from the start of the first full edge, which may have others.
            del path[next(i for i, (a, b) in enumerate(steps) if room[a][b] <= 1e-9) + 1 :]
        elif at[node] == len(edges[node]):
            # A dead end: the edge that led here is done with.
            path.pop()
            if path:
                at[path[-1]] += 1
        else:
            after = edges[node][at[node]]
            if room[node][after] > 1e-9 and level.get(after) == level[node] + 1:
                path.append(after)
            else:
                at[node] += 1


def main_text(html: str) -> str:
    """The page's content blocks, joined by blank lines; empty if there are none."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    sections = reader.sections
    costs = []
    for s in sections:
        z = s.evidence + LINKED * s.linked / s.words + PER_WORD * min(s.words, MOST_WORDS)
        costs.append((math.log1p(math.exp(-z)), math.log1p(math.exp(z))))
    edges = []
    for i, (one, two) in enumerate(zip(sections, sections[1:])):
        edges.append((i, i + 1, TIE * two.shared / max(one.depth, two.depth)))
    # Parts of one container that something interrupts stay close as well.
    latest: dict[int, int] = {}
    for i, s in enumerate(sections):
        if latest.get(s.container, i - 1) != i - 1:
            edges.append((latest[s.container], i, TIE))
        latest[s.container] = i
    return "\n\n".join(block for s, keep in zip(sections, minimum_cut(costs, edges)) if keep for block in s.blocks)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["text"] = [main_text(html) for html in batch["html"]]
        batch["n_chars"] = batch["text"].map(len)
        yield batch[["page_id", "url", "text", "n_chars"]]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, text, n_chars), one per row of ``pages`` (page_id, url, html).

    Null or empty html, and pages without content, give an empty text.  Other
    columns are ignored.
    """
    id_type, url_type = (pages.schema[c].dataType.simpleString() for c in ("page_id", "url"))
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    # Nullable integers would turn into doubles on the way through pandas.
    rows = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", html)
    out = rows.mapInPandas(_extract, f"page_id string, url {url_type}, text string, n_chars long")
    return out.withColumn("page_id", F.col("page_id").cast(id_type))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each of the export's pages."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
