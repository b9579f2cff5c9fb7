"""Main text of web pages by boosted trees over DOM nodes.

Each block element of a page is a node with features of its subtree (text,
link and tag density), of the words in its tag, class, id and role, of its
depth and of its siblings. Gradient-boosted trees say how likely a node holds
article text. The page is then decoded as a whole: a node can be kept only if
all of its ancestors are, and the kept nodes have the largest total score.
"""

from __future__ import annotations

import html as references
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from spatialep.llm.tables import written
from spatialep.session import run_folder

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(?:[!?]|(/?)([a-zA-Z][^\s/>]*))", re.DOTALL)
ATTRIBUTES = re.compile(r"(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>")
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
WORDS = re.compile(r"[a-z]+")

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr br img".split())
# Formulas are read as part of the sentence around them.
INLINE |= set("math semantics maction merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot "
              "mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is never page text.
UNSEEN = set("script style noscript template svg iframe object canvas audio video select textarea button head title "
             "annotation annotation-xml".split())
# Elements that hold raw text: without an end tag they last to the end of the page.
RAW = set("script style title textarea iframe".split())
IN_HEAD = set("base basefont bgsound head html link meta noscript script style template title".split())
CLOSED_BY_ITSELF = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
                    "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
# Words in tags, classes, ids and roles, by what they say about an element.
MEANINGS = {
    "content": "article main content post entry story text body",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs toc pagination pager tabs",
    "header": "header masthead topbar logo branding",
    "footer": "footer copyright colophon legal",
    "aside": "aside sidebar widget related recommended promo teaser newsletter",
    "advert": "ad ads advert advertisement sponsor sponsored banner",
    "notice": "cookie cookies consent notice alert popup modal gdpr",
    "form": "form search login signup subscribe",
    "comment": "comment comments reply replies discussion disqus respond",
    "share": "share social follow",
}
GROUPS = list(MEANINGS)
GROUP_OF = {word: k for k, words in enumerate(MEANINGS.values()) for word in words.split()}
TAGS = ["p", "h1", "h2", "h3", "li", "ul", "ol", "table", "td", "div", "section", "blockquote", "pre"]


@dataclass
class Node:
    """A block element; ``texts`` holds its own stretches of text with their order on the page."""

    tag: str
    parent: int
    depth: int
    groups: frozenset
    texts: list = field(default_factory=list)
    linked: int = 0
    inline_tags: int = 0


def _groups(tag: str, attributes: str) -> frozenset:
    words = [tag] if tag != "body" else []
    for _, value in ATTRIBUTE.findall(attributes) if "=" in attributes else ():
        words += WORDS.findall(value.lower())
    return frozenset(GROUP_OF[w] for w in words if w in GROUP_OF)


@dataclass
class Tag:
    """A piece of markup; comments and declarations have no name."""

    start: int
    end: int
    closing: bool
    name: str
    attributes: str


class Markup:
    """The tags of a page, each found in time that does not depend on what is left open before it."""

    def __init__(self, page: str):
        self.page, self.last_end = page, page.rfind(">")
        self.quotes: tuple[list[int], list[int]] | None = None
        self.never_ended: set[str] = set()

    def next_tag(self, at: int) -> Tag | None:
        """The first tag or comment from ``at`` on; a ``<`` that no ``>`` follows is text."""
        mark = MARKUP.search(self.page, at)
        if mark and mark.end() > self.last_end and not mark[0].startswith("<!--"):
            hidden = self.page.find("<!--", mark.start())
            return Tag(hidden, len(self.page), False, "", "") if hidden >= 0 else None
        if not mark:
            return None
        name = (mark[2] or "").lower()
        if mark[0].startswith("<!--"):
            end = mark.end()
        elif not name:
            end = self.page.index(">", mark.end()) + 1
        else:
            end = self._end_of_attributes(mark.end())
        return Tag(mark.start(), end, bool(mark[1]), name, self.page[mark.end():end - 1] if name else "")

    def _end_of_attributes(self, at: int) -> int:
        """Past the first ``>`` outside quotes, or past the first of all if quotes hide every one."""
        if self.quotes is None:
            if found := ATTRIBUTES.match(self.page, at):
                return found.end()
            self.quotes = self._ends_behind_quotes()
        places, ends = self.quotes
        k = bisect_left(places, at)
        return (ends[k] if k < len(ends) and ends[k] >= 0 else self.page.index(">", at)) + 1

    def _ends_behind_quotes(self) -> tuple[list[int], list[int]]:
        """For each quote and ``>``, where a tag ends that reaches it outside quotes; -1 if it never does."""
        places = [m.start() for m in re.finditer("[>\"']", self.page)]
        ends, following = [-1] * (len(places) + 1), {}
        for k in range(len(places) - 1, -1, -1):
            character = self.page[places[k]]
            ends[k] = places[k] if character == ">" else ends[following.get(character, len(places) - 1) + 1]
            following[character] = k
        return places, ends

    def end_of_unseen(self, tag: str, at: int) -> int:
        """Where the page goes on after an element that is never page text and whose content starts at ``at``.

        A head needs no end tag: it ends before the first tag or text that cannot
        stand in it. Of other elements left open, only raw text hides what follows.
        """
        page = self.page
        if tag != "head":
            start = "?" if tag in ("button", "select") else ""  # these cannot be nested, so the next one ends them too
            end = None
            if tag not in self.never_ended:
                end = re.compile(rf"</{start}{re.escape(tag)}\b[^>]*+(?:>|\Z)", re.IGNORECASE).search(page, at)
            if end and end[0][1] == "/":
                return end.end()
            if not end:
                self.never_ended.add(tag)
            return len(page) if tag in RAW else at
        while mark := self.next_tag(at):
            if page[at:mark.start].strip() or mark.name and mark.name not in IN_HEAD:
                return at
            at = mark.end
            if mark.name == "head" and mark.closing:
                return at
            if mark.name in UNSEEN and not mark.closing and not mark.attributes.endswith("/"):
                at = self.end_of_unseen(mark.name, at)
        return at


def parse(page: str) -> list[Node]:
    """Block elements in page order, tolerant of unclosed and misplaced tags."""
    nodes, markup, open_tags = [Node("body", -1, 0, frozenset())], Markup(page), Counter()
    here, at, links, pieces, order = 0, 0, 0, [], 0

    def close_text() -> None:
        nonlocal order
        if pieces:
            text = " ".join(references.unescape("".join(pieces)).split())
            if text:
                nodes[here].texts.append((order, text))
                order += 1
            pieces.clear()

    def leave() -> None:
        nonlocal here
        open_tags[nodes[here].tag] -= 1
        here = nodes[here].parent

    while at < len(page):
        mark = markup.next_tag(at)
        text = page[at:mark.start if mark else len(page)]
        pieces.append(text)
        nodes[here].linked += len(text) if links else 0
        if not mark:
            break
        at, tag = mark.end, mark.name
        if not tag:
            continue
        if tag in UNSEEN:
            if not mark.closing and not mark.attributes.endswith("/"):
                at = markup.end_of_unseen(tag, at)
        elif tag in INLINE:
            nodes[here].inline_tags += not mark.closing
            if tag == "a":
                links = int(not mark.closing)
            elif tag in ("br", "img"):
                pieces.append(" ")
        elif mark.closing:
            if open_tags[tag]:
                close_text()
                while nodes[here].tag != tag:
                    leave()
                leave()
        else:
            close_text()
            if tag in ("html", "body") or tag in VOID:
                continue
            closes = CLOSED_BY_ITSELF.get(tag, ())
            while nodes[here].tag == "p" or nodes[here].tag in closes:
                leave()
            nodes.append(Node(tag, here, nodes[here].depth + 1, _groups(tag, mark.attributes)))
            here = len(nodes) - 1
            open_tags[tag] += 1
    close_text()
    return nodes


def node_features(nodes: list[Node], hide_words: bool = False) -> np.ndarray:
    """One row per node; ``hide_words`` blanks what tags and attributes say, leaving density, depth and siblings."""
    n = len(nodes)
    parent = np.array([v.parent for v in nodes])
    own = np.array([[sum(len(t) for _, t in v.texts), min(v.linked, 1 << 30), v.inline_tags, len(v.texts), 1,
                     sum(t.count(".") + t.count(",") for _, t in v.texts)] for v in nodes], "f8")
    below = own.copy()
    for k in range(n - 1, 0, -1):
        below[parent[k]] += below[k]
    up = np.maximum(parent, 0)
    children = np.bincount(parent[1:], minlength=n)
    place, seen = np.zeros(n), np.zeros(n, "i8")
    for k in range(1, n):
        place[k] = seen[parent[k]]
        seen[parent[k]] += 1
    chars = below[:, 0]
    siblings = np.maximum(children[up], 1)
    before = np.cumsum(own[:, 0]) - own[:, 0]
    words, inherited = np.zeros((n, len(GROUPS))), np.zeros((n, len(GROUPS)))
    tags = np.zeros((n, len(TAGS)))
    for k, v in enumerate(nodes):
        if k:
            inherited[k] = np.maximum(inherited[v.parent], words[v.parent])
        words[k, list(v.groups)] = 1
        if v.tag in TAGS:
            tags[k, TAGS.index(v.tag)] = 1
    if hide_words:
        words[:], inherited[:] = 0, 0
    return np.column_stack([
        np.log1p(chars), np.log1p(own[:, 0]), below[:, 1] / (chars + 1), below[:, 2] / (chars + 1) * 100,
        below[:, 4] / (chars + 1) * 100, chars / (below[:, 3] + 1), below[:, 5] / (chars + 1) * 100,
        [v.depth for v in nodes], children, place / siblings, siblings, chars / (chars[up] + 1),
        chars[up] / siblings, chars / (chars[0] + 1), before / (chars[0] + 1), words, inherited, tags])


def landmark_labels(nodes: list[Node]) -> np.ndarray:
    """1 for nodes whose text mostly lies in an article, 0 for mostly elsewhere, -1 if no landmark tells."""
    content = GROUPS.index("content")
    inside = np.full(len(nodes), -1)
    weight = np.zeros((len(nodes), 2))
    for k, v in enumerate(nodes):
        inside[k] = 0 if v.groups - {content} else 1 if v.groups else inside[v.parent] if k else -1
        if inside[k] == 1 and k and inside[v.parent] == 0:
            inside[k] = 0
        if inside[k] >= 0:
            weight[k, inside[k]] = sum(len(t) for _, t in v.texts) + 1
    for k in range(len(nodes) - 1, 0, -1):
        weight[nodes[k].parent] += weight[k]
    return np.where(weight.sum(1) > 0, (weight[:, 1] >= weight[:, 0]).astype("i8"), -1)


@dataclass
class BoostedTrees:
    """Trees as arrays of nodes, scored for many rows at once."""

    roots: list[int]
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of being article text."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            while (inner := self.left[at] >= 0).any():
                below = rows[every, np.maximum(self.feature[at], 0)] <= self.threshold[at]
                at = np.where(inner, np.where(below, self.left[at], self.right[at]), at)
            total += self.value[at]
        return 2 * total


def decode(nodes: list[Node], scores: np.ndarray) -> str:
    """Text of the best set of nodes in which every node's ancestors are kept as well."""
    gain = scores.astype("f8").copy()
    for k in range(len(nodes) - 1, 0, -1):
        gain[nodes[k].parent] += max(0.0, gain[k])
    kept = np.zeros(len(nodes), bool)
    for k, v in enumerate(nodes):
        kept[k] = gain[k] > 0 and (k == 0 or kept[v.parent])
    return "\n".join(t for _, t in sorted(x for k, v in enumerate(nodes) if kept[k] for x in v.texts))


def train_node_model(pages: DataFrame, sample_pages: int = 400, trees: int = 12, depth: int = 4) -> BoostedTrees:
    """Fit the trees on pages whose elements name their purpose.

    Labels come from article, navigation and similar landmarks. Each of at most
    ``sample_pages`` pages (picked by a hash of the html) is learned from in
    three forms: as it is; without the words in its tags and attributes, so that
    the model also works on pages that name nothing; and with its article
    declared a sidebar, comment or the like, so that long texts in such places
    are known as well.
    """
    sample = pages.where("html IS NOT NULL").select("html").orderBy(F.xxhash64("html")).limit(sample_pages)

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for k, nodes in enumerate(map(parse, frame["html"])):
                other = frozenset([1 + k % (len(GROUPS) - 1)])
                declared = [replace(v, groups=other) if GROUPS.index("content") in v.groups else v for v in nodes]
                for form, hide_words in ((nodes, False), (nodes, True), (declared, False)):
                    labels = landmark_labels(form)
                    known = np.flatnonzero(labels >= 0)
                    if not len(known):
                        continue
                    table = node_features(form, hide_words)[known]
                    yield pd.DataFrame({"label": labels[known].astype("f8"), "values": list(table)})

    labelled = written(sample.mapInPandas(rows, "label double, values array<double>"), "main-text")
    if labelled.select("label").distinct().count() < 2:
        return BoostedTrees([0], *np.array([[-1], [0], [-1], [-1], [0.5]]))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7, minInstancesPerNode=5).fit(
        labelled.select("label", array_to_vector("values").alias("features")))
    spark, folder = pages.sparkSession, run_folder(pages.sparkSession, "main-text")
    model.write().save(folder)
    table = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*").select(
        "treeID", "id", "prediction", "leftChild", "rightChild", "split.featureIndex",
        F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).toPandas().sort_values(["treeID", "id"])
    start = table.groupby("treeID")["id"].transform("size").groupby(table["treeID"]).first().cumsum().shift(fill_value=0)
    base = table["treeID"].map(start).to_numpy()
    link = lambda c: np.where(table[c] >= 0, table[c] + base, -1)
    weights = np.array(model.treeWeights)[table["treeID"]]
    return BoostedTrees(start.tolist(), table["featureIndex"].to_numpy(), table["threshold"].fillna(0).to_numpy(),
                        link("leftChild"), link("rightChild"), table["prediction"].to_numpy() * weights)


def extract_main_text(pages: DataFrame, training_pages: DataFrame | None = None) -> DataFrame:
    """``pages`` with the column ``text``: the article of each page, one line per block.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are left out, character references are decoded, and white space
    inside a block becomes one space. Null and empty pages have an empty text.
    A column already named ``text`` is replaced. ``training_pages`` defaults to
    ``pages``.
    """
    model = pages.sparkSession.sparkContext.broadcast(train_node_model(training_pages or pages))

    @pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        texts = []
        for k in range(0, len(pages), 500):
            parsed = [parse(p or "") for p in pages[k:k + 500]]
            scores = model.value.scores(np.concatenate([node_features(nodes) for nodes in parsed]))
            cuts = np.cumsum([len(nodes) for nodes in parsed])[:-1]
            texts += [decode(nodes, s) for nodes, s in zip(parsed, np.split(scores, cuts), strict=True)]
        return pd.Series(texts, dtype=object)

    return pages.withColumn("text", extract("html"))
