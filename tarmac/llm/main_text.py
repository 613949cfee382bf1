"""Main text of web pages by wrappers learned per host and template.

Pages of one host come from a few templates, told apart by the containers that
hold their text. The trees of a few pages of each template are aligned by simple tree matching: nodes that pair up with equal text belong to
the template, those whose text differs or that have no partner are slots. The
innermost element that holds all of the varying text is the template's article slot. Every page's text
is then read from that slot, without the parts inside it that are marked as
menus, notices, adverts, forms or comments. A host's pages are never gathered:
only the few pages it is learned from are, and one short path per template is
joined back to the pages.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import saved, slices
from tarmac.llm.html_tree import BLOCKS, Node, parse, texts

# Pages from which a template's wrapper is learned, those with the smallest hash of their id.
PAGES_PER_TEMPLATE = 4


class Slot:
    """A node of the tree that is aligned: like neighbours are one node with all their texts."""

    def __init__(self, node: Node, path: tuple[str, ...] = ()):
        self.path = (*path, node.tag) if node.tag else path
        self.tag, self.text, self.children = node.tag, [], []
        self._add(node)

    def _add(self, node: Node) -> None:
        stack = [(self, node)]
        while stack:
            slot, source = stack.pop()
            for child in source.children:
                if isinstance(child, str):
                    slot.text.append(" ".join(child.split()))
                elif child.beside:
                    continue
                elif child.tag not in BLOCKS:
                    stack.append((slot, child))
                elif slot.children and slot.children[-1].tag == child.tag:
                    stack.append((slot.children[-1], child))
                else:
                    new = Slot(Node(child.tag), slot.path)
                    slot.children.append(new)
                    stack.append((new, child))

    def walk(self) -> Iterator[Slot]:
        """This node and all below it."""
        todo = [self]
        while todo:
            slot = todo.pop()
            yield slot
            todo += slot.children


def match(a: Slot, b: Slot) -> list[tuple[Slot, Slot]]:
    """Simple tree matching: the most node pairs that keep parents and order.

    Sizes are worked out from the deepest nodes up, so that nesting may be of any depth.
    """
    todo = [(a, b)] if a.tag == b.tag else []
    for x, y in todo:
        todo.extend((c, d) for c in x.children for d in y.children if c.tag == d.tag)
    sizes: dict[tuple[int, int], int] = {}
    for x, y in reversed(todo):
        sizes[id(x), id(y)] = 1 + _best(x, y, sizes)[-1][-1]
    pairs = todo[:1]
    for x, y in pairs:
        best, i, j = _best(x, y, sizes), len(x.children), len(y.children)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((x.children[i], y.children[j]))
    return pairs


def _best(x: Slot, y: Slot, sizes: dict[tuple[int, int], int]) -> list[list[int]]:
    """The most pairs below the first ``i`` children of one node and the first ``j`` of the other."""
    best = [[0] * (len(y.children) + 1)]
    for c in x.children:
        row = [0]
        for j, d in enumerate(y.children):
            row.append(max(best[-1][j] + sizes.get((id(c), id(d)), 0), best[-1][j + 1], row[-1]))
        best.append(row)
    return best


def learn_wrapper(pages: list[str]) -> str:
    """The path of the article slot in pages of one template, such as ``html/body/article``; empty if they have no text."""
    trees = [Slot(parse(page)) for page in pages]
    varying: Counter = Counter()
    for a, b in combinations(trees, 2):
        pairs = match(a, b)
        same = {id(slot) for pair in pairs if pair[0].text == pair[1].text for slot in pair}
        for slot in (*a.walk(), *b.walk()):
            if id(slot) not in same:
                varying[slot.path] += sum(map(len, slot.text))
    if not any(varying.values()):  # one page, or copies of one page
        for slot in (slot for tree in trees[:1] for slot in tree.walk()):
            varying[slot.path] += sum(map(len, slot.text))
    under: Counter = Counter()
    for path, size in varying.items():
        for depth in range(1, len(path) + 1):
            under[path[:depth]] += size
    whole = [path for path, size in under.items() if size and size == sum(varying.values()) and path[-1] in CONTAINERS and NAMED.isdisjoint(path[:-1])]
    return "/".join(max(whole, key=len, default=()))


CONTAINERS = frozenset("body article main section div td".split())
# Elements that are named as the article; what is inside them is not parted.
NAMED = frozenset(("article", "main"))


def template(page: str) -> str:
    """A digest of how containers lie in each other and which hold text of their own; repeats and order don't count."""
    nodes = [parse(page)]
    for node in nodes:
        if node.tag not in NAMED:
            nodes.extend(child for child in node.children if isinstance(child, Node) and not child.beside)
    shapes: dict[int, set[str]] = {}
    for node in reversed(nodes):
        inner: set[str] = set()
        for child in node.children if node.tag not in NAMED else ():
            if isinstance(child, Node):
                inner |= shapes.get(id(child), set())
            elif child.strip():
                inner.add("text")
        shapes[id(node)] = {_digest(node.tag, inner)} if node.tag in CONTAINERS else inner
    return _digest("", shapes[id(nodes[0])])


def _digest(tag: str, inner: set[str]) -> str:
    return hashlib.blake2b(" ".join([tag, *sorted(inner)]).encode(), digest_size=8).hexdigest()


def extract(page: str, wrapper: str) -> str:
    """The page's main text: the blocks of its article slots, a blank line between them."""
    root = parse(page)
    found = [root]
    for tag in filter(None, wrapper.split("/")):
        found = [child for node in found for child in node.children if isinstance(child, Node) and child.tag == tag and not child.beside]
    if not wrapper or not found:
        found = _articles(root) or [root]
    elif found[0].tag in ("body", "div", "section"):
        found = [article for node in found for article in _articles(node)] or found
    return "\n\n".join(text for node in found for text in texts(node))


def _articles(root: Node) -> list[Node]:
    """The outermost elements under a node that are named as the article."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        if node.tag in NAMED:
            found.append(node)
        elif not node.beside:
            todo.extend(child for child in reversed(node.children) if isinstance(child, Node))
    return found


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "html"):
        found = [template(page or "") for page in part.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], [*part.schema.names, "template"])


def _learn(group: pa.Table) -> pa.Table:
    own = group["template"][0].as_py()
    # Rows that repeat an id may have another template.
    pages = [page for _, page in sorted(zip(group["page_id"].to_pylist(), group["html"].to_pylist())) if page is not None and template(page) == own]
    return pa.table({"host": group["host"][:1], "template": group["template"][:1], "wrapper": [learn_wrapper(pages[:PAGES_PER_TEMPLATE])]})


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "html"):
        found = [extract(page or "", wrapper or "") for page, wrapper in zip(part.column("html").to_pylist(), part.column("wrapper").to_pylist())]
        yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(found, pa.string())], ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text`` is empty for a null or empty page and for one without article
    text; ``n_chars`` counts its code points. Pages without a host in their
    url count as one host's. Other columns are ignored; repeated rows each get a row.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    pages = pages.withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit("")))
    marked = pages.mapInArrow(_mark, "page_id long, url string, html string, host string, template string")
    order = Window.partitionBy("host", "template").orderBy(F.xxhash64("page_id"), "page_id")
    chosen = (marked.where("html is not null and page_id is not null").select("host", "template", "page_id")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= PAGES_PER_TEMPLATE).select("host", "template", "page_id").distinct())
    samples = pages.join(chosen, ["host", "page_id"]).select("host", "template", "page_id", "html")
    wrappers = saved(samples.groupBy("host", "template").applyInArrow(_learn, "host string, template string, wrapper string"), "wrappers")
    found = marked.join(wrappers, ["host", "template"], "left").select("page_id", "url", "html", "wrapper").mapInArrow(_extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def corpus_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page of the ``pages`` table."""
    return main_texts(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
