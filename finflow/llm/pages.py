"""Main text of web pages, freed of what the pages of a host have in common."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finflow.llm.tables import read, slices, stored
from finflow.llm.urls import host_of
from finflow.operators.quality import left_join_spread

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements without content, with raw text, and those that don't start a new block of text.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = {tag: re.compile(f"</{tag}", re.I) for tag in "script style textarea title noscript iframe template".split()}
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                    "strong sub sup time tt u var wbr".split())
#: What can't be open any more where these start.
_CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
           "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
#: Elements and names that say what a branch is for, other than the page's main text.
_ASIDE_TAGS = frozenset("head nav footer aside button select dialog svg object menu script style textarea noscript iframe template".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar".split())
#: Bytes of text outside links that make more than a stray remark.
_PASSAGE = 50


def _digest(parts: list[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(parts)) - (1 << 63)


class _Tree:
    """Elements of one page, each after its parent, and its text with the breaks between blocks."""

    def __init__(self, source: str):
        self.parent, self.node, self.tag, self.aside, self.hinted = [-1], [0], [""], [False], [False]
        self.text: list[tuple[int, str] | None] = []
        stack, at = [0], 0
        while at < len(source):
            mark = _MARKUP.search(source, at)
            if (end := mark.start() if mark else len(source)) > at:
                self.text.append((stack[-1], source[at:end]))
            if not mark:
                break
            at = mark.end()
            if not mark[2]:
                continue
            tag = mark[2].lower()
            if tag == "br":
                self.text.append((stack[-1], " "))
            elif tag not in _INLINE:
                self.text.append(None)
            if mark[1]:
                for depth in range(len(stack) - 1, 0, -1):
                    if self.tag[stack[depth]] == tag:
                        del stack[depth:]
                        break
                continue
            if tag not in _INLINE:
                ends = _CLOSES.get(tag, {"p"})
                for depth in range(len(stack) - 1, 0, -1):
                    open_tag = self.tag[stack[depth]]
                    if open_tag in ends:
                        del stack[depth:]
                    elif open_tag not in _INLINE:
                        break
            if tag in _VOID:
                continue
            names = {n for found in _NAMES.findall(mark[3]) for n in re.split(r"[^a-z]+", "".join(found).lower())} - {""}
            self.parent.append(stack[-1])
            self.node.append(_digest([str(self.node[stack[-1]]), tag, *sorted(names)]))
            self.tag.append(tag)
            self.aside.append(tag in _ASIDE_TAGS)
            self.hinted.append(tag == "form" or tag not in ("html", "body", "article", "main") and not names.isdisjoint(_ASIDE_NAMES))
            if tag in _RAW:
                close = _RAW[tag].search(source, at)
                at = close.start() if close else len(source)
            if not mark[3].endswith("/") or tag not in ("svg", "path"):
                stack.append(len(self.tag) - 1)

    def inherited(self, own: list[bool]) -> list[bool]:
        """Whether an element or one around it is marked."""
        for i in range(1, len(own)):
            own[i] = own[i] or own[self.parent[i]]
        return own

    def main(self) -> list[bool]:
        return self.inherited([t in ("article", "main") for t in self.tag])

    def contents(self) -> list[int]:
        """What each element holds, with its place in the tree; the first is the whole page's."""
        parts: list[list[str]] = [[str(node)] for node in self.node]
        for piece in self.text:
            if piece and not piece[1].isspace():
                parts[piece[0]].append(piece[1].strip())
        found = [0] * len(parts)
        for i in range(len(parts) - 1, -1, -1):
            found[i] = _digest(parts[i])
            if i:
                parts[self.parent[i]].append(str(found[i]))
        return found

    def branches(self) -> set[tuple[int, str, int]]:
        """Each block's node with its content, its presentation, and once by itself."""
        children: list[list[str]] = [[] for _ in self.tag]
        for i in range(len(self.tag) - 1, 0, -1):
            children[self.parent[i]].append(self.tag[i])
        found = set()
        for node, tag, content, style in zip(self.node[1:], self.tag[1:], self.contents()[1:], children[1:]):
            if tag not in _INLINE:
                found |= {(node, "content", content), (node, "style", _digest(style)), (node, "page", 0)}
        return found

    def unhinted(self, gone: list[bool], main: list[bool], sizes: list[int]) -> list[bool]:
        """The hints of forms and names, without those on elements around the page's main text.

        Such an element holds more text than all that lies outside hints: more than
        nine times as much, unless it alone holds text of ``article`` or ``main``.
        """
        hinted = list(self.hinted)
        while any(hinted):
            top, held, in_main = [0] * len(hinted), [0] * len(hinted), [0] * len(hinted)
            for i in range(len(hinted)):
                top[i] = (top[self.parent[i]] or hinted[i] * i) if i else 0
                if not gone[i]:
                    held[top[i]] += sizes[i]
                    in_main[top[i]] += sizes[i] * main[i]
            best = max((i for i in range(1, len(hinted)) if hinted[i] and top[i] == i), key=lambda i: (in_main[i] > 0, held[i]))
            if held[best] < _PASSAGE or held[best] <= held[0] * (1 if in_main[best] and not in_main[0] else 9):
                break
            hinted[best] = False
        return hinted

    def kept(self, common: set[int]) -> str:
        """The main text without what is in ``common`` and branches that name another purpose."""
        main = self.main()
        linked = self.inherited([tag == "a" for tag in self.tag])
        sizes = [0] * len(self.tag)
        for piece in self.text:
            if piece and not linked[piece[0]]:
                sizes[piece[0]] += len("".join(piece[1].split()).encode())
        gone = self.inherited([
            aside or content in common or not inside and (tag == "header" or node in common)
            for aside, tag, inside, node, content in zip(self.aside, self.tag, main, self.node, self.contents())])
        gone = self.inherited([a or b for a, b in zip(gone, self.unhinted(gone, main, sizes))])
        held = [sum(size for size, out, inside in zip(sizes, gone, main) if not out and inside == where) for where in (False, True)]
        anywhere = not held[True] or held[False] >= _PASSAGE
        title = self.inherited([tag == "h1" for tag in self.tag])
        blocks: list[list[str]] = [[]]
        for piece in self.text:
            if piece is None:
                if blocks[-1]:
                    blocks.append([])
            elif not gone[piece[0]] and (anywhere or main[piece[0]] or title[piece[0]]):
                blocks[-1].append(piece[1])
        texts = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
        return "\n\n".join(text for text in texts if text)


def common_branches(pages: DataFrame, least_pages: int = 8, least_importance: float = 0.3) -> DataFrame:
    """``(host, common)``: nodes that hardly tell a host's pages apart, and their common contents.

    All pages of a host are merged into one tree whose nodes are elements and their
    names below the same parents.  A node's importance is the larger of two entropies,
    over the contents and over the child elements with which pages fill it, on a scale
    from 0 (all alike) to 1 (all different); a single content's is 1 less the entropy
    of the pages that hold it there.  Nodes on fewer than ``least_pages`` pages
    are left alone.  Copies of a page count once, as far as 64 marks tell pages
    apart.  Contents are counted before they travel, however large a host.
    """

    def list_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            rows = []
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                mark = xxhash.xxh64_intdigest(page or "") & 63
                rows += [(host, *branch, mark) for branch in _Tree(page or "").branches()]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32()))],
                                  ["host", "node", "kind", "value", "mark"])

    found = pages.select("host", "html").mapInArrow(list_branches, "host string, node long, kind string, value long, mark int")
    # Said here, as the join below would say it for one side alone, and pages would be read once more.
    found = found.where("host is not null and node is not null")
    counts = found.groupBy("host", "node", "kind", "value").agg(
        F.count("*").alias("rows"), F.bit_count(F.bit_or(F.expr("shiftleft(1L, mark)"))).alias("marks"))
    # So many different pages use so many of the 64 marks, give or take a few; far more rows than that hold copies.
    pages_marked = F.when(F.col("marks") < 64, F.round(-64 * F.log(1 - F.col("marks") / 64)))
    different = F.when(F.col("rows") > 1.25 * pages_marked + 1, pages_marked).otherwise(F.col("rows"))
    counts = counts.select("host", "node", "kind", "value", different.cast("double").alias("n"))
    # Entropy to the base of the number of pages: 1 - sum(n log n) / (m log m).
    of = lambda kind, value: F.sum(F.when(F.col("kind") == kind, value))
    entropy = lambda kind: 1 - of(kind, F.col("n") * F.log("n")) / (of(kind, F.col("n")) * F.log(of(kind, F.col("n"))))
    nodes = counts.groupBy("host", "node").agg(
        of("page", F.col("n")).alias("pages"), F.greatest(entropy("content"), entropy("style")).alias("importance"))
    low = nodes.where((F.col("pages") >= least_pages) & (F.col("importance") < least_importance))
    often = counts.where(F.when(F.col("kind") == "content", F.col("n")) >= least_pages ** (1 - least_importance))
    same = often.join(low, ["host", "node"]).where(1 - F.log("n") / F.log("pages") < least_importance)
    return low.select("host", "node").union(same.select("host", "value")).groupBy("host").agg(F.collect_list("node").alias("common"))


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    The main text is the body without branches of low importance on their host (see
    ``common_branches``) or whose elements and names stand for menus, headers,
    footers, notices, adverts, forms and comments, unless these hold the page's main
    text.  ``article`` and ``main`` elements are evidence: a common branch in them only
    goes where its content is common too, and beside them headlines stay, and all other text
    if it is more than a stray remark or links.  Character references are
    decoded, white space within a block becomes one space, and blocks are joined by
    an empty line.  Null and empty pages have an empty text; pages without a host
    are merged like those of one host.  Repeated rows are each returned.
    """
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host_of(F.col("url")).alias("host"))
    # Written first, so that a small table goes to the pages and not the other way; else a large host is dealt out.
    known = left_join_spread(pages, stored(common_branches(pages)), "host", ["page_id", "url"]).select("page_id", "url", "html", "common")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [_Tree(page or "").kept(set(common or ())) for page, common in zip(batch["html"].to_pylist(), batch["common"].to_pylist())]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return known.mapInArrow(extract, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    return main_text(read(spark, data_dir, "pages")).select("*", F.length("text").cast("long").alias("n_chars"))
