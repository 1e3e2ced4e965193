"""Main text of web pages by wrapper induction.

Pages of one host come from few templates.  Each page is outlined as a tree of its containers, and the
outlines of a host are aligned with its most common one by simple tree matching (Yang, 1991).  Over all
pages of the host this shows, slot by slot, what is always the same (the template) and where text
varies.  The slot that holds the article is found once per host, from all its pages, and read from
every page, with what prose a page has beside it unless an article or main element marks its bounds.
Text that never changes is template and left out, as are menus, forms, adverts, comments and the like,
which HTML names by tag, role or class.

A page whose layout does not fit its host's wrapper is judged by its own text alone.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabshift.llm.tables import read_table, saved

# Elements that start a block of their own.
CONTAINERS = set("html body main article section div center header footer nav aside form ul ol dl menu table tbody "
                 "thead tfoot tr figure fieldset details dialog address hgroup search".split())
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th blockquote pre figcaption caption legend summary hr option".split())
# Opening one of these ends an open element of the same group.
ENDED_BY_NEXT = [{"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}]
# What is no main text, by tag, role, or a whole class or id.
SIDE_TAGS = set("nav aside footer form menu dialog search head".split())
SIDE_ROLES = set("navigation banner contentinfo complementary search form dialog alert alertdialog menu".split())
SIDE_WORDS = set("nav navbar navigation menu breadcrumb breadcrumbs masthead footer sidebar ad ads advert adverts "
                 "advertisement banner promo sponsor sponsored cookie cookies consent gdpr notice notices popup modal "
                 "newsletter subscribe signup login share sharing social related comment comments disqus replies "
                 "widget widgets toolbar".split())
# Words that may stand beside those in one class or id, as in site-footer; has-sidebar or comments-open only tell a state.
PLACE_WORDS = set("site page global main primary secondary top bottom left right inner outer area list box bar block section "
                  "wrap wrapper container content slot unit item items text body title link links button buttons frame google".split())
ARTICLE_WORDS = set("article articles post posts entry story".split())
# Inline markup that may be an advert within a paragraph, by its tag and the words of its class or id.
INLINE_TAGS = set("a b em font i ins label mark small span strong u".split())
ADVERT_WORDS = set("ad ads advert adverts advertisement promo sponsor sponsored".split())
SIDE, NAMED, HEADER = "side", "named", "header"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg|select|button)\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[a-z][^<>\"']*(?=<)"
    r"|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s\"'<>/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
WORD = re.compile(r"(?<![&#\w])[^\W_]")  # in a text with character references
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
DEEPEST = 100  # containers nested deeper belong to the one at this depth
MOST_RUNS = 20  # a label that keeps coming back among its siblings has one slot from this run on
FIXED_PAGES = 5  # pages with different articles that have to agree before a text counts as template


class Node:
    """A block element: its slot (path of labels), its kind, and its text and child elements in order."""

    __slots__ = ("tag", "slot", "side", "parts", "links", "runs", "last_run")

    def __init__(self, tag: str, slot: str, side: str):
        self.tag, self.slot, self.side = tag, slot, side
        self.parts, self.links, self.runs, self.last_run = [], 0, Counter(), ""


def attributes_of(source: str) -> tuple[dict[str, str], list[list[str]]]:
    """Attributes of a tag, and the words of each of its class names and its id."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), value.strip("\"'"))
    return found, [[w.lower() for w in WORDS.findall(name)] for name in f"{found.get('class', '')} {found.get('id', '')}".split()]


def word_parts(word: str) -> set[str]:
    """A word of a class or id, or the two known words it joins, as in commentlist."""
    known = SIDE_WORDS | PLACE_WORDS | ARTICLE_WORDS
    if word not in known:
        for cut in range(2, len(word) - 1):
            if word[:cut] in known and word[cut:] in known:
                return {word[:cut], word[cut:]}
    return {word}


def unseen(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").lower().replace(" ", "")
    return attributes.get("aria-hidden", "").lower() == "true" or "visibility:hidden" in style or "display:none" in style


@lru_cache(maxsize=4096)
def described(tag: str, attributes: str) -> tuple[str, str]:
    """(label, side) of an element; side is why it may be no main text, or empty."""
    found, names = attributes_of(attributes)
    label = ".".join([tag, *[w for words in names for w in words][:2]])
    if tag == "body":
        return label, ""
    if tag in SIDE_TAGS or "hidden" in found or found.get("role", "").lower() in SIDE_ROLES:
        return label, SIDE
    whole = [set().union(*(word_parts(w) for w in words if len(w) > 1)) for words in names]
    if unseen(found) or any(w & SIDE_WORDS and w <= SIDE_WORDS | PLACE_WORDS | ARTICLE_WORDS for w in whole):
        return label, NAMED
    is_header = tag == HEADER or tag in CONTAINERS and any(HEADER in w and w <= PLACE_WORDS | {HEADER} for w in whole)
    return label, HEADER if is_header else ""


@lru_cache(maxsize=4096)
def cut_from_line(attributes: str) -> bool:
    """Whether inline markup is hidden or an advert."""
    found, names = attributes_of(attributes)
    whole = [set().union(*map(word_parts, words)) for words in names]
    return "hidden" in found or unseen(found) or any(w & ADVERT_WORDS and w <= ADVERT_WORDS | PLACE_WORDS for w in whole)


def settle_names(root: Node) -> None:
    """Decide which elements with the class, id or style of side matter are that.

    Those that hold most of the page's prose or its article are not, nor is what they lie in, and none
    is if the page has no other prose.
    """
    named: list[tuple[int, tuple[Node, ...]]] = []  # characters outside others of the kind, and the element below those around it
    articles: list[tuple[bool, bool, int, tuple[Node, ...]]] = []

    def prose(node: Node, around: tuple[Node, ...]) -> int:
        if node.side == SIDE:
            return 0
        if node.side:
            around = (*around, node)
        chars = sum(prose(p, around) if isinstance(p, Node) else len(p) if WORD.search(p) else 0 for p in node.parts) - node.links
        if node.tag in ("article", "main"):
            articles.append((node.tag == "main", not node.side, chars, around))
        if node.side:
            named.append((chars, around))
        return 0 if node.side else chars
    rest = prose(root, ())
    total = rest + sum(chars for chars, _ in named)
    kept = {node for chars, around in named if chars > total / 2 for node in around}
    if articles:
        is_main, _, chars, around = max(articles, key=lambda x: x[:3])
        if chars > 0 and (is_main or chars >= rest):
            kept.update(around)
    if rest <= 0 and not kept:
        kept.update(around[-1] for _, around in named)
    for _, around in named:
        node = around[-1]
        node.side = "" if node in kept else SIDE if node.side == NAMED else node.side


def parse(page: str) -> Node:
    """Tree of a page's block elements; inline markup is dropped and unclosed elements are closed."""
    root = Node("html", "html", "")
    stack, at, in_link = [root], 0, False
    deeper, open_there = [], Counter()  # tags opened below the deepest node, and how many of each
    side_from = None  # how many of those are around side matter, while in it
    inline, inline_open, inline_in = "", 0, 0  # tag of inline markup to leave out, how often it is open, and the depth it is at

    def text(piece: str) -> None:
        if piece and side_from is None and not inline:
            stack[-1].parts.append(piece)
            if in_link and stack[-1].tag != "h1" and WORD.search(piece):  # titles often link to their page
                stack[-1].links += len(piece)
    for found in MARKUP.finditer(page):
        text(page[at:found.start()])
        at = found.end()
        closing, tag = found[2], (found[3] or "").lower()
        if tag in INLINE_TAGS:
            if inline == tag:
                inline_open += -1 if closing else 1
                inline = inline if inline_open else ""
            elif not inline and not closing and found[4] and cut_from_line(found[4]):
                inline, inline_open, inline_in = tag, 1, len(stack)
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            text(" ")
        elif closing and (tag in CONTAINERS or tag in TEXT_BLOCKS or tag == "head"):
            if open_there[tag]:
                while (last := deeper.pop()) != tag:
                    open_there[last] -= 1
                open_there[tag] -= 1
                if side_from is not None and len(deeper) <= side_from:
                    side_from = None
                stack[-1].parts.append(Node("", stack[-1].slot, ""))
                continue
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
                deeper.clear()
                open_there.clear()
                side_from = None
                inline = inline if len(stack) >= inline_in else ""
        elif tag in CONTAINERS or tag in TEXT_BLOCKS or tag == "head":
            if not deeper:
                if stack[-1].tag == "p" or tag == "body" and stack[-1].tag == "head":
                    stack.pop()
                for group in ENDED_BY_NEXT:
                    if tag in group and stack[-1].tag in group:
                        stack.pop()
            if tag == "html" or deeper or len(stack) > DEEPEST:
                stack[-1].parts.append(Node("", stack[-1].slot, ""))  # still ends the block before it
                if tag not in ("html", "hr"):
                    if side_from is None and described(tag, found[4] or "")[1] in (SIDE, NAMED):
                        side_from = len(deeper)
                    deeper.append(tag)
                    open_there[tag] += 1
                continue
            inline = inline if len(stack) >= inline_in else ""
            label, side = described(tag, found[4] or "")
            side = SIDE if inline else side
            parent = stack[-1]
            slot = parent.slot
            if tag in CONTAINERS:  # neighbours with one label share a slot
                if parent.last_run != label:
                    parent.last_run = label
                    parent.runs[label] += 1
                again = min(parent.runs[label], MOST_RUNS)
                slot = f"{slot}/{label}" + (f"~{again}" if again > 1 else "")
            node = Node(tag, slot, side)
            parent.parts.append(node)
            if tag == "h1":  # a header with the title belongs to the article
                for outer in stack:
                    outer.side = "" if outer.side == HEADER else outer.side
            if tag != "hr":
                stack.append(node)
    text(page[at:])
    settle_names(root)
    return root


def slot_texts(node: Node, found: dict[str, list], in_side: bool = False) -> dict[str, list]:
    """Per slot in page order: [CRC of its text, characters outside links, characters in links]."""
    sums = found.setdefault(node.slot, [0, 0, 0])
    in_side = in_side or node.side == SIDE
    for part in node.parts:
        if isinstance(part, Node):
            slot_texts(part, found, in_side)
        elif not part.isspace():
            sums[0] = zlib.crc32(part.encode("utf-8", "replace"), sums[0])
            sums[1] += len(part) if not in_side and WORD.search(part) else 0
    sums[1] -= 0 if in_side else node.links
    sums[2] += node.links
    return found


def tree(slots: list[str]) -> dict[str, list[str]]:
    """Children of each slot, in order."""
    children = {s: [] for s in slots}
    for slot in slots[1:]:
        children[slot.rpartition("/")[0]].append(slot)
    return children


def label(slot: str) -> str:
    return slot.rpartition("/")[2].partition("~")[0]


def align(a: dict[str, list[str]], b: dict[str, list[str]], x: str = "html", y: str = "html") -> dict[str, str]:
    """Simple tree matching: the largest set of pairs that keeps labels, parents and order."""
    shared = {label(s) for s in a[x]} & {label(s) for s in b[y]}
    left, right = ([(s, label(s)) for s in side if label(s) in shared] for side in (a[x], b[y]))
    size = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]  # of the largest set for the first i and j children
    inner = {}
    for i, (p, p_label) in enumerate(left, 1):
        for j, (q, q_label) in enumerate(right, 1):
            size[i][j] = max(size[i - 1][j], size[i][j - 1])
            if p_label == q_label:
                inner[i, j] = align(a, b, p, q)
                size[i][j] = max(size[i][j], size[i - 1][j - 1] + len(inner[i, j]))
    pairs, i, j = {x: y}, len(left), len(right)
    while i and j:
        if size[i][j] == size[i - 1][j]:
            i -= 1
        elif size[i][j] == size[i][j - 1]:
            j -= 1
        else:
            pairs |= inner[i, j]
            i, j = i - 1, j - 1
    return pairs


def with_inner(sums: dict[str, int]) -> dict[str, int]:
    """Sums of whole subtrees, given those of the slots alone."""
    total = dict.fromkeys(sums, 0)
    for slot, chars in sums.items():
        while slot:
            total[slot] = total.get(slot, 0) + chars
            slot = slot.rpartition("/")[0]
    return total


def bounded(slot: str) -> bool:
    """Whether the element itself says that it is the whole article."""
    return label(slot).partition(".")[0] in ("article", "main")


def innermost(total: dict[str, int], share: float) -> str:
    """The deepest slot reached by going down while one child holds that share of the text."""
    slot = next(iter(total))
    while inner := [s for s in total if s.rpartition("/")[0] == slot and total[s] > 0 and total[s] >= share * total[slot]]:
        slot = inner[0]
    return slot


def article_slot(sums: dict[str, int]) -> str:
    """The slot whose subtree is the article or its body, given each slot's text outside links and side matter."""
    total = with_inner(sums)
    named = [s for s in sums if bounded(s) and total[s]]
    return max(named, key=lambda s: (total[s], s.count("/"))) if named else innermost(total, 0.9)


def block_texts(node: Node, template: frozenset[str], left_out: set[str], body: str, blocks: list[list[str]]) -> None:
    """Append the text of ``node`` to ``blocks``, a new block at each element's start and end.

    Slots of ``template`` lose their own text, those ``left_out`` all within.  Headers count only inside
    containers whose slot starts with ``body``; others are the page's.
    """
    blocks.append([])
    for part in node.parts:
        if isinstance(part, Node):
            if part.side != SIDE and part.slot not in left_out and (part.side != HEADER or node.slot.startswith(body)):
                block_texts(part, template, left_out, body, blocks)
            blocks.append([])
        elif node.slot not in template:
            blocks[-1].append(part)


def within(node: Node, slot: str) -> Iterator[Node]:
    """Outermost elements of a slot, in page order, without side matter."""
    if node.side == SIDE:
        return
    if node.slot == slot and node.tag in CONTAINERS:
        yield node
    elif slot.startswith(node.slot):
        for part in node.parts:
            if isinstance(part, Node):
                yield from within(part, slot)


def headings(node: Node, slot: str, inside: bool = False) -> Iterator[tuple[bool, Node]]:
    """The article's elements and all main headings, in page order, and whether each is in the article.

    Side matter and page headers are left out.
    """
    if node.side == SIDE or node.tag == HEADER and not inside:
        return
    starts = not inside and node.slot == slot and node.tag in CONTAINERS
    if starts or node.tag == "h1":
        yield inside or starts, node
    for part in node.parts:
        if isinstance(part, Node):
            yield from headings(part, slot, inside or starts)


def title_before(root: Node, slot: str) -> Node | None:
    """The last main heading before an article that has none of its own."""
    found = list(headings(root, slot))
    first = next((i for i, (inside, _) in enumerate(found) if inside), 0)
    own = any(inside and node.tag == "h1" for inside, node in found)
    return found[first - 1][1] if first and not own else None


@lru_cache(maxsize=4096)
def wrapper_for(outline: str, common: str, article: str, fixed: str) -> tuple[str, frozenset[str]]:
    """A page's own names for its host's article slot (empty if it has none) and template slots."""
    host_slot = align(tree(outline.split("\n")), tree(common.split("\n")))
    fixed_slots = set(fixed.split("\n"))
    return (next((own for own, theirs in host_slot.items() if theirs == article), ""),
            frozenset(own for own, theirs in host_slot.items() if theirs in fixed_slots))


def main_text(page: str, common: str = "", article: str = "", fixed: str = "") -> str:
    """Blocks of the article joined by line feeds; the last three arguments describe the host's wrapper."""
    root = parse(page)
    sums = slot_texts(root, {})
    slot, template = wrapper_for("\n".join(sums), common, article, fixed) if common else ("", frozenset())
    prose = {s: 0 if s in template else x[1] for s, x in sums.items()}
    slot = slot or article_slot(prose)
    start, left_out = slot, set()
    total, in_template = with_inner(prose), set()
    if not bounded(slot):  # all prose of the page counts, but links only inside the article's body
        start = innermost(total, 1)
        start = slot if start.startswith(f"{slot}/") else start
        left_out = {s for s in sums if total[s] <= 0 and not f"{s}/".startswith(f"{slot}/") and not slot.startswith(f"{s}/")}
    for s in sums:  # parents come first
        if s in template or s.rpartition("/")[0] in in_template:
            in_template.add(s)
            if total[s] <= 0:
                left_out.add(s)
    blocks: list[list[str]] = []
    title = title_before(root, slot) if label(slot).partition(".")[0] == "article" else None
    if title:
        block_texts(title, template, left_out, "", blocks)
    for node in within(root, start):
        block_texts(node, template, left_out, "" if bounded(slot) else f"{slot}/", blocks)
    texts = (" ".join(html.unescape("".join(b)).split()) for b in blocks if b)
    return "\n".join(t for t in texts if t)


def host_of(url: Column) -> Column:
    """Host of a URL in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^:/?#]*:?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """(host, common, article, fixed), one row per host of ``pages`` (host, html).

    ``common`` is the host's most common outline, ``article`` the slot that holds the article, ``fixed``
    the containers with a text of their own that is the same on all pages, five at least.  Plain lists
    and tables are fixed only inside such containers, and nothing is on a host whose articles do not differ.
    Pages that agree in every slot with a tenth of their prose are copies and count once.
    """
    def outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for host, page in zip(pdf["host"], pdf["html"]):
                sums = slot_texts(parse(page), {})
                crcs, prose, _ = zip(*sums.values())
                copy = zlib.crc32(repr([c for c, n in zip(crcs, prose) if 10 * n >= sum(prose)]).encode())
                rows.append((host, copy, "\n".join(sums), crcs, prose))
            yield pd.DataFrame(rows, columns=["host", "copy", "outline", "crc", "prose"])
    once = pages.mapInPandas(outlines, "host string, copy long, outline string, crc array<long>, prose array<long>").groupBy(
        "host", "copy").agg(F.min(F.struct("outline", "crc", "prose")).alias("page"))
    each = once.select("host", "page.*").withColumn("slot", F.split("outline", "\n")).select(
        "host", "outline", F.explode(F.arrays_zip("slot", "crc", "prose")).alias("s")).select("host", "outline", "s.*")
    seen = saved(each.groupBy("host", "outline", "slot").agg(
        F.count("*").alias("pages"), F.min("crc").alias("low"), F.max("crc").alias("high"),
        F.sum("prose").alias("prose")), "page_slots")
    common = seen.where("slot = 'html'").groupBy("host").agg(
        F.max_by("outline", F.struct("pages", "outline")).alias("common"))

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matched = lru_cache(maxsize=256)(lambda a, b: align(tree(a.split("\n")), tree(b.split("\n"))))
        for pdf in batches:
            pdf["slot"] = [matched(a, b).get(s) for a, b, s in zip(pdf["outline"], pdf["common"], pdf["slot"])]
            yield pdf.drop(columns="outline").dropna(subset=["slot"])
    slots = seen.join(common, "host").select("host", "common", "outline", "slot", "pages", "low", "high", "prose")
    slots = slots.mapInPandas(aligned, "host string, common string, slot string, pages long, low long, high long, prose long")
    slots = slots.groupBy("host", "common", "slot").agg(
        F.sum("pages").alias("pages"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("prose").alias("prose"))
    # One entry for each slot of the common outline.
    hosts = slots.groupBy("host", "common").agg(F.collect_list(F.struct("slot", "pages", "low", "high", "prose")).alias("slots"))

    def decided(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for host, outline, found in zip(pdf["host"], pdf["common"], pdf["slots"]):
                by_slot = {s["slot"]: s for s in found}
                fixed = [s for s, x in by_slot.items() if x["pages"] >= FIXED_PAGES and x["low"] == x["high"] != 0
                         and (label(s) in ("div", "section", "header") or "." in label(s))]
                for s in outline.split("\n"):  # lists and tables inside a fixed container are fixed with it
                    x = by_slot[s]
                    if s.rpartition("/")[0] in fixed and s not in fixed and x["pages"] >= FIXED_PAGES and x["low"] == x["high"]:
                        fixed.append(s)
                prose = {s: 0 if s in fixed else int(by_slot[s]["prose"]) for s in outline.split("\n")}
                article = article_slot(prose)
                varied = any(x["low"] != x["high"] for s, x in by_slot.items() if f"{s}/".startswith(f"{article}/"))
                rows.append((host, outline, article, "\n".join(s for s in fixed if varied and s != article)))
            yield pd.DataFrame(rows, columns=["host", "common", "article", "fixed"])
    return saved(hosts.mapInPandas(decided, "host string, common string, article string, fixed string"), "wrappers")


def extract_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text) for every page.

    A missing or empty page has the text ''.  Pages without a host share one wrapper.  Repeated pages
    are read each.
    """
    named = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"),
                         F.coalesce(html_col, F.lit("")).alias("html"))
    wrappers = induce_wrappers(named.select("host", "html"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"page_id": pdf["page_id"], "url": pdf["url"], "text": [
                main_text(*x) for x in zip(pdf["html"], pdf["common"], pdf["article"], pdf["fixed"])]})
    schema = f"page_id {named.schema['page_id'].dataType.simpleString()}, url string, text string"
    return named.join(wrappers, "host").drop("host").mapInPandas(run, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_texts(read_table(spark, root, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
