"""Main text of web pages.

Markup decides where it can: an ``article`` (or ``main``) element holds the
text, and menus, headers, footers, sidebars, notices, adverts, forms and reader
comments are named as such by their elements or classes. A form or a layout
class around the main article names nothing. Pages without such a frame are
judged by their site: a suffix array over the words around the articles of all
pages of a host brings equal runs together. Blocks covered by runs that several
pages share are the site's boilerplate, and the page's own runs stay.

Shared runs never remove text from an article element: copies and quotations
of an article on the same host repeat as well and are still its text. For the
same reason pages that are equal outside articles count as one.

The array is sorted over all tasks, so a host with a large share of all pages
is spread over many of them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.shared import land, map_batches, read_corpus

RUN_TOKENS = 8
SHARED_BY = 3
COVERED = 0.8

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"([a-z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var img input wbr br td th".split())
_BOILERPLATE = frozenset("nav footer aside form dialog menu head button fieldset".split())
_BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert "
                               "form menu menubar".split())
# Words in class names and ids of elements that are no part of an article.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie "
    "cookies consent gdpr notice popup modal overlay newsletter subscribe signup sidebar comment "
    "comments disqus replies related recommended share sharing social breadcrumb breadcrumbs menu "
    "nav navbar navigation footer pagination pager widget masthead toolbar".split())
# Elements and words that always mark what is inside them, articles too. The
# others may also stand on a wrapper around the main article.
_NEVER_AROUND = _BOILERPLATE - {"form", "fieldset"}
_NEVER_AROUND_WORDS = frozenset("comment comments disqus replies related recommended".split())
_LAYOUT = re.compile(r"(?:has|with|without|no)[_-]|content[_-].*[_-](?:wrap|wrapper|container)$")
_HEADINGS = {f"h{level}" for level in range(1, 7)}
_LOOSE, _FIRM = 1, 2


@dataclass
class Block:
    """One block of text. ``frame`` is 2 inside an article element, 1 inside
    a main element and 0 elsewhere; ``named`` marks boilerplate by markup.
    ``mark`` is the number of the innermost loose mark around the block."""

    text: str
    frame: int
    named: bool
    mark: int = 0


@dataclass
class _Mark:
    """A loose mark of boilerplate: one that is void on a wrapper around the
    main article. ``outer`` and ``form`` are the next mark and the next form
    outwards (the mark itself if it is a form), ``frame`` is that around it."""

    outer: int
    form: int
    frame: int
    void: bool = False


@dataclass
class _Reader:
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    open: list[tuple[str, int, bool, int]] = field(default_factory=lambda: [("", 0, False, 0)])
    marks: list[_Mark] = field(default_factory=lambda: [_Mark(0, 0, 0, True)])

    def end_block(self) -> None:
        text = "".join(self.parts)
        self.parts = []
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        if text:
            self.blocks.append(Block(text, *self.open[-1][1:]))

    def start(self, name: str, attributes: str) -> None:
        if name in ("br", "td", "th"):
            self.parts.append(" ")
        inline = name in _INLINE
        named = _boilerplate(name, attributes, self.open[-1][1]) if attributes or not inline else 0
        if inline and (not named or name in _VOID):
            return
        self.end_block()
        if name in _VOID:
            return
        if not inline and self.open[-1][0] == "p":
            self.open.pop()
        _, frame, inside, mark = self.open[-1]
        if name in ("article", "main", "nav") and not inside and (name == "nav" or named != _FIRM):
            self.free_forms(mark)
        if named == _LOOSE:
            number = len(self.marks)
            self.marks.append(_Mark(mark, number if name == "form" else self.marks[mark].form, frame))
            mark = number
        frame = max(frame, 2 if name == "article" else 1 if name == "main" else 0)
        self.open.append((name, frame, inside or named == _FIRM, mark))

    def free_forms(self, mark: int) -> None:
        """A form around an article or the site's menu is the page itself."""
        form = self.marks[mark].form
        while form and not self.marks[form].void and self.marks[form].frame < 2:
            self.marks[form].void = True
            form = self.marks[self.marks[form].outer].form

    def innermost(self) -> list[int]:
        """For each mark, the innermost one from it outwards that is not void."""
        found = [0]
        for number, mark in enumerate(self.marks[1:], 1):
            found.append(found[mark.outer] if mark.void else number)
        return found

    def settle(self) -> None:
        """Find the main article and name the blocks that loose marks cover.

        An article inside loose marks is the main one if it is longer than
        the text that would be left without it. All marks around it are void."""
        if len(self.marks) == 1:
            return
        valid, sizes = self.innermost(), Counter()
        for block in self.blocks:
            mark = valid[block.mark]
            if not block.named and (not mark or self.marks[mark].frame < block.frame):
                sizes[block.frame, mark] += len(block.text)
        top = max((frame for frame, mark in sizes if not mark), default=0)
        wrapped = [(frame, size, mark) for (frame, mark), size in sizes.items()
                   if mark and frame >= top and size > sizes[top, 0]]
        if wrapped:
            at = max(wrapped)[2]
            while at:
                self.marks[at].void = True
                at = self.marks[at].outer
            valid = self.innermost()
        for block in self.blocks:
            block.named |= valid[block.mark] > 0

    def end(self, name: str) -> None:
        if name in _INLINE and self.open[-1][0] != name:
            return
        self.end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == name:
                del self.open[depth:]
                break


def _boilerplate(name: str, attributes: str, frame: int) -> int:
    """How markup names an element as boilerplate: 0 (not), loosely or firmly."""
    if name in _NEVER_AROUND or name == "header" and not frame:
        return _FIRM
    found = _LOOSE if name in _BOILERPLATE else 0
    if not attributes or name in ("html", "body", "main"):
        return found
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values).lower()
        if key in ("class", "id"):
            # Headings have ids made from their words, and spans are styled for any reason.
            if name in _INLINE or name in _HEADINGS or name == "p" and key == "id":
                continue
            words = _BOILERPLATE_WORDS.intersection(re.split(r"[\s_-]+", value))
            if words & _NEVER_AROUND_WORDS:
                return _FIRM
            if words and any(not _LAYOUT.match(part) and
                             not _BOILERPLATE_WORDS.isdisjoint(re.split(r"[_-]+", part))
                             for part in value.split()):
                found = _LOOSE
        elif key == "role" and value == "form":
            found = _LOOSE
        elif (key == "role" and value in _BOILERPLATE_ROLES or key == "hidden"
                or key == "aria-hidden" and value == "true"
                or key == "style" and "display:none" in value.replace(" ", "")):
            return _FIRM
    return found


def read_blocks(page: str | None) -> list[Block]:
    """All blocks of text of a page in order, scripts and markup left out."""
    reader, at = _Reader(), 0
    page = page or ""
    for tag in _TAG.finditer(page):
        if tag.start() > at:
            reader.parts.append(page[at:tag.start()])
        at = tag.end()
        if tag[3]:
            name = tag[3].lower()
            reader.end(name) if tag[2] else reader.start(name, tag[4])
    reader.parts.append(page[at:])
    reader.end_block()
    reader.settle()
    return reader.blocks


def suffix_heads(tokens: np.ndarray, run: int = RUN_TOKENS) -> np.ndarray:
    """The first ``run`` tokens of every suffix that has as many, one row each."""
    if len(tokens) < run:
        return np.empty((0, run), tokens.dtype)
    return np.lib.stride_tricks.sliding_window_view(tokens, run)


def neighbour_groups(heads: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of suffixes sorted by head and page: the group of each, in which
    neighbours have their whole head in common, and each group's number of
    distinct pages."""
    new = np.ones(len(heads), bool)
    new[1:] = (heads[1:] != heads[:-1]).any(axis=1)
    other = new.copy()
    other[1:] |= (pages[1:] != pages[:-1]).any(axis=1)
    group = np.cumsum(new) - 1
    return group, np.bincount(group, other).astype(np.int64)


def covered_from(starts: np.ndarray, length: int, run: int = RUN_TOKENS) -> np.ndarray:
    """Which of ``length`` tokens lie in a run that begins at one of ``starts``."""
    marks = np.zeros(length + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + run, -1)
    return np.cumsum(marks) > 0


def shared_runs(streams: list[np.ndarray], run: int = RUN_TOKENS, pages: int = SHARED_BY
                ) -> list[np.ndarray]:
    """For each page's token stream, which tokens lie in a run of at least
    ``run`` tokens that ``pages`` distinct pages share, by a suffix array over
    all of them. Longer shared runs are covered by their parts."""
    parts = [suffix_heads(s, run) for s in streams]
    heads = np.concatenate(parts)
    page = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    at = np.concatenate([np.arange(len(p)) for p in parts])
    order = np.lexsort((page, *heads.T[::-1]))
    group, found = neighbour_groups(heads[order], page[order, None])
    shared = order[found[group] >= pages]
    return [covered_from(at[shared[page[shared] == i]], len(s), run)
            for i, s in enumerate(streams)]


def read_page(page: str | None) -> tuple[str | None, list[str], list[int]]:
    """The text of a page if its markup decides it, else None; its blocks
    outside articles; and the numbers of those that may then be its text."""
    blocks = read_blocks(page)
    frame = max((b.frame for b in blocks if not b.named), default=0)
    around = [b for b in blocks if b.frame < 2]
    own = [i for i, b in enumerate(around) if not (frame or b.frame or b.named)]
    text = "\n\n".join(b.text for b in blocks if b.frame == frame and not b.named)
    return None if own else text, [b.text for b in around], own


def block_tokens(around: list[str]) -> np.ndarray:
    """Codes of the words of all blocks; 0 stands for the end of a block."""
    return np.array([xxhash.xxh32_intdigest(w) if w else 0
                     for text in around for w in [*text.split(" "), ""]], np.uint32)


def own_text(around: list[str], own: list[int], covered: np.ndarray) -> str:
    """The blocks ``own`` that shared runs don't cover."""
    ends = np.cumsum([text.count(" ") + 2 for text in around])
    return "\n\n".join(around[i] for i in own if covered[
        ends[i] - around[i].count(" ") - 2:ends[i] - 1].mean() < COVERED)


def main_texts(pages: list[str | None]) -> list[str]:
    """Main texts of pages that are all of one host's pages."""
    read = [read_page(page) for page in pages]
    if all(text is not None for text, _, _ in read):
        return [text for text, _, _ in read]
    distinct = list({tuple(around) for _, around, _ in read})
    covered = dict(zip(distinct, shared_runs([block_tokens(a) for a in distinct])))
    return [own_text(around, own, covered[tuple(around)]) if text is None else text
            for text, around, own in read]


def _suffixes(contents: DataFrame) -> DataFrame:
    """(head, content, at, first) for each suffix of the tokens of each row
    (content, host, around). The host comes first in a head, so hosts share
    none. ``first`` marks the first of a content's suffixes with equal heads."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        heads, sizes, first = [], [], []
        for host, around in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            site = xxhash.xxh64_digest(host)
            found = suffix_heads(block_tokens(around))
            own = [site + head.tobytes() for head in found]
            places = {head: at for at, head in reversed([*enumerate(own)])}
            first += [places[head] == at for at, head in enumerate(own)]
            heads += own
            sizes.append(len(own))
        at = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
        rows = pa.array(np.repeat(np.arange(len(sizes)), sizes))
        return pa.RecordBatch.from_arrays(
            [pa.array(heads, pa.binary()), batch.column(0).take(rows), pa.array(at),
             pa.array(first, pa.bool_())], ["head", "content", "at", "first"])

    return map_batches(contents.select("content", "host", "around"), step,
                       "head binary, content binary, at int, first boolean")


def _shared_heads(suffixes: DataFrame) -> DataFrame:
    """Heads that suffixes of ``SHARED_BY`` contents have in common.

    The suffix array is sorted over all tasks, and neighbours in it are
    compared. A group that may go on in the next batch or task is added up
    from its parts, so one that very many pages share is never in one task."""
    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        heads, contents = (np.frombuffer(b"".join(c.to_pylist()), np.uint8)
                           .reshape(batch.num_rows, -1) for c in batch.columns)
        group, pages = neighbour_groups(heads, contents)
        wanted = pages >= SHARED_BY
        wanted[[0, -1]] = True
        first = np.searchsorted(group, np.flatnonzero(wanted))
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first)),
                                           pa.array(pages[wanted])], ["head", "pages"])

    # A content's equal heads count once, also if they lie in two batches.
    array = (suffixes.filter("first").select("head", "content")
             .repartitionByRange("head", "content").sortWithinPartitions("head", "content"))
    return (map_batches(array, step, "head binary, pages long").groupBy("head")
            .agg(F.sum("pages").alias("pages")).filter(F.col("pages") >= SHARED_BY).select("head"))


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, site_words) with the main text of every page, and
    the number of words outside articles that are in runs its site repeats.

    A null page has an empty text. Pages with null or malformed addresses
    count as one host. Other columns of ``pages`` are ignored. The result does
    not depend on how the pages are partitioned.
    """
    host = F.coalesce(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1), F.lit(""))

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, around, own = zip(*(read_page(page.as_py()) for page in batch.column(3)))
        content = [xxhash.xxh3_128_digest("\n".join([host, *blocks]))
                   for host, blocks in zip(batch.column(2).to_pylist(), around)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), batch.column(1), batch.column(2),
             pa.array(texts, pa.string()), pa.array(around, pa.list_(pa.string())),
             pa.array(own, pa.list_(pa.int32())), pa.array(content, pa.binary())],
            ["page_id", "url", "host", "text", "around", "own", "content"])

    known = map_batches(
        pages.select("page_id", "url", F.lower(host).alias("host"), "html"), read,
        "page_id long, url string, host string, text string, around array<string>, "
        "own array<int>, content binary")
    suffixes = _suffixes(land(known.select("content", "host", "around").distinct()))
    shared = land(_shared_heads(suffixes))
    runs = land(suffixes.join(shared, "head", "left_semi")
                .groupBy("content").agg(F.collect_list("at").alias("starts")))

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, words = [], []
        for text, around, own, starts in zip(*(batch.column(i).to_pylist() for i in range(2, 6))):
            if starts:
                tokens = block_tokens(around)
                covered = covered_from(np.array(starts), len(tokens))
                words.append(int((covered[:-1] & (tokens != 0)).sum()))
            else:
                covered = np.zeros(sum(b.count(" ") + 2 for b in around), bool)
                words.append(0)
            texts.append(own_text(around, own, covered) if text is None else text)
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(words, pa.int64())],
            ["page_id", "url", "text", "site_words"])

    return map_batches(
        known.join(runs, "content", "left").select("page_id", "url", "text", "around", "own",
                                                   "starts"),
        judge, "page_id long, url string, text string, site_words long")


def page_texts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    texts = extract(read_corpus(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"),
                        "site_words")
