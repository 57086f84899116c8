"""Main text of web pages.

Markup settles most blocks: what stands in an article is text, what stands in
menus, notices or comments is not. An article inside a wrapper that looks like one
of those still counts if the page has no other. The rest is judged by repetition.
The token streams of a host's pages are joined, and substrings that start alike for
many tokens on most of its pages are boilerplate. Only those first tokens of each
suffix matter, so the suffixes are grouped by a hash of them. Unique runs stay.
Inside articles, where people quote each other, only whole blocks are judged.

Pages are parsed again for each step instead of being stored or joined: texts are as
large as the input, hashes of boilerplate are few. For a host with many pages only
hashes are shuffled, which spreads it over the cluster, and its boilerplate is
broadcast. Most hashes are ruled out before: they are counted in a fixed number of
slots first, and one whose whole slot is on too few pages is too. The pages of each
other host meet in one task.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.arrays import SPACE_WORDS, Powers, found, gram_hashes, mix, text_slices, utf8, word_hashes, words
from tidemart.llm.components import stored
from tidemart.llm.url_filter import url_host

REPEATED_TOKENS = 10
LEAST_PAGES = 3
LEAST_SHARE = 0.5  # of the host's different pages
TASK_SHARE = 0.001  # of all pages' bytes, and
TASK_BYTES = 16 << 20  # at most so many: a host with more is spread over tasks
SLOTS = 1 << 14  # of a host's hashes, by their last bits
SLOT_HOSTS = 500  # counted at once in a task

SKIPPED = frozenset("script style noscript template iframe object svg math canvas title head textarea select datalist".split())
CHROME_TAGS = frozenset("nav header footer aside form menu dialog button label".split())
CHROME_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu toolbar".split())
CHROME_NAMES = frozenset("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr
    notice notices alert newsletter subscribe subscription signup paywall popup modal overlay nav navbar navigation menu
    breadcrumb breadcrumbs sidebar aside widget header masthead footer comment comments reply replies disqus respond
    share sharing social related recommended pagination pager toolbar""".split())
MAIN_TAGS = frozenset({"article", "main"})
BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th
    thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDS_ITSELF = {"li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|itemprop)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
NAME = re.compile(r"[A-Za-z]+")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

MAIN, OPEN, CHROME, INNER = 0, 1, 2, 3  # INNER: an article within chrome


def _zone(tag: str, attributes: str) -> int:
    if tag in CHROME_TAGS:
        return CHROME
    zone = MAIN if tag in MAIN_TAGS else OPEN
    if attributes:
        for name, *values in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values).lower()
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return CHROME
            if name == "role" and value in CHROME_ROLES or name in ("class", "id") and not CHROME_NAMES.isdisjoint(
                    NAME.findall(value)) and tag not in ("html", "body", *MAIN_TAGS, *HEADINGS):
                return CHROME
            if name == "role" and value == "main" or name == "itemprop" and value == "articlebody":
                zone = MAIN
    return zone


def page_blocks(page: str) -> list[tuple[int, str]]:
    """(zone, text) of the blocks of a page in order, with white space folded; empty ones are left out."""
    out: list[tuple[int, str]] = []
    stack: list[tuple[str, int]] = []
    text: list[str] = []
    zone, at = OPEN, 0

    def close() -> None:
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            if words:
                out.append((zone, words))
            text.clear()

    while True:
        match = TAG.search(page, at)
        if not match:
            text.append(page[at:])
            break
        text.append(page[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if tag in BLOCKS:
            close()
        elif tag == "br":
            text.append(" ")
        if match[1]:
            if any(name == tag for name, _ in stack):
                while stack and stack.pop()[0] != tag:
                    pass
        elif tag in SKIPPED:
            if tag != "head" and not match[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif tag not in VOID:
            ended = ENDS_ITSELF.get(tag, "").split()
            for i in range(len(stack) - 1, -1, -1):
                name = stack[i][0]
                if name in ended or name == "p" and tag in BLOCKS:
                    del stack[i:]
                    break
                if name in BLOCKS:
                    break
            above = stack[-1][1] if stack else OPEN
            own = _zone(tag, match[3])
            if own == OPEN:
                own = above
            elif own == MAIN and above in (CHROME, INNER):
                own = INNER
            stack.append((tag, own))
        new = stack[-1][1] if stack else OPEN
        if new != zone:
            close()
            zone = new
    close()
    return out


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[list[str], bool, list[str]]]]]:
    """Runs of rows, and of each page the blocks that may be its text, whether markup says so, and the blocks outside of them."""
    for batch in batches:
        for first, _, offsets in text_slices(batch.column("html")):
            part, pages = batch.slice(first, len(offsets) - 1), []
            for page in part.column("html").to_pylist():
                blocks = page_blocks(page or "")
                zones = {zone for zone, _ in blocks}
                chosen = next((zone for zone in (MAIN, INNER) if zone in zones), OPEN)
                pages.append(([t for zone, t in blocks if zone == chosen], chosen != OPEN, [t for zone, t in blocks if zone != chosen]))
            yield part, pages


def _hashes(blocks: list[str], sites: np.ndarray, depth: int, powers: Powers) -> tuple[np.ndarray, ...]:
    """A hash of each whole block; hash, block and first token's number of each run of ``depth`` tokens. ``sites`` tells hosts apart."""
    data, offsets = utf8(pa.array([block.lower() for block in blocks], pa.string()))
    starts, ends, block = words(data, offsets, SPACE_WORDS)
    runs = gram_hashes(word_hashes(data, starts, ends, powers), depth)
    at = np.arange(len(block)) - np.searchsorted(block, block)
    inside = np.flatnonzero(block[:len(runs)] == block[depth - 1:])
    whole = mix(~word_hashes(data, offsets[:-1], offsets[1:], powers) ^ sites)
    return whole.view(np.int64), mix(runs[inside] ^ sites[block[inside]]).view(np.int64), block[inside], at[inside]


def _keys(part: pa.RecordBatch, pages: list, depth: int, powers: Powers) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Page and hash of all that may repeat on other pages, and a hash of each page's text."""
    page = np.repeat(np.arange(len(pages)), [len(own) + len(outside) for own, _, outside in pages])
    in_runs = np.array([x for own, marked, outside in pages for x in [not marked] * len(own) + [True] * len(outside)], bool)
    sites = part.column("site").to_numpy().view(np.uint64)[page]
    whole, runs, block, _ = _hashes([b for own, _, outside in pages for b in own + outside], sites, depth, powers)
    judged = in_runs[block]
    content = [int.from_bytes(blake2b("\n".join(own).encode(), digest_size=8).digest(), "big", signed=True) for own, _, _ in pages]
    return np.concatenate((page, page[block[judged]])), np.concatenate((whole, runs[judged])), pa.array(content, pa.int64())


def _slot_counts(depth: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each page with a hash of its text, and rows with the number of a host's pages that have a hash in a slot."""
    names = ["host", "content", "slot", "n"]

    def counted(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for host, n in counts.items():
            slots = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(host, pa.string()), len(slots)), pa.nulls(len(slots), pa.int64()),
                                              pa.array(slots, pa.int32()), pa.array(n[slots], pa.int64())], names)
        counts.clear()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, counts = Powers(), defaultdict(lambda: np.zeros(SLOTS, np.int32))
        for part, pages in _parsed(batches):
            page, keys, content = _keys(part, pages, depth, powers)
            yield pa.RecordBatch.from_arrays([part.column("host"), content, pa.nulls(len(pages), pa.int32()),
                                              pa.nulls(len(pages), pa.int64())], names)
            once = np.unique(page * SLOTS + (keys & (SLOTS - 1)))
            ends = np.searchsorted(once, np.arange(len(pages) + 1) * SLOTS)
            for i, host in enumerate(part.column("host").to_pylist()):
                counts[host][once[ends[i]:ends[i + 1]] % SLOTS] += 1
            if len(counts) > SLOT_HOSTS:
                yield from counted(counts)
        yield from counted(counts)
    return run


def _seen(depth: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of each page a hash of its text and the hashes of what may repeat on other pages, if in the host's ``slots`` where given."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part, pages in _parsed(batches):
            page, keys, content = _keys(part, pages, depth, powers)
            if "slots" in part.schema.names:
                _, first, host = np.unique(part.column("site").to_numpy(), return_index=True, return_inverse=True)
                slots = part.column("slots").take(pa.array(first))
                often = np.zeros((len(first), SLOTS), bool)
                often[slots.value_parent_indices().to_numpy(), slots.flatten().to_numpy()] = True
                kept = often[host[page], keys & (SLOTS - 1)]
                page, keys = page[kept], keys[kept]
            order = np.argsort(page, kind="stable")
            ends = np.searchsorted(page[order], np.arange(len(pages) + 1)).astype(np.int32)
            starts = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[order]))
            yield pa.RecordBatch.from_arrays([part.column("host"), content, starts], ["host", "content", "starts"])
    return run


def _without(block: str, at: list[int], depth: int) -> str:
    """The block less the runs of ``depth`` tokens that start at ``at``."""
    gone = {i + j for i in at for j in range(depth)}
    return " ".join(token for i, token in enumerate(block.split(" ")) if i not in gone)


def _texts(depth: int, known: np.ndarray | None = None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The text of each page less what its host repeats: ``known``, or else the hashes in column ``repeated``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part, pages in _parsed(batches):
            site = part.column("site").to_numpy()
            repeated = known
            if repeated is None:
                one_a_host = pa.array(np.unique(site, return_index=True)[1])
                repeated = np.unique(part.column("repeated").take(one_a_host).flatten().to_numpy())
            blocks = [block for own, _, _ in pages for block in own]
            if len(repeated) and blocks:
                page = np.repeat(np.arange(len(pages)), [len(own) for own, _, _ in pages])
                whole, runs, block, at = _hashes(blocks, site.view(np.uint64)[page], depth, powers)
                open_page = np.array([not marked for _, marked, _ in pages])
                hit = (found(repeated, runs) >= 0) & open_page[page[block]]
                cuts = defaultdict(list)
                for b, i in zip(block[hit].tolist(), at[hit].tolist(), strict=True):
                    cuts[b].append(i)
                for b, places in cuts.items():
                    blocks[b] = _without(blocks[b], places, depth)
                for b in np.flatnonzero(found(repeated, whole) >= 0).tolist():
                    blocks[b] = ""
            left = iter(blocks)
            texts = ["\n".join(filter(None, [next(left) for _ in own])) for own, _, _ in pages]
            yield pa.RecordBatch.from_arrays([part.column("key"), part.column("url"), pa.array(texts, pa.string())], ["key", "url", "text"])
    return run


def _host_texts(depth: int) -> Callable[[pa.Table], pa.Table]:
    """The texts of all pages of one host."""
    def run(pages: pa.Table) -> pa.Table:
        repeated = np.empty(0, np.int64)
        if pages.num_rows >= LEAST_PAGES:
            seen = pa.Table.from_batches(_seen(depth)(pages.to_batches())).combine_chunks()
            starts = seen["starts"].combine_chunks()
            pairs = pa.table({"content": seen["content"].take(starts.value_parent_indices()), "start": starts.flatten()})
            counts = (pairs.group_by(["content", "start"], use_threads=False).aggregate([])
                      .group_by("start", use_threads=False).aggregate([("content", "count")]))
            n = counts["content_count"].to_numpy()
            least = max(LEAST_PAGES, LEAST_SHARE * len(seen["content"].unique()))
            repeated = np.sort(counts["start"].to_numpy()[n >= least])
        return pa.Table.from_batches(_texts(depth, repeated)(pages.to_batches()))
    return run


def _boilerplate(rows: DataFrame, depth: int) -> DataFrame:
    """(host, repeated): hashes of what most pages of each host repeat."""
    rows = rows.select("host", "site", "html")
    counts = stored(rows.mapInArrow(_slot_counts(depth), "host string, content long, slot int, n long")
                    .groupBy("host", "content", "slot").agg(F.sum("n").alias("n")), "slots")
    sizes = F.broadcast(counts.where(F.col("slot").isNull()).groupBy("host").agg(F.count("*").alias("pages")))
    often = F.col("n") >= F.greatest(F.lit(LEAST_PAGES), LEAST_SHARE * F.col("pages"))
    slots = stored(counts.where(F.col("slot").isNotNull()).join(sizes, "host").where(often)
                   .groupBy("host").agg(F.collect_list("slot").alias("slots")), "slots")
    seen = (rows.join(F.broadcast(slots), "host").mapInArrow(_seen(depth), "host string, content long, starts array<long>")
            .select("host", "content", F.explode("starts").alias("start")).distinct())
    return (seen.groupBy("host", "start").agg(F.count("*").alias("n")).join(sizes, "host").where(often)
            .groupBy("host").agg(F.collect_list("start").alias("repeated")))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html",
                 depth: int = REPEATED_TOKENS) -> DataFrame:
    """(key, url, text, n_chars): the main text of each page, one line per block.

    A page with an article or main element yields that element's blocks, less
    menus, notices, forms, comments and the like. Other pages yield the blocks
    that markup leaves open, less every run of ``depth`` or more tokens that is
    boilerplate: it stands on at least ``LEAST_PAGES`` different pages of the host
    and on ``LEAST_SHARE`` of them all. Whole blocks of any length are left out by
    the same rule, in articles too. Copies of a page count as one. Null and empty
    pages have an empty text. Repeated rows come back as often as given; other
    columns are ignored. ``pages`` is read several times. Memory follows the
    longest page and ``TASK_BYTES``.
    """
    host = url_host(F.col(url))
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), host.alias("host"),
                        F.xxhash64(host).alias("site"), F.col(page).alias("html"))
    size = F.coalesce(F.octet_length("html"), F.lit(0)) + F.coalesce(F.octet_length("url"), F.lit(0)) + 32
    hosts = stored(rows.groupBy("host").agg(F.sum(size.cast("long")).alias("size")), "hosts")
    total = hosts.agg(F.sum("size")).first()[0] or 0
    spread = F.broadcast(hosts.where(F.col("size") > min(TASK_SHARE * total, TASK_BYTES)).select("host"))
    found_in = _boilerplate(rows.join(spread, "host", "left_semi"), depth)
    repeated = stored(spread.join(found_in, "host", "left").select("host", F.coalesce("repeated", F.array().cast("array<long>")).alias("repeated")),
                      "boilerplate")
    kind = "key long, url string, text string"
    texts = (rows.join(F.broadcast(repeated), "host").select("key", "url", "site", "html", "repeated").mapInArrow(_texts(depth), kind)
             .unionAll(rows.join(spread, "host", "left_anti").groupBy("host").applyInArrow(_host_texts(depth), kind)))
    return texts.select(F.col("key").alias(key), F.col("url").alias(url), "text",
                        F.length("text").cast("long").alias("n_chars"))
